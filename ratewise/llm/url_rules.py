"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host, with all its subdomains, and the start of a path.  Each URL is expanded into its host
suffixes, and those that have rules into path prefixes of the lengths that these rules have.  Short hash prefixes
of both sides meet in an equi-join, and full digests confirm the match.  So the rule list may be as large as it
needs to be: a URL only meets the rules of its own hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (ASCII lower case) and ``path``; both empty without ``://`` or for null.

    Existing columns of these names are replaced.
    """
    full = F.coalesce(F.col(url), F.lit(""))
    after = F.when(F.instr(full, "://") > 0, F.substring(full, F.instr(full, "://") + 3, F.length(full)))
    rest = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def _digest(expression: Column | str, name: str) -> list[Column]:
    """A short hash prefix to join on, and the full digest to confirm a match."""
    full = F.sha2(expression, 256)
    return [F.substring(full, 1, 8).alias(f"{name}_short"), full.alias(f"{name}_digest")]


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (with ``host`` and ``path``) plus the ``rule`` that decides each and its ``verdict``.

    Of all fitting rules the longest decides, then the one with the longer host, then a block.  A URL
    without a fitting rule has a null rule and the ``default`` verdict.  Rules with a null host or
    path are ignored, repeated URLs are each judged, and an empty rule list decides nothing.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").select("host", "path", "verdict")
    sites = rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths")).select("lengths", *_digest("host", "site"))
    labels = F.sequence(F.lit(1), F.size(F.split("host", "\\.")))
    suffixes = (
        urls.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.transform(labels, lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))).alias("suffix"))
        .select("*", *_digest("suffix", "own"))
        .join(sites, (F.col("own_short") == F.col("site_short")) & (F.col("own_digest") == F.col("site_digest")))
    )
    fitting = F.filter("lengths", lambda n: n <= F.length("path"))
    prefixes = F.transform(fitting, lambda n: F.concat("suffix", F.substring("path", F.lit(1), n)))
    expressions = suffixes.select("host", "path", F.explode(prefixes).alias("expression")).select("host", "path", *_digest("expression", "own"))
    blocks = (F.col("verdict") != "allow").cast("int")
    listed = rules.select(
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
            blocks.alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
        ).alias("match"),
        *_digest(F.concat("host", "path"), "rule"),
    )
    best = (
        expressions.join(listed, (F.col("own_short") == F.col("rule_short")) & (F.col("own_digest") == F.col("rule_digest")))
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
        .select("host", "path", "match.rule", "match.verdict")
    )
    kept = [c for c in urls.columns if c not in ("rule", "verdict")]
    judged = urls.select(kept).join(best, ["host", "path"], "left")
    return judged.select(*kept, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

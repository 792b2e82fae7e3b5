"""Catalogue items with titles so alike that one item may have been entered twice.

A title is the set of all pieces of three letters of its words.  Two sets with a similarity of at least
``t`` share a piece among the rarest ``n - ceil(t * n) + 1`` of each, so only these few pieces are compared:
rare ones, which few titles have in common.  Two titles are compared in full only if enough pieces follow the
one in common, and titles with equal sets are treated as one until the end, so a title that occurs a thousand
times is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.config import checkpoint_root

SIMILARITY = 0.8

#: Letters, marks and digits of all scripts.
WORD = r"[\p{L}\p{M}\p{N}]+"

#: Titles that say nothing about the item.
PLACEHOLDER = "unknown"


def title_pieces(title: Column) -> Column:
    """Distinct runs of three characters in the words of ``title``, each word with a space at both ends.

    Case, punctuation and word order make no difference.  A title without words, or with no other word than
    ``unknown``, has no pieces.
    """
    words = F.regexp_extract_all(F.lower(title), F.lit(f"({WORD})"))
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    pieces = F.transform(padded, lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.substring(w, i, F.lit(3))))
    return F.when(F.array_distinct(words) == F.array(F.lit(PLACEHOLDER)), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.flatten(pieces))
    )


def _similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """``a, b, similarity`` of all pairs of different sets (key, pieces), the smaller key first."""
    pieces = sets.select("key", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    common = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("titles"))
    ordered = (
        pieces.join(common, "piece")
        .groupBy("key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("titles", "piece"))).alias("pieces"))
    )
    # The small addend keeps rounding errors from cutting the prefix short.
    prefix = F.col("n") - F.ceil(F.col("n") * F.lit(least) - 1e-9).cast("int") + 1
    rare = ordered.select("key", "n", F.posexplode(F.slice("pieces", F.lit(1), prefix)).alias("at", "rare"))
    rare = rare.select("key", "rare.piece", "n", (F.col("n") - F.col("at")).alias("left"))
    other = rare.toDF("b", "piece", "n_b", "left_b")
    # From the first piece in common on, each title must have enough pieces left to reach the similarity.
    enough = F.least("left", "left_b") >= (F.col("n") + F.col("n_b")) * F.lit(least / (1 + least)) - 1e-9
    pairs = rare.withColumnRenamed("key", "a").join(other, "piece").where((F.col("a") < F.col("b")) & enough).select("a", "b").distinct()
    side = lambda name: sets.select(F.col("key").alias(name), F.col("pieces").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similarity = shared / (F.size("of_a") + F.size("of_b") - shared)
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", similarity.alias("similarity")).where(F.col("similarity") >= least)


def find_duplicate_items(catalogue: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs of items whose titles have a similarity of at least ``least``, from 0 to 1.

    ``catalogue`` has ``item_id, title, released``.  The similarity is the number of pieces in both titles over that
    in at least one.  Returns ``item_id, other_id, similarity, days_apart``; the last is the time between the
    release dates, null if either is unknown.
    """
    checkpoint_root(catalogue.sparkSession)
    items = catalogue.select("item_id", "released", F.sort_array(title_pieces(F.col("title"))).alias("pieces")).where(F.size("pieces") > 0)
    keyed = items.withColumn("key", F.sha2(F.array_join("pieces", "|"), 256)).checkpoint()
    sets = keyed.groupBy("key").agg(F.first("pieces").alias("pieces"))
    alike = _similar_sets(sets, least)
    # Every set also matches itself, which pairs the items with equal sets.
    links = alike.union(alike.select("b", "a", "similarity")).union(sets.select("key", "key", F.lit(1.0)))
    side = lambda name, key: keyed.select(F.col("item_id").alias(name), F.col("released").alias(f"of_{name}"), F.col("key").alias(key))
    pairs = side("item_id", "a").join(links, "a").join(side("other_id", "b"), "b").where("item_id < other_id")
    days = F.abs(F.date_diff("of_item_id", "of_other_id"))
    return pairs.select("item_id", "other_id", "similarity", days.alias("days_apart"))

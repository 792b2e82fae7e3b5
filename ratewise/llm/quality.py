"""Rule-based text quality, compiled from a threshold table into Spark expressions.

A rule bounds one ratio of a text.  :func:`quality_columns` turns the table into plain column
expressions, so judging a corpus is one projection over the scan: no shuffle and no user functions.
Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
WINDOW = 8

#: Common function words of English, German, French and Spanish.
STOP_WORDS = tuple(
    "the of and to in a is that for it as was with be by on are at this from or an have not "
    "der die das und ist von zu den mit sich des auf für im dem ein eine nicht "
    "le la les de et un une est que en du dans qui pour au sur "
    "el los las y se del por con su para una lo como más".split()
)


class Rule(NamedTuple):
    """Accept a text only if ``measure`` lies within [least, most]; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


#: Texts outside any of these bounds are rejected.
RULES = (
    Rule("mean_word_length", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body's lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_windows(words: Column) -> Column:
    """Number of words inside windows of WINDOW words that occur at least twice in the text."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))
        )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1))

        spans = F.transform(_let(ordered, twins), lambda x: F.sequence(x["i"], x["i"] + (WINDOW - 1)))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            F.size(F.array_distinct(F.flatten(spans)))
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(_let(hashes, windows), covered))


def with_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with one struct column ``quality`` holding the measures and verdicts of each text.

    Fields: the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, the ratios
    that ``rules`` bound, ``base_failed`` (fewer than 20 words, or over 30 percent of the words in
    repeated eight-word windows) and ``kept``.  A null or blank text has no words and is rejected.
    An input column named ``quality`` is replaced; other columns pass through, and repeated rows
    each get their own verdict.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = F.struct(
        F.filter(F.split(body, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).alias("symbols"),
    )

    def measured(p: Column) -> Column:
        words, lines = p["words"], p["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            p["symbols"].cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_windows(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            F.size(lines).alias("n_lines"),
        )

    def judged(m: Column) -> Column:
        per_word = lambda count: F.coalesce(F.try_divide(count, m["n_words"]), F.lit(0.0))
        measures = {
            "mean_word_length": per_word(m["word_chars"]),
            "symbols_per_word": per_word(m["n_symbols"]),
            "stop_word_ratio": per_word(m["n_stop_words"]),
            "duplicate_line_ratio": F.coalesce(F.try_divide(m["n_dup_lines"], m["n_lines"]), F.lit(0.0)),
        }
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        kept = ~failed
        for rule in rules:
            if rule.least is not None:
                kept = kept & (measures[rule.measure] >= rule.least)
            if rule.most is not None:
                kept = kept & (measures[rule.measure] <= rule.most)
        counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *(m[c].alias(c) for c in counts),
            *(v.alias(k) for k, v in measures.items()),
            failed.alias("base_failed"),
            kept.alias("kept"),
        )

    return docs.withColumn("quality", _let(_let(parts, measured), judged))

"""Deletion of repeated runs of lines, found by prefix doubling over line sequences.

All suffixes of all documents' line sequences that start with the same ``n`` lines form one
longest-common-prefix interval of depth ``n``.  Doubling joins each interval's members with the
interval that starts where theirs ends, which gives the intervals of twice the depth, until no run
repeats any more.  An interval is named by its earliest member, so the name says which copy stays; the
others are later copies and their lines are deleted.

Two windows of such a depth cover every longer run, so the depths 1, 2, 4, ... find all lines of the maximal
repeated runs.  A run is judged by its words, not by its lines: closing braces or short answers recur by
chance and are no reason to delete, but go with a repeated passage that they stand in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.config import checkpoint_root

TEXT = "[^\\x20\\x09-\\x0D]"

#: A word with a letter counts from that letter on; letters of scripts without spaces count one by one.
LETTER_WORD = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}]|\\p{L}[^\\x20\\x09-\\x0D]*+"

DOCUMENT = ("doc_id", "digest")
PLACE = (*DOCUMENT, "line")


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with text: its document, number among such lines, ``row`` in the text, words and two hashes."""
    rows = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("row"), line.alias("line"))),
        lambda x: x["line"].rlike(TEXT),
    )
    return docs.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(rows).alias("line", "x")).select(
        *PLACE,
        F.col("x.row").alias("row"),
        F.xxhash64("x.line").alias("key1"),
        F.xxhash64("x.line", F.lit(1)).alias("key2"),
        F.regexp_count("x.line", F.lit(LETTER_WORD)).cast("long").alias("words"),
    )


def _named(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Suffixes whose ``keys`` occur at least twice, with the earliest such suffix as ``name``."""
    names = suffixes.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("name"), F.count("*").alias("n"))
    return suffixes.join(names.where("n > 1").drop("n"), list(keys)).drop(*keys)


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, digest, row`` of each line inside a later copy of a repeated run with ``min_words`` words."""
    checkpoint_root(docs.sparkSession)
    lines = _named(_lines(docs), "key1", "key2").checkpoint()
    later = ~F.col("name").eqNullSafe(F.struct(*PLACE)) & (F.col("words") >= min_words)
    ends = lines.where(later).select(*PLACE, (F.col("line") + 1).alias("end"))
    # Longer runs can only add lines that are too short to go alone, so documents without such lines are done.
    short = lines.where(F.col("words") < min_words).select(*(F.col(c).alias(f"with_{c}") for c in DOCUMENT)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("with_doc_id")) & (F.col("digest") == F.col("with_digest"))
    runs, depth = lines.drop("row").join(short, same, "left_semi").checkpoint(), 1
    while not runs.isEmpty():
        behind = Window.partitionBy(*DOCUMENT).orderBy("line").rangeBetween(depth, depth)
        tail = F.first(F.struct("name", "words")).over(behind)
        pairs = runs.withColumn("tail", tail).where("tail IS NOT NULL")
        doubled = pairs.select(*PLACE, (F.col("words") + F.col("tail.words")).alias("words"), F.col("name").alias("head"), F.col("tail.name").alias("tail"))
        runs, depth = _named(doubled, "head", "tail").checkpoint(), 2 * depth
        ends = ends.union(runs.where(later).select(*PLACE, (F.col("line") + depth).alias("end")))
    # A line is covered if a run that starts at it or before ends behind it.
    events = lines.select(*PLACE, "row", F.lit(0).alias("end")).union(ends.select(*PLACE, F.lit(None).cast("int"), "end"))
    reach = F.max("end").over(Window.partitionBy(*DOCUMENT).orderBy("line").rangeBetween(Window.unboundedPreceding, 0))
    return events.withColumn("reach", reach).where("row IS NOT NULL AND reach > line").select(*DOCUMENT, "row")


def _without(text: Column, rows: Column) -> Column:
    lines = F.split(text, "\n")
    kept = lambda all_lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), rows), lambda i: F.get(all_lines, i)
    )
    return F.array_join(F.get(F.transform(F.array(lines), kept), F.lit(0)), "\n")


def drop_repeated_lines(docs: DataFrame, min_words: int = 3) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``.

    A run of 1, 2, 4, 8, ... lines counts if it has ``min_words`` words with a letter.  Documents are ordered by id,
    then lines by place, and the first copy of every run stays.  The added column ``n_removed_lines`` counts
    deletions and replaces one of that name; all other columns pass through.  Lines of white space are neither
    compared nor deleted, null text stays null, an empty table stays empty, and repeated rows count as one document.
    """
    removed = (
        repeated_lines(docs, min_words)
        .groupBy(F.col("doc_id").alias("in_doc"), F.col("digest").alias("in_digest"))
        .agg(F.collect_set("row").alias("rows"))
    )
    whole = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    same = F.col("doc.doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64(text) == F.col("in_digest"))
    edited = F.when(F.col("rows").isNull(), text).otherwise(_without(text, F.col("rows")))
    count = F.coalesce(F.size("rows"), F.lit(0))
    return whole.join(removed, same, "left").select(
        F.col("doc").withField("text", edited).withField("n_removed_lines", count).alias("doc")
    ).select("doc.*")

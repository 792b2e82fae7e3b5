"""From raw documents to packed training sequences, one stored table per stage.

Documents of low quality go first, then repeated lines, near-duplicates and documents that copy a
benchmark; what stays is encoded and packed.  Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontamination, jobs, line_runs, packing, quality, simhash
from ratewise.llm.storage import stored
from ratewise.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and blank texts go."""
    return quality.with_quality(docs).where("quality.kept").select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without a word go.

    Null texts stay as they are, and a column ``n_chars`` is brought up to date.
    """
    edited = line_runs.drop_repeated_lines(docs).where("n_removed_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        edited = edited.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return edited.select(docs.columns)


def one_per_near_duplicate_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate group; rows without an id are told apart by their texts."""
    return simhash.keep_one_per_group(docs, shingle_words=3, distance=2)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that copy no benchmark item; null texts stay, and an empty benchmark removes nothing."""
    leaks = decontamination.leaked_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its place in a training sequence; a null text counts as empty."""
    size = jobs.SEQUENCE_TOKENS
    pieces = packing.encode_pieces(docs, jobs.vocabulary("word_bpe_49k.json"), end_id=0, capacity=size)
    return packing.place(pieces, size)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", new_lines),
    ("near-duplicates", one_per_near_duplicate_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; each works on what the one before stored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

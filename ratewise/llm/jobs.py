"""Corpus jobs over a folder of Parquet tables: one function per job, taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.config import work_dir
from ratewise.llm import (
    decontamination,
    lattice_lm,
    lexical_search,
    line_runs,
    packing,
    quality,
    repeated_bytes,
    secrets,
    simhash,
    token_files,
    url_rules,
    web_archives,
)
from ratewise.sources.tables import read_table

SEQUENCE_TOKENS = 2048

#: Sites to leave out or keep: host, start of the path, verdict.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page's URL."""
    pages = url_rules.with_host_and_path(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return url_rules.judge_urls(pages, spark.createDataFrame(SITE_RULES, url_rules.RULE_SCHEMA)).drop("url")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one's place in the stream read back."""
    path = work_dir(spark, "token-ids")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2
    )
    return token_files.stream_positions(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in as few training sequences as best fit can fill."""
    pieces = packing.encode_pieces(
        read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place(digests, SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after later copies of repeated line runs are deleted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each benchmark item that a document copies, with its place and number of edits."""
    docs = read_table(spark, data_dir, "documents")
    items = decontamination.leaked_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.inline(items))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them chosen by id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, data_dir, "documents")
    return lattice_lm.score_documents(docs, held_out, vocabulary("piece_bpe_32k.model"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, a digest of the known formats' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.fit(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("found", lambda s: s["kind"] != "model")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and runs, and a digest of what stays, after repeated 200-byte strings are cut."""
    cut = repeated_bytes.drop_repeated_bytes(read_table(spark, data_dir, "documents"), size=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, equal ones stored once, and report every record read back."""
    path = work_dir(spark, "web-archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda record: F.substring_index(record, ":", -1).cast("long")
    kind = F.when(F.col("error").isNull(), F.col("record_type")).otherwise(F.raise_error("error").cast("string"))
    return web_archives.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"), page("refers_to").alias("refers_to")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

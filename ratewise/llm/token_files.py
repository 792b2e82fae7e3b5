"""Token ids in ORC files, ordered by document id.

ORC stores integer arrays run-length encoded in stripes that are read in parallel.  Row indexes and
a Bloom filter on ``doc_id`` let a reader skip the stripes and row groups that cannot hold the
wanted documents.  Files follow each other in ascending id order, so the table is also one long
token stream, in which :func:`stream_positions` gives every document's place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.encoding import chunk_ids
from ratewise.llm.storage import stored

#: Tokens per Arrow batch handed back to Spark, which bounds a task's memory beside its longest text.
BATCH_TOKENS = 1_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, stripe_mb: int = 16) -> None:
    """Encode ``docs`` (doc_id, text) and write ``doc_id, token_ids`` to new ORC files under ``path``.

    Every document ends with ``end_id``, also one with null or empty text.  Documents without an id
    come first; repeated rows are written as often as they occur.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = chunk_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()

        def packed(doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
            offsets = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(parts), "<i4"))
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values)],
                ["doc_id", "token_ids"],
            )

        for batch in batches:
            doc_ids, parts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                parts.append(encoder.encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= BATCH_TOKENS:
                    yield packed(doc_ids, parts)
                    doc_ids, parts, size = [], [], 0
            if parts:
                yield packed(doc_ids, parts)

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, token_ids array<int>")
        .write.option("orc.compress", "ZSTD")
        .option("orc.stripe.size", stripe_mb << 20)
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The table written by :func:`write_token_files`; filters on ``doc_id`` prune stripes and row groups."""
    return spark.read.schema("doc_id long, token_ids array<int>").orc(path)


def stream_positions(tokens: DataFrame) -> DataFrame:
    """Per document of a token table its ``start`` in the whole stream, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian 32-bit integers.  Starts come from one sum per file
    and a running sum within each file, so no task sees more than one file's documents.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    files_of = tokens.select("doc_id", "token_ids", F.col("_metadata.file_name").alias("file"))
    rows = stored(files_of.mapInArrow(measure, "doc_id long, file string, n_tokens long, ids_crc32 long"), "token-counts")
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("file")
        .agg(F.sum("n_tokens").alias("file_tokens"))
        .select("file", F.coalesce(F.sum("file_tokens").over(before("file")), F.lit(0)).alias("file_start"))
    )
    within = F.sum("n_tokens").over(before("doc_id", "n_tokens", "ids_crc32").partitionBy("file"))
    return rows.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.coalesce(within, F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )

"""Packing token sequences of a fixed capacity by best fit over a histogram of lengths.

How to fill sequences depends only on how many pieces have each length, at most ``capacity``
numbers however large the corpus.  :func:`plan_slots` runs best-fit decreasing over those counts,
placing whole groups of equal pieces at once.  Pieces then take the planned slots by their rank
among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.encoding import chunk_ids
from ratewise.llm.storage import stored

SLOT_SCHEMA = "length int, first long, last long, first_sequence long, per_sequence int, base int"
BATCH_BYTES = 8 << 20


def encode_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of each document in pieces of at most ``capacity``, stored once for later steps.

    Returns ``doc_id, piece, start, length, ids`` (little-endian 32-bit integers) plus ``block`` and
    ``rank_in_block``, which number the pieces of a length within each written block.  A document
    ends with ``end_id`` and only one longer than ``capacity`` is cut.  Null text counts as empty;
    repeated rows and rows without an id are pieces like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = chunk_ids(tokenizer_file), end_id.to_bytes(4, "little")
        block, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        names = ["doc_id", "piece", "start", "length", "ids", "block", "rank_in_block"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
        packed = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
        )
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id.as_py(), piece, at // 4, length, part, block, seen[length]))
                    seen[length] += 1
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    schema = "doc_id long, piece int, start long, length int, ids binary, block int, rank_in_block long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored(texts.mapInArrow(encode, schema), "pieces")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` of pieces by length; rows as in ``SLOT_SCHEMA``.

    A row says where the pieces ranked ``first`` to ``last`` (exclusive) of a length go: into
    sequences from ``first_sequence`` on, ``per_sequence`` each, from offset ``base``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequences
    levels: list[int] = []  # keys of room, ascending
    slots, sequences = [], 0

    def put(free: int, first: int, last: int) -> None:
        if free and first < last:
            if free not in room:
                insort(levels, free)
            room.setdefault(free, []).append((first, last))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(levels, length)
            if at == len(levels):
                new = -(-left // (capacity // length))
                put(capacity, sequences, sequences + new)
                sequences += new
            free = levels[at]
            first, last = room[free].pop()
            if not room[free]:
                del room[free], levels[at]
            each = min(free // length, left)
            filled = min(last - first, left // each)
            placed = each * filled
            slots.append((length, rank, rank + placed, first, each, capacity - free))
            put(free - each * length, first, first + filled)
            put(free, first + filled, last)
            rank, left = rank + placed, left - placed
    return slots


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each in gapless sequences.

    Needs the columns ``length, block, rank_in_block`` of a stored table; others pass through.
    """
    spark = pieces.sparkSession
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_block.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("block_first"))
    counts = {r.length: r.n for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # A few rows for each length up to the capacity: small enough to broadcast at any corpus size.
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, capacity), SLOT_SCHEMA))
    rank = F.col("rank_in_block") + F.col("block_first")
    ranked = pieces.join(firsts, ["length", "block"]).withColumn("rank", rank)
    turn = F.col("rank") - F.col("first")
    return (
        ranked.join(slots, "length")
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(turn / F.col("per_sequence")))
        .withColumn("offset", F.col("base") + (turn % F.col("per_sequence")) * F.col("length"))
        .drop("block", "rank_in_block", "block_first", "rank", *(c.split()[0] for c in SLOT_SCHEMA.split(", ")[1:]))
    )

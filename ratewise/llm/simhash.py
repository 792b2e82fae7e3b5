"""Near-duplicate groups by SimHash fingerprints and a hierarchical index in Gray order.

Two fingerprints that differ in at most d bits agree in one of d + 1 bit blocks.  Each distinct
fingerprint is sent to one partition per block, turned so that this block leads.  A partition sorts
its fingerprints by Gray rank, which puts similar bit patterns side by side, and builds a tree over
them: a node holds the bits that all fingerprints below it share, less those its parent holds.  A
search adds up differences from the root and drops a whole subtree once they exceed d.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components

SEED = 42
FAN_OUT = 16
#: Query-node pairs that a search holds at once, which bounds its memory in dense groups.
FRONTIER = 1 << 20

_LANES = 256 * np.arange(8)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of their hashes have it.

    A text with fewer words is one shingle; one without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    lanes = (hashes.view(np.uint8).reshape(n, 8) + _LANES).ravel()
    counts = np.bincount(lanes, minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, **others: Column) -> DataFrame:
    """``doc_id``, ``others`` (longs) and ``fingerprint`` (the 64 bits as a signed long), one row per input row."""
    names = ["doc_id", *others, "fingerprint"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, texts = batch.columns
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], "<u8")
            yield pa.RecordBatch.from_arrays([*keys, pa.array(prints.view("<i8"))], names)

    return docs.select(F.col("doc_id").cast("long"), *others.values(), F.col("text").cast("binary")).mapInArrow(
        hashed, ", ".join(f"{name} long" for name in names)
    )


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Tree over fingerprints sorted by Gray rank; ``lead`` marks the bits in which matches must agree."""

    def __init__(self, codes: np.ndarray, lead: np.uint64, distance: int):
        self.codes = codes[np.argsort(_gray_rank(codes), kind="stable")]
        self.lead, self.distance = lead, distance
        every = np.uint64(2**64 - 1)
        low = high = self.codes
        levels = [(np.full(len(codes), every), self.codes)]
        while len(low) > FAN_OUT:
            starts = np.arange(0, len(low), FAN_OUT)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            levels.append((~(low ^ high), low))
        self.levels = []  # from the root down: bits that a node adds to its parent's, and their pattern
        above = np.zeros(1, np.uint64)
        for shared, pattern in reversed(levels):
            inherited = above[np.arange(len(shared)) // FAN_OUT] if len(above) > 1 or len(shared) <= FAN_OUT else above[0]
            self.levels.append((shared & ~inherited, pattern))
            above = shared

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``codes`` within the distance, in bounded batches."""
        top = len(self.levels[0][0])
        step = max(1, FRONTIER // top)
        for first in range(0, len(self.codes), step):
            queries = np.arange(first, min(first + step, len(self.codes)))
            pending = [(0, np.repeat(queries, top), np.tile(np.arange(top), len(queries)), np.zeros(len(queries) * top, np.uint8))]
            while pending:
                level, query, node, so_far = pending.pop()
                bits, pattern = self.levels[level]
                differing = (self.codes[query] ^ pattern[node]) & bits[node]
                so_far = so_far + np.bitwise_count(differing)
                near = (so_far <= self.distance) & (differing & self.lead == 0)
                query, node, so_far = query[near], node[near], so_far[near]
                if level == len(self.levels) - 1:
                    yield query[query < node], node[query < node]
                    continue
                below = len(self.levels[level + 1][0])
                for at in range(0, len(query), FRONTIER // FAN_OUT):
                    part = slice(at, at + FRONTIER // FAN_OUT)
                    children = (node[part, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    there = children < below
                    pending.append(
                        (
                            level + 1,
                            np.repeat(query[part], FAN_OUT)[there],
                            children[there],
                            np.repeat(so_far[part], FAN_OUT)[there],
                        )
                    )


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def _local_groups(index: GrayIndex) -> np.ndarray:
    """For each position of the index the least position that links reach from it."""
    parent = np.arange(len(index.codes))
    for a, b in index.links():
        while len(a):
            parent = _roots(parent)
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    return _roots(parent)


def near_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, root`` for every fingerprint that others within ``distance`` bits link to.

    Chains of links join one group.  Each partition reports one link per fingerprint and block, to
    its group's first member there, never all pairs of a group; the links of all partitions then
    meet in a connected-components job over distinct fingerprints.
    """
    edges = np.linspace(0, 64, distance + 2).astype(int)
    blocks = [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    keys = F.array(
        *(
            F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(2**size - 1).alias("bits"))
            for i, (a, size) in enumerate(blocks)
        )
    )

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)  # one partition of distinct fingerprints: 12 bytes a row
        if not parts:
            return
        rows = pd.concat(parts)
        for i, (start, size) in enumerate(blocks):
            codes = rows.fingerprint.to_numpy()[rows.block.to_numpy() == i].view(np.uint64)
            if len(codes) < 2:
                continue
            turn, back = np.uint64((64 - start - size) % 64), np.uint64((start + size) % 64)
            turned = (codes << turn) | (codes >> back) if turn else codes
            index = GrayIndex(turned, np.uint64(((1 << size) - 1) << (64 - size)), distance)
            root = _local_groups(index)
            linked = np.flatnonzero(root != np.arange(len(root)))
            codes = (index.codes >> turn) | (index.codes << back) if turn else index.codes
            yield pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})

    routed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
    links = (
        routed.select("fingerprint", "key.block", "key.bits")
        .repartition("block", "bits")
        .select("fingerprint", "block")
        .mapInPandas(link, "a long, b long")
    )
    return connected_components(links).withColumnsRenamed({"node": "fingerprint"})


def duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least id among all documents that links reach, itself included.  Texts
    without words share the fingerprint 0 and link like any other.  Repeated rows are kept; rows
    without an id belong to their group but never name it.  Other columns are ignored.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = firsts.join(near_groups(prints, distance), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the least id stays.

    A document is an id with a text, so different texts under one id, or without any, are judged each by
    its own group.  A row without an id stays only where no row of its group has one, and of equal rows a
    single one stays.
    """
    digest = F.xxhash64("text")
    prints = fingerprints(docs, shingle_words, digest=digest).checkpoint()
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    firsts = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    rooted = firsts.join(near_groups(prints, distance), "fingerprint", "left")
    kept = rooted.groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("_digest") == F.col("first_digest"))
    found = docs.withColumn("_digest", digest).join(kept, same, "left_semi")
    return found.dropDuplicates(["doc_id", "_digest"]).drop("_digest")

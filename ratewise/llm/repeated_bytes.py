"""Removal of byte strings that repeat anywhere in a corpus, judged by suffix arrays.

A string of ``size`` bytes is found where its occurrences meet.  Each such window of a text picks
the short gram with the least hash inside it; equal windows pick the same gram at the same place.
Windows next to each other mostly share their pick, so one *context* (the gram's surroundings)
stands for about half a window's worth of them.  Only contexts whose gram occurs twice or more go
on, one copy of each, and those with the same gram meet in one partition.

There a suffix array over the contexts' texts from the gram on puts equal continuations side by
side.  A window that starts ``back`` bytes before its gram repeats if another context agrees on
those bytes and on at least ``size - back`` bytes of the continuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import stored
from ratewise.llm.suffix_array import suffix_array

GRAM = 24
#: Bytes that one symbol of the suffix array stands for.
CHUNK = 40
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, length: int) -> np.ndarray:
    """Powers of the hash base or of its inverse, modulo 2**64."""
    if len(_powers[which]) < length:
        base = BASE if which == "up" else pow(BASE, -1, 1 << 64)
        factors = np.full(max(length, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[which] = np.cumprod(factors, dtype=np.uint64)
    return _powers[which][:length]


def contexts(text: bytes, size: int) -> np.ndarray:
    """The contexts of a text, one row each: gram hash, content hash, start, bytes before the gram, length."""
    n = len(text)
    if n < size:
        return np.zeros((0, 5), np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[np.frombuffer(text, np.uint8)] * _power("up", n), dtype=np.uint64, out=sums[1:])
    down = _power("down", n)
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # The least hash of each window; its place breaks ties, so the leftmost of equal grams is taken.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, size - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    picks = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(picks, prepend=-1))
    last = np.append(first[1:], len(picks)) - 1
    gram = picks[first]
    content = (sums[last + size] - sums[first]) * down[first]
    return np.stack(
        [grams[gram].view(np.int64), content.view(np.int64), first, gram - first, last + size - first], axis=1
    )


def repeated_parts(texts: list[bytes], backs: np.ndarray, copies: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Parts (context, start, end) of distinct contexts that repeated windows cover."""
    # Continuations from the gram on, padded to one width and cut into chunks that sort like their bytes.
    width = -(-size // CHUNK) * CHUNK
    padded = b"".join(t[back : back + size].ljust(width, b"\0") for t, back in zip(texts, backs.tolist(), strict=True))
    _, symbols = np.unique(np.frombuffer(padded, f"S{CHUNK}"), return_inverse=True)
    order = suffix_array(symbols)
    order = order[order % (width // CHUNK) == 0] // (width // CHUNK)
    table = np.frombuffer(padded, np.uint8).reshape(-1, width)[order]
    differs = table[1:] != table[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)  # longest common prefix with the neighbour before
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))

    lengths = np.array([len(t) for t in texts])
    nearest = size - (lengths - backs)  # a context's last window starts this far before its gram
    starts = np.cumsum(lengths) - lengths
    joined = np.frombuffer(b"".join(texts), np.uint8)
    before = np.zeros(len(texts), np.int64)  # class of the bytes between the window's start and the gram
    active = np.arange(len(texts))
    found: list[tuple[np.ndarray, int]] = []
    for back in range(int(backs.max()) + 1):
        if back:
            active = active[backs[active] >= back]
            byte = joined[starts[active] + backs[active] - back]
            _, before[active] = np.unique(before[active] * 256 + byte, return_inverse=True)
        here = active[nearest[active] <= back]
        if len(here):
            after = np.append(0, np.cumsum(common < size - back))[rank[here]]
            _, window = np.unique(before[here] * len(texts) + after, return_inverse=True)
            found.append((here[np.bincount(window, copies[here])[window] > 1], back))
    owner = np.concatenate([f for f, _ in found])
    start = backs[owner] - np.repeat([b for _, b in found], [len(f) for f, _ in found])
    by_place = np.lexsort((start, owner))
    owner, start = owner[by_place], start[by_place]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-size - 2) > size))
    ends = np.append(new[1:], len(owner)) - 1
    return list(zip(owner[new].tolist(), start[new].tolist(), (start[ends] + size).tolist(), strict=True)) if len(owner) else []


def drop_repeated_bytes(docs: DataFrame, size: int = 200) -> DataFrame:
    """``doc_id, kept, removed`` for every row of ``docs`` (doc_id, text), texts taken as UTF-8 bytes.

    Each byte covered by a string of ``size`` bytes that also starts anywhere else in the corpus, the
    same text included, is removed; no copy stays.  ``kept`` holds the other bytes and ``removed``
    the maximal runs taken out, as ``start, end``.  Null text counts as empty, texts shorter than
    ``size`` stay whole, and repeated rows are copies of each other.  Other columns are ignored.
    """
    owner = ["key", "digest"]
    body = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key"),
        F.xxhash64(body).alias("digest"),
        body.cast("binary").alias("text"),
    )
    context = ["gram", "content", "back", "length"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [contexts(t.as_py(), size) for t in batch.column(2)]
            repeats = [len(f) for f in found]
            table = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
            columns = [np.repeat(batch.column(i).to_numpy(), repeats) for i in (0, 1)] + list(table.T)
            kinds = [pa.int64()] * 5 + [pa.int32()] * 2
            names = ["key", "digest", "gram", "content", "start", "back", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "key long, digest long, gram long, content long, start long, back int, length int"
    all_contexts = texts.select(*owner, "text").mapInArrow(listed, schema)
    times = F.count("*").over(Window.partitionBy("gram"))
    shared = stored(all_contexts.withColumn("times", times).where("times > 1").drop("times"), "shared-contexts")
    # One copy of each distinct context, cut from any text that has it.
    samples = shared.groupBy(*context).agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in (*owner, "start"))
    )
    wanted = samples.groupBy(*owner).agg(F.collect_list(F.struct(*context, "copies", "start")).alias("wanted"))
    by_owner = texts.repartition(*owner)
    cut = (
        by_owner.dropDuplicates(owner).join(wanted, owner)
        .select("text", F.explode("wanted").alias("w"))
        .select("w.*", F.substring("text", F.col("w.start").cast("int") + 1, F.col("w.length")).alias("text"))
    )

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)  # one partition of distinct contexts
        if sum(map(len, parts)):
            rows = pd.concat(parts, ignore_index=True)
            found = repeated_parts(rows.text.tolist(), rows.back.to_numpy(np.int64), rows.copies.to_numpy(), size)
            places = np.array(found, np.int64).reshape(-1, 3)
            yield rows.loc[places[:, 0], context].assign(first=places[:, 1], last=places[:, 2])

    verdicts = (
        cut.repartition("gram")
        .select(*context, "copies", "text")
        .mapInPandas(judged, "gram long, content long, back int, length int, first long, last long")
    )
    runs = (
        shared.join(verdicts, context)
        .groupBy(*owner)
        .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last")).alias("b"))).alias("runs"))
    )

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, gone = [], []
            for text, runs_of in zip(batch.column(1), batch.column(2), strict=True):
                text, merged = text.as_py(), []
                for a, b in sorted((r["a"], r["b"]) for r in runs_of.as_py() or ()):
                    if merged and a <= merged[-1]["end"]:
                        merged[-1]["end"] = max(b, merged[-1]["end"])
                    else:
                        merged.append({"start": a, "end": b})
                edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                gone.append(merged)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(gone, spans)], ["doc_id", "kept", "removed"])

    return (
        by_owner.join(runs, owner, "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(removed, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")
    )

"""Benchmark passages in documents, found with edits by counting shared q-grams.

An item of ``n`` bytes copied with at most ``e`` edits shares ``n - q + 1 - e * q`` q-grams with its
copy, all within ``e`` diagonals of each other.  Shared q-grams are therefore counted in overlapping
diagonal bands; only bands that reach the bound are aligned, and the alignment decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
#: Benchmark text searched at once; a larger benchmark is searched in several such blocks.
BLOCK_BYTES = 1 << 20
LEAK = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def _grams(text: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one integer."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        codes = codes[:-step] | codes[step:] << np.uint64(8 * step)
    return codes


def aligned(item: bytes, region: bytes, budget: int, slack: int) -> tuple[int, int, int] | None:
    """Best place of ``item`` in ``region`` as (edits, start, end), or None if it takes more than ``budget``.

    The copy starts within the first ``slack + 1`` bytes, so only diagonals from ``-budget`` to
    ``slack + budget`` of the alignment matrix are filled, one array per byte of the item.
    """
    edit = 1 << 32  # a cell is its edits times this, plus the start of its alignment
    width = slack + 2 * budget + 1
    ramp = np.arange(width) * edit
    cells = np.arange(width) - budget
    cells[(cells < 0) | (cells > min(slack, len(region)))] = (len(item) + budget + 1) * edit
    text = np.full(max(len(region) + budget, len(item) + width), -1, np.int16)
    text[budget : budget + len(region)] = np.frombuffer(region, np.uint8)
    for row, byte in enumerate(item):
        replaced = cells + (text[row : row + width] != byte) * edit
        np.minimum(replaced[:-1], cells[1:] + edit, out=replaced[:-1])  # a byte of the item is missing
        cells = np.minimum.accumulate(replaced - ramp) + ramp  # extra bytes in the region
        if row % 8 == 7 and cells.min() >= (budget + 1) * edit:
            return None
    end = int(cells.argmin())
    edits, start = divmod(int(cells[end]), edit)
    return (edits, start, min(end - budget + len(item), len(region))) if edits <= budget else None


class BenchmarkIndex:
    """Q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.ids = [i for i, _ in items]
        self.texts = [t.encode().translate(_FOLD) for _, t in items]
        sizes = np.array([len(t) for t in self.texts])
        # The budget is as large as the rate allows while the bound stays at one shared q-gram or more.
        self.budgets = np.minimum((sizes * edit_rate).astype(int), (sizes - Q) // Q)
        self.bounds = sizes - Q + 1 - self.budgets * Q
        grams = [_grams(t) for t in self.texts]
        codes = np.concatenate(grams)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(codes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def _bands(self, text: bytes) -> list[tuple[int, int]]:
        """(item, first diagonal) of the bands that share enough q-grams; a band is twice its budget plus one wide."""
        grams = _grams(text)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        entry = np.minimum(np.searchsorted(self.codes, grams[at]), len(self.codes) - 1)
        known = self.codes[entry] == grams[at]
        at, entry = at[known], entry[known]
        count = self.count[entry]
        posting = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[entry], count)
        item = self.item[posting]
        diagonal = np.repeat(at, count) - self.place[posting] + len(text)
        half = self.budgets[item] + 1
        # Bands start at every multiple of ``half`` and reach over two of them, so each copy fits into one.
        band = diagonal // half
        stride = 2 * len(text) + 2 * len(max(self.texts, key=len)) + 2
        keys, hits = np.unique(np.concatenate([item * stride + band, item * stride + np.maximum(band - 1, 0)]), return_counts=True)
        enough = hits >= self.bounds[keys // stride]
        return [(int(k // stride), int((k % stride) * (self.budgets[k // stride] + 1)) - len(text)) for k in keys[enough]]

    def leaks(self, text: bytes) -> list[dict]:
        """The closest copy of each item that ``text`` holds within the item's edit budget."""
        folded = text.translate(_FOLD)
        if len(folded) < Q:
            return []
        best: dict[int, tuple[int, int, int]] = {}
        for item, diagonal in self._bands(folded):
            if item in best and best[item][0] == 0:
                continue
            wanted, budget = self.texts[item], int(self.budgets[item])
            first, slack = max(0, diagonal - budget), 4 * budget + 2
            region = folded[first : first + len(wanted) + slack + budget]
            exact = region.find(wanted)
            place = (0, exact, exact + len(wanted)) if exact >= 0 else aligned(wanted, region, budget, slack)
            if place:
                found = (place[0], first + place[1], first + place[2])
                best[item] = min(found, best.get(item, found))
        characters = lambda at: len(text[:at].decode(errors="ignore"))
        return [
            {"item_id": self.ids[i], "start": characters(a), "end": characters(b), "edits": edits}
            for i, (edits, a, b) in sorted(best.items())
        ]


def _search(index: Broadcast[BenchmarkIndex], text: Column) -> Column:
    kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.leaks(t.as_py() or b"") for t in texts], pa.list_(kind))

    return search(text.cast("binary"))


def leaked_items(text: Column, benchmark: DataFrame, edit_rate: float = 0.08) -> Column:
    """Column expression: the items of ``benchmark`` (item_id, text) that each text copies.

    Every entry has the item's id, the copy's characters from ``start`` to ``end`` and its ``edits``,
    at most ``edit_rate`` of the item's bytes.  Letter case (A-Z) and the kind of white space are
    ignored.  Items that are null or shorter than ``Q`` bytes are left out; a null or empty text
    and an empty benchmark give an empty array.
    """
    spark = benchmark.sparkSession
    usable = benchmark.select("item_id", "text").where(F.octet_length("text") >= Q)
    blocks = -(-(usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = [F.from_json(F.lit("[]"), LEAK)]
    for block in range(blocks):
        items = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if not items:
            continue
        found.append(_search(spark.sparkContext.broadcast(BenchmarkIndex([tuple(i) for i in items], edit_rate)), text))
    return found[1] if len(found) == 2 else F.concat(*found)

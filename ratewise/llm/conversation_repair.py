"""Cheapest repair of damaged conversations, by weighted interval parsing.

A well-formed conversation is empty, or an optional system turn followed by user and assistant turns in
alternation.  Each turn of a damaged one may be kept, given another role or deleted, and empty turns may
be inserted.  A span of turns is parsed bottom-up: its cells hold, for every pair of parser states, the
cheapest way to lead from one to the other while reading the span, as (cost, letters of the edits).  The
rules have the form ``(a to c) -> (a to b) (b to c)``.  As a cell names both of its ends, every way to cut
a span in two gives the same cells, so one cut in halves is enough and spans double in length.

Turns are put in order by a sort over ranges and parsed in blocks, so a very long conversation spreads
over many tasks.  What is gathered for a whole conversation is a few letters for each turn, as much as
its result holds; texts are not gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.config import checkpoint_root
from ratewise.llm.storage import stored

#: State reached from each state by a turn of a role, named by its first letter.
GRAMMAR = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
FINAL = ("start", "assistant")

#: Costs of the edits: keep, change the role, delete, insert; and of leaving a cut-off text in place.
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 3), ("D", 4), ("I", 3)
CUT_OFF_COST = 3

#: Turns are parsed in blocks of two to the power of this.
BLOCK_BITS = 10

BLANK = "^[\\x20\\x09-\\x0D]*\\z"
CUT_OFF = "[^.!?\\x20\\x09-\\x0D][\\x20\\x09-\\x0D]*\\z"

Cells = dict[str, dict[str, tuple[int, str]]]


# Parsing


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    out: Cells = {}
    for a, ways in left.items():
        best = out[a] = {}
        for b, (cost, edits) in ways.items():
            for c, (more, others) in right[b].items():
                cell = (cost + more, edits + others)
                if c not in best or cell < best[c]:
                    best[c] = cell
    return out


@lru_cache(maxsize=1)
def _insertions() -> Cells:
    """Closure of inserting turns: the cheapest way from each state to each other without reading a turn."""
    letter, cost = INSERT
    cells: Cells = {a: {a: (0, "")} | {b: (cost, letter) for r, b in steps.items() if r != "s"} for a, steps in GRAMMAR.items()}
    while (longer := joined(cells, cells)) != cells:
        cells = longer
    return cells


@lru_cache(maxsize=None)
def _turn(kind: str) -> Cells:
    """Cells of one turn: its role's first letter, in upper case if cut off, or ``x`` if it has to go."""
    kept = CUT_OFF_COST if kind.isupper() else 0
    cells: Cells = {}
    for a, steps in GRAMMAR.items():
        cells[a] = {a: (DELETE[1], DELETE[0])}
        if kind != "x":
            cells[a] |= {b: (REROLE[1] + kept, REROLE[0]) for r, b in steps.items() if r != "s"}
            if kind.lower() in steps:
                cells[a][steps[kind.lower()]] = (KEEP[1] + kept, KEEP[0])
    return joined(joined(_insertions(), cells), _insertions())


def _span(kinds: str) -> Cells:
    if len(kinds) == 1:
        return _turn(kinds)
    half = 1 << (len(kinds) - 1).bit_length() - 1
    return joined(span_cells(kinds[:half]), span_cells(kinds[half:]))


_short_span = lru_cache(maxsize=1 << 14)(_span)


def span_cells(kinds: str) -> Cells:
    """Cells of a span of turns, one letter each; those of short spans, which recur, are remembered."""
    return _short_span(kinds) if len(kinds) <= 16 else _span(kinds)


def cheapest_edits(blocks: list[str]) -> tuple[int, list[str]]:
    """Cost and edits that repair a conversation, given and returned in blocks of turns.

    Of equally cheap repairs the one whose letters come first in ASCII order is taken.
    """
    spans = [span_cells(b) for b in blocks]
    while len(spans) > 1:
        spans = [joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    cost, edits = min(spans[0]["start"][end] for end in FINAL if end in spans[0]["start"])
    pieces, at = [], 0
    for block in blocks:
        start, left = at, len(block)
        while left:
            left -= edits[at] != INSERT[0]
            at += 1
        pieces.append(edits[start:at])
    pieces[-1] += edits[at:]  # inserted at the end
    return cost, pieces


# Conversations as tables


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without null roles and texts, with two hashes of conversation, role and text."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.withColumns({"key1": F.xxhash64("conv_id", "role", "text"), "key2": F.xxhash64("text", "role", "conv_id")})


def _turn_blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, first, turns``: up to 1024 consecutive turns each, in order; ``first`` is the place of the first."""
    checkpoint_root(turns.sparkSession)
    fault = F.when(F.col("text").rlike(BLANK), "b").when(F.col("text").rlike(CUT_OFF), "t").otherwise("-")
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "key1", "key2")]
    rows = _keyed(turns).withColumn("fault", fault).drop("text").repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds come from a sample that may differ between runs, so the numbered turns are stored.
    places = stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns")
    new = places.groupBy("key1", "key2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))
    turn = F.struct("place", "turn", "role", fault.alias("fault"), "key1", "key2")
    blocks = places.join(new, "place", "left").groupBy("conv_id", F.shiftright("place", BLOCK_BITS))
    return blocks.agg(F.min("place").alias("first"), F.sort_array(F.collect_list(turn)).alias("turns")).select("conv_id", "first", "turns")


def _letters(letter) -> Column:
    """One letter for each turn of a block, as a string."""
    return F.array_join(F.transform("turns", letter), "")


def _initial(turn: Column) -> Column:
    return F.rpad(F.left(turn["role"], F.lit(1)), 1, " ")


def _kind(turn: Column) -> Column:
    known = F.when(_initial(turn).isin("s", "u", "a"), _initial(turn)).otherwise("o")
    return F.when(turn["fault"].isin("b", "d"), "x").when(turn["fault"] == "t", F.upper(known)).otherwise(known)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text), stored in blocks.

    A block has up to 1024 ``turns`` in order, each with the ``fault`` found first: ``b`` blank, ``d`` role and
    text seen before, ``t`` text that does not end in ``. ! ?``, else ``-``.  ``edits`` repairs them, one letter
    each for keep, change role, delete and insert (K R D I).  ``at`` repaired turns come before the block's,
    ``size`` and ``cost`` are those of the whole repaired conversation, and blocks are in order of ``first``.

    Turns are ordered by ``turn``, nulls first; those of one number by role and then by a hash, so copies are
    neighbours.  Blank and repeated turns are always deleted.  A null or empty role fits nowhere, a null text is
    blank, and rows without a ``conv_id`` count as one conversation.  Other columns are ignored, and an empty
    table has no repairs.
    """
    plan = "cost long, size long, blocks array<struct<first: long, edits: string, at: long>>"

    @F.udf(plan, useArrow=True)
    def repair(blocks):
        cost, edits = cheapest_edits([b["kinds"] for b in blocks])
        kept = [len(e) - e.count(DELETE[0]) for e in edits]
        starts = [0, *accumulate(kept)]
        return cost, starts[-1], [(b["first"], e, at) for b, e, at in zip(blocks, edits, starts[:-1], strict=True)]

    blocks = stored(_turn_blocks(turns), "turn-blocks")
    kinds = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", _letters(_kind).alias("kinds")))).alias("k"))
    edits = kinds.select(repair("k").alias("plan")).select("plan.cost", "plan.size", F.inline("plan.blocks"))
    return stored(blocks.join(edits, "first"), "repairs")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The conversations after repair: ``conv_id, position, role, text``, positions from 0.

    ``plan`` is what :func:`plan_repairs` gave for the same ``turns``.  Inserted turns have an empty text.
    """
    before = lambda i, letter: F.length(F.translate(F.substring("edits", F.lit(1), i), letter, ""))

    def line(i: Column) -> Column:
        letter = F.substring("edits", i + 1, F.lit(1))
        position = F.col("at") + before(i, DELETE[0])
        turn = F.when(letter != INSERT[0], F.get("turns", before(i, INSERT[0])))
        # The last turn is the assistant's, and roles alternate back from there.
        due = F.when((F.col("size") - position) % 2 == 1, "assistant").otherwise("user")
        return F.struct(
            letter.alias("letter"), position.alias("position"), F.when(letter == KEEP[0], turn["role"]).otherwise(due).alias("role"),
            F.coalesce(turn["key1"], F.xxhash64("first", i)).alias("key1"), F.coalesce(turn["key2"], F.lit(0)).alias("key2"),
        )

    lines = F.transform(F.sequence(F.lit(0), F.length("edits") - 1), line)
    kept = plan.select("conv_id", F.inline(F.filter(lines, lambda x: x["letter"] != DELETE[0])))
    texts = _keyed(turns).groupBy("key1", "key2").agg(F.first("text").alias("text"))
    text = F.when(F.col("letter") == INSERT[0], "").otherwise(F.col("text"))
    return kept.join(texts, ["key1", "key2"], "left").select("conv_id", "position", "role", text.alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by line ends.

    Texts stream through the hash in order, so a long conversation is never held in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = lambda ids, sums: pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], ["conv_id", "sha256"])
        current, hashed = None, None
        for batch in batches:
            ids, sums = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if hashed is None or conv_id != current:
                    if hashed is not None:
                        ids.append(current)
                        sums.append(hashed.hexdigest())
                    current, hashed = conv_id, hashlib.sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(line.as_py())
            yield packed(ids, sums)
        if hashed is not None:
            yield packed([current], [hashed.hexdigest()])

    line = F.concat("role", F.lit(":"), "text").cast("binary")
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select(F.col("conv_id").cast("long"), line.alias("line")).mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault; ``illegal`` neighbouring turns whose roles may not follow each
    other.  ``audit`` has one letter per edit, ``cost`` is their sum, and ``repaired_sha256`` is the digest of the
    repaired conversation.  Odd rows count as in :func:`plan_repairs`.
    """
    plan = plan_repairs(turns)
    block = F.struct("first", _letters(_initial).alias("roles"), _letters(lambda t: t["fault"]).alias("faults"), "edits")
    whole = plan.groupBy("conv_id").agg(F.first("cost").alias("cost"), F.sort_array(F.collect_list(block)).alias("b"))
    joined_up = lambda part: F.array_join(f"b.{part}", "")
    faults = lambda letter: F.regexp_count(joined_up("faults"), F.lit(letter)).cast("long")
    gaps = turns.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    digests = conversation_digests(repaired_turns(turns, plan)).withColumnRenamed("conv_id", "id")
    return (
        whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
        .select(
            "conv_id", "gaps", faults("b").alias("blank"), faults("d").alias("duplicate"), faults("t").alias("truncated"),
            F.regexp_count(joined_up("roles"), F.lit("(?s)(?!su|ua|au).(?=.)")).cast("long").alias("illegal"),
            "cost", joined_up("edits").alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )

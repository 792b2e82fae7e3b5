"""Conversation repair against trying out all edits.  All chat turns here are made up."""

import hashlib
import itertools
import random

from ratewise.llm import conversation_repair as cr

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, first STRING, size INT"


def well_formed(roles):
    """Whether roles, with ``?`` for any of user and assistant, can form an allowed conversation."""
    pairs, odd = divmod(len(roles), 2)
    wanted = "s" * odd + "ua" * pairs
    return roles == "" or (pairs > 0 and all(r == w or (r == "?" and w != "s") for r, w in zip(roles, wanted)))


def by_trial(kinds):
    """The cheapest (cost, edits) among all with at most two turns inserted at a place."""
    found = []
    for inserted in itertools.product(range(3), repeat=len(kinds) + 1):
        for edits in itertools.product("KRD", repeat=len(kinds)):
            roles, letters, cost = "?" * inserted[0], "I" * inserted[0], 3 * sum(inserted)
            for kind, edit, more in zip(kinds, edits, inserted[1:]):
                if kind == "x" and edit != "D":
                    break
                roles += {"K": kind.lower(), "R": "?", "D": ""}[edit] + "?" * more
                cost += {"K": 0, "R": 3, "D": 4}[edit] + 3 * (kind.isupper() and edit != "D")
                letters += edit + "I" * more
            else:
                if well_formed(roles):
                    found.append((cost, letters))
    return min(found)


def test_edits_are_the_cheapest_of_all():
    draw = random.Random(3)
    cases = ["", *"suaoSUAOx"] + ["".join(draw.choices("suaoSUAOx", k=draw.randint(2, 4))) for _ in range(120)]
    for kinds in cases[1:]:
        cost, pieces = cr.cheapest_edits([kinds])
        assert (cost, "".join(pieces)) == by_trial(kinds), kinds


def test_blocks_do_not_change_the_edits():
    draw = random.Random(4)
    for _ in range(50):
        kinds = "".join(draw.choices("suaSUAox", k=60))
        cuts = [0, *sorted(draw.sample(range(1, 60), 5)), 60]
        cost, whole = cr.cheapest_edits([kinds])
        parts = cr.cheapest_edits([kinds[a:b] for a, b in itertools.pairwise(cuts)])
        assert (cost, "".join(whole)) == (parts[0], "".join(parts[1]))


def expected(rows):
    """The report of one conversation, row by row; also its repaired turns."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    seen, faults = set(), ""
    for _, role, text in rows:
        body = (text or "").rstrip()
        faults += "b" if not body else "d" if (role or "", text) in seen else "-" if body[-1] in ".!?" else "t"
        seen.add((role or "", text))
    initials = "".join((r[1] or " ")[0] for r in rows)
    kinds = "".join("x" if f in "bd" else (i if i in "sua" else "o") if f == "-" else (i if i in "sua" else "o").upper() for i, f in zip(initials, faults))
    cost, audit = by_trial(kinds)
    out, left = [], iter(rows)
    for letter in audit:
        row = next(left) if letter != "I" else None
        if letter != "D":
            out.append((row[1] if letter == "K" else None, row[2] if row else ""))
    lines = [f"{role or ('assistant' if (len(out) - i) % 2 else 'user')}:{text}" for i, (role, text) in enumerate(out)]
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_of_odd_conversations(spark, monkeypatch):
    draw = random.Random(8)
    texts = ["Hello.", "And then", "Why?\n", " ", None, "Good!", "", "x" * 50_000 + "."]
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    made = {c: [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 4))] for c in [None, *range(40)]}
    made[1] = [(1, "user", "Hello.")] * 3
    rows = [(c, *r, "f", 1) for c, turns in made.items() for r in turns]
    wanted = {c: expected(turns) for c, turns in made.items()}
    monkeypatch.setattr(cr, "BLOCK_BITS", 1)  # blocks of at most two turns
    got = {r[0]: tuple(r)[1:] for r in cr.repair_report(spark.createDataFrame(rows, TURNS).repartition(4)).collect()}
    assert got == wanted


def test_an_empty_table_has_no_report(spark):
    assert cr.repair_report(spark.createDataFrame([], TURNS)).count() == 0

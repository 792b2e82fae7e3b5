"""Deduplication operators against brute force on small rows."""

import random

import numpy as np

from ratewise.llm import decontamination, line_runs, repeated_bytes, simhash
from ratewise.llm.suffix_array import suffix_array


def test_suffix_array_sorts_all_suffixes():
    draw = random.Random(3)
    for _ in range(500):
        text = [draw.randrange(draw.choice((1, 2, 5))) for _ in range(draw.randrange(25))]
        assert suffix_array(np.array(text, int)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_index_links_all_fingerprints_within_the_distance(spark):
    draw = random.Random(5)
    codes = {0}
    while len(codes) < 400:
        codes.add(draw.choice(sorted(codes)) ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5))))
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    group = {c: c for c in codes}
    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {c: new if g == old else g for c, g in group.items()}
    prints = spark.createDataFrame([(signed(c),) for c in codes], "fingerprint long")
    roots = {r.fingerprint: r.root for r in simhash.near_groups(prints, 2).collect()}
    found = {c: roots.get(signed(c), signed(c)) for c in codes}
    pairs = {(group[c], found[c]) for c in codes}
    assert len(pairs) == len(set(group.values())) == len(set(found.values()))


def test_near_duplicates_in_odd_rows(corpus, odd_rows):
    rows = simhash.duplicate_groups(corpus(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    assert {r.component_id for r in rows if r.fingerprint == 0} == {1}
    kept = simhash.keep_one_per_group(corpus(odd_rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 4, 5, 6, 7] and "rank" in kept.columns
    assert simhash.duplicate_groups(corpus([])).count() == 0


def test_one_row_per_group_stays_without_unique_ids(corpus):
    texts = [" ".join(f"{topic}{i * i % 89}" for i in range(300)) for topic in "abcde"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2] + " "), (3, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[4])]
    kept = simhash.keep_one_per_group(corpus(rows)).collect()
    expected = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (7, texts[3]), (7, texts[4])]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(expected, key=str)


def test_repeated_bytes_leave_no_copy(corpus):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choice("abcé ") for _ in range(n))
    shared = text(300)
    rows = [(1, text(50) + shared + text(400)), (2, shared[:210] + text(90)), (3, "x" * 450), (4, None), (5, shared[:150]), (6, text(260)), (6, None), (7, "")]
    rows.append((8, rows[5][1]))
    bodies = [(t or "").encode() for _, t in rows]
    seen = {}
    for body in bodies:
        for i in range(len(body) - 199):
            seen[body[i : i + 200]] = seen.get(body[i : i + 200], 0) + 1
    expected = []
    for (doc_id, _), body in zip(rows, bodies, strict=True):
        gone = {k for i in range(len(body) - 199) if seen[body[i : i + 200]] > 1 for k in range(i, i + 200)}
        expected.append((doc_id, bytes(b for i, b in enumerate(body) if i not in gone)))
    assert sorted((r.doc_id, bytes(r.kept)) for r in repeated_bytes.drop_repeated_bytes(corpus(rows)).collect()) == sorted(expected)


def test_repeated_bytes_in_odd_and_empty_tables(corpus, odd_rows):
    assert repeated_bytes.drop_repeated_bytes(corpus(odd_rows)).count() == len(odd_rows)
    assert repeated_bytes.drop_repeated_bytes(corpus([])).count() == 0


def without_repeated_runs(rows, min_words=3):
    """Texts without the lines that lie in a run of 1, 2, 4, ... lines which occurs before and has enough words."""
    texts = [[(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip()] for _, text in rows]
    seen, gone = set(), set()
    for depth in (1, 2, 4, 8, 16):
        for doc, lines in enumerate(texts):
            for at in range(len(lines) - depth + 1):
                run = tuple(line for _, line in lines[at : at + depth])
                if run in seen and sum(any(c.isalpha() for c in w) for line in run for w in line.split()) >= min_words:
                    gone |= {(doc, i) for i, _ in lines[at : at + depth]}
                seen.add(run)
    return [(i, text and "\n".join(x for n, x in enumerate(text.split("\n")) if (doc, n) not in gone)) for doc, (i, text) in enumerate(rows)]


def test_later_copies_of_line_runs_go(corpus):
    draw = random.Random(7)
    kinds = ["}", "Yes.", "No.", "  return x", "All rights are reserved", "Contact us by mail", "", "1 2 3 4", "one two", "über café là"]
    rows = [(i, "\n".join(draw.choice(kinds) if draw.random() < 0.8 else f"unique line {draw.random()}" for _ in range(draw.randint(1, 14)))) for i in range(60)]
    rows += [(70, rows[3][1]), (71, None), (72, rows[5][1] + "\n" + rows[3][1])]
    got = [(r.doc_id, r.text) for r in line_runs.drop_repeated_lines(corpus(rows)).orderBy("doc_id").collect()]
    assert got == without_repeated_runs(rows)


def test_short_lines_stay_but_repeated_notices_go(corpus):
    # Made-up code and dialogues that share short lines, and a notice under all of them.
    notice = "This notice stands everywhere.\nOK"
    own = [f"void f{i}() {{\n  call{i}();\n}}\nDo you like number {i}?\nYes.\nThat was {i}." for i in range(6)]
    rows = line_runs.drop_repeated_lines(corpus([(i, f"{text}\n{notice}") for i, text in enumerate(own)])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{own[0]}\n{notice}", *own[1:]]


def test_columns_of_any_name_pass_line_removal(spark):
    docs = spark.createDataFrame([(1, "a b c", 1, 2, 3, 4), (2, "a b c", 1, 2, 3, 4)], "doc_id INT, text STRING, rows INT, digest INT, doc INT, n_removed_lines INT")
    assert [tuple(r) for r in line_runs.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [(1, "a b c", 1, 2, 3, 0), (2, "", 1, 2, 3, 1)]


def test_line_runs_in_odd_and_empty_tables(corpus, odd_rows):
    assert line_runs.drop_repeated_lines(corpus(odd_rows)).count() == len(odd_rows)
    assert line_runs.drop_repeated_lines(corpus([])).count() == 0


def test_edited_benchmark_items_are_found(spark, corpus):
    draw = random.Random(2)
    item = "".join(draw.choice("abcdefgh ") for _ in range(200))
    edited = item[:40] + "zz" + item[42:90] + item[93:150] + "yy" + item[150:]
    other = "".join(draw.choice("abcdefgh ") for _ in range(900))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "tiny"), (4, "")], "item_id BIGINT, text STRING")
    docs = corpus([(1, other[:500] + edited + other[500:]), (2, other), (3, None), (4, item.upper()), (5, ""), (6, "short")])
    found = {r.doc_id: r.leaks for r in docs.select("doc_id", decontamination.leaked_items(docs.text, benchmark).alias("leaks")).collect()}
    assert [i for i, leaks in found.items() if leaks] == [1, 4]
    leak = found[1][0]
    assert leak.item_id == 1 and leak.edits == 7 and abs(leak.start - 500) <= 1 and abs(leak.end - 500 - len(edited)) <= 1
    nothing = docs.select(decontamination.leaked_items(docs.text, benchmark.limit(0)).alias("leaks")).collect()
    assert all(r.leaks == [] for r in nothing)

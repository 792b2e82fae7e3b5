"""Titles alike, against comparing all pairs."""

import datetime as dt
import itertools
import random

from ratewise.operators import similar_titles

ITEMS = "item_id BIGINT, title STRING, released DATE"


def pieces(title):
    """Pieces of a title whose words are runs of letters, digits and marks."""
    words = "".join(c if c.isalnum() else " " for c in (title or "").lower()).split()
    return set() if set(words) == {"unknown"} else {f" {w} "[i : i + 3] for w in words for i in range(len(w))}


def test_all_pairs_above_the_similarity_are_found(spark):
    draw = random.Random(6)
    words = ["the", "River", "unknown", "x", "Éclair", "1990", "日本", "mountain", "mountains", "a", "song", "Songs"]
    titles = [" ".join(draw.choices(words, k=draw.randint(1, 5))) for _ in range(150)] + ["Name, The (1990)", "the NAME 1990", "", "...", "Unknown", "unknown"]
    titles += ["Same old title"] * 5
    rows = [(i, t, None if i % 3 == 0 else dt.date(2000, 1, 1 + i % 28)) for i, t in enumerate(titles)]
    wanted = {}
    for (i, s, p), (j, t, q) in itertools.combinations(rows, 2):
        a, b = pieces(s), pieces(t)
        if a and b and len(a & b) >= 0.8 * len(a | b):
            wanted[i, j] = (round(len(a & b) / len(a | b), 12), abs((p - q).days) if p and q else None)
    got = similar_titles.find_duplicate_items(spark.createDataFrame(rows, ITEMS)).collect()
    assert {(r.item_id, r.other_id): (round(r.similarity, 12), r.days_apart) for r in got} == wanted and len(got) == len(wanted)


def test_an_empty_catalogue_has_no_pairs(spark):
    assert similar_titles.find_duplicate_items(spark.createDataFrame([], ITEMS)).count() == 0

"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np

from ratewise.llm import lexical_search


def ranked(docs, items, k):
    """All (item_id, rank, doc_id, score) by the definition of the score, in whole numbers."""
    split = lambda t: re.findall(r"[^\x00-/:-@[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    out = []
    for item_id, text in dict.fromkeys(items):
        query, scores = split(text), []
        for doc_id, found in held:
            score = 0
            for term in query:
                if found[term]:
                    df = sum(term in c for _, c in held)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * (25 + 75 * found.total() * n_docs // total)))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(docs, items, k=3):
    return sorted(tuple(r) for r in lexical_search.search(docs, items, k).collect())


def test_search_equals_scoring_every_document(spark, corpus, odd_rows, monkeypatch):
    draw = random.Random(5)
    words = ["the", "The", "river", "été", "ÉTÉ", "x1", "日本語", "a-b", "K", "zeta"]
    docs = odd_rows[:4] + [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(10, 60)]
    docs += [(i, "the river the") for i in (99, 98, 97, 96)]  # ties
    docs = list({i: (i, t) for i, t in docs}.values())
    items = [(i, " ".join(draw.choices(words, k=6))) for i in range(70)] + [(70, None), (71, "..."), (72, "absent"), (1, "the THE the"), (1, "the THE the")]
    table = spark.createDataFrame([(t, "b", i) for i, t in items], "text STRING, score STRING, item_id BIGINT")
    assert found(corpus(docs).repartition(5), table) == ranked(docs, items, 3)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)
    assert found(corpus(docs), table) == ranked(docs, items, 3)


def test_empty_tables_find_nothing(spark, corpus):
    items = spark.createDataFrame([(1, "a b")], "item_id BIGINT, text STRING")
    assert found(corpus([]), items) == [] == found(corpus([(1, "a b")]), items.limit(0)) == found(corpus([(1, None)]), items)


def test_heavy_weights_are_cut_until_products_are_exact():
    weights = np.array([[2**40, 3], [5, 7], [2**33 - 1, 2**33 - 1], [0, 1]], np.int64)
    total = np.zeros_like(weights)
    for rows, part in lexical_search.exact_parts(weights):
        assert (part.sum(axis=0) * lexical_search.IMPACT_UNIT <= 2**53).all()
        total[rows] += part.astype(np.int64)
    assert (total == weights).all()

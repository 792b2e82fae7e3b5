"""Model operators checked against straightforward pandas/numpy versions on small built data."""

import math
import random

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rating_tables import ratings_df
from ratewise.operators import baseline, evaluation, recommend
from ratewise.sources import rating_sheets as rs


def scale(x, m):
    return 5 - m if x > m else (m - 1 if x < m else 1.0)


def make_ratings(seed=3, users=40, items=25, hot_item=0, per_user=(1, 14)):
    rnd = random.Random(seed)
    rows = set()
    out = []
    for u in range(1, users + 1):
        k = rnd.randint(*per_user)
        chosen = {hot_item} | set(rnd.sample(range(items), min(k, items)))
        for i in chosen:
            if (u, i) not in rows:
                rows.add((u, i))
                out.append((u, i, float(rnd.randint(1, 5))))
    # a user whose ratings are all equal and a user with one rating
    out += [(900, 1, 4.0), (900, 2, 4.0), (900, 3, 4.0), (901, 4, 2.0)]
    return out


@pytest.fixture(scope="module")
def rows():
    return make_ratings()


def brute_similarities(rows):
    pdf = pd.DataFrame(rows, columns=["u", "i", "r"])
    m = pdf.groupby("u").r.mean()
    pdf["z"] = [(r - m[u]) / scale(r, m[u]) for u, r in zip(pdf.u, pdf.r)]
    z = {(u, i): v for u, i, v in zip(pdf.u, pdf.i, pdf.z)}
    by_item = pdf.groupby("i").u.apply(set).to_dict()
    norm = pdf.groupby("i").z.apply(lambda s: math.sqrt((s * s).sum())).to_dict()
    sims = {}
    for i in by_item:
        for j in by_item:
            common = by_item[i] & by_item[j]
            if i == j or not common or norm[i] == 0 or norm[j] == 0:
                continue
            sims[(i, j)] = (sum(z[(u, i)] * z[(u, j)] for u in common) / (norm[i] * norm[j]), len(common))
    return sims, z, m


@pytest.fixture(params=[10_000, 7], ids=["large batches", "small batches"])
def batches(spark, request):
    """Small batches cut through the ratings of a user and through tiles."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def test_all_sheets_equal_one_refit_per_user(spark, rows):
    base = ratings_df(spark, rows)
    # Made-up sheets: user 5 already has base ratings; user 7001 rates an item twice and
    # lists a rated item again as a candidate; 7002 rates nothing; 7003 lists unseen items.
    lines = {
        5: ["1,A,", "2,B,5", "3,C,", "40,New,"],
        7001: ["1,A,4", "1,A,2", "2,B,", "1,A again,", "6,F,"],
        7002: ["3,C,", "4,D,", "5,E,"],
        7003: ["50,X,", "51,Y,3", "52,Z,"],
    }
    raw = spark.createDataFrame(
        [(u, n + 1, ln) for u, ls in lines.items() for n, ln in enumerate(ls)],
        "user_id BIGINT, line_no INT, line STRING",
    )
    sheet = rs.read_sheet(raw)
    fast = {(r.user_id, r.item_id): r for r in recommend.score_sheets(base, sheet).collect()}
    for u in lines:
        own = sheet.where(F.col("user_id") == u)
        union = recommend.append_ratings(base, own)
        model = baseline.fit(union)
        cands = rs.distinct_candidates(own).select("user_id", "item_id")
        counts = {r.item_id: r.n_ratings for r in model.items.collect()}
        max_n = max(counts.values())
        for r in baseline.predict(cands, model).collect():
            got = fast[(u, r.item_id)]
            assert got.score == pytest.approx(r.prediction, abs=1e-12), (u, r.item_id)
            assert got.n_ratings == counts.get(r.item_id, 0)
            assert got.max_n == max_n
    top = recommend.recommend(recommend.score_sheets(base, sheet)).collect()
    assert {r.user_id for r in top} == set(lines)
    assert all(r.rank <= 5 for r in top)


def test_activity_band_edges(spark):
    values = [None, 0, 1, 2, 3, 4, 7, 8, 1023, 1024, 2**40 - 1, 2**40]
    df = spark.createDataFrame([(v,) for v in values], "n BIGINT")
    got = [r.b for r in df.select(evaluation.activity_band(F.col("n")).alias("b")).collect()]
    assert got == [0, 0, 1, 2, 2, 4, 4, 8, 512, 1024, 2**39, 2**40]


def test_item_cold_start_report_rules_differ_only_on_unseen_items(spark):
    train = ratings_df(spark, [(1, 10, 4.0), (1, 11, 2.0), (2, 10, 5.0)])
    test = ratings_df(spark, [(1, 12, 3.0), (2, 11, 4.0), (3, 12, 1.0)])
    got = {r.item_id: r for r in evaluation.item_cold_start_report(train, test).collect()}
    assert got[11].n_train == 1 and got[11].mae_baseline == got[11].mae_baseline_neutral
    assert got[12].n_train == 0 and got[12].n_test == 2
    g = 11 / 3
    # user 1 (mean 3) and unseen user 3 (mean g); item 12 unseen: deviation g or 0
    rule_global = [3 + g * 2, g + g * (5 - g)]
    rule_neutral = [3.0, g]
    assert got[12].mae_baseline == pytest.approx((abs(3 - rule_global[0]) + abs(1 - rule_global[1])) / 2)
    assert got[12].mae_baseline_neutral == pytest.approx((abs(3 - rule_neutral[0]) + abs(1 - rule_neutral[1])) / 2)

"""Running means and the error over time, against sums in plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ratewise.operators import over_time


def test_running_means_cross_ranges_and_leave_out_ties(spark, scratch):
    draw = random.Random(9)
    # Most rows belong to one item, and many share a time.
    rows = [(i, 50 if draw.random() < 0.7 else draw.randint(1, 5), draw.randint(0, 400), draw.choice([None, 1.0, 2.5, 4.0])) for i in range(3000)]
    table = spark.createDataFrame(rows, "id INT, item INT, t BIGINT, x DOUBLE")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        for group in ("item", None):
            got = {r.id: r.mean for r in over_time.means_before(table, group, "t", {"mean": "x"}).collect()}
            sums = {}
            for _, item, t, x in rows:
                if x is not None:
                    sums.setdefault(item if group else 0, {}).setdefault(t, []).append(x)
            for i, item, t, _ in rows:
                earlier = [x for s, xs in sums.get(item if group else 0, {}).items() if s < t for x in xs]
                assert got[i] == (pytest.approx(sum(earlier) / len(earlier)) if earlier else None)
    finally:
        spark.conf.set(key, before)


def test_later_ratings_do_not_change_earlier_months(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(u, i, float(1 + (3 * u + i) % 5), day(7 * i + u)) for u in range(6) for i in range(12)]
    table = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP")
    rating = F.when(F.month("rated_at") >= 3, 6 - F.col("rating")).otherwise(F.col("rating"))
    first, second = (
        {(r.month.month, r.method): (r.n_ratings, r.mae) for r in over_time.evaluate_over_time(t).collect()} for t in (table, table.withColumn("rating", rating))
    )
    assert {k: v for k, v in first.items() if k[0] < 3} == {k: v for k, v in second.items() if k[0] < 3}
    assert first != second and sum(n for (_, method), (n, _) in first.items() if method == "global") == len(rows) - 1

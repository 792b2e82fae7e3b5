"""Approximate jobs stay within their error bounds of the exact answers; sampling is deterministic."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ratewise.operators import sketches
from ratewise.sources import event_log as ev


@pytest.fixture(scope="module")
def log(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "ratings.parquet"))


def test_distinct_counts_within_two_percent(log):
    got = sketches.approx_distinct_counts(log).first()
    exact = log.agg(
        F.countDistinct("user_id"), F.countDistinct("item_id"), F.countDistinct("user_id", "item_id")
    ).first()
    for g, e in zip(got, exact):
        assert abs(g - e) <= 0.02 * e


def test_distinct_raters_per_item(log):
    got = sketches.approx_distinct_raters(log)
    exact = log.where(ev.usable()).groupBy("item_id").agg(F.countDistinct("user_id").alias("e"))
    rows = got.join(exact, "item_id", "full").collect()
    assert all(r.approx_raters is not None and r.e is not None for r in rows)
    rel = [abs(r.approx_raters - r.e) / r.e for r in rows]
    assert sum(x <= 0.10 for x in rel) >= 0.95 * len(rel)
    assert max(rel) <= 0.25
    assert all(abs(r.approx_raters - r.e) <= 0.05 * r.e for r in rows if r.e <= 100)


def test_quantiles_are_ratings_near_the_rank(log):
    cur = ev.current_ratings(log)
    got = {r.item_id: r for r in sketches.approx_quantiles(cur).collect()}
    per_item = cur.groupBy("item_id").agg(F.sort_array(F.collect_list("rating")).alias("rs")).collect()
    for r in per_item:
        rs, n = r.rs, len(r.rs)
        g = got[r.item_id]
        assert g.n_ratings == n
        for q, v in ((0.5, g.median_rating), (0.9, g.p90_rating)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [k + 1 for k, x in enumerate(rs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(log):
    events = sketches.rating_events(log)
    n = events.count()
    got = {r.item_id: r.approx_events for r in sketches.heavy_hitters(events).collect()}
    exact = {r.item_id: r.c for r in events.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert {i for i, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert all(exact[i] >= 0.004 * n and abs(c - exact[i]) <= 0.001 * n for i, c in got.items())
    assert 50 in got


def test_sample_is_deterministic_and_near_fraction(log):
    cur = ev.current_ratings(log)
    a = sketches.bernoulli_sample(cur, 0.1, seed=7)
    b = sketches.bernoulli_sample(cur.repartition(3), 0.1, seed=7)
    ka = {(r.user_id, r.item_id) for r in a.collect()}
    assert ka == {(r.user_id, r.item_id) for r in b.collect()}
    n = cur.count()
    assert abs(len(ka) - 0.1 * n) <= 5 * math.sqrt(n * 0.09)
    other = {(r.user_id, r.item_id) for r in sketches.bernoulli_sample(cur, 0.1, seed=8).collect()}
    assert other != ka

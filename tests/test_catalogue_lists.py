"""Recommendations from the whole catalogue, against scoring every pair of user and item."""

import random

import pytest
from pyspark.sql import functions as F

from ratewise.operators import catalogue_lists, evaluation
from ratewise.plans import event_log
from rating_tables import ratings_df


def spread(x, m):
    return 5 - m if x > m else m - 1 if x < m else 1


def every_list(ratings, catalogue, k=5):
    """user_id, list, rank, item_id, title and rounded score from all pairs."""
    means, devs = {}, {}
    mean = lambda xs: sum(xs) / len(xs)
    for u in {r[0] for r in ratings}:
        means[u] = mean([r for v, _, r in ratings if v == u])
    for u, i, r in ratings:
        devs.setdefault(i, []).append((r - means[u]) / spread(r, means[u]))
    g, most = mean([r for _, _, r in ratings]), max(map(len, devs.values()))
    rated, out = {(u, i) for u, i, _ in ratings}, []
    for u, m in means.items():
        plain, adjusted = [], []
        for i, title in catalogue:
            if (u, i) not in rated:
                d = mean(devs[i]) if i in devs else g
                score = m + d * spread(m + d, m)
                plain.append((-round(score, 9), i, title))
                if i in devs:
                    adjusted.append((-round(max(1, score * (len(devs[i]) / most) ** 0.0625), 9), i, title))
        for name, scores in (("plain", plain), ("adjusted", adjusted)):
            out += [(u, name, rank, i, t, -s) for rank, (s, i, t) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def listed(lists):
    return sorted((r.user_id, r.list, r["rank"], r.item_id, r.title, round(r.score, 9)) for r in lists.collect())


@pytest.fixture()
def dense():
    """Users of every kind: all fives, all ones, a mean just below five, and some who rated nearly everything."""
    draw = random.Random(11)
    n = 60
    rows = [(u, i, draw.choice([1, 2, 2.5, 3, 4, 4.5, 5])) for u in range(30) for i in draw.sample(range(n), draw.choice([1, 5, 20, 55]))]
    rows += [(u, i, 5) for u in (40, 41) for i in range(u - 40, n, 2)] + [(u, i, 1) for u in (50, 51) for i in range(u - 50, n, 3)]
    rows += [(60, i, 5 if i else 4.5) for i in range(50)] + [(70, 1000, 3)]
    return rows, [(i, f"Title {i}") for i in range(3, n + 4)]


@pytest.mark.parametrize("depth", [6, 16])
def test_lists_equal_those_from_all_pairs(spark, scratch, dense, depth, monkeypatch):
    monkeypatch.setattr(catalogue_lists, "FIRST_DEPTH", depth)
    monkeypatch.setattr(catalogue_lists, "DEPTH_GROWTH", 2)
    rows, items = dense
    catalogue = spark.createDataFrame(items, "item_id BIGINT, title STRING").repartition(3)
    got = catalogue_lists.recommend_catalogue(ratings_df(spark, rows), catalogue, scratch)
    assert listed(got) == every_list(rows, items)


def test_an_empty_log_or_catalogue_gives_no_lists(spark, scratch):
    none = spark.createDataFrame([], "item_id BIGINT, title STRING")
    one = spark.createDataFrame([(1, "a")], "item_id BIGINT, title STRING")
    assert catalogue_lists.recommend_catalogue(ratings_df(spark, [(1, 1, 3)]), none, f"{scratch}/a").count() == 0
    assert catalogue_lists.recommend_catalogue(ratings_df(spark, []), one, f"{scratch}/b").count() == 0


def test_job_over_the_event_log(spark, data_root):
    data = f"{data_root}/sf0.001"
    ratings = [tuple(r) for r in event_log.current(spark, data).select("user_id", "item_id", "rating").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data}/item_catalog.parquet").select("item_id", "title").collect()]
    assert listed(event_log.recommend_all_users(spark, data)) == every_list(ratings, items)


def test_quality_of_lists(spark):
    test = ratings_df(spark, [(1, 10, 4), (1, 11, 2), (2, 10, 5), (3, 12, 1)])
    lists = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (1, "a", 13), (2, "a", 13), (3, "a", 12)], "user_id BIGINT, list STRING, item_id BIGINT")
    rows = {r.list: tuple(r)[1:] for r in evaluation.list_quality(lists, test, ("a", "b")).collect()}
    assert rows["a"] == pytest.approx((3, 5, 3, 2 / 3, 3 / 5, 3 / 4, 7 / 3))
    assert rows["b"] == (3, 0, 0, 0.0, None, 0.0, None)
    empty = evaluation.list_quality(lists.limit(0), test.limit(0), ("a",)).first()
    assert tuple(empty) == ("a", 0, 0, 0, None, None, None, None)


def test_later_ratings_only_change_the_mean_rating_of_hits(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    split = event_log.chronological_split(spark, f"{data_root}/sf0.001").where("split = 'test'").select("user_id", "item_id", "rated_at")
    later = split.withColumn("later", F.lit(True))
    changed = log.join(later, ["user_id", "item_id", "rated_at"], "left").withColumn(
        "rating", F.when(F.col("later") & F.col("rating").between(1, 5), 6 - F.col("rating")).otherwise(F.col("rating"))
    )
    changed.select(log.columns).write.parquet(f"{scratch}/ratings.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/item_catalog.parquet").write.parquet(f"{scratch}/item_catalog.parquet")
    before, after = (
        {r.list: r.asDict() for r in event_log.evaluate_recommendations(spark, d).collect()} for d in (f"{data_root}/sf0.001", scratch)
    )
    assert set(before) == {"plain", "adjusted"} and before["adjusted"]["n_hits"] > 0
    assert before["adjusted"].pop("mean_hit_rating") != after["adjusted"].pop("mean_hit_rating")
    before["plain"].pop("mean_hit_rating"), after["plain"].pop("mean_hit_rating")
    assert before == after

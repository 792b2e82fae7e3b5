"""Jobs over tables of several part files, other time zones, and repeated runs in one folder."""

import datetime as dt
import itertools
import os

import pytest

from ratewise.plans import jobs

LINES = "line_id BIGINT, file STRING, line STRING"


@pytest.fixture()
def parted(spark, data_root, scratch):
    """A ratings table written as four part files."""
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    ratings.repartition(4, "user_id").write.parquet(f"{scratch}/ratings.parquet")
    return scratch


def test_added_sheets_are_scored_once_even_with_another_number_of_groups(spark, scratch):
    base = spark.createDataFrame([(u, i, float(1 + (u + i) % 5)) for u in range(5) for i in range(6)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    line = "user_id BIGINT, line_no INT, line STRING"
    sheet = lambda users: spark.createDataFrame([(u, n, f"{n},Title {n},{4 if n == 0 else ''}") for u in users for n in range(6)], line)
    first = jobs.recommend_all_sheets(spark, base, sheet(range(100, 106)), scratch, batches=2).collect()
    both = jobs.recommend_all_sheets(spark, base, sheet(range(100, 112)), scratch, batches=5).collect()
    keys = [(r.user_id, r["rank"]) for r in both]
    assert len(keys) == len(set(keys)) and {u for u, _ in keys} == set(range(100, 112))
    assert {tuple(r) for r in first} <= {tuple(r) for r in both}


def test_a_report_job_can_replace_its_report(spark, scratch):
    lines = spark.createDataFrame([(1, "base", "1\t1\t4\t0"), (2, "test", "1\t2\t3\t0")], LINES)
    for _ in range(2):
        row = jobs.statistics_report(spark, lines, scratch, overwrite=True).first()
    assert row is not None


@pytest.fixture()
def newest_first(spark, data_root, scratch):
    """A ratings table delivered in six files, latest receipts first; ``deliver(n)`` adds the next ``n`` of them."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet").orderBy("received_at").toPandas()
    os.makedirs(f"{scratch}/ratings.parquet")
    parts = [rows.iloc[i * len(rows) // 6 : (i + 1) * len(rows) // 6] for i in reversed(range(6))]
    order = iter(enumerate(parts))

    def deliver(n):
        for i, part in itertools.islice(order, n):
            path = f"{scratch}/ratings.parquet/part-{i}.parquet"
            part.to_parquet(path, coerce_timestamps="us", index=False)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    return deliver

"""Cleaning, quality counts and upserts of the rating event log on small made-up logs."""

import os
from datetime import datetime, timedelta

import pytest

from ratewise.operators import merge
from ratewise.plans import event_log as plans
from ratewise.sources import event_log as ev

T0 = datetime(2025, 1, 1)
SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, received_at TIMESTAMP, source STRING"


def at(minutes):
    return T0 + timedelta(minutes=minutes)


# Made-up log with every kind of defect.
LOG = [
    (1, 10, 4.0, at(0), at(1), "web"),      # first rating of (1, 10)
    (1, 10, 4.0, at(0), at(1), "web"),      # exact copy
    (1, 10, 4.0, at(0), at(90), "web"),     # resend, later receipt
    (1, 10, 2.0, at(5), at(6), "ios"),      # re-rating: wins
    (1, 11, 3.0, at(0), at(1), None),       # null source
    (1, 11, None, at(7), at(8), "web"),     # cleared rating, newest of (1, 11)
    (2, 10, 6.0, at(3), at(4), "tv"),       # out of range
    (2, 10, 5.0, at(1), at(2), "tv"),       # only usable row of (2, 10)
    (2, 99, 1.0, at(2), at(3), "web"),      # item not in catalogue
    (3, 12, 0.0, at(1), at(2), "web"),      # out of range only
    (3, 13, 3.5, at(1), at(2), "web"),
    (3, 13, 4.5, at(1), at(3), "web"),      # same time, later receipt wins
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, SCHEMA)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(i, f"t{i}") for i in (10, 11, 12, 13)], "item_id BIGINT, title STRING")


def as_dict(df, cols=("rating",)):
    return {(r.user_id, r.item_id): tuple(r[c] for c in cols) for r in df.collect()}


def test_current_ratings(log):
    cur = ev.current_ratings(log)
    assert as_dict(cur, ("rating", "source")) == {
        (1, 10): (2.0, "ios"),
        (1, 11): (3.0, None),   # a null rating is excluded, not a deletion
        (2, 10): (5.0, "tv"),
        (2, 99): (1.0, "web"),
        (3, 13): (4.5, "web"),
    }


def test_quality_report(log, catalog):
    q = ev.quality_report(log, catalog).first().asDict()
    assert q == {
        "n_rows": 12,
        "n_exact_copies": 1,
        "n_null_rating": 1,
        "n_out_of_range": 2,
        "n_unknown_item": 1,
        "n_null_source": 1,
        "n_late": 1,
        "n_rerated_pairs": 3,
    }


def test_merge_at_once(log):
    merged = merge.merge_events(log)
    assert as_dict(merged, ("rating", "updated_at")) == {
        (1, 10): (2.0, at(6)),
        (2, 10): (5.0, at(2)),
        (2, 99): (1.0, at(3)),
        (3, 13): (4.5, at(3)),
    }


def test_merge_in_batches_is_order_free_and_idempotent(spark, log, scratch):
    whole = sorted(tuple(r) for r in merge.merge_events(log).collect())
    rows = LOG[::-1]
    path = f"{scratch}/current"
    for start in range(0, len(rows), 4):
        batch = spark.createDataFrame(rows[start:start + 4], SCHEMA)
        merge.merge_batch(batch, path)
        merge.merge_batch(batch, path)  # replay after a restart
    assert sorted(tuple(r) for r in merge.merged_ratings(spark, path).collect()) == whole
    # a late event older than the stored deletion does not resurrect the pair
    merge.merge_batch(spark.createDataFrame([(1, 11, 5.0, at(6), at(500), "web")], SCHEMA), path)
    assert (1, 11) not in as_dict(merge.merged_ratings(spark, path))


def test_merge_deals_events_out_before_it_sorts_them(log):
    """A task that reads a large file must not sort and group all its rows as well."""
    plan = merge.winners(merge.mergeable(log))._jdf.queryExecution().executedPlan().toString()
    above, reading = plan.split("Exchange hashpartitioning", 1)
    assert "Aggregate" in above
    assert "Aggregate" not in reading and "Sort" not in reading


def test_usable_filter(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (0.5,), (5.5,), (None,)], "rating DOUBLE")
    assert [r.rating for r in df.where(ev.usable()).collect()] == [1.0, 5.0]


def test_scores_come_from_the_model_stored_for_the_same_ratings(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, 10, 4.0, at(0), at(0), "web"), (2, 11, 2.0, at(1), at(1), "web")], SCHEMA).write.parquet(f"{scratch}/ratings.parquet")
    # A made-up sheet of one new user.
    spark.createDataFrame([(9, 1, "10,A,"), (9, 2, "12,B,")], "user_id BIGINT, line_no INT, line STRING").write.parquet(f"{scratch}/rating_sheets.parquet")
    plans.fit_baseline_model(spark, scratch)
    monkeypatch.setattr(plans.model_store, "fit_model_table", None)  # fitting again would fail
    # Mean 3; item 10 deviates by 0, and item 12 is unknown, so the mean stands in for its deviation.
    scores = {r.item_id: r.score for r in plans.score_with_saved_model(spark, scratch).collect()}
    assert scores == {10: 3.0, 12: 9.0}
    spark.createDataFrame([(3, 10, 5.0, at(2), at(2), "web")], SCHEMA).write.mode("append").parquet(f"{scratch}/ratings.parquet")
    with pytest.raises(TypeError):
        plans.score_with_saved_model(spark, scratch)


def test_stored_split_reads_the_split_from_files(spark, scratch):
    """Readers of the two parts don't shuffle the log again, and the parts are those of the split by time."""
    rows = [(u, i, 1.0 + (u * i + k) % 5, at((u * 7 + i * 3) % 11 + k), at(k), "web") for u in range(6) for i in range(1, 3 * u + 2) for k in range(2)]
    rows += [(2, 1, None, at(50), at(50), "web"), (3, 2, 9.0, at(50), at(50), None), rows[5]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/ratings.parquet")
    labelled = plans.splits.chronological_split(plans.current(spark, scratch))
    for part, name in zip(plans._stored_split(spark, scratch), ("train", "test"), strict=True):
        assert "Exchange" not in part._jdf.queryExecution().toString()
        expected = labelled.where(labelled.split == name).select("user_id", "item_id", "rating")
        assert sorted(part.collect()) == sorted(expected.collect()) != []

"""Whole jobs: what they write, resuming, overwriting only on request, enforced checks."""

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rating_tables import ratings_df
from ratewise.operators import baseline
from ratewise.plans import jobs
from ratewise.sources import reports

LINES = ["1\t10\t4", "1\t11\t2", "2\t10\t5", "bad line", "", "3\t12\t3.5\tx", "2\t11\t1"]


def lines_df(spark):
    files = ["base"] * 5 + ["test"] * 2
    return spark.createDataFrame(
        [(n, f, ln) for n, (f, ln) in enumerate(zip(files, LINES))], "line_id BIGINT, file STRING, line STRING"
    )


def test_statistics_report_writes_report_and_quarantine(spark, scratch):
    report = jobs.statistics_report(spark, lines_df(spark), scratch)
    row = report.first()
    assert (row.n_ratings, row.n_rejected) == (5, 2)
    assert row.global_mean == pytest.approx(15.5 / 5)
    written = [json.loads(line) for f in glob.glob(f"{scratch}/report/*.json") for line in open(f)]
    assert len(written) == 1 and written[0]["n_ratings"] == 5
    q = spark.read.parquet(f"{scratch}/lines").where("accepted = false").select("line_id", "reason").collect()
    assert sorted(r.line_id for r in q) == [3, 4]
    with pytest.raises(Exception, match="expected 9 valid rows"):
        jobs.statistics_report(spark, lines_df(spark), f"{scratch}/again", expected_rows={"base": 9})


def test_report_keeps_nulls_and_overwrites_only_on_request(spark, scratch):
    empty = spark.createDataFrame([], "line_id BIGINT, file STRING, line STRING")
    report = jobs.statistics_report(spark, empty, scratch).first()
    assert report.n_ratings == 0 and report.global_mean is None and report.all_close_users is None
    text = open(glob.glob(f"{scratch}/report/*.json")[0]).read()
    assert '"global_mean":null' in text
    row = spark.createDataFrame([(1, 2.0)], "a BIGINT, b DOUBLE")
    path = f"{scratch}/other"
    assert jobs.report_round_trip(spark, row, path).collect() == row.collect()
    with pytest.raises(Exception):
        reports.write_json_report(row, path)
    reports.write_json_report(row.withColumn("b", F.lit(3.0)), path, overwrite=True)
    assert reports.read_json_report(spark, path, row.schema).first().b == 3.0


def test_evaluation_report_fields(spark, scratch):
    runs = spark.createDataFrame(
        [(1, "global", 1.0), (1, "global", 3.0), (1, "baseline", 4.0), (1, "baseline", None)],
        "session_id BIGINT, method STRING, duration_us DOUBLE",
    )
    rep = {r.method: r for r in jobs.evaluation_report(spark, lines_df(spark), runs, scratch).collect()}
    assert set(rep) == {"global", "per_user", "per_item", "baseline"}
    assert rep["global"].n_test == 2 and rep["global"].ratio_to_global == 1.0
    assert rep["baseline"].ratio_to_global == pytest.approx(2.0)
    assert rep["per_user"].mean_us is None


def test_all_sheets_resume_skips_finished_batches(spark, scratch):
    base = ratings_df(spark, [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 3, 2), (3, 2, 1)])
    # Made-up sheets of three new users.
    sheets = spark.createDataFrame(
        [(u, n + 1, ln) for u in (100, 101, 102) for n, ln in enumerate(["1,A,", "2,B,4", "3,C,", "4,D,"])],
        "user_id BIGINT, line_no INT, line STRING",
    )
    first = sorted(tuple(r) for r in jobs.recommend_all_sheets(spark, base, sheets, scratch, batches=3).collect())
    attempts = sorted(glob.glob(f"{scratch}/recommendations/batch=*/attempt-*"))
    assert len(attempts) == 3
    again = sorted(tuple(r) for r in jobs.recommend_all_sheets(spark, base, sheets, scratch, batches=3).collect())
    assert again == first
    assert sorted(glob.glob(f"{scratch}/recommendations/batch=*/attempt-*")) == attempts
    # a batch whose write was cut off (no _SUCCESS) is redone in a new attempt
    os.remove(os.path.join(attempts[0], "_SUCCESS"))
    redo = sorted(tuple(r) for r in jobs.recommend_all_sheets(spark, base, sheets, scratch, batches=3).collect())
    assert redo == first
    assert len(glob.glob(f"{scratch}/recommendations/batch=*/attempt-*")) == 4
    assert {r[0] for r in first} == {100, 101, 102}


def test_popular_recommendations_of_all_sheets_equal_one_fit_per_user(spark, scratch):
    base = [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 3, 2), (3, 2, 1), (3, 1, 3)]
    # Made-up sheets: candidates have no rating, and nobody rated item 4.
    filled = {100: {1: None, 2: 4, 3: None, 4: None}, 101: {1: None, 2: None, 3: 5}}
    lines = [(u, n, f"{i},T{i},{r or ''}") for u, sheet in filled.items() for n, (i, r) in enumerate(sheet.items())]
    sheets = spark.createDataFrame(lines, "user_id BIGINT, line_no INT, line STRING")
    want = []
    for user, sheet in filled.items():
        rated = base + [(user, i, r) for i, r in sheet.items() if r]
        times = Counter(i for _, i, _ in rated)
        candidates = ratings_df(spark, [(user, i, 0) for i, r in sheet.items() if not r and times[i]])
        scores = baseline.predict(candidates, baseline.fit(ratings_df(spark, rated))).collect()
        adjusted = {r.item_id: max(1.0, r.prediction * (times[r.item_id] / max(times.values())) ** 0.0625) for r in scores}
        best = sorted(adjusted, key=lambda i: (-round(adjusted[i], 9), i))
        want += [(user, rank, i, f"T{i}", pytest.approx(adjusted[i])) for rank, i in enumerate(best, 1)]
    got = jobs.recommend_all_sheets(spark, ratings_df(spark, base), sheets, scratch, popular=True)
    assert [tuple(r) for r in got.select("user_id", "rank", "item_id", "title", "score").orderBy("user_id", "rank").collect()] == want

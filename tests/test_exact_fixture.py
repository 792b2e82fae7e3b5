"""Exact values on a tiny hand-worked table that reaches every branch of the scoring rules."""

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from rating_tables import ratings_df
from ratewise.operators import baseline, evaluation, recommend, stats, timing
from ratewise.sources import rating_sheets as rs

TRAIN = [(1, 1, 5), (1, 2, 3), (1, 3, 4), (2, 1, 4), (2, 2, 1), (2, 4, 1), (3, 1, 5), (3, 3, 5), (4, 2, 2), (4, 5, 5)]
TEST = [(1, 4, 2), (2, 3, 2), (3, 2, 4), (4, 1, 4), (1, 9, 4), (9, 1, 5), (9, 9, 3)]

# Expected predictions per test row, in TEST order.
EXPECTED = {
    "global": [Fr(7, 2)] * 7,
    "per_user": [4, 2, 5, Fr(7, 2), 4, Fr(7, 2), Fr(7, 2)],
    "per_item": [1, Fr(9, 2), 2, Fr(14, 3), Fr(7, 2), Fr(14, 3), Fr(7, 2)],
    "baseline": [1, 2, Fr(109, 45), Fr(13, 3), Fr(15, 2), Fr(13, 3), Fr(35, 4)],
    "baseline_neutral": [1, 2, Fr(109, 45), Fr(13, 3), 4, Fr(13, 3), Fr(7, 2)],
}
EXPECTED_MAE = {
    "constant": Fr(1),
    "global": Fr(13, 14),
    "per_user": Fr(11, 14),
    "per_item": Fr(15, 14),
    "baseline": Fr(2309, 1260),
    "baseline_neutral": Fr(367, 630),
}


def approx(x):
    return pytest.approx(float(x), abs=1e-9)


@pytest.fixture(scope="module")
def train(spark):
    return ratings_df(spark, TRAIN)


@pytest.fixture(scope="module")
def test_rows(spark):
    rows = [(n, u, i, float(r)) for n, (u, i, r) in enumerate(TEST)]
    return spark.createDataFrame(rows, "line_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE")


def test_global_and_key_means(train):
    assert train.transform(stats.global_mean).first()["global_mean"] == approx(Fr(7, 2))
    users = {r.user_id: r.user_mean for r in stats.user_means(train).collect()}
    assert users == {1: approx(4), 2: approx(2), 3: approx(5), 4: approx(Fr(7, 2))}
    items = {r.item_id: r.item_mean for r in stats.item_means(train).collect()}
    assert items == {1: approx(Fr(14, 3)), 2: approx(2), 3: approx(Fr(9, 2)), 4: approx(1), 5: approx(5)}


def test_item_deviations(train):
    devs = {r.item_id: r.item_deviation for r in baseline.item_deviations(train).collect()}
    assert devs == {1: approx(Fr(5, 9)), 2: approx(Fr(-29, 45)), 3: approx(0), 4: approx(-1), 5: approx(1)}


def test_summaries_and_closeness(train):
    u = stats.user_mean_summary(train).first()
    assert (u.min_user_mean, u.max_user_mean, u.avg_user_mean) == (approx(2), approx(5), approx(Fr(29, 8)))
    i = stats.item_mean_summary(train).first()
    assert (i.min_item_mean, i.max_item_mean, i.avg_item_mean) == (approx(1), approx(5), approx(Fr(103, 30)))
    uc = stats.user_closeness(train).first()
    # user 1 is exactly 0.5 away from 7/2 and does not count
    assert (uc.n_users, uc.n_close, uc.share_close, uc.all_close) == (4, 1, approx(Fr(1, 4)), False)
    ic = stats.item_closeness(train).first()
    assert (ic.n_items, ic.n_close, ic.share_close, ic.all_close) == (5, 0, 0.0, False)
    close = {(r.kind, r.id) for r in stats.close_to_global(train).collect()}
    assert close == {("user", 4)}


def test_report_row_matches_parts(train):
    row = stats.statistics_summary(train).first()
    assert row.n_ratings == 10 and row.global_mean == approx(Fr(7, 2))
    assert row.avg_user_mean == approx(Fr(29, 8)) and row.avg_item_mean == approx(Fr(103, 30))
    assert row.share_close_users == approx(Fr(1, 4)) and row.all_close_items is False


@pytest.mark.parametrize("method", list(EXPECTED))
def test_predictions(train, test_rows, method):
    model = baseline.fit(train)
    got = {r.line_id: r.prediction for r in baseline.predict(test_rows, model, method).collect()}
    assert got == {n: approx(v) for n, v in enumerate(EXPECTED[method])}


def test_mae_of_every_method(train, test_rows):
    got = {r.method: r.mae for r in evaluation.compare_methods(train, test_rows).collect()}
    assert got == {m: approx(EXPECTED_MAE[m]) for m in baseline.METHODS}
    cases = evaluation.mae_by_cold_start_case(train, test_rows)
    overall = cases.groupBy("method").agg(
        (F.sum(F.col("mae") * F.col("n_test")) / F.sum("n_test")).alias("mae")
    )
    assert {r.method: r.mae for r in overall.collect()} == {m: approx(v) for m, v in EXPECTED_MAE.items()}
    assert evaluation.mae_constant(test_rows).first().mae == approx(1)


def test_cold_start_cases(train, test_rows):
    counts = {
        r.case: r.n_test
        for r in evaluation.mae_by_cold_start_case(train, test_rows).where("method = 'global'").collect()
    }
    assert counts == {"known": 4, "unseen_item": 1, "unseen_user": 1, "unseen_both": 1}


def test_checksum_and_alignment(train, test_rows):
    sums = {r.method: r.prediction_sum for r in evaluation.prediction_checksum(train, test_rows).collect()}
    assert sums["baseline"] == approx(sum(EXPECTED["baseline"]))
    assert sums["constant"] == approx(21)
    ok = evaluation.check_alignment(train, test_rows).first()
    assert (ok.n_truth, ok.n_predictions, ok.n_joined, ok.ok) == (7, 7, 7, True)
    doubled = test_rows.unionByName(test_rows.limit(1))
    bad = evaluation.check_alignment(train, doubled).first()
    assert (bad.n_truth, bad.n_predictions, bad.n_joined, bad.ok) == (8, 7, 8, False)
    with pytest.raises(Exception, match="align"):
        evaluation.check_alignment(train, doubled, enforce=True).collect()


def _sheet(spark, user=944):
    lines = ["1,Alpha,", "2,Beta,4", "3,Gamma,2", "4,Delta,", "5,Epsilon,", "6,Zeta,", "7,Eta,"]
    raw = spark.createDataFrame(
        [(user, n + 1, line) for n, line in enumerate(lines)], "user_id BIGINT, line_no INT, line STRING"
    )
    return rs.read_sheet(raw)


def test_recommendations(spark, train):
    sheet = _sheet(spark)
    scores = recommend.score_sheets(train, sheet)
    assert scores.agg(F.max("max_n")).first()[0] == 4
    plain = [(r.item_id, r.score) for r in recommend.recommend(scores).orderBy("rank").collect()]
    assert plain == [(6, approx(Fr(59, 6))), (7, approx(Fr(59, 6))), (5, approx(5)), (1, approx(Fr(37, 9))),
                     (4, approx(1))]
    adjusted = [(r.item_id, r.score) for r in recommend.recommend_popular(scores).orderBy("rank").collect()]
    assert adjusted == [(5, pytest.approx(4.585020216, abs=1e-8)), (1, pytest.approx(4.037853366, abs=1e-8)),
                        (4, approx(1))]


def test_recommendations_equal_refit_on_union(spark, train):
    """The corrected base model equals a baseline refitted on base plus sheet ratings."""
    sheet = _sheet(spark)
    union = recommend.append_ratings(train, sheet)
    model = baseline.fit(union)
    assert model.global_row().first().global_mean == approx(Fr(41, 12))
    cands = rs.distinct_candidates(sheet).select("user_id", "item_id")
    refit = {r.item_id: r.prediction for r in baseline.predict(cands, model).collect()}
    fast = {r.item_id: r.score for r in recommend.score_sheets(train, sheet).collect()}
    assert fast == {k: approx(v) for k, v in refit.items()}


def test_durations(spark):
    runs = spark.createDataFrame(
        [(1, "global", 1.0), (1, "global", 2.0), (1, "global", 3.0), (1, "baseline", 2.0), (1, "baseline", 4.0),
         (1, "baseline", 6.0), (1, "baseline", None)],
        "session_id BIGINT, method STRING, duration_us DOUBLE",
    )
    s = {r.method: r for r in timing.duration_summary(runs).collect()}
    assert (s["global"].min_us, s["global"].max_us, s["global"].mean_us) == (1, 3, 2)
    assert s["global"].stddev_us == pytest.approx(0.816496581, abs=1e-9)
    assert (s["baseline"].n_runs, s["baseline"].n_failed) == (4, 1)
    assert timing.duration_ratio(runs).first().ratio == approx(2)
    report = {r.method: r.ratio_to_global for r in timing.method_summary(runs).collect()}
    assert report == {"global": approx(1), "baseline": approx(2)}

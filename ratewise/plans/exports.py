"""Jobs over the tab-separated rating exports (``rating_lines``).

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame.  The exports hold two files: ``base`` (training)
and ``test`` (held out).  Statistics use both files (``A``); predictors are
fitted on ``base`` (``T``) and scored on ``test`` (``E``).  Invalid lines are
dropped (or quarantined by the ingest and report jobs); repeated lines count
as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.config import checkpoint_root
from ratewise.operators import baseline, evaluation, genres, stats
from ratewise.sources import rating_lines as rl
from ratewise.sources.tables import ITEM_CATALOG, RATING_LINES, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATING_LINES)


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A``: valid lines of both files."""
    return rl.read_ratings(_lines(spark, data_dir))


def parsed_once(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` of parsed text, checkpointed for jobs that read them several times."""
    checkpoint_root(spark)
    return rows.checkpoint()


def train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``T`` and ``E``: valid lines of the base and the test file.

    Each side filters its file before parsing, so the filter reaches the
    scan and every line is parsed once between the two.
    """
    lines = _lines(spark, data_dir)
    return rl.read_ratings(lines, files=[rl.BASE_FILE]), rl.read_ratings(lines, files=[rl.TEST_FILE])


# Parsing and validation


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines as typed ``line_id, file, user_id, item_id, rating``."""
    return all_ratings(spark, data_dir)


def check_row_count(spark: SparkSession, data_dir: str, file: str = rl.BASE_FILE,
                    expected: int | None = None, enforce: bool = False) -> DataFrame:
    """Valid-row count of one export file against an optional expected count."""
    return rl.row_count_check(rl.read_ratings(_lines(spark, data_dir), files=[file]), file, expected, enforce)


# Statistics over both files


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.global_mean(all_ratings(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_means(all_ratings(spark, data_dir))


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_means(all_ratings(spark, data_dir))


def user_mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_mean_summary(all_ratings(spark, data_dir))


def item_mean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_mean_summary(all_ratings(spark, data_dir))


def user_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_closeness(all_ratings(spark, data_dir))


def item_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_closeness(all_ratings(spark, data_dir))


def close_to_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.close_to_global(all_ratings(spark, data_dir))


# Baseline model on the training file


def normalized_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with its user's mean and normalized deviation."""
    train, _ = train_test(spark, data_dir)
    return baseline.normalized_deviations(train).select(
        "line_id", "user_id", "item_id", "rating", "user_mean", "deviation"
    )


def item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = train_test(spark, data_dir)
    return baseline.item_deviations(train)


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row with the training user mean and item deviation (null when unseen)."""
    train, test = train_test(spark, data_dir)
    model = baseline.fit(train)
    return baseline.with_features(test.select("line_id", "user_id", "item_id"), model).select(
        "line_id", "user_id", "item_id", "user_mean", "item_deviation"
    )


def _predict(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    model = baseline.fit(train)
    return baseline.predict(test.select("line_id", "user_id", "item_id"), model, method).select(
        "line_id", "user_id", "item_id", "prediction"
    )


def predict_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "constant")


def predict_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "global")


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "per_user")


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "per_item")


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "baseline")


def predict_baseline_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "baseline_neutral")


# Evaluation


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return evaluation.prediction_errors(
        test.select("line_id", "user_id", "item_id", "rating"), baseline.fit(train)
    ).select("line_id", "user_id", "item_id", "rating", "prediction", "abs_error")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the baseline predictor on the test file."""
    train, test = train_test(spark, data_dir)
    scored = baseline.predict(test.select("user_id", "item_id", "rating"), baseline.fit(train))
    return evaluation.mean_absolute_error(scored)


def mae_constant(spark: SparkSession, data_dir: str, value: float = baseline.CONSTANT_PREDICTION) -> DataFrame:
    _, test = train_test(spark, data_dir)
    return evaluation.mae_constant(test, value)


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return evaluation.compare_methods(train, test.select("user_id", "item_id", "rating"))


def mae_by_cold_start_case(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return evaluation.mae_by_cold_start_case(train, test.select("user_id", "item_id", "rating"))


def mae_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of each predictor by doubling band of the test user's training-rating count."""
    train, test = train_test(spark, data_dir)
    return evaluation.mae_by_user_activity(train, test.select("user_id", "item_id", "rating"))


def mae_by_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of each predictor by doubling band of the test item's training-rating count."""
    train, test = train_test(spark, data_dir)
    return evaluation.mae_by_item_popularity(train, test.select("user_id", "item_id", "rating"))


def item_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test item: training count and baseline MAE under both cold-item rules."""
    train, test = train_test(spark, data_dir)
    return evaluation.item_cold_start_report(train, test.select("user_id", "item_id", "rating"))


def prediction_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_test(spark, data_dir)
    return evaluation.prediction_checksum(train, test.select("user_id", "item_id"))


def check_alignment(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    train, test = rl.split_files(parsed_once(spark, all_ratings(spark, data_dir)))
    return evaluation.check_alignment(train, test.select("user_id", "item_id"), enforce=enforce)


# Ingest


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of both export files, with ``rated_at`` from the fourth field.

    The typed table and the quarantine of rejected lines (with reasons) are
    written under ``out_dir`` (default: a new folder under the checkpoint
    folder) in one pass over the text; the typed table is read back.  Valid and
    rejected counts per file are written to ``{out_dir}/counts``.
    """
    from ratewise.config import work_dir
    from ratewise.plans.jobs import ingest_exports

    out_dir = out_dir or work_dir(spark, "ingest_rating_lines")
    ingested = ingest_exports(spark, _lines(spark, data_dir), out_dir)
    ingested["counts"].write.parquet(f"{out_dir.rstrip('/')}/counts")
    return ingested["ratings"]


def predict_from_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test file from each user's taste for the genres of an item."""
    train, test = train_test(spark, data_dir)
    return genres.predict_from_genres(parsed_once(spark, train), test, read_table(spark, data_dir, ITEM_CATALOG))


# Whole jobs that write their results


def statistics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      expected_rows: dict[str, int] | None = None) -> DataFrame:
    """The statistics job over both export files; see ``ratewise.plans.jobs.statistics_report``.

    Results go to ``out_dir``, or to a new folder under the session's
    checkpoint folder.
    """
    from ratewise.config import work_dir
    from ratewise.plans import jobs

    out_dir = out_dir or work_dir(spark, "statistics_report")
    return jobs.statistics_report(spark, _lines(spark, data_dir), out_dir, expected_rows)


def write_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 overwrite: bool = False) -> DataFrame:
    """Write the statistics row as JSON Lines to a folder and read it back unchanged."""
    from ratewise.config import work_dir
    from ratewise.plans import jobs

    out_dir = out_dir or work_dir(spark, "write_report")
    parsed = jobs.ingest_exports(spark, _lines(spark, data_dir), work_dir(spark, "write_report_lines"))
    report = stats.statistics_summary(parsed["ratings"]).select(
        "n_ratings",
        parsed["quarantine"].select(F.count(F.lit(1))).scalar().alias("n_rejected"),
        *jobs.STATISTICS_COLUMNS[2:],
    )
    return jobs.report_round_trip(spark, report, out_dir, overwrite)


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prediction job: MAE per method on the exports plus run-time statistics."""
    from ratewise.config import work_dir
    from ratewise.plans import jobs
    from ratewise.sources.tables import TIMING_RUNS

    out_dir = out_dir or work_dir(spark, "evaluation_report")
    runs = read_table(spark, data_dir, TIMING_RUNS)
    return jobs.evaluation_report(spark, _lines(spark, data_dir), runs, out_dir)

"""Jobs over the rating event log (``ratings``).

Most jobs start from ``U``, the current usable ratings: rows with a rating
in [1, 5], and per (user, item) the latest event (``rated_at``, then
``received_at``, then rating).  Jobs that must persist results write under
``out_dir``, by default a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.config import checkpoint_root, stored, work_dir
from ratewise.operators import (
    biases,
    catalogue_lists,
    crossval,
    evaluation,
    factorization,
    genres,
    merge,
    model_store,
    over_time,
    similar_titles,
    similarity,
    sketches,
    splits,
    stats,
)
from ratewise.sources import event_log as ev
from ratewise.sources.rating_lines import BASE_FILE, TEST_FILE
from ratewise.sources.tables import ITEM_CATALOG, RATING_SHEETS, RATINGS, read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """``U``: ``user_id, item_id, rating, rated_at, received_at, source``."""
    return ev.current_ratings(events(spark, data_dir))


def _timed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``U`` as ``user_id, item_id, rating, rated_at``."""
    return ev.current_ratings(events(spark, data_dir), with_source=False).drop("received_at")


# Cleaning and quality


def clean_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``U`` and the quarantine of null or off-scale rows; return ``U`` from storage."""
    out_dir = (out_dir or work_dir(spark, "clean_ratings")).rstrip("/")
    log = events(spark, data_dir)
    ev.current_ratings(log).select("user_id", "item_id", "rating", "rated_at", "source").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/clean")
    ev.rejected_events(log).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.quality_report(events(spark, data_dir), read_table(spark, data_dir, ITEM_CATALOG))


def rating_statistics_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics report over ``U``, with ``n_rejected`` = log rows not in ``U``."""
    log = events(spark, data_dir)
    n_rows = log.select(F.count(F.lit(1))).scalar()
    summary = stats.statistics_summary(ev.current_ratings(log))
    cols = [c for c in summary.columns if c not in ("n_ratings",)]
    return summary.select(
        "n_ratings", (n_rows - F.col("n_ratings")).alias("n_rejected"), *cols
    )


def merge_rating_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the whole log into a persistent current-ratings table and return its live pairs."""
    out_dir = out_dir or work_dir(spark, "merge_rating_events")
    merge.merge_batch(events(spark, data_dir), out_dir)
    return merge.merged_ratings(spark, out_dir)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the period for which it was valid."""
    return ev.rating_periods(events(spark, data_dir))


# Splits and evaluation


def chronological_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label each user's current ratings train/test by time; write both tables."""
    out_dir = (out_dir or work_dir(spark, "chronological_split")).rstrip("/")
    labelled = splits.chronological_split(_timed_ratings(spark, data_dir))
    labelled.write.mode("errorifexists").partitionBy("split").parquet(out_dir)
    schema = "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, split STRING"
    return spark.read.schema(schema).parquet(out_dir).select("user_id", "item_id", "rating", "rated_at", "split")


def export_rating_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the time split of ``U`` as the training and test files that the export jobs read."""
    from ratewise.plans.jobs import write_rating_files

    out_dir = (out_dir or work_dir(spark, "export_rating_files")).rstrip("/")
    labelled = splits.chronological_split(_timed_ratings(spark, data_dir))
    file = F.when(F.col("split") == splits.TRAIN, BASE_FILE).otherwise(TEST_FILE)
    return write_rating_files(labelled.select(file.alias("file"), "user_id", "item_id", "rating", "rated_at"), f"{out_dir}/files")


def _time_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    labelled = splits.chronological_split(_timed_ratings(spark, data_dir))
    train = labelled.where(F.col("split") == splits.TRAIN).select("user_id", "item_id", "rating")
    test = labelled.where(F.col("split") == splits.TEST).select("user_id", "item_id", "rating")
    return train, test


def _stored_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The split of :func:`_time_split`, written once for jobs that read it several times.

    The log moves once, to tasks with whole users, where it is both reduced to ``U`` and split.
    """
    log = events(spark, data_dir).where(ev.usable()).drop("source").repartition("user_id")
    labelled = splits.chronological_split(ev.current_ratings(log, with_source=False), whole_users=True)
    rows = stored(labelled.select("user_id", "item_id", "rating", "split"), "split_ratings")
    train, test = (rows.where(F.col("split") == part).drop("split") for part in (splits.TRAIN, splits.TEST))
    return train, test


def evaluate_on_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _time_split(spark, data_dir)
    return evaluation.compare_methods(train, test)


def evaluate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each predictor by month, with every rating predicted from earlier ones only."""
    return over_time.evaluate_over_time(current(spark, data_dir))


def cross_validated_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return crossval.cross_validated_mae(current(spark, data_dir))


# Stored model


def _models_of(spark: SparkSession, data_dir: str) -> str:
    """Folder for models fitted on exactly the present files of ``ratings``."""
    hadoop, described = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, []
    for file in events(spark, data_dir).inputFiles():
        path = hadoop(spark.sparkContext._jvm.java.net.URI(file))
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        described.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    digest = hashlib.sha256("\n".join(sorted(described)).encode()).hexdigest()
    return f"{checkpoint_root(spark)}/ratewise/baseline_models/{digest[:16]}"


def fit_baseline_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the baseline on ``U``, write the model table and return it from storage.

    Without ``out_dir`` the model is stored where :func:`score_with_saved_model` looks for it.
    """
    path = out_dir or f"{_models_of(spark, data_dir)}/{uuid.uuid4().hex[:12]}"
    model_store.save_model(model_store.fit_model_table(current(spark, data_dir)), path)
    return model_store.load_model(spark, path)


def score_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every distinct sheet candidate of every user with a stored model.

    ``model_dir`` names a stored model; without one the newest that this session fitted on the same
    rating files is read, and only if there is none is one fitted and stored first.
    """
    from ratewise.sources import rating_sheets as rs

    if model_dir is None:
        models = _models_of(spark, data_dir)
        if model_store.newest_model(spark, models) is None:
            fit_baseline_model(spark, data_dir)
        model_dir = model_store.newest_model(spark, models)
    model = model_store.load_model(spark, model_dir)
    pairs = rs.sheet_candidates(rs.read_sheet(read_table(spark, data_dir, RATING_SHEETS)))
    return model_store.score_pairs(model, pairs)


# Recommendations for every sheet


def _stored_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """``U`` as ``user_id, item_id, rating``, reduced from the log once for jobs that read it several times."""
    path = f"{out_dir.rstrip('/')}/ratings/{uuid.uuid4().hex[:8]}"
    current(spark, data_dir).select("user_id", "item_id", "rating").write.parquet(path)
    return spark.read.parquet(path)


def recommend_all_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batches: int | None = None) -> DataFrame:
    from ratewise.plans.jobs import recommend_all_sheets as run

    out_dir = out_dir or work_dir(spark, "recommend_all_sheets")
    base = _stored_ratings(spark, data_dir, out_dir)
    return run(spark, base, read_table(spark, data_dir, RATING_SHEETS), out_dir, popular=False, batches=batches)


def recommend_popular_all_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 batches: int | None = None) -> DataFrame:
    from ratewise.plans.jobs import recommend_all_sheets as run

    out_dir = out_dir or work_dir(spark, "recommend_popular_all_sheets")
    base = _stored_ratings(spark, data_dir, out_dir)
    return run(spark, base, read_table(spark, data_dir, RATING_SHEETS), out_dir, popular=True, batches=batches)


# Recommendations from the whole catalogue


def recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top five unrated catalogue items of every user in ``U``, plain and popularity-adjusted."""
    out_dir = (out_dir or work_dir(spark, "recommend_all_users")).rstrip("/")
    ratings = _stored_ratings(spark, data_dir, out_dir)
    return catalogue_lists.recommend_catalogue(ratings, read_table(spark, data_dir, ITEM_CATALOG), out_dir)


def evaluate_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often the lists made from each user's earlier ratings contain what the user rated later."""
    out_dir = (out_dir or work_dir(spark, "evaluate_recommendations")).rstrip("/")
    chronological_split(spark, data_dir, f"{out_dir}/split")
    train, test = (spark.read.parquet(f"{out_dir}/split/split={part}") for part in (splits.TRAIN, splits.TEST))
    catalogue = read_table(spark, data_dir, ITEM_CATALOG)
    lists = catalogue_lists.recommend_catalogue(train, catalogue, out_dir, users=test)
    return evaluation.list_quality(lists, test, (catalogue_lists.PLAIN, catalogue_lists.ADJUSTED))


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genres each user rates above or below their own mean."""
    return genres.user_genre_profiles(_timed_ratings(spark, data_dir), read_table(spark, data_dir, ITEM_CATALOG))


def top_items_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated items of every genre."""
    return genres.genre_charts(current(spark, data_dir), read_table(spark, data_dir, ITEM_CATALOG))


def find_duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalogue items that may be one item entered twice."""
    return similar_titles.find_duplicate_items(read_table(spark, data_dir, ITEM_CATALOG))


# Sketches and sampling


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_counts(events(spark, data_dir))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters(events(spark, data_dir))


def approx_item_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(current(spark, data_dir))


def approx_heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(sketches.rating_events(events(spark, data_dir)))


def sample_ratings_per_user(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sketches.bernoulli_sample(current(spark, data_dir), fraction, seed).select(
        "user_id", "item_id", "rating", "rated_at"
    )


# Further models


def regularized_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    return biases.regularized_biases(_timed_ratings(spark, data_dir))


def tune_bias_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the damping of user and item biases on held-out ratings, and test the choice on later ones."""
    return biases.tune_damping(splits.chronological_split(_timed_ratings(spark, data_dir), validation=True))


def item_similarity_top_k(spark: SparkSession, data_dir: str, k: int = similarity.NEIGHBOURS) -> DataFrame:
    return similarity.item_similarity_top_k(_timed_ratings(spark, data_dir), k)


def knn_item_predictions(spark: SparkSession, data_dir: str, k: int = similarity.NEIGHBOURS) -> DataFrame:
    train, test = _time_split(spark, data_dir)
    return similarity.knn_predictions(train, test, k)


def matrix_factorization_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _stored_split(spark, data_dir)
    return factorization.factorization_predictions(train, test)

"""Jobs over rating sheets, alone or together with the rating exports.

A new user's sheet lists catalogue items; rated lines become that user's
ratings and blank lines are candidates to recommend.  The single-user jobs
take a ``target`` sheet user; by default it is the smallest sheet user id,
computed inside the plan as a scalar subquery (nothing is collected).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import recommend
from ratewise.plans.exports import all_ratings, parsed_once
from ratewise.sources import rating_sheets as rs
from ratewise.sources.tables import ITEM_CATALOG, RATING_SHEETS, read_table

# Popularity exponents compared by the exponent sweep.
SWEEP_EXPONENTS = (0.0, 0.0625, 0.125, 0.25, 0.5, 1.0)


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATING_SHEETS)


def default_target(spark: SparkSession, data_dir: str) -> Column:
    """The smallest sheet user id, as a scalar subquery."""
    return _sheets(spark, data_dir).select(F.min("user_id")).scalar()


def _target_col(spark: SparkSession, data_dir: str, target: int | Column | None) -> Column:
    if target is None:
        return default_target(spark, data_dir)
    if isinstance(target, Column):
        return target
    return F.lit(int(target)).cast("bigint")


def target_sheet(spark: SparkSession, data_dir: str, target: int | Column | None = None) -> DataFrame:
    """Accepted lines of the target's sheet."""
    t = _target_col(spark, data_dir, target)
    return rs.read_sheet(_sheets(spark, data_dir).where(F.col("user_id") == t))


# Sheets of every user


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.read_sheet(_sheets(spark, data_dir))


def sheet_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.sheet_ratings(read_sheet(spark, data_dir))


def sheet_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.sheet_candidates(read_sheet(spark, data_dir))


def candidate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.candidate_titles(read_sheet(spark, data_dir))


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet user, counts of accepted rated, accepted candidate and rejected lines by reason."""
    return rs.sheet_quality(_sheets(spark, data_dir))


def ingest_rating_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sheet rows of every user, written with the quarantine of rejected lines."""
    from ratewise.config import work_dir
    from ratewise.plans.jobs import ingest_sheets

    out_dir = out_dir or work_dir(spark, "ingest_rating_sheets")
    return ingest_sheets(spark, _sheets(spark, data_dir), out_dir)["sheets"]


def repair_rating_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sheet rows of every user, read by the catalogue's titles where commas would spoil them."""
    from ratewise.config import work_dir
    from ratewise.plans.jobs import repair_sheets

    out_dir = out_dir or work_dir(spark, "repair_rating_sheets")
    return repair_sheets(spark, _sheets(spark, data_dir), read_table(spark, data_dir, ITEM_CATALOG), out_dir)["sheets"]


# One target user against the rating exports


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_ratings(spark, data_dir).select("user_id", "item_id", "rating")


def append_ratings(spark: SparkSession, data_dir: str, target: int | Column | None = None) -> DataFrame:
    """All valid export rows plus the target's rated sheet lines."""
    return recommend.append_ratings(_ratings(spark, data_dir), target_sheet(spark, data_dir, target))


def item_popularity(spark: SparkSession, data_dir: str, target: int | Column | None = None) -> DataFrame:
    return recommend.item_popularity(_ratings(spark, data_dir), target_sheet(spark, data_dir, target))


def popularity_summary(spark: SparkSession, data_dir: str, target: int | Column | None = None) -> DataFrame:
    return recommend.popularity_summary(item_popularity(spark, data_dir, target))


def target_scores(spark: SparkSession, data_dir: str, target: int | Column | None = None) -> DataFrame:
    """Baseline score, popularity count and largest count for every distinct candidate.

    Scoring reads the ratings and the sheet several times, so both are parsed once and checkpointed.
    """
    ratings = parsed_once(spark, _ratings(spark, data_dir))
    return recommend.score_sheets(ratings, parsed_once(spark, target_sheet(spark, data_dir, target)))


def attach_titles(spark: SparkSession, data_dir: str, target: int | Column | None = None) -> DataFrame:
    return target_scores(spark, data_dir, target).select("item_id", "title", "score")


def popularity_adjusted(spark: SparkSession, data_dir: str, target: int | Column | None = None,
                        exponent: float = recommend.POPULARITY_EXPONENT) -> DataFrame:
    return recommend.popularity_adjusted(target_scores(spark, data_dir, target), exponent).select(
        "item_id", "score", "n_ratings", "adjusted_score"
    )


def recommend_top_k(spark: SparkSession, data_dir: str, target: int | Column | None = None,
                    k: int = recommend.TOP_K) -> DataFrame:
    return recommend.recommend(target_scores(spark, data_dir, target), k).select(
        "rank", "item_id", "title", "score"
    )


def recommend_popular_top_k(spark: SparkSession, data_dir: str, target: int | Column | None = None,
                            k: int = recommend.TOP_K) -> DataFrame:
    return recommend.recommend_popular(target_scores(spark, data_dir, target), k).select(
        "rank", "item_id", "title", "score"
    )


def popularity_exponent_sweep(spark: SparkSession, data_dir: str, target: int | Column | None = None,
                              exponents: Sequence[float] = SWEEP_EXPONENTS,
                              k: int = recommend.TOP_K) -> DataFrame:
    return recommend.exponent_sweep(target_scores(spark, data_dir, target), exponents, k).select(
        "exponent", "rank", "item_id", "score"
    )


def recommendation_report(spark: SparkSession, data_dir: str, target: int | Column | None = None,
                          out_dir: str | None = None, k: int = recommend.TOP_K) -> DataFrame:
    """The recommendation job for one sheet user: plain and adjusted top-k, written as JSON."""
    from ratewise.config import work_dir
    from ratewise.plans import jobs
    from ratewise.sources.tables import RATING_LINES

    out_dir = out_dir or work_dir(spark, "recommendation_report")
    lines = read_table(spark, data_dir, RATING_LINES)
    return jobs.recommendation_report(
        spark, lines, _sheets(spark, data_dir), _target_col(spark, data_dir, target), out_dir, k
    )

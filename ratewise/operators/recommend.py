"""Top-k recommendations for new users from their rating sheets.

For a sheet user ``u`` the model is the baseline fitted on ``R_u``: all base
ratings plus ``u``'s rated sheet lines.  Refitting on ``R_u`` for every user
would rescan the base ratings once per user.  Instead the base model is
fitted once and each user's own rows are applied as an exact correction:

* ``g_u = (sum_U + sum of u's sheet ratings) / (n_U + number of them)``;
* ``m_u`` = mean of ``u``'s base rows plus sheet rows (``g_u`` if none);
* for item ``i``: ``d = (D_i + delta_ui) / (n_i + k_ui)`` where ``D_i, n_i``
  are the base sum of deviations and count, ``k_ui`` is the number of
  ``u``'s sheet ratings of ``i`` and ``delta_ui`` adds their deviations
  under ``m_u`` and re-bases ``u``'s own base rows of ``i`` from the old to
  the new mean (new users have none); ``d = g_u`` when the count is 0;
* popularity ``n = n_i + k_ui`` and ``N_u = max(N_U, max_i n)``.

Only joins keyed by user, item or (user, item) are needed, each against a
table with one row per key, so the cost is one base fit plus work
proportional to the sheets.  Ranking is a window per user with a row limit,
which Spark executes as a per-group top-k; a sheet holds a bounded number of
lines, so no group is large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW, baseline_score, deviation, popularity_score, tie_key
from ratewise.operators.baseline import user_table
from ratewise.sources.rating_sheets import distinct_candidates, sheet_ratings

# Popularity exponent and list length of the recommendation report.
POPULARITY_EXPONENT = 0.0625
TOP_K = 5


def append_ratings(ratings: DataFrame, sheet: DataFrame) -> DataFrame:
    """All base ratings plus the rated sheet lines, nothing deduplicated (UNION ALL)."""
    return ratings.select("user_id", "item_id", "rating").unionByName(sheet_ratings(sheet))


def _base_items(ratings: DataFrame, users: DataFrame, lo: float, hi: float) -> DataFrame:
    rows = ratings.join(users.select("user_id", "user_mean"), "user_id", "inner")
    return rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("base_n"),
        F.sum(deviation(F.col("rating"), F.col("user_mean"), lo, hi)).alias("base_dev_sum"),
    )


def _sheet_user_tables(ratings: DataFrame, sheet: DataFrame, base_users: DataFrame,
                       lo: float, hi: float) -> tuple[DataFrame, DataFrame]:
    """Per sheet user: combined mean and sheet sums; per (user, item): corrections."""
    sheet_users = sheet.select("user_id").distinct()
    rated = sheet_ratings(sheet).withColumn("from_sheet", F.lit(True))
    own_base = (
        ratings.select("user_id", "item_id", "rating")
        .join(sheet_users, "user_id", "left_semi")
        .withColumn("from_sheet", F.lit(False))
    )
    combined = own_base.unionByName(rated)
    user_info = combined.groupBy("user_id").agg(
        F.avg("rating").alias("new_mean"),
        F.coalesce(F.sum(F.when(F.col("from_sheet"), F.col("rating"))), F.lit(0.0)).alias("sheet_sum"),
        F.count_if(F.col("from_sheet")).alias("sheet_n"),
    )
    old_means = base_users.select("user_id", F.col("user_mean").alias("old_mean"))
    with_means = combined.join(user_info.select("user_id", "new_mean"), "user_id", "inner").join(
        old_means, "user_id", "left"
    )
    new_dev = deviation(F.col("rating"), F.col("new_mean"), lo, hi)
    old_dev = deviation(F.col("rating"), F.col("old_mean"), lo, hi)
    corrections = with_means.groupBy("user_id", "item_id").agg(
        F.sum(F.when(F.col("from_sheet"), new_dev).otherwise(new_dev - old_dev)).alias("delta_dev"),
        F.count_if(F.col("from_sheet")).alias("delta_n"),
    )
    return user_info, corrections


@dataclass(frozen=True)
class BaseStatistics:
    """What ``score_sheets`` needs from the base ratings, computed once.

    ``users``: ``user_id, n_ratings, rating_sum, user_mean``;
    ``items``: ``item_id, base_n, base_dev_sum``.  Both are small next to
    the ratings and can be persisted or written when many sheet batches are
    scored against the same base.
    """

    users: DataFrame
    items: DataFrame

    def write(self, path: str) -> "BaseStatistics":
        """Write both tables under ``path`` and return the stored copy."""
        spark = self.users.sparkSession
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")
        return BaseStatistics(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def base_statistics(ratings: DataFrame, lo: float = LOW, hi: float = HIGH) -> BaseStatistics:
    base = ratings.select("user_id", "item_id", "rating")
    users = user_table(base)
    return BaseStatistics(users, _base_items(base, users, lo, hi))


def score_sheets(ratings: DataFrame, sheet: DataFrame, lo: float = LOW, hi: float = HIGH,
                 base: BaseStatistics | None = None) -> DataFrame:
    """Baseline score of every distinct candidate of every sheet.

    ``ratings`` are the base ratings (``user_id, item_id, rating``), ``sheet``
    parsed sheet lines (``user_id, line_no, item_id, title, rating``).
    Returns ``user_id, item_id, title, score, n_ratings, max_n``: the item's
    count in ``R_u`` (0 when nobody rated it) and the largest count over all
    items of ``R_u``.  ``base`` may pass precomputed base statistics.
    """
    ratings = ratings.select("user_id", "item_id", "rating")
    base = base_statistics(ratings, lo, hi) if base is None else base
    base_users, base_items = base.users, base.items
    totals = base_users.select(
        F.struct(F.sum("n_ratings").alias("n"), F.sum("rating_sum").alias("s")).alias("t")
    ).scalar()
    n_total, sum_total = totals["n"], totals["s"]
    max_base_n = base_items.select(F.max("base_n")).scalar()

    user_info, corrections = _sheet_user_tables(ratings, sheet, base_users, lo, hi)
    own_max = (
        corrections.where(F.col("delta_n") > 0)
        .join(base_items.select("item_id", "base_n"), "item_id", "left")
        .groupBy("user_id")
        .agg(F.max(F.coalesce(F.col("base_n"), F.lit(0)) + F.col("delta_n")).alias("own_max_n"))
    )
    cands = distinct_candidates(sheet)
    scored = (
        cands.join(base_items, "item_id", "left")
        .join(corrections, ["user_id", "item_id"], "left")
        .join(user_info, "user_id", "left")
        .join(own_max, "user_id", "left")
    )
    g_u = F.try_divide(
        F.coalesce(sum_total, F.lit(0.0)) + F.coalesce(F.col("sheet_sum"), F.lit(0.0)),
        F.coalesce(n_total, F.lit(0)) + F.coalesce(F.col("sheet_n"), F.lit(0)),
    )
    n_item = F.coalesce(F.col("base_n"), F.lit(0)) + F.coalesce(F.col("delta_n"), F.lit(0))
    dev_sum = F.coalesce(F.col("base_dev_sum"), F.lit(0.0)) + F.coalesce(F.col("delta_dev"), F.lit(0.0))
    d = F.when(n_item > 0, dev_sum / n_item).otherwise(g_u)
    m = F.coalesce(F.col("new_mean"), g_u)
    return scored.select(
        "user_id",
        "item_id",
        "title",
        baseline_score(m, d, lo, hi).alias("score"),
        n_item.cast("bigint").alias("n_ratings"),
        F.greatest(max_base_n, F.col("own_max_n")).cast("bigint").alias("max_n"),
    )


def item_popularity(ratings: DataFrame, sheet: DataFrame) -> DataFrame:
    """``item_id, n_ratings`` over base ratings plus the rated sheet lines (one sheet user)."""
    return append_ratings(ratings, sheet).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def popularity_summary(popularity: DataFrame) -> DataFrame:
    """``n_items, min_n, max_n, mean_n, stddev_n`` (population form) of per-item counts."""
    n = F.col("n_ratings")
    return popularity.agg(
        F.count(n).alias("n_items"),
        F.min(n).cast("bigint").alias("min_n"),
        F.max(n).cast("bigint").alias("max_n"),
        F.avg(n).alias("mean_n"),
        F.stddev_pop(n).alias("stddev_n"),
    )


def popularity_adjusted(scores: DataFrame, exponent: float | Column = POPULARITY_EXPONENT) -> DataFrame:
    """Candidates someone rated, with ``adjusted_score = max(1, score * (n / N) ^ exponent)``."""
    return scores.where(F.col("n_ratings") > 0).withColumn(
        "adjusted_score", popularity_score("score", "n_ratings", "max_n", exponent)
    )


def top_k(scored: DataFrame, score_col: str, k: int = TOP_K, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The ``k`` best rows per group of ``by``, with ``rank`` from 1.

    Highest score first; scores equal after rounding to 9 decimals tie, and
    ties go to the smaller ``item_id``.  A window with a row-number limit
    becomes a per-group top-k without a global sort.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(tie_key(score_col)), F.asc("item_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def recommend(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Plain top-k per user: ``user_id, rank, item_id, title, score``."""
    return top_k(scores, "score", k).select("user_id", "rank", "item_id", "title", "score")


def recommend_popular(scores: DataFrame, k: int = TOP_K,
                      exponent: float | Column = POPULARITY_EXPONENT) -> DataFrame:
    """Popularity-adjusted top-k per user; every candidate is adjusted before the cut."""
    adjusted = popularity_adjusted(scores, exponent)
    return top_k(adjusted, "adjusted_score", k).select(
        "user_id", "rank", "item_id", "title", F.col("adjusted_score").alias("score")
    )


def exponent_sweep(scores: DataFrame, exponents: Sequence[float], k: int = TOP_K) -> DataFrame:
    """Adjusted top-k for each exponent: ``user_id, exponent, rank, item_id, score``.

    The exponents become rows of a small literal table; each candidate row is
    expanded once per exponent with ``explode``, then ranked per
    (user, exponent).
    """
    expanded = scores.where(F.col("n_ratings") > 0).withColumn(
        "exponent", F.explode(F.array(*[F.lit(float(e)) for e in exponents]))
    )
    adjusted = expanded.withColumn(
        "adjusted_score", popularity_score("score", "n_ratings", "max_n", F.col("exponent"))
    )
    return top_k(adjusted, "adjusted_score", k, by=("user_id", "exponent")).select(
        "user_id", "exponent", "rank", "item_id", F.col("adjusted_score").alias("score")
    )

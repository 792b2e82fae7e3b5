"""Rating statistics: global mean, per-user and per-item means, their spread and closeness.

Each function takes a ratings DataFrame with ``user_id, item_id, rating``
and returns a new lazy DataFrame.  Per-key means are hash aggregates with
map-side partial aggregation (sum and count), so a heavy user or a hot item
is pre-aggregated in every task before the shuffle.  Global values are
scalar subqueries: Spark runs them as a one-row job and inlines the result,
with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Closeness threshold: a mean strictly less than this far from the global mean is close.
CLOSE_TOLERANCE = 0.5


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row ``n_ratings, global_mean`` (null mean for empty input)."""
    return ratings.agg(
        F.count(F.col("rating")).alias("n_ratings"),
        F.avg("rating").alias("global_mean"),
    )


def global_mean_value(ratings: DataFrame) -> Column:
    """The global mean as a scalar subquery usable in any expression."""
    return ratings.select(F.avg("rating")).scalar()


def key_means(ratings: DataFrame, key: str, mean_name: str) -> DataFrame:
    """Per ``key``: ``n_ratings`` and the mean rating named ``mean_name``."""
    return ratings.groupBy(key).agg(
        F.count(F.col("rating")).alias("n_ratings"),
        F.avg("rating").alias(mean_name),
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, user_mean``; repeated rows weigh as often as they occur."""
    return key_means(ratings, "user_id", "user_mean")


def item_means(ratings: DataFrame) -> DataFrame:
    """``item_id, n_ratings, item_mean``."""
    return key_means(ratings, "item_id", "item_mean")


def mean_summary(means: DataFrame, mean_col: str, noun: str) -> DataFrame:
    """``n_<noun>s, min_<noun>_mean, max_<noun>_mean, avg_<noun>_mean``.

    The average is unweighted: each key counts once, so it generally differs
    from the global mean.
    """
    c = F.col(mean_col)
    return means.agg(
        F.count(c).alias(f"n_{noun}s"),
        F.min(c).alias(f"min_{noun}_mean"),
        F.max(c).alias(f"max_{noun}_mean"),
        F.avg(c).alias(f"avg_{noun}_mean"),
    )


def user_mean_summary(ratings: DataFrame) -> DataFrame:
    return mean_summary(user_means(ratings), "user_mean", "user")


def item_mean_summary(ratings: DataFrame) -> DataFrame:
    return mean_summary(item_means(ratings), "item_mean", "item")


def is_close(mean: Column, g: Column, tol: float = CLOSE_TOLERANCE) -> Column:
    """Strict closeness: a mean exactly ``tol`` away is not close."""
    return F.abs(mean - g) < F.lit(tol)


def closeness(means: DataFrame, mean_col: str, g: Column, noun: str, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    """``n_<noun>s, n_close, share_close, all_close`` over a table of means.

    The share counts keys (users or items), not ratings.
    """
    close = is_close(F.col(mean_col), g, tol)
    return means.agg(
        F.count(F.lit(1)).alias(f"n_{noun}s"),
        F.count_if(close).alias("n_close"),
        F.try_divide(F.count_if(close), F.count(F.lit(1))).alias("share_close"),
        F.bool_and(close).alias("all_close"),
    )


def user_closeness(ratings: DataFrame, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    return closeness(user_means(ratings), "user_mean", global_mean_value(ratings), "user", tol)


def item_closeness(ratings: DataFrame, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    return closeness(item_means(ratings), "item_mean", global_mean_value(ratings), "item", tol)


def close_to_global(ratings: DataFrame, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    """Users and items whose mean is strictly within ``tol`` of the global mean.

    ``kind ('user' | 'item'), id, mean_rating``.
    """
    g = global_mean_value(ratings)
    users = user_means(ratings).where(is_close(F.col("user_mean"), g, tol)).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("user_mean").alias("mean_rating")
    )
    items = item_means(ratings).where(is_close(F.col("item_mean"), g, tol)).select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("item_mean").alias("mean_rating")
    )
    return users.unionByName(items)


def statistics_summary(ratings: DataFrame, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    """The statistics report as one flat row.

    ``n_ratings, global_mean``, then for users and for items the min, max
    and unweighted average of the means, the share of close keys and whether
    all are close.  The two per-key aggregations each reduce to one row and
    are combined as scalar subqueries, so the whole report is one plan with
    three small jobs and no join.
    """
    g = global_mean_value(ratings)
    users = user_means(ratings)
    items = item_means(ratings)

    def side(means: DataFrame, col: str, noun: str) -> list[Column]:
        c = F.col(col)
        close = is_close(c, g, tol)
        row = means.agg(
            F.struct(
                F.min(c).alias("mn"),
                F.max(c).alias("mx"),
                F.avg(c).alias("avg"),
                F.try_divide(F.count_if(close), F.count(F.lit(1))).alias("share"),
                F.bool_and(close).alias("all"),
            )
        ).scalar()
        return [
            row["mn"].alias(f"min_{noun}_mean"),
            row["mx"].alias(f"max_{noun}_mean"),
            row["avg"].alias(f"avg_{noun}_mean"),
            row["share"].alias(f"share_close_{noun}s"),
            row["all"].alias(f"all_close_{noun}s"),
        ]

    return global_mean(ratings).select(
        "n_ratings", "global_mean", *side(users, "user_mean", "user"), *side(items, "item_mean", "item")
    )

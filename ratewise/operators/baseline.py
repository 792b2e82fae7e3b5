"""Rating predictors: constant, global mean, user mean, item mean and the normalized-deviation baseline.

Fitting reads the training ratings twice, both times as partial + final
hash aggregates:

1. per user: count, sum and mean (``m``);
2. each training row joined to its user's mean on ``user_id`` gives its
   normalized deviation ``(r - m) / scale(r, m)``; per item: count, mean
   rating and mean deviation (``d``).

The global mean ``g`` is derived from the per-user sums as a scalar
subquery, so it needs no third pass over the ratings.  The join in step 2
is an equi-join that adaptive execution either broadcasts (when the user
table measures small) or runs sort-merge with skewed partitions split, so a
user holding a large share of the rows does not serialize one task.

Scoring joins the pairs to the user table and the item table with left
outer joins; a missing user gets ``g`` as its mean, and a missing item gets
``g`` as its deviation (the reference behaviour, ``cold_item='global_mean'``)
or 0 (``cold_item='neutral'``).  Predictions never read the pair's rating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW, baseline_score, deviation

COLD_GLOBAL = "global_mean"
COLD_NEUTRAL = "neutral"

# Constant predictor value.
CONSTANT_PREDICTION = 3.0

METHODS = ("global", "per_user", "per_item", "baseline")


@dataclass(frozen=True)
class BaselineModel:
    """Fitted tables of the baseline predictor family.

    ``users``: ``user_id, n_ratings, rating_sum, user_mean``;
    ``items``: ``item_id, n_ratings, item_mean, item_deviation``.
    ``global_mean`` is a scalar-subquery Column over ``users``.
    Callers that score many times can ``persist`` the two tables.
    """

    users: DataFrame
    items: DataFrame
    lo: float = LOW
    hi: float = HIGH

    @property
    def global_mean(self) -> Column:
        return self.users.select(F.try_divide(F.sum("rating_sum"), F.sum("n_ratings"))).scalar()

    def global_row(self) -> DataFrame:
        """One row ``n_ratings, global_mean``."""
        return self.users.agg(
            F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
            F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("global_mean"),
        )


def user_table(ratings: DataFrame) -> DataFrame:
    """``user_id, n_ratings, rating_sum, user_mean``."""
    return ratings.groupBy("user_id").agg(
        F.count(F.col("rating")).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("user_mean"),
    )


def normalized_deviations(ratings: DataFrame, users: DataFrame | None = None,
                          lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Every rating row with its user's mean and normalized deviation.

    Adds ``user_mean`` and ``deviation`` to all columns of ``ratings``;
    repeated rows are kept.  A user whose ratings are all equal gets 0.
    """
    users = user_table(ratings) if users is None else users
    return ratings.join(users.select("user_id", "user_mean"), "user_id", "inner").withColumn(
        "deviation", deviation(F.col("rating"), F.col("user_mean"), lo, hi)
    )


def item_table(deviations: DataFrame) -> DataFrame:
    """``item_id, n_ratings, item_mean, item_deviation`` from rows with deviations."""
    return deviations.groupBy("item_id").agg(
        F.count(F.col("rating")).alias("n_ratings"),
        F.avg("rating").alias("item_mean"),
        F.avg("deviation").alias("item_deviation"),
    )


def fit(train: DataFrame, lo: float = LOW, hi: float = HIGH) -> BaselineModel:
    """Fit all predictor tables on ``train`` (``user_id, item_id, rating``)."""
    train = train.select("user_id", "item_id", "rating")
    users = user_table(train)
    items = item_table(normalized_deviations(train, users, lo, hi))
    return BaselineModel(users=users, items=items, lo=lo, hi=hi)


def item_deviations(train: DataFrame) -> DataFrame:
    """``item_id, n_ratings, item_deviation`` of the training ratings."""
    return fit(train).items.select("item_id", "n_ratings", "item_deviation")


def with_features(pairs: DataFrame, model: BaselineModel) -> DataFrame:
    """Attach ``user_mean`` and ``item_mean``/``item_deviation`` (null when unseen).

    Also adds the flags ``user_seen`` and ``item_seen``.
    """
    users = model.users.select("user_id", "user_mean", F.lit(True).alias("user_seen"))
    items = model.items.select("item_id", "item_mean", "item_deviation", F.lit(True).alias("item_seen"))
    return (
        pairs.join(items, "item_id", "left")
        .join(users, "user_id", "left")
        .withColumn("user_seen", F.coalesce(F.col("user_seen"), F.lit(False)))
        .withColumn("item_seen", F.coalesce(F.col("item_seen"), F.lit(False)))
    )


def baseline_prediction(user_mean: Column, item_deviation: Column, g: Column,
                        cold_item: str = COLD_GLOBAL, lo: float = LOW, hi: float = HIGH) -> Column:
    """``m + d * scale(m + d, m)`` with ``m = coalesce(user_mean, g)`` and the cold-item rule for ``d``."""
    if cold_item == COLD_GLOBAL:
        d = F.coalesce(item_deviation, g)
    elif cold_item == COLD_NEUTRAL:
        d = F.coalesce(item_deviation, F.lit(0.0))
    else:
        raise ValueError(f"cold_item must be {COLD_GLOBAL!r} or {COLD_NEUTRAL!r}, not {cold_item!r}")
    m = F.coalesce(user_mean, g)
    return baseline_score(m, d, lo, hi)


def prediction_columns(model: BaselineModel, constant: float = CONSTANT_PREDICTION) -> dict[str, Column]:
    """Prediction expressions of every method over a frame from ``with_features``."""
    g = model.global_mean
    return {
        "constant": F.lit(float(constant)),
        "global": g,
        "per_user": F.coalesce(F.col("user_mean"), g),
        "per_item": F.coalesce(F.col("item_mean"), g),
        "baseline": baseline_prediction(F.col("user_mean"), F.col("item_deviation"), g, COLD_GLOBAL,
                                        model.lo, model.hi),
        "baseline_neutral": baseline_prediction(F.col("user_mean"), F.col("item_deviation"), g,
                                                COLD_NEUTRAL, model.lo, model.hi),
    }


def predict(pairs: DataFrame, model: BaselineModel, method: str = "baseline",
            constant: float = CONSTANT_PREDICTION) -> DataFrame:
    """All columns of ``pairs`` plus ``prediction`` from one method.

    ``method`` is one of constant, global, per_user, per_item, baseline,
    baseline_neutral.  Only the joins a method needs are planned.
    """
    if method == "constant":
        return pairs.withColumn("prediction", F.lit(float(constant)))
    if method == "global":
        return pairs.withColumn("prediction", model.global_mean)
    if method == "per_user":
        users = model.users.select("user_id", "user_mean")
        return pairs.join(users, "user_id", "left").withColumn(
            "prediction", F.coalesce(F.col("user_mean"), model.global_mean)
        ).drop("user_mean")
    if method == "per_item":
        items = model.items.select("item_id", "item_mean")
        return pairs.join(items, "item_id", "left").withColumn(
            "prediction", F.coalesce(F.col("item_mean"), model.global_mean)
        ).drop("item_mean")
    cols = prediction_columns(model, constant)
    if method not in cols:
        raise ValueError(f"unknown method {method!r}")
    base_cols = pairs.columns
    return with_features(pairs, model).select(*base_cols, cols[method].alias("prediction"))

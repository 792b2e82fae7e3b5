"""Accuracy of the predictors on held-out ratings.

Every evaluation scores the test rows once: the features (user mean, item
mean, item deviation) are attached by two left joins, all methods become
columns of the same projection, and one aggregate computes every error at
once.  The result is turned into one row per method with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.baseline import (
    CONSTANT_PREDICTION,
    METHODS,
    BaselineModel,
    fit,
    predict,
    prediction_columns,
    with_features,
)

COLD_START_CASES = ("known", "unseen_user", "unseen_item", "unseen_both")


def mean_absolute_error(scored: DataFrame, truth: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row ``n_test, mae`` over rows that carry both columns."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col(truth) - F.col(prediction))).alias("mae"),
    )


def mae_constant(test: DataFrame, value: float = CONSTANT_PREDICTION) -> DataFrame:
    """MAE of predicting ``value`` everywhere; needs no model and no join."""
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("rating") - F.lit(float(value)))).alias("mae"),
    )


def prediction_errors(test: DataFrame, model: BaselineModel, method: str = "baseline") -> DataFrame:
    """Test rows with ``prediction`` and ``abs_error``."""
    return predict(test, model, method).withColumn(
        "abs_error", F.abs(F.col("rating") - F.col("prediction"))
    )


def scored_methods(test: DataFrame, model: BaselineModel, methods: Sequence[str]) -> DataFrame:
    """Test rows with one prediction column per method (named after the method)."""
    cols = prediction_columns(model)
    return with_features(test, model).select(
        "*", *[cols[m].alias(f"p_{m}") for m in methods]
    )


def compare_methods(train: DataFrame, test: DataFrame, methods: Sequence[str] = METHODS,
                    model: BaselineModel | None = None) -> DataFrame:
    """``method, n_test, mae`` for each method, fitted on ``train``, all on the same test rows."""
    model = fit(train) if model is None else model
    scored = scored_methods(test, model, methods)
    wide = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.avg(F.abs(F.col("rating") - F.col(f"p_{m}"))).alias(m) for m in methods],
    )
    return wide.unpivot("n_test", list(methods), "method", "mae").select("method", "n_test", "mae")


def cold_start_case():
    """Case label of a row from ``with_features``."""
    return (
        F.when(F.col("user_seen") & F.col("item_seen"), F.lit("known"))
        .when(F.col("item_seen"), F.lit("unseen_user"))
        .when(F.col("user_seen"), F.lit("unseen_item"))
        .otherwise(F.lit("unseen_both"))
    )


def mae_by_cold_start_case(train: DataFrame, test: DataFrame,
                           methods: Sequence[str] = ("constant",) + METHODS + ("baseline_neutral",)) -> DataFrame:
    """``method, case, n_test, mae`` for every (method, case) with test rows."""
    model = fit(train)
    scored = scored_methods(test, model, methods).withColumn("case", cold_start_case())
    wide = scored.groupBy("case").agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.avg(F.abs(F.col("rating") - F.col(f"p_{m}"))).alias(m) for m in methods],
    )
    return wide.unpivot(["case", "n_test"], list(methods), "method", "mae").select(
        "method", "case", "n_test", "mae"
    )


def prediction_checksum(train: DataFrame, test: DataFrame,
                        methods: Sequence[str] = ("constant",) + METHODS) -> DataFrame:
    """``method, n_predictions, prediction_sum``: forces every prediction to be computed.

    Summing the predictions (rather than counting rows) keeps Catalyst from
    removing the model joins, so timing this measures the whole predictor.
    """
    model = fit(train)
    scored = scored_methods(test, model, methods)
    wide = scored.agg(
        F.count(F.lit(1)).alias("n_predictions"),
        *[F.sum(F.col(f"p_{m}")).alias(m) for m in methods],
    )
    return wide.unpivot("n_predictions", list(methods), "method", "prediction_sum").select(
        "method", "n_predictions", "prediction_sum"
    )


def check_alignment(train: DataFrame, test: DataFrame, enforce: bool = False,
                    model: BaselineModel | None = None) -> DataFrame:
    """``n_truth, n_predictions, n_joined, ok``: truth, predictions and their pairing agree.

    Predictions are made once per distinct test pair; joining them back to
    the test rows fans out on repeated pairs, so a repeated pair makes the
    counts disagree.  With ``enforce`` a disagreement fails the job.
    """
    model = fit(train) if model is None else model
    pairs = test.select("user_id", "item_id").distinct()
    preds = predict(pairs, model, "baseline")
    joined = test.select("user_id", "item_id").join(preds, ["user_id", "item_id"], "inner")
    n_truth = test.select(F.count(F.lit(1))).scalar()
    n_preds = preds.select(F.count(F.col("prediction"))).scalar()
    result = joined.agg(F.count(F.lit(1)).alias("n_joined")).select(
        n_truth.alias("n_truth"), n_preds.alias("n_predictions"), F.col("n_joined")
    ).withColumn(
        "ok", (F.col("n_truth") == F.col("n_predictions")) & (F.col("n_truth") == F.col("n_joined"))
    )
    if enforce:
        result = result.where(
            F.when(F.col("ok"), F.lit(True)).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("predictions do not align with the test rows: truth "),
                        F.col("n_truth").cast("string"),
                        F.lit(", predictions "),
                        F.col("n_predictions").cast("string"),
                        F.lit(", joined "),
                        F.col("n_joined").cast("string"),
                    )
                ).cast("boolean")
            )
        )
    return result


def activity_band(n_ratings: Column) -> Column:
    """Lower end of the doubling band ``[2^k, 2^(k+1))`` that holds ``n_ratings``; 0 when there are none.

    The band is read from the bit length of the count (``bin``), which is
    exact, unlike a floating-point logarithm.
    """
    bits = F.length(F.bin(n_ratings))
    return F.when(n_ratings.isNull() | (n_ratings <= 0), F.lit(0).cast("bigint")).otherwise(
        # powers of two are exact in a double
        F.pow(F.lit(2.0), bits - F.lit(1)).cast("bigint")
    )


def _mae_by_band(train: DataFrame, test: DataFrame, side: str, methods: Sequence[str]) -> DataFrame:
    """``method, band_min, band_max, n_<side>s, n_test, mae`` by the training-count band of ``side``."""
    model = fit(train)
    key = f"{side}_id"
    table = model.users if side == "user" else model.items
    counts = table.select(key, F.col("n_ratings").alias("_train_ratings"))
    scored = scored_methods(test, model, methods).join(counts, key, "left").withColumn(
        "band_min", activity_band(F.col("_train_ratings"))
    )
    n_keys = f"n_{side}s"
    wide = scored.groupBy("band_min").agg(
        F.countDistinct(key).alias(n_keys),
        F.count(F.lit(1)).alias("n_test"),
        *[F.avg(F.abs(F.col("rating") - F.col(f"p_{m}"))).alias(m) for m in methods],
    )
    band_max = F.when(F.col("band_min") == 0, F.lit(0).cast("bigint")).otherwise(
        F.col("band_min") * F.lit(2) - F.lit(1)
    )
    return wide.unpivot(["band_min", n_keys, "n_test"], list(methods), "method", "mae").select(
        "method", "band_min", band_max.alias("band_max"), n_keys, "n_test", "mae"
    )


def mae_by_user_activity(train: DataFrame, test: DataFrame,
                         methods: Sequence[str] = ("constant",) + METHODS + ("baseline_neutral",)) -> DataFrame:
    """``method, band_min, band_max, n_users, n_test, mae`` per band of the test user's training ratings.

    A user with ``n`` training ratings falls in the doubling band
    ``[band_min, band_max]`` (1, 2-3, 4-7, ...), a user without any in band
    ``[0, 0]``.  It shows where each predictor gains: per-user means help only
    once users have some history, and the baseline should gain most for
    active users.  The band is one grouping key of a single aggregation.
    """
    return _mae_by_band(train, test, "user", methods)


def mae_by_item_popularity(train: DataFrame, test: DataFrame,
                           methods: Sequence[str] = ("constant",) + METHODS + ("baseline_neutral",)) -> DataFrame:
    """``method, band_min, band_max, n_items, n_test, mae`` per band of the test item's training ratings.

    The item-side twin of ``mae_by_user_activity``: rarely rated items carry
    noisy means and deviations, and unseen items (band 0) show the cost of
    each cold-item rule.
    """
    return _mae_by_band(train, test, "item", methods)


def item_cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """``item_id, n_train, n_test, mae_baseline, mae_baseline_neutral`` per item with test rows.

    ``n_train`` is 0 for an item without training ratings.  For those items
    the two baseline rules differ (global mean vs zero as the deviation), so
    the report shows which unseen items the default rule mispredicts; for
    seen items both columns agree.  Test rows are aggregated per item before
    the training counts are joined.
    """
    model = fit(train)
    scored = scored_methods(test, model, ("baseline", "baseline_neutral"))
    per_item = scored.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("rating") - F.col("p_baseline"))).alias("mae_baseline"),
        F.avg(F.abs(F.col("rating") - F.col("p_baseline_neutral"))).alias("mae_baseline_neutral"),
    )
    trained = model.items.select("item_id", F.col("n_ratings").alias("n_train"))
    return per_item.join(trained, "item_id", "left").select(
        "item_id",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        "n_test", "mae_baseline", "mae_baseline_neutral",
    )


def list_quality(lists: DataFrame, test: DataFrame, names: Sequence[str]) -> DataFrame:
    """How well recommendation lists foresee what users rate later, one row per list name.

    ``lists`` has ``user_id, list, item_id`` for users of ``test`` (user_id, item_id, rating; each pair once).  A hit
    is a listed item that its user has a test row for, whatever the rating.  Returns ``list, n_users, n_listed,
    n_hits, hit_rate, precision, recall, mean_hit_rating``; a ratio or mean over nothing is null.
    """
    truth = test.select("user_id", "item_id", F.col("rating").alias("truth"), F.lit(True).alias("hit"))
    per_user = lists.join(truth, ["user_id", "item_id"], "left").groupBy("list", "user_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count("hit").alias("hits"), F.sum("truth").alias("hit_ratings")
    )
    per_list = per_user.groupBy(F.col("list").alias("of")).agg(
        F.sum("listed").alias("listed"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("users_hit"),
        F.sum("hit_ratings").alias("hit_ratings"),
    )
    totals = test.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_test"))
    named = totals.select("*", F.explode(F.array(*map(F.lit, names))).alias("list"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return named.join(per_list, F.col("list") == F.col("of"), "left").select(
        "list", "n_users", zero("listed").alias("n_listed"), zero("hits").alias("n_hits"),
        F.try_divide(zero("users_hit"), F.col("n_users")).alias("hit_rate"),
        F.try_divide(zero("hits"), zero("listed")).alias("precision"),
        F.try_divide(zero("hits"), F.col("n_test")).alias("recall"),
        F.try_divide(F.col("hit_ratings"), F.col("hits")).alias("mean_hit_rating"),
    )

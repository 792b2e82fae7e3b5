"""K-fold cross-validated error of the four predictors, computed in one pass.

Each rating trains every fold but its own.  The k separate fits are columns of
one aggregate per user and one per item: arrays whose entry ``f`` leaves out the
ratings of fold ``f``.  So every rating is shuffled once per join, whatever
the number of folds, and a test row reads the entry of its own fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW, baseline_score, deviation
from ratewise.operators.baseline import METHODS
from ratewise.operators.splits import FOLDS, fold_of

OVERALL_FOLD = -1


def cross_validated_mae(current: DataFrame, folds: int = FOLDS, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """``fold, method, n_test, mae`` per fold and method, plus fold -1 over all test rows."""
    rows = current.select("user_id", "item_id", "rating", fold_of(folds).alias("fold"))

    def fold_means(value) -> Column:
        """Mean of ``value(f)`` over the rows that train fold ``f``, for every fold."""
        return F.array(*[F.avg(F.when(F.col("fold") != f, value(f))) for f in range(folds)])

    def rating(f: int) -> Column:
        return F.col("rating")

    def user_deviation(f: int) -> Column:
        return deviation(F.col("rating"), F.get("user_means", F.lit(f)), lo, hi)

    global_means = rows.select(fold_means(rating)).scalar()
    users = rows.groupBy("user_id").agg(fold_means(rating).alias("user_means"))
    with_users = rows.join(users, "user_id")
    items = with_users.groupBy("item_id").agg(
        fold_means(rating).alias("item_means"), fold_means(user_deviation).alias("item_deviations")
    )
    own = F.col("fold")
    scored = with_users.join(items, "item_id").select(
        "fold",
        "rating",
        F.get(global_means, own).alias("g"),
        F.get("user_means", own).alias("user_mean"),
        F.get("item_means", own).alias("item_mean"),
        F.get("item_deviations", own).alias("item_deviation"),
    )
    g = F.col("g")
    m = F.coalesce(F.col("user_mean"), g)
    preds = {
        "global": g,
        "per_user": m,
        "per_item": F.coalesce(F.col("item_mean"), g),
        "baseline": baseline_score(m, F.coalesce(F.col("item_deviation"), g), lo, hi),
    }
    errors = scored.select(
        "fold", *[F.abs(F.col("rating") - p).alias(name) for name, p in preds.items()]
    )
    sums = errors.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"), *[F.sum(F.col(m_)).alias(m_) for m_ in METHODS]
    )
    per_fold = sums.unpivot(["fold", "n_test"], list(METHODS), "method", "err_sum")
    overall = per_fold.groupBy("method").agg(
        F.sum("n_test").alias("n_test"), F.sum("err_sum").alias("err_sum")
    ).withColumn("fold", F.lit(OVERALL_FOLD))
    both = per_fold.unionByName(overall)
    return both.select(
        F.col("fold").cast("int").alias("fold"),
        "method",
        F.col("n_test").cast("bigint").alias("n_test"),
        F.try_divide(F.col("err_sum"), F.col("n_test")).alias("mae"),
    )

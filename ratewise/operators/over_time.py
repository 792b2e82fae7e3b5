"""Accuracy of the predictors in live use: every rating is predicted from earlier ratings only.

That takes running sums over all ratings, per user and per item.  A user rates an item once, so a window per
user stays small; but one item may hold a tenth of all rows, and the whole log is one group too.  Their
sums are therefore taken in two steps: within ranges of time that fit a task, and over the totals of these
ranges, of which there are as many as tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.config import checkpoint_root
from ratewise.functions.scores import baseline_score, deviation
from ratewise.functions.times import utc_day
from ratewise.operators.baseline import METHODS


def means_before(rows: DataFrame, group: str | None, time: str, values: dict[str, str]) -> DataFrame:
    """``rows`` with running means: for each ``name: column`` the mean of ``column`` over earlier rows of the group.

    Earlier means a strictly smaller ``time`` (a whole number); nulls don't count, and the mean over nothing is
    null.  Without ``group`` all rows are one group.
    """
    keys = [group] if group else []
    # Range bounds come from a sample that may differ between runs, so both steps read one stored copy.
    placed = (
        rows.repartitionByRange(*keys, time)
        .sortWithinPartitions(*keys, time)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    sums = {f"_{part}_{name}": fold(column) for name, column in values.items() for part, fold in (("n", F.count), ("sum", F.sum))}
    over = lambda window: {name: F.coalesce(value.over(window), F.lit(0)) for name, value in sums.items()}
    earlier_ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*keys, "_range").agg(*(value.alias(name) for name, value in sums.items()))
    before = ranges.select(
        *keys, "_range", *(F.coalesce(F.sum(name).over(earlier_ranges), F.lit(0)).alias(f"{name}_before") for name in sums)
    )
    within = Window.partitionBy(*keys, "_range").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.col(name) + F.col(f"{name}_before")
    return (
        placed.withColumns(over(within))
        .join(before, [*keys, "_range"])
        .select(*rows.columns, *(F.try_divide(total(f"_sum_{name}"), total(f"_n_{name}")).alias(name) for name in values))
    )


def evaluate_over_time(current: DataFrame) -> DataFrame:
    """``month, method, n_ratings, mae``: error of each predictor by UTC month of the rating.

    ``current`` has one row per ``user_id, item_id`` with ``rating`` and ``rated_at``.  A rating is predicted, and its
    deviation taken, from the ratings with a smaller ``rated_at``; neither is revised later.  The first ratings of
    all have no prediction and don't count.
    """
    checkpoint_root(current.sparkSession)
    rows = current.select("user_id", "item_id", "rating", F.unix_micros("rated_at").alias("time"), utc_day("rated_at").alias("day"))
    known = means_before(rows, None, "time", {"g": "rating"})
    own = Window.partitionBy("user_id").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    known = known.withColumn("m", F.coalesce(F.avg("rating").over(own), "g"))
    known = known.withColumn("z", deviation(F.col("rating"), F.col("m")))
    known = means_before(known, "item_id", "time", {"q": "rating", "d": "z"}).where(F.col("g").isNotNull())
    predictions: dict[str, Column] = {
        "global": F.col("g"), "per_user": F.col("m"), "per_item": F.coalesce("q", "g"), "baseline": baseline_score(F.col("m"), F.coalesce("d", "g")),
    }
    # Sums of decimals don't depend on the order of the rows, which differs between runs.
    error = lambda method: F.abs(F.col("rating") - predictions[method]).cast("decimal(18,12)")
    monthly = known.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), *(F.avg(error(m)).cast("double").alias(m) for m in METHODS)
    )
    return monthly.unpivot(["month", "n_ratings"], list(METHODS), "method", "mae").select("month", "method", "n_ratings", "mae")

"""Run-time statistics of predictors from a table of measured runs.

Input: ``session_id, method, duration_us`` (null duration = failed run).
Standard deviations are in the population form; failed runs are counted but
excluded from the statistics; spikes and slow first runs are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REFERENCE_METHOD = "global"
COMPARED_METHOD = "baseline"


def _duration_aggs() -> list[Column]:
    d = F.col("duration_us")
    return [
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(d.isNull()).alias("n_failed"),
        F.min(d).alias("min_us"),
        F.max(d).alias("max_us"),
        F.avg(d).alias("mean_us"),
        F.stddev_pop(d).alias("stddev_us"),
    ]


def duration_summary(runs: DataFrame) -> DataFrame:
    """Per (session, method): ``n_runs, n_failed, min_us, max_us, mean_us, stddev_us``."""
    return runs.groupBy("session_id", "method").agg(*_duration_aggs())


def duration_ratio(runs: DataFrame, numerator: str = COMPARED_METHOD,
                   denominator: str = REFERENCE_METHOD) -> DataFrame:
    """Per session: mean duration of ``numerator`` over that of ``denominator``.

    Null when either mean is missing or the denominator's mean is zero.
    One conditional aggregation per session; no join.
    """
    d = F.col("duration_us")
    m = F.col("method")
    return runs.groupBy("session_id").agg(
        F.try_divide(F.avg(F.when(m == numerator, d)), F.avg(F.when(m == denominator, d))).alias("ratio")
    )


def method_summary(runs: DataFrame, reference: str = REFERENCE_METHOD) -> DataFrame:
    """Per method over all sessions, plus ``ratio_to_global`` against ``reference``."""
    ref_mean = runs.where(F.col("method") == reference).select(F.avg("duration_us")).scalar()
    return runs.groupBy("method").agg(*_duration_aggs()).withColumn(
        "ratio_to_global", F.try_divide(F.col("mean_us"), ref_mean)
    )

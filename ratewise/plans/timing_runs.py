"""Jobs over measured predictor run times (``timing_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import timing
from ratewise.sources.tables import TIMING_RUNS, read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TIMING_RUNS)


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.duration_summary(_runs(spark, data_dir))


def duration_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.duration_ratio(_runs(spark, data_dir))


def timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.method_summary(_runs(spark, data_dir)).select(
        "method", "n_runs", "n_failed", "min_us", "max_us", "mean_us", "stddev_us", "ratio_to_global"
    )

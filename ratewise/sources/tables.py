"""Reading the input tables: one Parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
RATING_LINES = "rating_lines"
RATING_SHEETS = "rating_sheets"
ITEM_CATALOG = "item_catalog"
TIMING_RUNS = "timing_runs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``data_dir``; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(table_path(data_dir, name))

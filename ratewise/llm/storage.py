"""Intermediate tables that several jobs of one run read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewise.config import work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to the shared checkpoint folder, so later steps neither recompute nor lose it."""
    path = work_dir(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)

"""Report sink: results saved as JSON Lines in a folder, and read back.

Reports are ordinary DataFrames (one row per record, nested structs allowed),
written with Spark's JSON writer so that every executor writes its own part
file.  Null fields are written as JSON ``null`` rather than omitted, so a
report read back with its schema equals the one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_report(report: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write ``report`` as JSON Lines under ``path``.

    An existing folder is replaced only when ``overwrite`` is true; otherwise
    the write fails and the old report stays.
    """
    (
        report.write.mode("overwrite" if overwrite else "errorifexists")
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return path


def read_json_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report folder back with the schema it was written with."""
    return spark.read.schema(schema).json(path)

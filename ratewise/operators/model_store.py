"""The baseline model as a storable table, and scoring from a stored model.

The table has one row per fitted quantity: ``kind`` ``'global'`` (``id``
null, ``value`` = global mean), ``'user'`` (``value`` = user mean) or
``'item'`` (``value`` = mean normalized deviation), with ``n`` the number
of ratings behind the value.  Scoring reads the table back and needs no
ratings: it joins pairs to the user rows and the item rows of the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW, baseline_score
from ratewise.operators.baseline import BaselineModel, fit

MODEL_SCHEMA = "kind STRING, id BIGINT, value DOUBLE, n BIGINT"


def model_table(model: BaselineModel) -> DataFrame:
    """``kind, id, value, n`` rows of a fitted baseline model."""
    glob = model.global_row().select(
        F.lit("global").alias("kind"), F.lit(None).cast("bigint").alias("id"),
        F.col("global_mean").alias("value"), F.col("n_ratings").cast("bigint").alias("n"),
    )
    users = model.users.select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("user_mean").alias("value"),
        F.col("n_ratings").cast("bigint").alias("n"),
    )
    items = model.items.select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("item_deviation").alias("value"),
        F.col("n_ratings").cast("bigint").alias("n"),
    )
    return glob.unionByName(users).unionByName(items)


def fit_model_table(ratings: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    return model_table(fit(ratings, lo, hi))


def save_model(table: DataFrame, path: str) -> str:
    """Write the model table as Parquet, partitioned by ``kind``; fails if ``path`` exists."""
    table.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return path


def newest_model(spark: SparkSession, root: str) -> str | None:
    """The completely written model folder under ``root`` that was finished last, if there is one."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker) or []
    newest = max(found, key=lambda st: st.getModificationTime(), default=None)
    return None if newest is None else newest.getPath().getParent().toString()


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path).select("kind", "id", "value", "n")


def score_pairs(model: DataFrame, pairs: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """``user_id, item_id, score`` for distinct pairs, from a model table.

    ``m`` = the user's mean, else the global mean; ``d`` = the item's
    deviation, else the global mean; ``score = m + d * scale(m + d, m)``.
    The ``kind`` filters prune to one partition of the stored model each.
    """
    g = model.where(F.col("kind") == "global").select(F.max("value")).scalar()
    users = model.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("value").alias("m"))
    items = model.where(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("value").alias("d"))
    scored = pairs.select("user_id", "item_id").distinct().join(users, "user_id", "left").join(items, "item_id", "left")
    m = F.coalesce(F.col("m"), g)
    d = F.coalesce(F.col("d"), g)
    return scored.select("user_id", "item_id", baseline_score(m, d, lo, hi).alias("score"))

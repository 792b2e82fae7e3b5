"""Upserts of rating events into a current-ratings table keyed by (user, item).

Rule: rows whose rating is outside [1, 5] are ignored; among the others of a
pair the winner is the latest ``rated_at``, then latest ``received_at``, then
highest rating, a null (cleared) rating ranking lowest.  A null winner
deletes the pair.  Taking the winner is a ``max`` over a struct, which is
associative, commutative and idempotent; so merging the log at once, in
arrival-ordered batches, or re-merging a batch after a crash all give the
same table.

The persistent table is an ordinary folder of Parquet files to which every batch appends its winners,
deletions included (a null rating), so that a late, older event cannot resurrect a deleted pair.  Readers take
the winners of all batches in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW
from ratewise.sources.event_log import PAIR

STATE_COLUMNS = ["user_id", "item_id", "rated_at", "received_at", "rating"]
STATE_SCHEMA = "user_id BIGINT, item_id BIGINT, rated_at TIMESTAMP, received_at TIMESTAMP, rating DOUBLE"


def mergeable(events: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Events that take part in the merge: null ratings (deletions) and ratings in range."""
    r = F.col("rating")
    return events.where(r.isNull() | ((r >= lo) & (r <= hi))).select(*STATE_COLUMNS)


def winners(events: DataFrame) -> DataFrame:
    """Winning event per pair, tombstones included: ``user_id, item_id, rated_at, received_at, rating``.

    Rows are dealt by pair before they are sorted for the maximum; so a task that reads a large file only reads it.
    """
    w = F.max(F.struct("rated_at", "received_at", "rating")).alias("_w")
    return events.repartition(*PAIR).groupBy(*PAIR).agg(w).select(
        *PAIR, F.col("_w.rated_at").alias("rated_at"), F.col("_w.received_at").alias("received_at"),
        F.col("_w.rating").alias("rating"),
    )


def current_view(state: DataFrame) -> DataFrame:
    """Live pairs of a state table: ``user_id, item_id, rating, rated_at, updated_at``."""
    return state.where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating", "rated_at", F.col("received_at").alias("updated_at")
    )


def merge_events(events: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """The current-ratings table of a whole log, computed at once."""
    return current_view(winners(mergeable(events, lo, hi)))


def merge_batch(events: DataFrame, path: str, lo: float = LOW, hi: float = HIGH) -> None:
    """Merge a batch of events into the table under ``path``; merging it again changes nothing."""
    winners(mergeable(events, lo, hi)).write.mode("append").parquet(path)


def merged_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The current ratings of all batches merged under ``path``."""
    return current_view(winners(spark.read.schema(STATE_SCHEMA).parquet(path)))

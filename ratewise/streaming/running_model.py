"""The baseline model's sums, kept up to date while rating events arrive.

A batch of events changes the means of its own users, and with them the deviations of all their ratings.
So after a batch only those users' ratings are compared before and after it: each user's new sums replace the
old ones, and each item gets the difference in its number of ratings and its sum of deviations.  Everybody
else's ratings are neither shuffled nor fitted again.

Each table is a ``BatchTable``, and "before" means the events of earlier batches; so a batch that runs again
after a restart gives the same rows and is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW, deviation
from ratewise.operators import merge
from ratewise.operators.recommend import BaseStatistics
from ratewise.sources.event_log import PAIR
from ratewise.streaming.sinks import BatchTable


class RunningModel:
    """Tables under ``path``: merged events, sums per user, and changes of the sums per item."""

    def __init__(self, spark: SparkSession, path: str, lo: float = LOW, hi: float = HIGH):
        self.events = BatchTable(spark, f"{path}/events")
        self.users = BatchTable(spark, f"{path}/users")
        self.item_changes = BatchTable(spark, f"{path}/item-changes")
        self.lo, self.hi = lo, hi

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of rating events and update the sums that it touches."""
        self.events.write_batch(merge.winners(merge.mergeable(batch, self.lo, self.hi)), batch_id)
        own, earlier = self.events.read_until(batch_id)
        events = own.withColumn("is_new", F.lit(True))
        if earlier is None:  # every event is of a user of this batch
            events = events.repartition("user_id")
        else:
            events = events.unionByName(earlier.withColumn("is_new", F.lit(False)))
            events = events.join(own.select("user_id").distinct(), "user_id", "left_semi")
        event = F.struct("rated_at", "received_at", "rating")
        pairs = (
            events.groupBy(*PAIR)
            .agg(F.max(event).alias("now"), F.max(F.when(~F.col("is_new"), event)).alias("before"))
            .select(*PAIR, F.col("now.rating").alias("now"), F.col("before.rating").alias("before"))
            .persist()
        )
        users = pairs.groupBy("user_id").agg(
            F.count("now").alias("n_ratings"), F.sum("now").alias("rating_sum"), F.avg("now").alias("user_mean"),
            F.avg("before").alias("old_mean"),
        )
        self.users.write_batch(users.drop("old_mean"), batch_id)
        self.item_changes.write_batch(
            pairs.join(users.select("user_id", "user_mean", "old_mean"), "user_id")
            .groupBy("item_id")
            .agg(
                (F.count("now") - F.count("before")).alias("n"),
                (self._deviations("now", "user_mean") - self._deviations("before", "old_mean")).alias("dev_sum"),
            ),
            batch_id,
        )
        pairs.unpersist()

    def _deviations(self, rating: str, mean: str) -> Column:
        return F.coalesce(F.sum(deviation(F.col(rating), F.col(mean), self.lo, self.hi)), F.lit(0.0))

    def statistics(self) -> BaseStatistics:
        """The sums over the current ratings of all merged batches."""
        items = self.item_changes.read_all().groupBy("item_id").agg(
            F.sum("n").alias("base_n"), F.sum("dev_sum").alias("base_dev_sum")
        )
        return BaseStatistics(self.users.read_latest_per_key(["user_id"]).where("n_ratings > 0"), items.where("base_n > 0"))

    def ratings_of(self, users: DataFrame) -> DataFrame:
        """The current ratings of ``users`` (``user_id``)."""
        return merge.current_view(merge.winners(self.events.read_all().join(users, "user_id", "left_semi")))

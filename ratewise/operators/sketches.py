"""Approximate aggregates and sampling over rating events.

Distinct counts use Spark's DataSketches HyperLogLog aggregate
(``hll_sketch_agg``), whose buffer is one compact binary sketch, so even a
precise sketch costs little to generate code for and to shuffle; quantiles
use the Greenwald-Khanna sketch of ``percentile_approx``.  Both are
mergeable buffers with map-side partial aggregation, so a hot item's rows
are summarised in every task and only sketches are shuffled.
Sampling hashes the row key with the seed, so the kept rows do not depend
on partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW
from ratewise.sources.event_log import usable

# Log2 of the sketch size: 2^18 buckets give about 0.2 percent relative
# error for the global counts, 2^12 about 1.6 percent per item (small
# groups are counted nearly exactly before the sketch fills).
GLOBAL_LG_K = 18
PER_KEY_LG_K = 12

# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000

# Share of events an item must hold to be a heavy hitter.
HEAVY_SHARE = 0.005


def approx_distinct(c, lg_k: int):
    """Approximate number of distinct non-null values of ``c`` (long, string or binary)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def approx_distinct_counts(ratings: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """One row: approximate distinct users, items and (user, item) pairs.

    A pair is sketched through its 64-bit hash; collisions are negligible
    next to the sketch error.
    """
    return ratings.agg(
        approx_distinct(F.col("user_id"), lg_k).alias("approx_users"),
        approx_distinct(F.col("item_id"), lg_k).alias("approx_items"),
        approx_distinct(F.xxhash64("user_id", "item_id"), lg_k).alias("approx_pairs"),
    )


def approx_distinct_raters(ratings: DataFrame, lg_k: int = PER_KEY_LG_K) -> DataFrame:
    """Per item with a usable rating: approximate number of distinct raters."""
    return ratings.where(usable()).groupBy("item_id").agg(
        approx_distinct(F.col("user_id"), lg_k).alias("approx_raters")
    )


def approx_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per item: exact count, approximate median and 90th percentile of its ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q")).select(
        "item_id",
        "n_ratings",
        F.col("_q")[0].alias("median_rating"),
        F.col("_q")[1].alias("p90_rating"),
    )


def rating_events(ratings: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Distinct events ``(user_id, item_id, rating, rated_at)`` with a usable rating.

    Copies and resends collapse; a re-rating (another time or value) is a
    new event.
    """
    return ratings.where(usable(lo=lo, hi=hi)).select("user_id", "item_id", "rating", "rated_at").distinct()


def heavy_hitters(events: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Items holding at least ``share`` of all events, with their event counts.

    Counting per item is a partial aggregation, so its shuffle carries one
    row per item and task; the total is a scalar subquery over the same
    per-item counts.
    """
    per_item = events.groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_events"))
    total = per_item.select(F.sum("approx_events")).scalar()
    return per_item.where(F.col("approx_events") >= F.lit(share) * total).select(
        "item_id", F.col("approx_events").cast("bigint").alias("approx_events")
    )


def bernoulli_sample(rows: DataFrame, fraction: float = 0.1, seed: int = 42,
                     key: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a 64-bit hash of the row key and the seed mapped to [0, 1):
    the same seed keeps the same rows however the data is partitioned.
    """
    h = F.xxhash64(*[F.col(k) for k in key], F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return rows.where(u < F.lit(fraction))

"""The rating event log: one row per event as received, in arrival order.

The log is dirty: exact copies (double writes), resends with a later
``received_at``, re-ratings of the same (user, item), cleared (null)
ratings, ratings outside 1 to 5, unknown items and null sources.

``current_ratings`` reduces it to one usable rating per (user, item).  The
winner is the greatest ``(rated_at, received_at, rating, source)`` tuple,
computed as a ``max`` of a struct: a single aggregation keyed by the pair,
with map-side partial aggregation, so copies and resends collapse before
the shuffle and a hot item or a heavy user never forms one large group
(the grouping key is the pair).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW

PAIR = ["user_id", "item_id"]


def usable(rating: Column | None = None, lo: float = LOW, hi: float = HIGH) -> Column:
    """True for a rating that is present and on the scale."""
    r = F.col("rating") if rating is None else rating
    return r.isNotNull() & (r >= lo) & (r <= hi)


def latest_per_pair(events: DataFrame, payload: list[str]) -> DataFrame:
    """Winning event per (user, item): latest rated_at, then received_at, then rating.

    ``payload`` lists further columns carried from the winner; they also
    break exact ties deterministically.  A null rating ranks lowest.
    """
    order = ["rated_at", "received_at", "rating"] + [c for c in payload if c not in ("rated_at", "received_at", "rating")]
    w = F.max(F.struct(*[F.col(c) for c in order])).alias("_w")
    return events.groupBy(*PAIR).agg(w).select(*PAIR, *[F.col(f"_w.{c}").alias(c) for c in order])


def current_ratings(ratings: DataFrame, lo: float = LOW, hi: float = HIGH, with_source: bool = True) -> DataFrame:
    """Usable current ratings U: ``user_id, item_id, rating, rated_at, received_at, source``.

    ``with_source=False`` leaves the source out, so that it isn't shuffled; the other columns don't depend on it.

    Rows with a null or off-scale rating are excluded first (they are not
    deletions here); then per (user, item) the latest event wins.  Exact
    copies and resent events count once; unknown items are kept.
    """
    # The key filter states what the log promises (keys are never null); being
    # explicit makes every use of this table plan identically, so Spark reuses
    # one shuffle for all of them instead of inferring different filters.
    keyed = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    payload = ["source"] if with_source else []
    columns = ["user_id", "item_id", "rating", "rated_at", "received_at", *payload]
    return latest_per_pair(ratings.where(usable(lo=lo, hi=hi) & keyed).select(*columns), payload).select(*columns)


def rejected_events(ratings: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Events set aside by ``current_ratings``, with a reason."""
    reason = F.when(F.col("rating").isNull(), F.lit("null rating")).otherwise(
        F.lit("rating outside 1 to 5")
    )
    return ratings.where(~usable(lo=lo, hi=hi)).withColumn("reason", reason)


def rating_periods(ratings: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """The period for which each rating was valid: ``user_id, item_id, rating, valid_from, valid_to``.

    A rating is valid from its ``rated_at`` until the pair's next event; ``valid_to`` is null while it is the
    current one.  A cleared (null) rating ends the period before it and has none itself.  Off-scale ratings are
    ignored, and of events of one pair and time the latest received counts, then the highest rating.  So at any
    time ``t`` the rows with ``valid_from <= t`` and a ``valid_to`` that is null or later hold the ratings of ``t``.
    """
    r = F.col("rating")
    events = ratings.where(r.isNull() | ((r >= lo) & (r <= hi)))
    latest = events.groupBy(*PAIR, "rated_at").agg(F.max(F.struct("received_at", "rating")).alias("_w"))
    following = F.lead("rated_at").over(Window.partitionBy(*PAIR).orderBy("rated_at"))
    return (
        latest.select(*PAIR, F.col("_w.rating").alias("rating"), F.col("rated_at").alias("valid_from"), following.alias("valid_to"))
        .where(F.col("rating").isNotNull())
    )


def quality_report(ratings: DataFrame, catalog: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Counts of each kind of defect in the event log, as one row.

    ``n_exact_copies`` is rows minus distinct rows (nulls equal);
    ``n_unknown_item`` counts rows whose item is missing from the catalogue;
    ``n_late`` rows received more than ``late_seconds`` after being made;
    ``n_rerated_pairs`` pairs with at least two distinct ``rated_at``.

    One chain of aggregations over a single scan: the log is first grouped
    by the whole row (partial aggregation folds copies map-side), the
    distinct rows are matched to the catalogue by a left join on
    ``item_id`` (the catalogue is bounded, so adaptive execution can
    broadcast it after measuring it), then regrouped by (user, item) and
    summed.  Row-level counts are carried as multiplicity-weighted sums.
    """
    cols = ["user_id", "item_id", "rating", "rated_at", "received_at", "source"]
    late = (F.unix_micros("received_at") - F.unix_micros("rated_at")) > F.lit(late_seconds * 1_000_000)
    rows = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    known = catalog.select("item_id", F.lit(True).alias("_known")).distinct()
    rows = rows.join(known, "item_id", "left")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_c")).otherwise(F.lit(0)))

    r = F.col("rating")
    per_pair = rows.groupBy(*PAIR).agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        weighted(r.isNull()).alias("n_null_rating"),
        weighted(r.isNotNull() & ((r < LOW) | (r > HIGH))).alias("n_out_of_range"),
        weighted(F.col("_known").isNull()).alias("n_unknown_item"),
        weighted(F.col("source").isNull()).alias("n_null_source"),
        weighted(late).alias("n_late"),
        F.count_distinct("rated_at").alias("_n_times"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_distinct")), F.lit(0)).cast("bigint").alias("n_exact_copies"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_null_rating", "n_out_of_range", "n_unknown_item", "n_null_source", "n_late")
        ],
        F.count_if(F.col("_n_times") >= 2).cast("bigint").alias("n_rerated_pairs"),
    )

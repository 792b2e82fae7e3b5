"""Best unrated catalogue items of every user, without forming the pairs of users and items.

A user enters the scores only through their mean rating, and for every mean a score never falls as an
item's deviation or its number of ratings rises; ties go to the smaller item id.  So an item that ``depth``
others beat in all three respects stands behind these for everybody.  Only the others, the *contenders*,
need scores: some hundreds out of a large catalogue.  This is exact for a user who has rated at most
``depth - k`` of them; the few users who have rated more are scored again with a greater depth.

Each batch of users is scored against all contenders at once as arrays.  The contenders are broadcast.
Their number grows with ``depth``, which is set by how many items the most active users have rated, and
hardly with the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.config import work_dir
from ratewise.functions.scores import HIGH, LOW, TIE_DECIMALS
from ratewise.operators import baseline
from ratewise.operators.recommend import POPULARITY_EXPONENT, TOP_K

LISTS = "user_id BIGINT, list STRING, rank INT, item_id BIGINT, title STRING, score DOUBLE"
PLAIN, ADJUSTED = "plain", "adjusted"

#: Depth that suffices for most users, and its growth for those who have rated too many contenders.
FIRST_DEPTH, DEPTH_GROWTH = 16, 8

#: Users times contenders scored at once, and by one task.
TILE, TASK = 1 << 20, 1 << 23


def contenders(deviation: np.ndarray, n_ratings: np.ndarray, item_id: np.ndarray, depth: int) -> np.ndarray:
    """Places of the items that fewer than ``depth`` others beat, in ascending order of item id.

    One item beats another if its deviation and number of ratings are as high or higher and its id is smaller.
    """
    found = np.zeros(0, np.int64)
    order = np.lexsort((item_id, -n_ratings, -deviation))  # behind all that beat it
    for at in range(0, len(order), 512):
        new = order[at : at + 512]
        pool = np.concatenate([found, new])
        beats = deviation[pool] >= deviation[new, None]
        beats &= n_ratings[pool] >= n_ratings[new, None]
        beats &= item_id[pool] < item_id[new, None]
        found = np.concatenate([found, new[beats.sum(axis=1) < depth]])
    return found[np.argsort(item_id[found])]


def _contending(items: DataFrame, depth: int) -> pa.Table:
    """The contenders among ``items``, thinned out in every partition before they meet in one task."""

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        kept = contenders(*(table[c].to_numpy() for c in ("deviation", "n_ratings", "item_id")), depth)
        yield from table.take(kept).to_batches()

    schema = pa.schema([("item_id", pa.int64()), ("title", pa.string()), ("n_ratings", pa.int64()), ("deviation", pa.float64()), ("share", pa.float64())])
    kind = "item_id long, title string, n_ratings long, deviation double, share double"
    return items.mapInArrow(thin, kind).repartition(1).mapInArrow(thin, kind).toArrow()


def scored_items(catalogue: DataFrame, model: baseline.BaselineModel, exponent: float) -> DataFrame:
    """``item_id, title, n_ratings, deviation, share`` of every catalogue item.

    An unrated item has the global mean as its deviation.  ``share`` is the factor for popularity.
    """
    fitted = model.items.select("item_id", F.col("n_ratings").alias("n"), "item_deviation")
    n = F.coalesce("n", F.lit(0)).cast("long")
    most = model.items.select(F.max("n_ratings")).scalar()
    return catalogue.select("item_id", "title").join(fitted, "item_id", "left").select(
        "item_id", "title", n.alias("n_ratings"), F.coalesce("item_deviation", model.global_mean).alias("deviation"),
        F.pow(n.cast("double") / most, F.lit(float(exponent))).alias("share"),
    )


def _best_lists(users: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Both lists of ``users`` (user_id, user_mean, rated: places in ``items`` to leave out)."""
    shared = users.sparkSession.sparkContext.broadcast(items)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.combine_chunks()
        ids, titles = (table[c].combine_chunks() for c in ("item_id", "title"))
        deviation, n_ratings, share = (table[c].to_numpy() for c in ("deviation", "n_ratings", "share"))
        size = max(1, TILE // max(1, len(ids)))
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            mean, rated = batch.column(1).to_numpy()[:, None], batch.column(2)
            moved = mean + deviation
            plain = mean + deviation * np.where(moved > mean, HIGH - mean, np.where(moved < mean, mean - LOW, 1.0))
            taken = np.repeat(np.arange(batch.num_rows), np.diff(rated.offsets.to_numpy())), rated.flatten().to_numpy()
            for name, scores, allowed in (
                (PLAIN, plain, True),
                (ADJUSTED, np.maximum(LOW, plain * share), n_ratings > 0),
            ):
                keys = np.where(allowed, scores.round(TIE_DECIMALS), -np.inf)
                keys[taken] = -np.inf
                least = np.partition(keys, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
                user, item = np.nonzero((keys >= least) & (keys > -np.inf))
                order = np.lexsort((item, -keys[user, item], user))  # items are in order of id, so ties are too
                user, item = user[order], item[order]
                place = np.arange(len(user)) - np.searchsorted(user, user)
                user, item, place = (x[place < k] for x in (user, item, place))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(user)), pa.array([name] * len(user), pa.string()), pa.array(place + 1, pa.int32()),
                        ids.take(pa.array(item)), titles.take(pa.array(item)), pa.array(scores[user, item]),
                    ],
                    ["user_id", "list", "rank", "item_id", "title", "score"],
                )

    # Little data makes much work here, so tasks are cut by the number of scores.
    tasks = -(-users.count() * len(items) // TASK)
    return users.select("user_id", "user_mean", "rated").repartition(max(1, tasks)).mapInArrow(rank, LISTS)


def recommend_catalogue(ratings: DataFrame, catalogue: DataFrame, out_dir: str, users: DataFrame | None = None,
                        k: int = TOP_K, exponent: float = POPULARITY_EXPONENT) -> DataFrame:
    """The ``k`` best unrated items of every user, plain and popularity-adjusted, written under ``out_dir``.

    ``ratings`` has one row per ``user_id, item_id`` with a ``rating`` from 1 to 5 and is read several times, so
    it should be a stored table.  ``catalogue`` has ``item_id, title``, each id once; ratings of other items
    count in the model but are never recommended.  ``users`` (user_id) restricts for whom lists are made.
    Returns ``user_id, list, rank, item_id, title, score``.
    """
    spark = ratings.sparkSession
    model = baseline.fit(ratings)
    scored_items(catalogue, model, exponent).write.parquet(f"{out_dir}/items")
    items = spark.read.parquet(f"{out_dir}/items")
    n_items = items.count()
    pending = model.users.select("user_id", "user_mean")
    if users is not None:
        pending = pending.join(users.select("user_id").distinct(), "user_id", "left_semi")
    depth, done = FIRST_DEPTH, []
    while True:
        best = _contending(items, depth)
        places = spark.createDataFrame(pa.table({"item_id": best["item_id"], "place": pa.array(range(len(best)), pa.int32())}))
        own = ratings.join(F.broadcast(places), "item_id")  # as small as the contenders that are broadcast below
        own = own if not done else own.join(pending, "user_id", "left_semi")
        rated = own.groupBy("user_id").agg(F.collect_list("place").alias("rated"))
        known = pending.join(rated, "user_id", "left").withColumn("rated", F.coalesce("rated", F.array().cast("array<int>")))
        known.withColumn("settled", (F.size("rated") <= depth - k) | F.lit(len(best) == n_items)).write.partitionBy(
            "settled"
        ).parquet(f"{out_dir}/users/depth={depth}")
        stored = spark.read.schema("user_id BIGINT, user_mean DOUBLE, rated ARRAY<INT>, settled BOOLEAN").parquet(
            f"{out_dir}/users/depth={depth}"
        )
        done.append(f"{out_dir}/lists/depth={depth}")
        _best_lists(stored.where("settled"), best, k).write.parquet(done[-1])
        pending = stored.where("NOT settled").select("user_id", "user_mean")
        if pending.isEmpty():
            return spark.read.schema(LISTS).parquet(*done)
        depth *= DEPTH_GROWTH

"""Genres of catalogue items: user profiles, charts, and predictions for items nobody has rated.

A genre counts once for each item, however often the item's list repeats it; null genres don't count.
Genre lists are joined to the ratings as arrays and unfolded afterwards, so only the small catalogue
side is repeated, and sums are taken in each task before rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scores import baseline_score
from ratewise.operators import baseline, recommend

CHART_DAMPING = 25.0
CHART_SIZE = 10
TASTE_DAMPING = 10.0


def genre_sets(catalogue: DataFrame) -> DataFrame:
    """``item_id, title, genre_set`` of the items with at least one genre."""
    genres = F.array_distinct(F.filter("genres", lambda g: g.isNotNull()))
    return catalogue.select("item_id", "title", genres.alias("genre_set")).where(F.size("genre_set") > 0)


def _with_genres(deviations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``user_id, genre, deviation``: every rating's deviation once for each genre of its item."""
    genres = genre_sets(catalogue).select("item_id", "genre_set")
    return deviations.join(genres, "item_id").select("user_id", F.explode("genre_set").alias("genre"), "deviation")


def user_genre_profiles(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How each user rates each genre compared with their own mean: ``user_id, genre, n_ratings, mean_deviation``.

    Deviations are normalized, so they lie in [-1, 1].  Ratings of items without genres or missing from the
    catalogue only count in the user's mean.

    Ratings meet their item's genres first and their user's mean last.  So they are already dealt by user when they
    are unfolded and summed, and no task has to sum a very popular item's genres for nearly all users.
    """
    ratings = ratings.select("user_id", "item_id", "rating")
    listed = ratings.join(genre_sets(catalogue).select("item_id", "genre_set"), "item_id")
    deviations = baseline.normalized_deviations(listed, baseline.user_table(ratings))
    rows = deviations.select("user_id", F.explode("genre_set").alias("genre"), "deviation")
    return rows.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("deviation").alias("mean_deviation")
    )


def genre_charts(ratings: DataFrame, catalogue: DataFrame, k: int = CHART_SIZE, damping: float = CHART_DAMPING) -> DataFrame:
    """The ``k`` best-rated items of every genre: ``genre, rank, item_id, title, n_ratings, score``.

    The score is the item's mean rating drawn towards the global mean as if by ``damping`` further ratings, so a
    few high ratings don't lead a chart.
    """
    items = ratings.groupBy("item_id").agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("total"))
    mean = items.select(F.sum("total") / F.sum("n_ratings")).scalar()
    score = (F.col("total") + damping * mean) / (F.col("n_ratings") + damping)
    scored = genre_sets(catalogue).join(items, "item_id").withColumn("score", score)
    listed = scored.select(F.explode("genre_set").alias("genre"), "item_id", "title", "n_ratings", "score")
    return recommend.top_k(listed, "score", k, by=("genre",)).select("genre", "rank", "item_id", "title", "n_ratings", "score")


def predict_from_genres(train: DataFrame, test: DataFrame, catalogue: DataFrame, damping: float = TASTE_DAMPING) -> DataFrame:
    """Predict test rows from each user's taste for the genres of an item, rated before or not.

    A taste is the user's mean deviation on a genre, drawn towards that of all users as if by ``damping`` further
    ratings.  ``test`` needs ``line_id, user_id, item_id``; ``prediction`` is added.  An item without genres gets the
    user's mean.
    """
    users = baseline.user_table(train)
    sums = _with_genres(baseline.normalized_deviations(train, users), catalogue).groupBy("user_id", "genre").agg(
        F.sum("deviation").alias("total"), F.count(F.lit(1)).alias("n")
    )
    common = sums.groupBy("genre").agg((F.sum("total") / F.sum("n")).alias("common"))
    wanted = test.select("line_id", "user_id", "item_id").join(genre_sets(catalogue).select("item_id", "genre_set"), "item_id", "left")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    taste = (zero("total") + damping * zero("common")) / (zero("n") + damping)
    tastes = (
        wanted.select("line_id", "user_id", "item_id", F.explode_outer("genre_set").alias("genre"))
        .join(sums, ["user_id", "genre"], "left")
        .join(common, "genre", "left")
        .groupBy("line_id", "user_id", "item_id")
        .agg(F.coalesce(F.avg(F.when(F.col("genre").isNotNull(), taste)), F.lit(0.0)).alias("d"))
    )
    overall = users.select(F.try_divide(F.sum("rating_sum"), F.sum("n_ratings"))).scalar()
    mean = F.coalesce(F.col("user_mean"), overall)
    return tastes.join(users.select("user_id", "user_mean"), "user_id", "left").select(
        "line_id", "user_id", "item_id", baseline_score(mean, F.col("d")).alias("prediction")
    )

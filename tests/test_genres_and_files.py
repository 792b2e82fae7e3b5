"""Genres, published rating files and title-guided sheets on small built rows."""

import random

import pytest
from pyspark.sql import functions as F

from ratewise.operators import genres
from ratewise.plans import event_log
from ratewise.sources import rating_lines as rl
from ratewise.sources import rating_sheets as rs
from ratewise.sources.event_log import rating_periods
from rating_tables import ratings_df

CATALOGUE = "item_id BIGINT, title STRING, genres ARRAY<STRING>"


@pytest.fixture()
def catalogue(spark):
    return spark.createDataFrame(
        [(1, "A", ["x", "x", None, "y"]), (2, "B", []), (3, "C", None), (4, "D", [None]), (5, "E", ["x", ""]), (6, "F", ["z"])], CATALOGUE
    )


def test_a_genre_counts_once_for_each_rating(spark, catalogue):
    ratings = ratings_df(spark, [(1, 1, 5), (1, 2, 1), (1, 5, 3), (1, 99, 3), (2, 3, 4)])
    got = {(r.user_id, r.genre): (r.n_ratings, r.mean_deviation) for r in genres.user_genre_profiles(ratings, catalogue).collect()}
    assert got == {(1, "x"): (2, 0.5), (1, "y"): (1, 1.0), (1, ""): (1, 0.0)}


def test_charts_list_an_item_once_for_each_genre(spark, catalogue):
    ratings = ratings_df(spark, [(1, 1, 5), (2, 1, 5), (1, 5, 5), (2, 5, 5), (3, 99, 1)])
    rows = genres.genre_charts(ratings, catalogue, k=1).collect()
    assert sorted((r.genre, r["rank"], r.item_id, r.n_ratings) for r in rows) == [("", 1, 5, 2), ("x", 1, 1, 2), ("y", 1, 1, 2)]


def test_unrated_items_get_the_users_taste(spark, catalogue):
    train = ratings_df(spark, [(1, 1, 5), (1, 2, 1), (2, 1, 4), (2, 2, 5)])
    test = spark.createDataFrame([(1, 1, 5, 1.0), (2, 1, 5, 5.0), (3, 1, 3, 2.0), (4, 9, 6, 2.0)], "line_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE")
    got = {r.line_id: r.prediction for r in genres.predict_from_genres(train, test, catalogue).collect()}
    common = (1 + (4 - 4.5) / 3.5) / 2
    taste = (1 + 10 * common) / 11 / 2  # the other genre of the item has no ratings
    assert got == pytest.approx({1: 3 + 2 * taste, 2: 3 + 2 * taste, 3: 3.0, 4: 3.75})


def test_published_files_read_back_as_the_current_ratings(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    lines = event_log.export_rating_files(spark, data, scratch)
    published = spark.read.text(f"{scratch}/files")  # the folder of each file names it
    assert published.groupBy("file").count().count() == 2
    parsed = rl.read_ratings(published.select(F.lit(0).cast("long").alias("line_id"), "file", F.col("value").alias("line")), strict=True)
    current = event_log.current(spark, data).select("user_id", "item_id", "rating")
    assert sorted(map(tuple, parsed.select("user_id", "item_id", "rating").collect())) == sorted(map(tuple, current.collect()))
    for file in ("base", "test"):
        in_order = [r.value for r in spark.read.text(f"{scratch}/files/file={file}").coalesce(1).collect()]
        numbered = lines.where(F.col("file") == file).orderBy("line_no").collect()
        assert [r.line_no for r in numbered] == list(range(1, len(numbered) + 1))
        assert [r.line for r in numbered] == in_order


def test_ratings_are_written_as_the_shortest_decimal(spark):
    draw = random.Random(2)
    values = [1.0, 4.5, 5.0, 3.1, 2.675, 1 / 3 + 1] + [draw.uniform(1, 5) for _ in range(2000)]
    rows = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    lines = rl.format_ratings(rows.withColumn("rated_at", F.timestamp_micros(F.lit(-1)))).orderBy("item_id").collect()
    assert [r.line.split("\t")[2:] for r in lines] == [[repr(v).removesuffix(".0"), "-1"] for v in values]


def test_titles_guide_the_reading_of_sheet_lines(spark):
    titles = [(5, " Name, The (1990) "), (6, "Go"), (7, ""), (8, "a,b,")]
    lines = {  # line: item, title, rating, repaired; or the reason for its rejection
        "5,Name, The (1990),4": (5, "Name, The (1990)", 4.0, True),
        " 5 , Name, The (1990) ,\r": (5, "Name, The (1990)", None, True),
        "5,Name, The (1990)": (5, "Name, The (1990)", None, True),
        "5,Name, The (1990),,4.5,": (5, "Name, The (1990)", 4.5, True),
        "5,Name, The (1990),five": rs.REASON_RATING,
        "5,Name, The (1990),7": rs.REASON_RANGE,
        "5,Name, The (1990)s,4": (5, "Name", None, False),
        "5,name,4": (5, "name", 4.0, False),
        "6,Go,3": (6, "Go", 3.0, False),
        "6,Go, ": (6, "Go", None, True),
        "6,Gone,3": (6, "Gone", 3.0, False),
        "7,,2": (7, "", 2.0, False),
        "8,a,b,,2": (8, "a,b,", 2.0, True),
        "9,Other,5": (9, "Other", 5.0, False),
        "x,Go,5": rs.REASON_ITEM,
        "": rs.REASON_ITEM,
        "6": (6, None, None, False),
    }
    sheets = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "user_id BIGINT, line_no INT, line STRING")
    rows = rs.parse_by_title(sheets, spark.createDataFrame(titles, "item_id BIGINT, title STRING")).collect()
    assert {r.line: r.reason or (r.item_id, r.title, r.rating, r.repaired) for r in rows} == lines


def test_a_cleared_rating_ends_its_period(spark):
    at = lambda d: f"2025-01-{d:02} 00:00:00"
    log = [(1, 1, 4.0, 1, 1), (1, 1, 4.0, 1, 2), (1, 1, None, 3, 3), (1, 1, 4.0, 5, 5), (1, 1, 4.0, 7, 7), (1, 1, 9.0, 8, 8), (1, 1, 2.0, 7, 6), (2, 1, None, 1, 1)]
    events = spark.createDataFrame([(u, i, r, at(a), at(b)) for u, i, r, a, b in log], "user_id BIGINT, item_id BIGINT, rating DOUBLE, a STRING, b STRING")
    events = events.select("user_id", "item_id", "rating", F.to_timestamp("a").alias("rated_at"), F.to_timestamp("b").alias("received_at"))
    got = [(r.rating, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rating_periods(events).orderBy("valid_from").collect()]
    assert got == [(4.0, 1, 3), (4.0, 5, 7), (4.0, 7, None)]

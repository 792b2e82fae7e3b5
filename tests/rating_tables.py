"""Small ratings tables for tests."""


def ratings_df(spark, rows):
    return spark.createDataFrame(
        [(int(u), int(i), float(r)) for u, i, r in rows], "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )

import pytest

DOCS = "doc_id BIGINT, text STRING, word STRING, count INT, quality STRING, rank INT"


@pytest.fixture()
def corpus(spark):
    """Documents from (doc_id, text) pairs, with extra columns that share names with the operators' own."""
    return lambda rows: spark.createDataFrame([(i, t, "w", 1, "q", 2) for i, t in rows], DOCS)


@pytest.fixture()
def odd_rows():
    """Made-up rows: nulls, blank and long texts, repeated rows and repeated ids."""
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one two three four"), (4, "one two three four"), (4, "another text"),
            (None, "one two three four"), (5, long_text), (6, "ÀÉ ß ﬁ é 日本語  x"), (7, "It's 42, OK. #a|b")]

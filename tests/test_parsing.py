"""Parsing rules of the tab-separated exports and the comma-separated rating sheets."""

import pytest

from ratewise.sources import rating_lines as rl
from ratewise.sources import rating_sheets as rs


def lines_df(spark, lines, file="base"):
    return spark.createDataFrame(
        [(n, file, line) for n, line in enumerate(lines)], "line_id BIGINT, file STRING, line STRING"
    )


def sheet_df(spark, lines, user=7):
    return spark.createDataFrame(
        [(user, n + 1, line) for n, line in enumerate(lines)], "user_id BIGINT, line_no INT, line STRING"
    )


RATING_CASES = [
    ("1\t2\t3\t99", (1, 2, 3.0)),
    (" 1 \t2\t4.5", (1, 2, 4.5)),
    ("\t1\t2", None),
    ("1\t2", None),
    ("x\t2\t4", None),
    ("1.5\t2\t4", None),
    ("", None),
    ("user id\titem id\trating\ttimestamp", None),
    ("22,420,3,1773141962", None),
    ("285\t668\t4.0\t1728229098", (285, 668, 4.0)),
    ("336\t432\t3\t1794813246\tfree text after the fourth field\twith\ttabs", (336, 432, 3.0)),
    ("+7\t-3\t2e0", (7, -3, 2.0)),
    ("1\t2\tfive", None),
    ("1\t2\tNaN", None),
    ("99999999999999999999\t1\t3", None),
    ("\r1\t2\t3\r", (1, 2, 3.0)),
]


@pytest.mark.parametrize("line,expected", RATING_CASES)
def test_rating_line(spark, line, expected):
    rows = rl.read_ratings(lines_df(spark, [line])).collect()
    if expected is None:
        assert rows == []
        assert rl.quarantine(lines_df(spark, [line])).count() == 1
    else:
        assert [(r.user_id, r.item_id, r.rating) for r in rows] == [expected]


def test_rated_at_and_repeats(spark):
    df = lines_df(spark, ["1\t2\t3\t86400", "1\t2\t3\t86400", "1\t2\t3\tlater", "1\t2\t3"])
    rows = rl.read_ratings(df, keep_time=True).orderBy("line_id").collect()
    assert len(rows) == 4
    assert str(rows[0].rated_at) == "1970-01-02 00:00:00"
    assert rows[2].rated_at is None and rows[3].rated_at is None


def test_strict_fails_on_any_bad_line(spark):
    df = lines_df(spark, ["1\t2\t3", "bad line"])
    with pytest.raises(Exception, match="invalid rating line"):
        rl.read_ratings(df, strict=True).collect()
    assert rl.read_ratings(lines_df(spark, ["1\t2\t3"]), strict=True).count() == 1


def test_row_count_check(spark):
    df = rl.read_ratings(lines_df(spark, ["1\t2\t3", "1\t3\t4", "bad"]))
    row = rl.row_count_check(df, "base", 2).first()
    assert (row.file, row.n_rows, row.expected, row.ok) == ("base", 2, 2, True)
    assert rl.row_count_check(df, "base").first().ok is None
    assert rl.row_count_check(df, "base", 3).first().ok is False
    with pytest.raises(Exception, match="expected 3 valid rows"):
        rl.row_count_check(df, "base", 3, enforce=True).collect()


SHEET_CASES = [
    ("1,Alpha,5", (1, "Alpha", 5.0)),
    ("1,Alpha,5,", (1, "Alpha", 5.0)),
    ("1,Alpha,", (1, "Alpha", None)),
    ("1,Alpha", (1, "Alpha", None)),
    ("1", (1, None, None)),
    ("1,Alpha, ", "rejected"),
    ("1,Alpha, The,", "rejected"),
    ("1,Alpha, The,5", (1, "Alpha", None)),
    ("1,Alpha,4.5", (1, "Alpha", 4.5)),
    ("1,Alpha,five", "rejected"),
    ("1,Alpha,7", "rejected"),
    ("1,Alpha,0", "rejected"),
    ("1,Alpha,-", "rejected"),
    ("x1,Alpha,", "rejected"),
    (" 177, Qunimka Usttho ,1 ", (177, "Qunimka Usttho", 1.0)),
    ("181,Belfa (1926),\r", "rejected"),
    ("150,Title (1983),4,", (150, "Title (1983)", 4.0)),
    ("12,Émile 東京,,,", (12, "Émile 東京", None)),
]


@pytest.mark.parametrize("line,expected", SHEET_CASES)
def test_sheet_line(spark, line, expected):
    rows = rs.read_sheet(sheet_df(spark, [line])).collect()
    if expected == "rejected":
        assert rows == []
        assert rs.sheet_quarantine(sheet_df(spark, [line])).count() == 1
    else:
        assert [(r.item_id, r.title, r.rating) for r in rows] == [expected]


def test_sheet_views(spark):
    sheet = rs.read_sheet(sheet_df(spark, ["1,A,", "2,B,4", "1,A again,3", "3,C,", "3,C2,", "bad,,"]))
    assert sorted(tuple(r) for r in rs.sheet_ratings(sheet).collect()) == [(7, 1, 3.0), (7, 2, 4.0)]
    assert sorted(tuple(r) for r in rs.sheet_candidates(sheet).collect()) == [(7, 1), (7, 3), (7, 3)]
    first = {r.item_id: r.title for r in rs.distinct_candidates(sheet).collect()}
    assert first == {1: "A", 3: "C"}


def test_sheet_quality_counts_every_kind_of_line(spark):
    lines = [
        "1,A,4",                # rated
        "2,B,",                 # candidate (trailing comma dropped)
        "3,Name, The (1990),",  # comma in title: three fields, rating "The"
        "4,Name, The (1990),4",  # four fields: candidate titled "Name"
        "5,C, ",                # blank rating after trimming
        "6,D,9",                # out of range
        "x7,E,3",               # bad item id
        "",                     # empty line: bad item id
    ]
    df = sheet_df(spark, lines).unionByName(sheet_df(spark, ["1,A,5"], user=8))
    got = {r.user_id: r.asDict() for r in rs.sheet_quality(df).collect()}
    assert got[7] == {
        "user_id": 7, "n_lines": 8, "n_rated": 1, "n_candidates": 2, "n_rejected": 5,
        "rejected_item_id": 2, "rejected_blank_rating": 1, "rejected_not_a_number": 1, "rejected_out_of_range": 1,
    }
    assert got[8]["n_rated"] == 1 and got[8]["n_rejected"] == 0

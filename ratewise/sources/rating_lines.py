"""Tab-separated rating exports: ``user<TAB>item<TAB>rating[<TAB>epoch seconds ...]``.

The input is a DataFrame of raw lines (``line_id``, ``file``, ``line``), one
row per line as the exports deliver them.  Parsing is a few projections: a
bounded ``split`` (fields after the fourth stay in one piece and are never
looked at), an edge trim of characters up to U+0020, regex validation and
``try_cast``.  A line that is not a rating gets a ``reason`` instead of
values; ``read_ratings`` keeps the good rows and ``quarantine`` the others.
Everything runs inside whole-stage generated code, one pass per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import is_decimal_text, is_integer_text, strip_controls

# Names of the two export files in the ``file`` column.
BASE_FILE = "base"
TEST_FILE = "test"

# Why a line was rejected.
REASON_EMPTY = "empty line"
REASON_FIELDS = "fewer than three tab-separated fields"
REASON_USER = "user id is not an integer"
REASON_ITEM = "item id is not an integer"
REASON_RATING = "rating is not a number"

# Epoch seconds that a Spark timestamp can hold (years 1 to 9999).
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; valid lines get typed values, others a ``reason``.

    Returns ``line_id, file, line, user_id, item_id, rating, rated_at, reason``.
    ``rated_at`` is the fourth field read as whole epoch seconds (UTC) when it
    is an integer, else null; it never makes a line invalid.

    The steps are separate projections (split, trim, cast) so that each
    expression is computed once per line; Catalyst keeps them apart because
    it does not inline a costly expression into several consumers.
    """
    split = lines.select("line_id", "file", "line", F.split(F.col("line"), "\t", 5).alias("_f"))
    fields = split.select(
        "line_id", "file", "line", F.size("_f").alias("_n"),
        *[strip_controls(F.get(F.col("_f"), i)).alias(f"_t{i}") for i in range(4)],
    )
    seconds = F.when(is_integer_text(F.col("_t3")), F.col("_t3").try_cast("bigint"))
    typed = fields.select(
        "line_id", "file", "line", "_n", "_t0",
        F.when(is_integer_text(F.col("_t0")), F.col("_t0").try_cast("bigint")).alias("user_id"),
        F.when(is_integer_text(F.col("_t1")), F.col("_t1").try_cast("bigint")).alias("item_id"),
        F.when(is_decimal_text(F.col("_t2")), F.col("_t2").try_cast("double")).alias("rating"),
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)).alias(
            "rated_at"
        ),
    )
    reason = (
        F.when((F.col("_n") == 1) & (F.col("_t0") == ""), F.lit(REASON_EMPTY))
        .when(F.col("_n") < 3, F.lit(REASON_FIELDS))
        .when(F.col("user_id").isNull(), F.lit(REASON_USER))
        .when(F.col("item_id").isNull(), F.lit(REASON_ITEM))
        .when(F.col("rating").isNull(), F.lit(REASON_RATING))
    )
    return typed.select(
        "line_id", "file", "line", "user_id", "item_id", "rating", "rated_at", reason.alias("reason")
    )


_RATING_ROW = "struct<line_id:bigint,file:string,user_id:bigint,item_id:bigint,rating:double,rated_at:timestamp>"


def read_ratings(lines: DataFrame, strict: bool = False, keep_time: bool = False,
                 files: list[str] | None = None) -> DataFrame:
    """Valid rating lines as ``line_id, file, user_id, item_id, rating``.

    Invalid lines are dropped, or fail the job when ``strict``.  Repeated lines
    give one row each.  With ``keep_time`` the ``rated_at`` column is kept.
    ``files`` restricts the lines to some export files before parsing (the
    filter reaches the Parquet scan).

    Valid rows are emitted by a generator (``inline`` of a zero- or one-row
    array) rather than a filter, so no predicate is pushed back into the
    parsing projections to evaluate them a second time.
    """
    if files is not None:
        lines = lines.where(F.col("file").isin(list(files)))
    parsed = parse_rating_lines(lines)
    row = F.struct("line_id", "file", "user_id", "item_id", "rating", "rated_at")
    if strict:
        message = F.concat(
            F.lit("invalid rating line "), F.col("line_id").cast("string"), F.lit(" in file "),
            F.coalesce(F.col("file"), F.lit("?")), F.lit(": "), F.col("reason"),
        )
        otherwise = F.when(F.raise_error(message).isNull(), F.array().cast(f"array<{_RATING_ROW}>"))
    else:
        otherwise = F.array().cast(f"array<{_RATING_ROW}>")
    rows = parsed.select(F.inline(F.when(F.col("reason").isNull(), F.array(row)).otherwise(otherwise)))
    cols = ["line_id", "file", "user_id", "item_id", "rating"]
    if keep_time:
        cols.append("rated_at")
    return rows.select(*cols)


def format_ratings(ratings: DataFrame) -> DataFrame:
    """``ratings`` with a column ``line``: user, item, rating and epoch seconds (rounded down), joined by tabs.

    A whole rating has no decimal point, any other is the shortest decimal that reads back as the same number.
    """
    r = F.col("rating")
    text = F.when(r == F.floor(r), r.cast("bigint").cast("string")).otherwise(r.cast("string"))
    return ratings.withColumn("line", F.concat_ws("\t", "user_id", "item_id", text, F.unix_seconds("rated_at")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines as ``line_id, file, line, reason``."""
    return (
        parse_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file", "line", "reason")
    )


def split_files(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training (``base``) and held-out (``test``) rows of parsed exports."""
    return (
        ratings.where(F.col("file") == BASE_FILE),
        ratings.where(F.col("file") == TEST_FILE),
    )


def row_count_check(
    ratings: DataFrame, file: str, expected: int | None = None, enforce: bool = False
) -> DataFrame:
    """One row ``file, n_rows, expected, ok`` for the valid rows of one file.

    Counting a projection of the typed columns makes Spark parse every line;
    a bare ``count()`` of the raw lines would validate nothing.  With
    ``enforce`` a mismatch fails the job when the row is computed.
    """
    counted = ratings.where(F.col("file") == file).agg(
        F.count(F.col("rating")).alias("n_rows")
    )
    exp = F.lit(expected).cast("bigint")
    result = counted.select(
        F.lit(file).alias("file"),
        F.col("n_rows"),
        exp.alias("expected"),
        (F.col("n_rows") == exp).alias("ok"),
    )
    if enforce and expected is not None:
        result = result.where(
            F.when(F.col("ok"), F.lit(True)).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit(f"file {file}: expected {expected} valid rows, found "),
                        F.col("n_rows").cast("string"),
                    )
                ).cast("boolean")
            )
        )
    return result

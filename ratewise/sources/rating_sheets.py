"""Rating sheets: comma-separated ``item_id,title,rating`` lines filled in by new users.

A blank rating marks an unrated item, a candidate to recommend.  The format
has no quoting, and its historical reader relied on a split that drops
trailing empty fields, so the rules are:

* remove all trailing commas (at the very end of the line), split on commas, trim every field of
  characters up to U+0020;
* exactly three fields: a rated line, the third field must be a number in
  [1, 5];
* any other count: a candidate, title = second field (or null);
* the first field must be an integer item id.

So a comma inside a title shifts the fields: ``5,Name, The (1990),`` is a
rated line whose rating is ``The`` (rejected), and ``5,Name, The (1990),4``
has four fields and is a candidate titled ``Name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.scores import HIGH, LOW
from ratewise.functions.text import EDGE_CONTROLS, is_decimal_text, is_integer_text, strip_controls

REASON_ITEM = "item id is not an integer"
REASON_BLANK = "rated line with a blank rating"
REASON_RATING = "rating is not a number"
REASON_RANGE = "rating outside 1 to 5"


def parse_sheet_lines(sheets: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Parse every sheet line of ``user_id, line_no, line``.

    Returns ``user_id, line_no, line, item_id, title, rating, rated, reason``;
    ``reason`` is null for an accepted line, ``rated`` tells rated lines from
    candidates.  Split, trim and cast are separate projections so each is
    computed once per line.
    """
    split = sheets.select(
        "user_id", "line_no", "line",
        F.split(F.regexp_replace(F.col("line"), r",+\z", ""), ",", -1).alias("_f"),
    )
    fields = split.select(
        "user_id", "line_no", "line",
        (F.size("_f") == 3).alias("rated"),
        *[strip_controls(F.get(F.col("_f"), i)).alias(n) for i, n in enumerate(("_item", "title", "_third"))],
    )
    typed = fields.select(
        "user_id", "line_no", "line", "rated", "title", "_third",
        F.when(is_integer_text(F.col("_item")), F.col("_item").try_cast("bigint")).alias("item_id"),
        F.when(F.col("rated") & is_decimal_text(F.col("_third")), F.col("_third").try_cast("double")).alias(
            "rating"
        ),
    )
    reason = (
        F.when(F.col("item_id").isNull(), F.lit(REASON_ITEM))
        .when(F.col("rated") & (F.col("_third") == ""), F.lit(REASON_BLANK))
        .when(F.col("rated") & F.col("rating").isNull(), F.lit(REASON_RATING))
        .when(
            F.col("rated") & ((F.col("rating") < lo) | (F.col("rating") > hi)),
            F.lit(REASON_RANGE),
        )
    )
    return typed.select("user_id", "line_no", "line", "item_id", "title", "rating", "rated", reason.alias("reason"))


def parse_by_title(sheets: DataFrame, catalogue: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Parse sheet lines with the help of the catalogue's titles, so commas in titles do no harm.

    A line whose first field is the id of a catalogue item (``item_id, title``; each id once) and whose text goes
    on with that item's exact title is read by it: what follows the title, apart from commas and edge controls, is
    the rating, and nothing makes a candidate.  Every other line reads as in :func:`parse_sheet_lines`.

    Returns ``user_id, line_no, line, item_id, title, rating, repaired, reason``; ``reason`` is null for an accepted
    line, and ``repaired`` tells that the plain format rejects it or gives another title or rating.
    """
    comma = F.instr("line", ",")
    head = strip_controls(F.when(comma > 0, F.substring("line", F.lit(1), comma - 1)))
    lines = parse_sheet_lines(sheets, lo, hi).select(
        "*",
        F.when(is_integer_text(head), head.try_cast("bigint")).alias("_id"),
        strip_controls(F.substring("line", comma + 1, F.length("line"))).alias("_body"),
    )
    titles = catalogue.select(F.col("item_id").alias("_id"), strip_controls(F.col("title")).alias("_title"))
    rest = F.substring("_body", F.length("_title") + 1, F.length("_body"))
    matched = lines.join(titles, "_id", "left").withColumn("_rest", F.when(F.startswith("_body", "_title"), rest))
    by_title = F.coalesce(F.col("_rest").rlike(r"^[\x00-\x20]*(,|\z)"), F.lit(False))
    stated = F.trim("_rest", F.lit("," + EDGE_CONTROLS))
    read = matched.select(
        "*", by_title.alias("_by_title"), stated.alias("_stated"), F.when(is_decimal_text(stated), stated.try_cast("double")).alias("_rating")
    )
    wrong = (
        F.when(F.col("_stated") == "", None)
        .when(F.col("_rating").isNull(), F.lit(REASON_RATING))
        .when((F.col("_rating") < lo) | (F.col("_rating") > hi), F.lit(REASON_RANGE))
    )
    pick = lambda found, plain: F.when(F.col("_by_title"), found).otherwise(F.col(plain)).alias(plain)
    same = F.col("reason").isNull() & F.col("title").eqNullSafe(F.col("_title")) & F.col("rating").eqNullSafe(F.col("_rating"))
    return read.select(
        "user_id", "line_no", "line", pick(F.col("_id"), "item_id"), pick(F.col("_title"), "title"), pick(F.col("_rating"), "rating"),
        (F.col("_by_title") & wrong.isNull() & ~same).alias("repaired"), pick(wrong, "reason"),
    )


# Report columns counting each rejection reason.
REASON_COLUMNS = (
    ("rejected_item_id", REASON_ITEM),
    ("rejected_blank_rating", REASON_BLANK),
    ("rejected_not_a_number", REASON_RATING),
    ("rejected_out_of_range", REASON_RANGE),
)


def sheet_quality(sheets: DataFrame, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Per sheet user: lines, accepted rated lines, accepted candidates, rejected lines and each reason.

    ``user_id, n_lines, n_rated, n_candidates, n_rejected`` and one count per
    rejection reason.  It tells which sheets a reader filled in badly (blank
    or non-numeric ratings) and which ones the sheet format itself broke
    (titles with commas shift the fields).  One aggregation by user.
    """
    parsed = parse_sheet_lines(sheets, lo, hi)
    ok = F.col("reason").isNull()
    return parsed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok & F.col("rated")).alias("n_rated"),
        F.count_if(ok & ~F.col("rated")).alias("n_candidates"),
        F.count_if(~ok).alias("n_rejected"),
        *[F.count_if(F.col("reason") == F.lit(reason)).alias(name) for name, reason in REASON_COLUMNS],
    )


_SHEET_ROW = "struct<user_id:bigint,line_no:int,item_id:bigint,title:string,rating:double>"


def read_sheet(sheets: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted sheet lines as ``user_id, line_no, item_id, title, rating``.

    ``rating`` is null for a candidate line.  Rejected lines give no row, or
    fail the job when ``strict``.  Repeated lines are kept.  Accepted rows
    come out of a generator rather than a filter, so the parsing projections
    are evaluated once.
    """
    parsed = parse_sheet_lines(sheets)
    empty = F.array().cast(f"array<{_SHEET_ROW}>")
    if strict:
        message = F.concat(
            F.lit("invalid sheet line "), F.col("line_no").cast("string"), F.lit(" of user "),
            F.col("user_id").cast("string"), F.lit(": "), F.col("reason"),
        )
        otherwise = F.when(F.raise_error(message).isNull(), empty)
    else:
        otherwise = empty
    row = F.struct("user_id", "line_no", "item_id", "title", "rating")
    return parsed.select(F.inline(F.when(F.col("reason").isNull(), F.array(row)).otherwise(otherwise)))


def sheet_quarantine(sheets: DataFrame) -> DataFrame:
    """Rejected sheet lines as ``user_id, line_no, line, reason``."""
    return (
        parse_sheet_lines(sheets)
        .where(F.col("reason").isNotNull())
        .select("user_id", "line_no", "line", "reason")
    )


def sheet_ratings(sheet: DataFrame) -> DataFrame:
    """Rated lines of parsed sheets as ratings ``user_id, item_id, rating``."""
    return sheet.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


def sheet_candidates(sheet: DataFrame) -> DataFrame:
    """Candidate (unrated) lines of parsed sheets as pairs ``user_id, item_id``.

    A candidate line for an item that another line of the same sheet rates
    still gives a pair.
    """
    return sheet.where(F.col("rating").isNull()).select("user_id", "item_id")


def candidate_titles(sheet: DataFrame) -> DataFrame:
    """Title written on each candidate line: ``user_id, item_id, title``."""
    return sheet.where(F.col("rating").isNull()).select("user_id", "item_id", "title")


def distinct_candidates(sheet: DataFrame) -> DataFrame:
    """One row per (user, candidate item) with the title of its first candidate line.

    ``min_by`` keeps this a single aggregation keyed by (user, item); a sheet
    holds a bounded number of lines, so no group is large.
    """
    return (
        sheet.where(F.col("rating").isNull())
        .groupBy("user_id", "item_id")
        .agg(F.min_by(F.col("title"), F.col("line_no")).alias("title"))
    )

"""Whole jobs that read raw inputs, validate them and write their results.

Raw text is parsed exactly once: every line, with its typed values or its
rejection reason, is written in one pass to a Parquet table partitioned by
``accepted``.  The typed table and the quarantine are the two partitions of
that table, and later steps read only the columns and the partition they
need.  Reports are written as JSON Lines with nulls kept.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ratewise.operators import baseline, evaluation, recommend, splits, stats, timing
from ratewise.sources import rating_lines as rl
from ratewise.sources import rating_sheets as rs
from ratewise.sources.reports import read_json_report, write_json_report

STATISTICS_COLUMNS = [
    "n_ratings",
    "n_rejected",
    "global_mean",
    "min_user_mean",
    "max_user_mean",
    "avg_user_mean",
    "share_close_users",
    "all_close_users",
    "min_item_mean",
    "max_item_mean",
    "avg_item_mean",
    "share_close_items",
    "all_close_items",
]


def _write_split(parsed: DataFrame, path: str):
    """Write parsed lines partitioned by ``accepted``; returns the schema to read them back with."""
    table = parsed.withColumn("accepted", F.col("reason").isNull())
    table.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    return table.schema


def _read_split(spark: SparkSession, path: str, schema, accepted: bool | None = None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    if accepted is None:
        return df
    return df.where(F.col("accepted") == F.lit(accepted)).drop("accepted")


def ingest_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse both export files once and write typed rows and quarantine.

    Writes ``{out_dir}/lines/run=<id>`` (partitioned by ``accepted``), so a job
    can run again in the folder of an earlier or stopped run.  Returns
    ``ratings`` (typed valid rows: ``line_id, file, user_id, item_id, rating,
    rated_at``), ``quarantine`` (``line_id, file, line, reason``) and
    ``counts`` (``file, n_valid, n_rejected``), all read back from storage.
    """
    path = f"{out_dir.rstrip('/')}/lines/run={uuid.uuid4().hex[:8]}"
    schema = _write_split(rl.parse_rating_lines(lines), path)
    ratings = _read_split(spark, path, schema, True).select(
        "line_id", "file", "user_id", "item_id", "rating", "rated_at"
    )
    quarantine = _read_split(spark, path, schema, False).select("line_id", "file", "line", "reason")
    counts = (
        _read_split(spark, path, schema)
        .groupBy("file")
        .agg(
            F.count_if(F.col("accepted")).alias("n_valid"),
            F.count_if(~F.col("accepted")).alias("n_rejected"),
        )
    )
    return {"ratings": ratings, "quarantine": quarantine, "counts": counts}


def ingest_sheets(spark: SparkSession, sheets: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse all rating sheets once; write typed sheet rows and the quarantine."""
    path = f"{out_dir.rstrip('/')}/sheets/run={uuid.uuid4().hex[:8]}"
    schema = _write_split(rs.parse_sheet_lines(sheets), path)
    rows = _read_split(spark, path, schema, True).select("user_id", "line_no", "item_id", "title", "rating")
    quarantine = _read_split(spark, path, schema, False).select("user_id", "line_no", "line", "reason")
    return {"sheets": rows, "quarantine": quarantine}


def write_rating_files(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``ratings`` (file, user_id, item_id, rating, rated_at) as tab-separated text files.

    Lines are in order of user and item.  Each file becomes a folder ``{out_dir}/file=<name>`` of parts whose names
    sort in line order, so no task writes, sorts or counts a whole file.  Returns ``file, line_no, line``.
    """
    placed = splits.positions(ratings, "file", ["user_id", "item_id"], few_groups=True)
    # Lines are made where they are written, since they are longer than the values that they are made of.
    in_order = placed.repartitionByRange("file", "_pos").sortWithinPartitions("file", "_pos")
    rl.format_ratings(in_order).select("file", "line").write.partitionBy("file").text(out_dir)
    return rl.format_ratings(placed).select("file", F.col("_pos").alias("line_no"), "line")


def repair_sheets(spark: SparkSession, sheets: DataFrame, catalogue: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Read all rating sheets by the catalogue's titles; write the repaired rows and the quarantine."""
    path = f"{out_dir.rstrip('/')}/sheets/run={uuid.uuid4().hex[:8]}"
    schema = _write_split(rs.parse_by_title(sheets, catalogue), path)
    rows = _read_split(spark, path, schema, True).select("user_id", "line_no", "item_id", "title", "rating", "repaired")
    quarantine = _read_split(spark, path, schema, False).select("user_id", "line_no", "line", "reason")
    return {"sheets": rows, "quarantine": quarantine}


def statistics_report(spark: SparkSession, lines: DataFrame, out_dir: str,
                      expected_rows: dict[str, int] | None = None, overwrite: bool = False) -> DataFrame:
    """The statistics job: parse, validate, summarise, write JSON.

    Writes the parsed lines and quarantine under ``out_dir`` and the
    one-row report as JSON Lines in ``{out_dir}/report``.  With
    ``expected_rows`` (file name to count) the valid-row count of each named
    file is checked and a mismatch fails the job before the report is written.
    """
    ingested = ingest_exports(spark, lines, out_dir)
    ratings = ingested["ratings"]
    if expected_rows:
        for file, n in expected_rows.items():
            rl.row_count_check(ratings, file, n, enforce=True).collect()
    n_rejected = ingested["quarantine"].select(F.count(F.lit(1))).scalar()
    report = stats.statistics_summary(ratings).select(
        "n_ratings", n_rejected.alias("n_rejected"), *STATISTICS_COLUMNS[2:]
    )
    report_path = f"{out_dir.rstrip('/')}/report"
    write_json_report(report, report_path, overwrite=overwrite)
    return read_json_report(spark, report_path, report.schema)


def report_round_trip(spark: SparkSession, report: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a report as JSON Lines and read it back with the same schema."""
    write_json_report(report, path, overwrite=overwrite)
    return read_json_report(spark, path, report.schema)


def evaluation_report(spark: SparkSession, lines: DataFrame, runs: DataFrame | None, out_dir: str,
                      overwrite: bool = False) -> DataFrame:
    """The prediction job: fit on ``base``, score ``test``, MAE and timing per method.

    Rejected lines are quarantined under ``out_dir``.  Every test row must
    get exactly one non-null prediction; otherwise the job fails.  Timing
    statistics come from ``runs`` (a table of measured run durations) and
    are null for a method without runs.
    """
    ingested = ingest_exports(spark, lines, out_dir)
    train, test = rl.split_files(ingested["ratings"])
    model = baseline.fit(train)
    test = test.select("user_id", "item_id", "rating")
    scored = evaluation.scored_methods(test, model, baseline.METHODS)
    n_test = test.select(F.count(F.lit(1))).scalar()
    wide = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(reduce(lambda a, b: a | b, [F.col(f"p_{m}").isNull() for m in baseline.METHODS])).alias(
            "n_missing"
        ),
        *[F.avg(F.abs(F.col("rating") - F.col(f"p_{m}"))).alias(m) for m in baseline.METHODS],
    )
    checked = wide.where(
        F.when((F.col("n_scored") == n_test) & (F.col("n_missing") == 0), F.lit(True)).otherwise(
            F.raise_error(F.lit("some test rows did not get exactly one prediction")).cast("boolean")
        )
    )
    maes = checked.unpivot([], list(baseline.METHODS), "method", "mae").select(
        "method", "mae", n_test.alias("n_test")
    )
    if runs is not None:
        times = timing.method_summary(runs).select(
            "method", "min_us", "max_us", "mean_us", "stddev_us", "ratio_to_global"
        )
        report = maes.join(times, "method", "left")
    else:
        report = maes.select(
            "*",
            *[F.lit(None).cast("double").alias(c) for c in ("min_us", "max_us", "mean_us", "stddev_us",
                                                            "ratio_to_global")],
        )
    report = report.select("method", "mae", "n_test", "min_us", "max_us", "mean_us", "stddev_us",
                           "ratio_to_global")
    return report_round_trip(spark, report, f"{out_dir.rstrip('/')}/report", overwrite)


def recommendation_lists(ratings: DataFrame, sheet: DataFrame, k: int = recommend.TOP_K,
                         exponent: float = recommend.POPULARITY_EXPONENT) -> DataFrame:
    """Plain and adjusted top-k of each sheet user: ``user_id, list, rank, item_id, title, score``."""
    scores = recommend.score_sheets(ratings, sheet)
    plain = recommend.recommend(scores, k).withColumn("list", F.lit("plain"))
    adjusted = recommend.recommend_popular(scores, k, exponent).withColumn("list", F.lit("adjusted"))
    return plain.unionByName(adjusted).select("user_id", "list", "rank", "item_id", "title", "score")


def recommendation_report(spark: SparkSession, lines: DataFrame, sheets: DataFrame, target, out_dir: str,
                          k: int = recommend.TOP_K, overwrite: bool = False) -> DataFrame:
    """The recommendation job for one new user ``target`` (an id or a Column).

    Parses the exports and the target's sheet (rejected lines quarantined
    under ``out_dir``), adds the target's sheet ratings to all ratings and
    writes the plain and popularity-adjusted top-k lists as JSON.
    """
    ingested = ingest_exports(spark, lines, out_dir)
    target_col = target if not isinstance(target, int) else F.lit(target).cast("bigint")
    sheet = ingest_sheets(spark, sheets.where(F.col("user_id") == target_col), out_dir)["sheets"]
    ratings = ingested["ratings"].select("user_id", "item_id", "rating")
    lists = recommendation_lists(ratings, sheet, k).select("list", "rank", "item_id", "title", "score")
    return report_round_trip(spark, lists, f"{out_dir.rstrip('/')}/report", overwrite)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _complete_attempt(spark: SparkSession, parent: str, marker: str = "_SUCCESS") -> str | None:
    """The first attempt folder under ``parent`` that holds ``marker`` (a finished write)."""
    fs, root, jvm = _hadoop_fs(spark, parent)
    if not fs.exists(root):
        return None
    for st in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
            return st.getPath().toString()
    return None


def _complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """All attempt folders with a finished write in the folders that ``pattern`` matches."""
    fs, _, jvm = _hadoop_fs(spark, pattern.rpartition("/")[0])
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{pattern}/*/_SUCCESS"))
    return sorted(st.getPath().getParent().toString() for st in found or ())


# Sheet users scored per resumable batch; a restart redoes at most one batch.
USERS_PER_BATCH = 20_000


def recommend_all_sheets(spark: SparkSession, ratings: DataFrame, sheets: DataFrame, out_dir: str,
                         popular: bool = False, k: int = recommend.TOP_K, batches: int | None = None,
                         users_per_batch: int = USERS_PER_BATCH) -> DataFrame:
    """Top-k recommendations for every sheet user, written so that a restart resumes.

    ``ratings`` are the base ratings; ``sheets`` the raw sheet lines.  The
    base statistics are computed once and written to ``{out_dir}/base``.
    Sheet users are divided into ``batches`` groups by a hash of the user
    id (by default enough groups for ``users_per_batch`` users each, from one
    count of the sheet users); every group is scored and written to its own folder
    ``{out_dir}/recommendations/batch=<b>/<attempt>``.  On a restart, users in
    any completed attempt are skipped, so finished users are neither redone nor
    repeated, also when sheets were added or the number of groups changed.
    Returns ``user_id, rank, item_id, title, score`` read back from storage.
    """
    out_dir = out_dir.rstrip("/")
    stored = _complete_attempt(spark, f"{out_dir}/base", marker="items/_SUCCESS")
    if stored is not None:
        base = recommend.BaseStatistics(spark.read.parquet(f"{stored}/users"), spark.read.parquet(f"{stored}/items"))
    else:
        base = recommend.base_statistics(ratings).write(f"{out_dir}/base/attempt-{uuid.uuid4().hex[:8]}")
    schema = "user_id BIGINT, rank INT, item_id BIGINT, title STRING, score DOUBLE"
    done = _complete_attempts(spark, f"{out_dir}/recommendations/batch=*")
    pending = rs.read_sheet(sheets)
    if done:
        pending = pending.join(spark.read.schema(schema).parquet(*done).select("user_id"), "user_id", "left_anti")
    if batches is None:
        n_users = sheets.select(F.approx_count_distinct("user_id")).first()[0] or 0
        batches = max(1, -(-int(n_users) // users_per_batch))
    # Unfinished users' sheets and own ratings are stored by group once, so a group reads only its part.
    work = f"{out_dir}/pending/{uuid.uuid4().hex[:8]}"
    group = F.pmod(F.xxhash64(F.col("user_id")), F.lit(batches)).cast("int")
    pending.withColumn("group", group).write.partitionBy("group").parquet(f"{work}/sheets")
    own = ratings.join(pending.select("user_id").distinct(), "user_id", "left_semi")
    own.withColumn("group", group).write.partitionBy("group").parquet(f"{work}/ratings")
    part = lambda name, table, b: (
        spark.read.schema(StructType([*table.schema, StructField("group", IntegerType())]))
        .parquet(f"{work}/{name}")
        .where(F.col("group") == b)
        .drop("group")
    )
    open_groups = {r.group for r in rs.sheet_candidates(pending).select(group.alias("group")).distinct().collect()}
    open_groups |= {b for b in range(batches) if not any(f"/batch={b}/" in path for path in done)}
    for b in sorted(open_groups):
        attempt = f"{out_dir}/recommendations/batch={b}/attempt-{uuid.uuid4().hex[:8]}"
        scores = recommend.score_sheets(part("ratings", ratings, b), part("sheets", pending, b), base=base)
        recs = recommend.recommend_popular(scores, k) if popular else recommend.recommend(scores, k)
        recs.write.mode("errorifexists").parquet(attempt)
        done.append(attempt)
    return spark.read.schema(schema).parquet(*done)

"""Incremental upkeep of stored tables: append new feed files, merge daily counts.

Plain Parquet folders have no transactions, so both jobs follow one rule:
write the new data to a folder of its own first, then commit it by
appending one small row set to a log table. Readers only see data that a
log row names. A run that dies before its commit leaves an orphan folder
that nothing reads, and the next run redoes the work under a new id; a run
repeated after its commit finds its work in the log and does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.operators.summaries import DAILY_KEYS, daily_counts, finish_daily
from ledgerlens.sources import feed as feed_ops
from ledgerlens.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA

LOADED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

QUARANTINE_DDL = "feed_row_id bigint, file_name string, line_no int, line string, reason string, run_id string"

APPLIED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_key", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("applied_at", T.TimestampType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _new_run_id() -> str:
    # A letter prefix keeps partition discovery from reading the id as a number.
    return f"run-{uuid.uuid4().hex[:16]}"


# Appending new feed files to the ledger.


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The log of committed loads: one row per loaded file and the run that loaded it."""
    return _read_or_empty(spark, f"{root}/loaded_files", LOADED_FILES_SCHEMA)


def _committed(spark: SparkSession, root: str, folder: str) -> DataFrame | None:
    try:
        parts = spark.read.option("basePath", f"{root}/{folder}").parquet(f"{root}/{folder}")
    except AnalysisException:
        return None
    runs = loaded_files(spark, root).select("run_id").distinct()
    return parts.join(runs, "run_id", "left_semi")


def appended_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of every committed run, in the typed ledger schema."""
    rows = _committed(spark, root, "ledger")
    if rows is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return rows.select(*LEDGER_COLUMNS)


def appended_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines of every committed run, with the run that set them aside."""
    rows = _committed(spark, root, "quarantine")
    if rows is None:
        return spark.createDataFrame([], QUARANTINE_DDL)
    return rows.select("feed_row_id", "file_name", "line_no", "line", "reason", "run_id")


def stage_new_files(spark: SparkSession, feed: DataFrame, root: str) -> tuple[str, DataFrame] | None:
    """Write the ledger rows and quarantined lines of files not loaded before.

    ``feed`` is what this run sees of the delivered lines. Files named in the
    log are skipped whole; of every other file only its first delivery is
    loaded, by the same checks as a full load. New rows are numbered after
    the largest committed ``transaction_id`` in (arrived_at, file_name,
    line_no) order. Returns the run id and the new files' first deliveries,
    to be passed to :func:`commit_run`, or None when there is nothing new.
    Nothing is visible to readers until the run is committed.
    """
    log = loaded_files(spark, root).select("file_name")
    fresh = feed_ops.spread_lines(feed).join(log, "file_name", "left_anti")
    firsts = fresh.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    run_id = _new_run_id()
    run_files = f"{root}/runs/{run_id}/files"
    firsts.write.mode("overwrite").parquet(run_files)
    firsts = spark.read.parquet(run_files)
    if firsts.isEmpty():
        return None

    staging = f"{root}/runs/{run_id}/checked"
    new_lines = fresh.join(firsts, ["file_name", "arrived_at"], "left_semi")
    new_lines.transform(feed_ops.checked_first_lines).write.mode("overwrite").parquet(staging)
    checked = spark.read.parquet(staging)

    offset = appended_ledger(spark, root).agg(F.max("transaction_id")).first()[0] or 0
    numbered = feed_ops.load_lines(checked).withColumn(
        "transaction_id", (F.col("transaction_id") + F.lit(offset)).cast("bigint")
    )
    numbered.select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{root}/ledger/run_id={run_id}")
    feed_ops.quarantine_from_checked(checked).write.mode("overwrite").parquet(
        f"{root}/quarantine/run_id={run_id}"
    )
    return run_id, firsts


def commit_run(run_id: str, files: DataFrame, root: str) -> None:
    """Record the run's files in the log, which makes its rows visible."""
    files.select(
        "file_name", "arrived_at", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("loaded_at")
    ).write.mode("append").parquet(f"{root}/loaded_files")


def append_new_files(spark: SparkSession, feed: DataFrame, root: str) -> int:
    """Load the files of ``feed`` that no earlier run loaded; return how many files.

    Repeated runs over a growing feed give the same ledger as one full load.
    """
    staged = stage_new_files(spark, feed, root)
    if staged is None:
        return 0
    run_id, files = staged
    commit_run(run_id, files, root)
    return files.count()


# Merging batches into the stored daily summary.


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, f"{root}/applied_batches", APPLIED_BATCHES_SCHEMA)


def current_daily_summary(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored daily summary named by the latest log row, or None before any batch."""
    latest = applied_batches(spark, root).orderBy(F.col("version").desc()).select("path").first()
    if latest is None:
        return None
    return spark.read.parquet(latest["path"])


def merge_daily_batch(spark: SparkSession, batch: DataFrame, root: str, batch_key: str) -> bool:
    """Merge one batch of ledger rows into the stored daily summary by key.

    The batch is summarised by day, format and currency pair, stacked with
    the stored counts, and summed per key; grouping puts null keys with
    null keys. Legitimate count and rate are recomputed from the summed
    counts. The merged table goes to a new version folder and the log row
    that names it is the commit. Returns False when ``batch_key`` is
    already in the log, in which case nothing changes.
    """
    log = applied_batches(spark, root)
    if not log.where(F.col("batch_key") == batch_key).isEmpty():
        return False
    last = log.agg(F.max("version")).first()[0]
    version = (last or 0) + 1

    counts = daily_counts(batch)
    stored = current_daily_summary(spark, root)
    if stored is not None:
        counts = counts.unionByName(stored.select(*counts.columns))
    merged = finish_daily(
        counts.groupBy(*DAILY_KEYS).agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("suspicious_count").alias("suspicious_count"),
            F.sum("total_volume_usd").alias("total_volume_usd"),
            F.sum("suspicious_volume_usd").alias("suspicious_volume_usd"),
        )
    )
    path = f"{root}/daily_summary/version={version}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(batch_key, version, path)], "batch_key string, version bigint, path string").select(
        "*", F.current_timestamp().alias("applied_at")
    ).write.mode("append").parquet(f"{root}/applied_batches")
    return True

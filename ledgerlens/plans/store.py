"""Store, audit and export the seven summary tables, and the full reporting run.

Tables are Parquet folders under a root the caller names; each rebuild
replaces a table whole with Spark's overwrite mode. Row counts are always
taken by reading the stored table back, so they audit what is on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.summaries import (
    account_risk,
    bank_risk,
    currency_pair_risk,
    daily_summary,
    hourly_heatmap,
    payment_format_risk,
    suspicious_transactions,
)
from ledgerlens.sources import feed as feed_ops

# Stored name of each summary table and the operator that builds it.
SUMMARY_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_summary_cache": daily_summary,
    "payment_format_cache": payment_format_risk,
    "bank_risk_cache": bank_risk,
    "account_risk_cache": account_risk,
    "hourly_heatmap_cache": hourly_heatmap,
    "suspicious_transactions_cache": suspicious_transactions,
    "currency_pair_cache": currency_pair_risk,
}


def _counts(spark: SparkSession, counts: dict[str, int], name_col: str) -> DataFrame:
    return spark.createDataFrame(
        [(k, int(v)) for k, v in sorted(counts.items())], f"{name_col} string, rows bigint"
    )


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def rebuild_summary_tables(spark: SparkSession, tx: DataFrame, root: str) -> DataFrame:
    """Build and store the seven summaries under ``root``, replacing earlier versions.

    Returns ``cache_table``, ``rows`` per table, counted from the stored copy.
    """
    for name, build in SUMMARY_TABLES.items():
        write_table(build(tx), f"{root}/{name}")
    return summary_row_counts(spark, root)


def read_summaries(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in SUMMARY_TABLES}


def summary_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored summary table, by name."""
    counts = {name: df.count() for name, df in read_summaries(spark, root).items()}
    return _counts(spark, counts, "cache_table")


# CSV layout for the reporting tool: UTF-8, one header line, RFC 4180 quoting
# (quotes doubled), empty fields for nulls, ISO dates and second-precision times.
# White space at the edges of a value is part of it and is written and read as it is.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_summary_csv(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table as a headed CSV folder under ``out_root``, replacing earlier exports.

    Returns ``cache_table``, ``rows``: data lines written, counted by reading
    each export back with its header.
    """
    counts = {}
    for name, df in tables.items():
        path = f"{out_root}/{name}"
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        counts[name] = read_export(spark, path).count()
    return _counts(spark, counts, "cache_table")


def read_export(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def ingest_to_tables(spark: SparkSession, feed: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Load the feed into ``root/ledger`` and ``root/quarantine``, both replaced whole.

    The checked lines are written once to a staging folder first, so the
    two outputs are cut from one parse of the feed and do not recompute it.
    """
    checked = feed_ops.checked_first_lines(feed_ops.spread_lines(feed))
    write_table(checked, f"{root}/_checked")
    checked = spark.read.parquet(f"{root}/_checked")
    write_table(feed_ops.ledger_from_checked(checked), f"{root}/ledger")
    write_table(feed_ops.quarantine_from_checked(checked), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/ledger"), spark.read.parquet(f"{root}/quarantine")


def refresh_reporting(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Feed → ledger and quarantine → seven summaries → CSV exports, all under ``root``.

    Returns one row per written object (``ledger``, ``quarantine`` and the
    seven summaries) with its row count read back from storage.
    """
    ledger, quarantine = ingest_to_tables(spark, feed, root)
    rebuild_summary_tables(spark, ledger, f"{root}/summaries")
    summaries = read_summaries(spark, f"{root}/summaries")
    exported = export_summary_csv(spark, summaries, f"{root}/exports")
    objects = {row["cache_table"]: row["rows"] for row in exported.collect()}
    objects["ledger"] = ledger.count()
    objects["quarantine"] = quarantine.count()
    return _counts(spark, objects, "object")

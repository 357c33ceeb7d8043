"""Readers for the four tables of a transfer-monitoring deployment.

``ledger``: typed transfers. ``transfer_feed``: raw delivered CSV lines.
``case_requests``: investigation requests. ``bank_directory``: bank master data.
Each reader takes the folder that holds ``<name>.parquet``; nothing is read
until an action runs, so filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.session import table_path

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_ts", T.TimestampNTZType()),
        T.StructField("from_bank", T.StringType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("to_bank", T.StringType()),
        T.StructField("to_account", T.StringType()),
        T.StructField("amount_received", T.DecimalType(18, 2)),
        T.StructField("receiving_currency", T.StringType()),
        T.StructField("amount_paid", T.DecimalType(18, 2)),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("payment_format", T.StringType()),
        T.StructField("is_laundering", T.BooleanType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_row_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

CASE_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("bank", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("opened_at", T.TimestampNTZType()),
        T.StructField("team", T.StringType()),
    ]
)

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("bank_id", T.StringType()),
        T.StructField("bank_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "ledger", LEDGER_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "transfer_feed", FEED_SCHEMA)


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "case_requests", CASE_SCHEMA)


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "bank_directory", DIRECTORY_SCHEMA)

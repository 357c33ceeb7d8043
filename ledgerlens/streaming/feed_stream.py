"""Ingest delivered transfer lines as a stream into the typed ledger.

Lines arrive in delivery order. Each micro-batch is handled by
:func:`ingest_batch_writer`:

1. every delivery (file name, arrival time) seen in the batch is checked
   against the registry of files already taken; the first delivery of a new
   file is registered together with whether its header line is right;
2. lines of registered deliveries are typed exactly as the batch load does;
   lines of any later delivery of a known file are dropped;
3. loaded rows and quarantined lines are written under ``batch_id=<n>`` of
   their tables, overwriting that one partition.

The registry is written under the same batch number and each batch reads
only entries from earlier batches, so a batch replayed after a failure
makes the same decisions and rewrites the same rows: every line lands
exactly once. A row's ``transaction_id`` is its feed row id, which is unique
and grows with delivery order whatever the batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.feed import FIELD_COLUMNS, HEADER, split_fields, typed_fields, with_clean_lines
from ledgerlens.streaming.runner import read_batches

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("header_ok", T.BooleanType()),
    ]
)


def _registry_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    entries = read_batches(spark, f"{root}/deliveries", REGISTRY_SCHEMA)
    return entries.where(F.col("batch_id") < batch_id).select("file_name", "arrived_at", "header_ok")


def ingest_batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function loading one batch of feed lines under ``root``.

    Writes ``root/deliveries``, ``root/ledger`` and ``root/quarantine``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = with_clean_lines(batch)
        known = _registry_before(spark, root, batch_id)
        seen = lines.groupBy("file_name", "arrived_at").agg(
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(HEADER))).alias("header_ok")
        )
        fresh = (
            seen.join(known.select("file_name"), "file_name", "left_anti")
            .groupBy("file_name")
            .agg(F.min_by(F.struct("arrived_at", "header_ok"), "arrived_at").alias("_first"))
            .select("file_name", "_first.arrived_at", F.coalesce("_first.header_ok", F.lit(False)).alias("header_ok"))
        )
        fresh.write.mode("overwrite").parquet(f"{root}/deliveries/batch_id={batch_id}")
        taken = known.unionByName(spark.read.parquet(f"{root}/deliveries/batch_id={batch_id}"))

        data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).join(
            taken, ["file_name", "arrived_at"], "inner"
        )
        checked = typed_fields(split_fields(data))
        checked = checked.withColumn(
            "reason", F.when(~F.col("header_ok"), F.lit("header")).otherwise(F.col("reason"))
        ).persist()
        try:
            checked.where(F.col("reason").isNull()).select(
                F.col("feed_row_id").alias("source_row_id"),
                F.col("feed_row_id").alias("transaction_id"),
                *FIELD_COLUMNS,
            ).write.mode("overwrite").parquet(f"{root}/ledger/batch_id={batch_id}")
            checked.where(F.col("reason").isNotNull()).select(
                "feed_row_id", "file_name", "line_no", "line", "reason"
            ).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        finally:
            checked.unpersist()

    return write


def read_streamed_ledger(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The ledger loaded so far, without the batch column."""
    return read_batches(spark, f"{root}/ledger", schema).drop("batch_id")


def read_streamed_quarantine(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", schema).drop("batch_id")

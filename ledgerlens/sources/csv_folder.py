"""Load delivered CSV files straight from a folder.

The folder holds one subfolder per arrival time (``arrived_at=<time>``), with
the delivered files in it. A file may also be a subfolder itself
(``file_name=<name>``), as Spark writes partitioned text.

Spark reads large files in splits, so no task knows the line numbers of its
lines. Each line therefore keeps the split it came from and its place there.
Once the typed lines are stored, one small aggregate counts the lines of every
split, and running sums of the counts give the line numbers. Loaded lines are
numbered where they are stored, too (see :func:`numbered_in_order`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.feed import (
    FIELD_COLUMNS,
    first_data_lines,
    quarantine_from_checked,
    split_fields,
    typed_fields,
    with_clean_lines,
    with_header_reason,
)

# Columns that the names of subfolders may give, and their types.
FOLDER_COLUMNS = {"arrived_at": "timestamp_ntz", "file_name": "string"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` with its ``file_name``, ``arrived_at``, split and place.

    Without ``arrived_at`` folders, a file's modification time counts as its arrival.
    """
    lines = spark.read.option("lineSep", "\n")
    given = [c for c in lines.text(folder).columns if c in FOLDER_COLUMNS]
    schema = ", ".join(["line string", *(f"{c} {FOLDER_COLUMNS[c]}" for c in given)])
    read = lines.schema(schema).text(folder)
    from_file = {"file_name": "_metadata.file_name", "arrived_at": "_metadata.file_modification_time"}
    return read.select(
        F.monotonically_increasing_id().alias("feed_row_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        *(F.col(c if c in given else from_file[c]).cast(kind).alias(c) for c, kind in FOLDER_COLUMNS.items()),
        "line",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Stored lines with ``line_no``, their 1-based number in their file."""
    splits = lines.groupBy("path", "split").agg(F.min("feed_row_id").alias("start"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start") + 1).alias("shift"))
    return lines.join(splits, ["path", "split"]).withColumn("line_no", F.col("feed_row_id") + F.col("shift"))


def numbered_in_order(lines: DataFrame) -> DataFrame:
    """Lines with ``transaction_id``, 1..N by (arrived_at, file_name, line_no), without moving them.

    Only bitmaps of the line numbers in use are collected, one bit a line, and
    sent to the lines; a line's rank is the number of bits up to its own.
    """
    bucket, position = F.bitmap_bucket_number("line_no"), F.bitmap_bit_position("line_no")
    keys = ["arrived_at", "file_name", "_bucket"]
    keyed = lines.withColumn("_bucket", bucket)
    filled = F.floor(F.max(position) / 8).cast("int") + 1
    bitmaps = keyed.groupBy(*keys).agg(F.substring(F.bitmap_construct_agg(position), F.lit(1), filled).alias("_bits"))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bitmaps.withColumn("_offset", F.coalesce(F.sum(F.bitmap_count("_bits")).over(earlier), F.lit(0)))
    whole = F.floor(position / 8).cast("int")
    last = F.conv(F.hex(F.substring("_bits", whole + 1, F.lit(1))), 16, 10).cast("int")
    up_to_own = F.bit_count(last % F.pow(F.lit(2), position % 8 + 1).cast("int"))
    rank = F.bitmap_count(F.substring("_bits", F.lit(1), whole)) + up_to_own
    joined = keyed.join(F.broadcast(offsets), keys)
    return joined.withColumn("transaction_id", F.col("_offset") + rank).drop("_bucket", "_bits", "_offset")


def load_csv_folder(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Load the files under ``folder`` into ``root/ledger`` and ``root/quarantine``, both replaced whole.

    Follows the rules for delivered lines: of each file name only the earliest
    delivery counts, its first line must be the header, both account columns
    stay apart, and lines that fail a check go to the quarantine with a reason.
    Every line is read and parsed once. Returns both tables.
    """
    read = with_clean_lines(read_lines(spark, folder))
    typed = typed_fields(split_fields(read)).select(*read.columns, *FIELD_COLUMNS, "reason")
    typed.write.mode("overwrite").parquet(f"{root}/_lines")
    lines = with_line_numbers(spark.read.parquet(f"{root}/_lines"))
    checked = with_header_reason(first_data_lines(lines))
    ledger = numbered_in_order(checked.where(F.col("reason").isNull())).select("transaction_id", *FIELD_COLUMNS)
    ledger.write.mode("overwrite").parquet(f"{root}/ledger")
    quarantine_from_checked(checked).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/ledger"), spark.read.parquet(f"{root}/quarantine")

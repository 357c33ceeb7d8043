"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import fresh_dir, table_path

# Hashed keys are told apart by so many bits (4 MB).
KEY_BITS = 1 << 25


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, so later steps neither recompute it nor depend on the
    executors that made it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` (a null text becomes the empty text)."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def likely_among(rows: DataFrame, listed: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``_listed``: true where ``listed`` has the same whole-number key, and by chance for few others.

    Only a bitmap of the hashed keys is sent to the rows. Rows with long texts
    that are not listed can thus be told before a join, and need no shuffle.
    """
    slot = F.pmod(F.xxhash64(*(F.col(c).cast("long") for c in key)), F.lit(KEY_BITS))
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = listed.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bitmaps), bucket == F.col("_bucket"), "left")
    return joined.withColumn("_listed", found).drop("_bucket", "_bits")

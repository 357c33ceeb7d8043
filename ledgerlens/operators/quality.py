"""Load-quality reports on the ledger, and the cleaned ledger they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exact_sql import pct_sql
from ledgerlens.functions.measures import dealt_evenly, pct
from ledgerlens.functions.text import strip_bank_zeros, strip_space, value_form
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import LEDGER_COLUMNS

# Every ledger column but the load number: rows equal in all of them are copies.
TRANSFER_COLUMNS = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
CATEGORY_COLUMNS = ["payment_format", "payment_currency", "receiving_currency"]


def ledger_null_profile(tx: DataFrame) -> DataFrame:
    """Null count and share per ledger column, from one aggregation."""
    counts = tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("_total"),
        *[F.count(F.when(F.col(c).isNull(), 1)).cast("bigint").alias(c) for c in LEDGER_COLUMNS],
    )
    long = counts.unpivot("_total", LEDGER_COLUMNS, "column_name", "null_count")
    return long.select(
        "column_name",
        "null_count",
        F.col("_total").alias("total_rows"),
        pct("null_count", "_total", 4).alias("null_pct"),
    )


def duplicate_transfers(tx: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but the id (null equals null).

    One grouped aggregation of min, max and count over evenly dealt rows: a
    group holding a third of the ledger is folded partially on every task
    before the shuffle, and no task holds more than its share of the groups.
    """
    return (
        dealt_evenly(tx).groupBy(*TRANSFER_COLUMNS)
        .agg(
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_transaction_id", "last_transaction_id", "copies", "is_laundering")
    )


def value_variants(tx: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Spellings that differ only in case or surrounding white space, mapped to the usual one.

    All columns are read in one scan and counted per (column, raw value); the
    canonical spelling per form is the most frequent, ties to the least text.
    """
    stacked = tx.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias(
            "v"
        )
    ).select("v.*")
    counts = (
        stacked.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .withColumn("_form", value_form("raw_value"))
    )
    canonical = counts.groupBy("column_name", "_form").agg(
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("raw_value").alias("raw"))).alias("_best")
    )
    return (
        counts.join(canonical, ["column_name", "_form"])
        .select("column_name", "raw_value", F.col("_best.raw").alias("canonical_value"), "rows")
        .where(F.col("raw_value") != F.col("canonical_value"))
    )


def late_ledger_rows(tx: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Rows whose time is earlier than the latest time among rows with smaller ids.

    A running maximum in id order without a global window. One small
    aggregate gives the id range and row count; ids are then cut into
    contiguous ranges of about ``rows_per_bucket`` rows. Each range computes
    its own running maximum in one task, and a table with one maximum per
    range supplies the maximum over all earlier ranges.
    """
    timed = tx.select("transaction_id", "transaction_ts")
    stats = timed.agg(F.min("transaction_id"), F.max("transaction_id"), F.count(F.lit(1))).first()
    lo, hi, n = stats[0], stats[1], stats[2]
    if not n:
        lo, hi = 0, 0
    buckets = max(1, -(-n // rows_per_bucket))
    width = max(1, -(-(hi - lo + 1) // buckets))
    keyed = timed.withColumn("_b", F.floor((F.col("transaction_id") - F.lit(lo)) / F.lit(width)).cast("bigint"))

    per_bucket = keyed.groupBy("_b").agg(F.max("transaction_ts").alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets = per_bucket.select("_b", F.max("_bmax").over(before).alias("_prior"))
    within = Window.partitionBy("_b").orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max("transaction_ts").over(within))
    # One row per bucket, and the bucket count is fixed above from the row count.
    joined = local.join(F.broadcast(prior_buckets), "_b", "left")
    return (
        joined.withColumn("prior_max_ts", F.greatest("_local", "_prior"))
        .where(F.col("transaction_ts").isNotNull() & (F.col("transaction_ts") < F.col("prior_max_ts")))
        .select(
            "transaction_id",
            "transaction_ts",
            "prior_max_ts",
            F.timestamp_diff("MINUTE", F.col("transaction_ts"), F.col("prior_max_ts")).cast("bigint").alias("lag_minutes"),
        )
    )


def normalized_ledger(tx: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """One row per distinct transfer (least id kept), with ids and labels cleaned.

    Copies agree in every column but the id, so keeping the least id of each
    group is a single aggregation. Bank ids lose white space and zero padding,
    accounts lose white space, and category spellings map to their canonical
    form through the (small) variants table. Pass ``variants`` already
    stored to have the ledger's category columns scanned once for it rather
    than once per column mapped.
    """
    kept = dealt_evenly(tx).groupBy(*TRANSFER_COLUMNS).agg(F.min("transaction_id").alias("transaction_id"))
    if variants is None:
        variants = value_variants(tx)
    out = kept
    for c in CATEGORY_COLUMNS:
        v = variants.where(F.col("column_name") == c).select(
            F.col("raw_value").alias(f"_raw_{c}"), F.col("canonical_value").alias(f"_canon_{c}")
        )
        out = out.join(v, out[c] == v[f"_raw_{c}"], "left").withColumn(c, F.coalesce(f"_canon_{c}", c))
    return out.select(
        "transaction_id",
        "transaction_ts",
        strip_bank_zeros("from_bank").alias("from_bank"),
        strip_space("from_account").alias("from_account"),
        strip_bank_zeros("to_bank").alias("to_bank"),
        strip_space("to_account").alias("to_account"),
        "amount_received",
        "receiving_currency",
        "amount_paid",
        "payment_currency",
        "payment_format",
        "is_laundering",
    )


def write_normalized_ledger(spark: SparkSession, tx: DataFrame, path: str) -> DataFrame:
    """Write the cleaned ledger to ``path``, replacing it whole, and read it back.

    The variants table is stored first in a new folder under the shared
    folder, so the three category columns are mapped from one computation.
    """
    variants_path = fresh_dir(spark, "value-variants")
    value_variants(tx).write.parquet(variants_path)
    normalized_ledger(tx, spark.read.parquet(variants_path)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) over a view named ledger.

LEDGER_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(*) AS total_rows, "
    f"{pct_sql(f'COUNT(*) FILTER (WHERE {c} IS NULL)', 'COUNT(*)', 4)} AS null_pct FROM ledger"
    for c in LEDGER_COLUMNS
)

DUPLICATE_TRANSFERS_SQL = f"""
SELECT MIN(transaction_id) AS first_transaction_id, MAX(transaction_id) AS last_transaction_id,
       COUNT(*) AS copies, is_laundering
FROM ledger
GROUP BY {", ".join(TRANSFER_COLUMNS)}
HAVING COUNT(*) >= 2
"""

_VARIANTS_CORE = """
WITH s AS (
  SELECT 'payment_format' AS column_name, payment_format AS raw_value FROM ledger
  UNION ALL SELECT 'payment_currency', payment_currency FROM ledger
  UNION ALL SELECT 'receiving_currency', receiving_currency FROM ledger),
c AS (SELECT column_name, raw_value, COUNT(*) AS rows,
             lower(regexp_replace(raw_value, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS form
      FROM s WHERE raw_value IS NOT NULL GROUP BY 1, 2),
k AS (SELECT column_name, form, arg_min(raw_value, (-rows, raw_value)) AS canonical_value FROM c GROUP BY 1, 2),
v AS (SELECT c.column_name, c.raw_value, k.canonical_value, c.rows
      FROM c JOIN k USING (column_name, form) WHERE c.raw_value <> k.canonical_value)
"""

VALUE_VARIANTS_SQL = _VARIANTS_CORE + "SELECT * FROM v"

LATE_LEDGER_ROWS_SQL = """
SELECT transaction_id, transaction_ts, prior_max_ts,
       CAST((epoch_us(prior_max_ts) - epoch_us(transaction_ts)) // 60000000 AS BIGINT) AS lag_minutes
FROM (SELECT transaction_id, transaction_ts,
             MAX(transaction_ts) OVER (ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max_ts
      FROM ledger)
WHERE transaction_ts < prior_max_ts
"""

NORMALIZE_LEDGER_SQL = (
    _VARIANTS_CORE
    + f""",
kept AS (SELECT MIN(transaction_id) AS transaction_id, {", ".join(TRANSFER_COLUMNS)}
         FROM ledger GROUP BY ALL)
SELECT transaction_id, transaction_ts,
       regexp_replace(regexp_replace(from_bank, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '^0+(.)', '\\1')
         AS from_bank,
       regexp_replace(from_account, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS from_account,
       regexp_replace(regexp_replace(to_bank, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '^0+(.)', '\\1')
         AS to_bank,
       regexp_replace(to_account, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS to_account,
       amount_received,
       COALESCE((SELECT canonical_value FROM v WHERE column_name = 'receiving_currency'
                 AND raw_value = kept.receiving_currency), receiving_currency) AS receiving_currency,
       amount_paid,
       COALESCE((SELECT canonical_value FROM v WHERE column_name = 'payment_currency'
                 AND raw_value = kept.payment_currency), payment_currency) AS payment_currency,
       COALESCE((SELECT canonical_value FROM v WHERE column_name = 'payment_format'
                 AND raw_value = kept.payment_format), payment_format) AS payment_format,
       is_laundering
FROM kept
"""
)

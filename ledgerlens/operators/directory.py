"""Reports that join the ledger with the bank directory.

The ledger is always aggregated per bank id before it meets the directory,
so the join is between two tables of a few hundred rows each whatever the
ledger's size; Spark broadcasts the directory when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exact_sql import pct_sql
from ledgerlens.functions.measures import count_where, is_flagged, money_sum, pct, rows
from ledgerlens.functions.text import strip_bank_zeros
from ledgerlens.operators.summaries import bank_risk


def bank_risk_by_directory(tx: DataFrame, directory: DataFrame) -> DataFrame:
    """``bank_risk`` with each sending bank's directory name, country and status."""
    d = directory.select(
        F.col("bank_id").alias("_bank_id"),
        F.col("bank_name").alias("directory_name"),
        "country_code",
        "active",
    )
    risk = bank_risk(tx)
    return risk.join(d, risk["bank_name"] == d["_bank_id"], "left").select(
        F.col("bank_name").alias("bank_id"),
        "directory_name",
        "country_code",
        "active",
        F.col("_bank_id").isNotNull().alias("in_directory"),
        "outbound_txns",
        "outbound_suspicious",
        "outbound_laundering_rate_pct",
        "outbound_volume_usd",
        "outbound_suspicious_volume_usd",
        "unique_accounts",
    )


def country_risk(tx: DataFrame, directory: DataFrame) -> DataFrame:
    """Outbound activity and laundering rate per sending bank's country.

    Rows whose bank is not in the directory, or has no country, form the null
    country. Banks are counted once per country, as distinct bank texts.
    """
    per_bank = tx.groupBy("from_bank").agg(
        rows().alias("n"),
        count_where(is_flagged()).alias("s"),
        money_sum("amount_paid").alias("v"),
    )
    d = directory.select(F.col("bank_id").alias("_bank_id"), "country_code")
    located = per_bank.join(d, per_bank["from_bank"] == d["_bank_id"], "left")
    return (
        located.groupBy("country_code")
        .agg(
            F.sum("n").cast("bigint").alias("outbound_txns"),
            F.sum("s").cast("bigint").alias("outbound_suspicious"),
            F.sum("v").cast("decimal(38,2)").alias("outbound_volume_usd"),
            F.count("from_bank").cast("bigint").alias("sending_banks"),
        )
        .select(
            "country_code",
            "outbound_txns",
            "outbound_suspicious",
            pct("outbound_suspicious", "outbound_txns", 4).alias("outbound_laundering_rate_pct"),
            "outbound_volume_usd",
            "sending_banks",
        )
    )


def unknown_bank_references(tx: DataFrame, directory: DataFrame) -> DataFrame:
    """Bank texts used in transfers that the directory does not list.

    Each row is read once and split into its sender and receiver bank, then
    counted per text; unknown texts are matched against the directory again
    after stripping white space and zero padding.
    """
    sides = tx.select(
        F.explode(
            F.array(
                F.struct(F.col("from_bank").alias("bank"), F.lit(1).alias("s"), F.lit(0).alias("r")),
                F.struct(F.col("to_bank").alias("bank"), F.lit(0).alias("s"), F.lit(1).alias("r")),
            )
        ).alias("side")
    ).select("side.*")
    counts = (
        sides.where(F.col("bank").isNotNull())
        .groupBy("bank")
        .agg(F.sum("s").cast("bigint").alias("sender_rows"), F.sum("r").cast("bigint").alias("receiver_rows"))
    )
    ids = directory.select(F.col("bank_id"))
    unknown = counts.join(ids, counts["bank"] == ids["bank_id"], "left_anti")
    match = directory.select(F.col("bank_id").alias("directory_match"))
    return unknown.join(match, strip_bank_zeros(unknown["bank"]) == match["directory_match"], "left").select(
        "bank", "sender_rows", "receiver_rows", "directory_match"
    )


# Reference SQL (DuckDB) over views ledger and bank_directory.

BANK_RISK_BY_DIRECTORY_SQL = f"""
WITH r AS (
  SELECT from_bank AS bank_id, COUNT(*) AS outbound_txns,
         COUNT(*) FILTER (WHERE is_laundering) AS outbound_suspicious,
         {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS outbound_laundering_rate_pct,
         SUM(amount_paid) AS outbound_volume_usd,
         SUM(CASE WHEN is_laundering AND amount_paid IS NOT NULL THEN amount_paid ELSE 0 END) AS outbound_suspicious_volume_usd,
         COUNT(DISTINCT from_account) AS unique_accounts
  FROM ledger GROUP BY from_bank)
SELECT r.bank_id, d.bank_name AS directory_name, d.country_code, d.active,
       d.bank_id IS NOT NULL AS in_directory,
       outbound_txns, outbound_suspicious, outbound_laundering_rate_pct, outbound_volume_usd,
       outbound_suspicious_volume_usd, unique_accounts
FROM r LEFT JOIN bank_directory d ON r.bank_id = d.bank_id
"""

COUNTRY_RISK_SQL = f"""
SELECT d.country_code, COUNT(*) AS outbound_txns,
       COUNT(*) FILTER (WHERE is_laundering) AS outbound_suspicious,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS outbound_laundering_rate_pct,
       SUM(amount_paid) AS outbound_volume_usd,
       COUNT(DISTINCT from_bank) AS sending_banks
FROM ledger l LEFT JOIN bank_directory d ON l.from_bank = d.bank_id
GROUP BY d.country_code
"""

UNKNOWN_BANK_REFERENCES_SQL = """
WITH s AS (
  SELECT from_bank AS bank, 1 AS s, 0 AS r FROM ledger
  UNION ALL SELECT to_bank, 0, 1 FROM ledger),
c AS (SELECT bank, SUM(s) AS sender_rows, SUM(r) AS receiver_rows FROM s WHERE bank IS NOT NULL GROUP BY bank)
SELECT c.bank, c.sender_rows, c.receiver_rows, m.bank_id AS directory_match
FROM c
LEFT JOIN bank_directory m
  ON regexp_replace(regexp_replace(c.bank, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '^0+(.)', '\\1') = m.bank_id
WHERE c.bank NOT IN (SELECT bank_id FROM bank_directory)
"""

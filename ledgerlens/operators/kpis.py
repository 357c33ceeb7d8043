"""One-row portfolio KPIs: headline counts, rates, volumes and distinct parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exact_sql import mean_sql, pct_sql
from ledgerlens.functions.measures import count_where, is_cross, is_flagged, mean_money, money_sum, money_sum_where, pct, rows
from ledgerlens.operators.summaries import APPROX_RSD


def finish_headline(totals: DataFrame) -> DataFrame:
    """Headline KPI columns from totals, ``_amounts`` (non-null amounts) and distinct counts."""
    return totals.select(
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("suspicious_count").cast("bigint").alias("suspicious_count"),
        (F.col("total_transactions") - F.col("suspicious_count")).cast("bigint").alias("legitimate_count"),
        pct("suspicious_count", "total_transactions", 4).alias("laundering_rate_pct"),
        F.col("total_volume_usd").cast("decimal(38,2)").alias("total_volume_usd"),
        F.col("suspicious_volume_usd").cast("decimal(38,2)").alias("suspicious_volume_usd"),
        mean_money("total_volume_usd", "_amounts").alias("avg_transaction_usd"),
        "unique_senders",
        "unique_receivers",
        "unique_banks",
    )


def _headline(tx: DataFrame, distinct) -> DataFrame:
    flag = is_flagged()
    return finish_headline(
        tx.agg(
            rows().alias("total_transactions"),
            count_where(flag).alias("suspicious_count"),
            money_sum("amount_paid").alias("total_volume_usd"),
            money_sum_where(flag, "amount_paid").alias("suspicious_volume_usd"),
            F.count("amount_paid").alias("_amounts"),
            distinct("from_account").alias("unique_senders"),
            distinct("to_account").alias("unique_receivers"),
            distinct("from_bank").alias("unique_banks"),
        )
    )


def baseline_kpis(tx: DataFrame) -> DataFrame:
    """Transfers, flagged share, volumes, mean payment and exact distinct parties."""
    return _headline(tx, lambda c: F.count_distinct(c).cast("bigint"))


def approx_baseline_kpis(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``baseline_kpis`` with HyperLogLog++ distinct counts: one pass, no distinct shuffle."""
    return _headline(tx, lambda c: F.approx_count_distinct(c, rsd).cast("double"))


def cross_currency_kpis(tx: DataFrame) -> DataFrame:
    """How many transfers change currency, and how often those are flagged."""
    cross = is_cross()
    return tx.agg(
        rows().alias("total_transactions"),
        count_where(cross).alias("cross_currency_count"),
        count_where(cross & is_flagged()).alias("cross_currency_suspicious"),
    ).select(
        "total_transactions",
        "cross_currency_count",
        pct("cross_currency_count", "total_transactions", 2).alias("cross_currency_rate_pct"),
        "cross_currency_suspicious",
        pct("cross_currency_suspicious", "cross_currency_count", 4).alias("cross_currency_laundering_rate_pct"),
    )


BASELINE_KPIS_SQL = f"""
SELECT COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS suspicious_count,
       COUNT(*) - COUNT(*) FILTER (WHERE is_laundering) AS legitimate_count,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS laundering_rate_pct,
       SUM(amount_paid) AS total_volume_usd,
       SUM(CASE WHEN is_laundering AND amount_paid IS NOT NULL THEN amount_paid ELSE 0 END) AS suspicious_volume_usd,
       {mean_sql("SUM(amount_paid)", "COUNT(amount_paid)")} AS avg_transaction_usd,
       COUNT(DISTINCT from_account) AS unique_senders,
       COUNT(DISTINCT to_account) AS unique_receivers,
       COUNT(DISTINCT from_bank) AS unique_banks
FROM ledger
"""

CROSS_CURRENCY_KPIS_SQL = f"""
SELECT COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE payment_currency <> receiving_currency) AS cross_currency_count,
       {pct_sql("COUNT(*) FILTER (WHERE payment_currency <> receiving_currency)", "COUNT(*)", 2)}
           AS cross_currency_rate_pct,
       COUNT(*) FILTER (WHERE payment_currency <> receiving_currency AND is_laundering)
           AS cross_currency_suspicious,
       {pct_sql("COUNT(*) FILTER (WHERE payment_currency <> receiving_currency AND is_laundering)",
                "COUNT(*) FILTER (WHERE payment_currency <> receiving_currency)", 4)}
           AS cross_currency_laundering_rate_pct
FROM ledger
"""

"""The seven summary tables behind the compliance dashboard.

Each is one grouped aggregation over the whole ledger: Spark aggregates
partially on every partition and shuffles one row per group and partition,
so a hot key (one sender holding a third of all rows) costs no more than any
other. Grouping keys are compared verbatim and null forms a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exact_sql import mean_sql, pct_sql, weekday_name_sql
from ledgerlens.functions.measures import (
    count_where,
    dealt_evenly,
    is_cross,
    is_flagged,
    mean_money,
    money_sum,
    money_sum_where,
    pct,
    risk_score,
    rows,
    top_k,
)

# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Separator of the ordered currency pair label: a space, U+2192 (rightwards arrow), a space.
PAIR_ARROW = " → "


def weekday_of_day_num(day_num) -> F.Column:
    """English weekday name of a day number (0 = Sunday); null stays null."""
    num = F.col(day_num) if isinstance(day_num, str) else day_num
    return F.when(num.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), num + 1))


def weekday_name(c) -> F.Column:
    """English weekday name of a date or NTZ timestamp, independent of locale and zone."""
    return weekday_of_day_num(F.dayofweek(c) - 1)


DAILY_KEYS = ["txn_date", "payment_format", "payment_currency", "receiving_currency"]


def daily_counts(tx: DataFrame) -> DataFrame:
    """Per day, payment format and currency pair: rows, flagged rows and volumes."""
    flag = is_flagged()
    return tx.groupBy(
        F.to_date("transaction_ts").alias("txn_date"),
        "payment_format",
        "payment_currency",
        "receiving_currency",
    ).agg(
        rows().alias("total_transactions"),
        count_where(flag).alias("suspicious_count"),
        money_sum("amount_paid").alias("total_volume_usd"),
        money_sum_where(flag, "amount_paid").alias("suspicious_volume_usd"),
    )


def finish_daily(counts: DataFrame) -> DataFrame:
    """Daily summary columns from summed counts: weekday, legitimate count, rate."""
    return counts.select(
        "txn_date",
        weekday_name("txn_date").alias("day_of_week"),
        "payment_format",
        "payment_currency",
        "receiving_currency",
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        F.col("suspicious_count").cast("bigint").alias("suspicious_count"),
        (F.col("total_transactions") - F.col("suspicious_count")).cast("bigint").alias("legitimate_count"),
        pct("suspicious_count", "total_transactions", 4).alias("laundering_rate_pct"),
        F.col("total_volume_usd").cast("decimal(38,2)").alias("total_volume_usd"),
        F.col("suspicious_volume_usd").cast("decimal(38,2)").alias("suspicious_volume_usd"),
    )


def daily_summary(tx: DataFrame) -> DataFrame:
    """Per day, payment format and currency pair: counts, rate and volumes."""
    return finish_daily(daily_counts(tx))


def payment_format_risk(tx: DataFrame) -> DataFrame:
    """Per payment format: rate, volume, mean and largest payment."""
    return (
        tx.groupBy("payment_format")
        .agg(
            rows().alias("total_transactions"),
            count_where(is_flagged()).alias("suspicious_count"),
            money_sum("amount_paid").alias("total_volume_usd"),
            F.count("amount_paid").alias("_amounts"),
            F.max("amount_paid").cast("decimal(38,2)").alias("max_amount_usd"),
        )
        .select(
            "payment_format",
            "total_transactions",
            "suspicious_count",
            pct("suspicious_count", "total_transactions", 4).alias("laundering_rate_pct"),
            "total_volume_usd",
            mean_money("total_volume_usd", "_amounts").alias("avg_amount_usd"),
            "max_amount_usd",
        )
    )


def _bank_risk(tx: DataFrame, distinct) -> DataFrame:
    flag = is_flagged()
    return (
        tx.groupBy(F.col("from_bank").alias("bank_name"))
        .agg(
            rows().alias("outbound_txns"),
            count_where(flag).alias("outbound_suspicious"),
            money_sum("amount_paid").alias("outbound_volume_usd"),
            money_sum_where(flag, "amount_paid").alias("outbound_suspicious_volume_usd"),
            distinct("from_account").alias("unique_accounts"),
        )
        .select(
            "bank_name",
            "outbound_txns",
            "outbound_suspicious",
            pct("outbound_suspicious", "outbound_txns", 4).alias("outbound_laundering_rate_pct"),
            "outbound_volume_usd",
            "outbound_suspicious_volume_usd",
            "unique_accounts",
        )
    )


def bank_risk(tx: DataFrame) -> DataFrame:
    """Per sending bank: outbound counts, rate, volumes and distinct sending accounts."""
    return _bank_risk(tx, lambda c: F.count_distinct(c).cast("bigint"))


def bank_pair_flows(tx: DataFrame) -> DataFrame:
    """Per (sending bank, receiving bank): transfers, flagged share, volumes, senders.

    Correspondent-bank view: where flagged money crosses from one bank to
    another, and how much stays inside one bank. Banks are compared
    verbatim and a missing bank forms a group of its own.
    """
    flag = is_flagged()
    return (
        tx.groupBy("from_bank", "to_bank")
        .agg(
            rows().alias("transfers"),
            count_where(flag).alias("flagged_transfers"),
            money_sum("amount_paid").alias("volume_usd"),
            money_sum_where(flag, "amount_paid").alias("flagged_volume_usd"),
            F.count_distinct("from_account").cast("bigint").alias("sending_accounts"),
        )
        .select(
            "from_bank",
            "to_bank",
            "transfers",
            "flagged_transfers",
            pct("flagged_transfers", "transfers", 4).alias("laundering_rate_pct"),
            "volume_usd",
            "flagged_volume_usd",
            "sending_accounts",
            F.coalesce(F.col("from_bank") == F.col("to_bank"), F.lit(False)).alias("same_bank"),
        )
    )


# Relative standard deviation asked of HyperLogLog++ distinct counts; at 1% the
# estimate stays within 5% of the exact count far beyond three sigma.
APPROX_RSD = 0.01


def approx_bank_risk(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``bank_risk`` with a HyperLogLog++ estimate of distinct sending accounts.

    The sketch merges partially on every task, so no (bank, account) pairs
    are shuffled as the exact distinct count needs.
    """
    return _bank_risk(tx, lambda c: F.approx_count_distinct(c, rsd).cast("double"))


ACCOUNT_RISK_COLUMNS = [
    "account_id",
    "bank",
    "total_txns",
    "suspicious_txns",
    "suspicion_rate_pct",
    "total_volume_usd",
    "cross_currency_txns",
    "unique_counterparties",
    "payment_formats_used",
    "risk_score",
]


def finish_sender_risk(measures: DataFrame) -> DataFrame:
    """Rate and composite score from a sender's counts and distinct counts."""
    return measures.select(
        "account_id",
        "bank",
        F.col("total_txns").cast("bigint").alias("total_txns"),
        F.col("suspicious_txns").cast("bigint").alias("suspicious_txns"),
        pct("suspicious_txns", "total_txns", 2).alias("suspicion_rate_pct"),
        F.col("total_volume_usd").cast("decimal(38,2)").alias("total_volume_usd"),
        F.col("cross_currency_txns").cast("bigint").alias("cross_currency_txns"),
        F.col("unique_counterparties").cast("bigint").alias("unique_counterparties"),
        F.col("payment_formats_used").cast("bigint").alias("payment_formats_used"),
        risk_score("suspicious_txns", "total_txns", "payment_formats_used", "cross_currency_txns").alias("risk_score"),
    )


def sender_risk_measures(tx: DataFrame) -> DataFrame:
    """Risk measures and score of every sender over all its rows, unfiltered.

    Rows are dealt out evenly first, which bounds what a task holds. They are
    then grouped per sender and payment format and, apart from that, per sender
    and receiver, so no task holds a row more than once, and a sender with
    millions of counterparties is spread over many tasks. The groups are counted
    and added up per sender.
    """
    sender = [F.col("from_account").alias("account_id"), F.col("from_bank").alias("bank")]
    measured = tx.select(
        "transaction_id", *sender, "payment_format", "amount_paid", is_flagged().alias("flagged"), is_cross().alias("cross")
    )
    formats = dealt_evenly(measured).groupBy("account_id", "bank", "payment_format").agg(
        rows().alias("total_txns"),
        count_where(F.col("flagged")).alias("suspicious_txns"),
        money_sum("amount_paid").alias("total_volume_usd"),
        count_where(F.col("cross")).alias("cross_currency_txns"),
    )
    receivers = dealt_evenly(tx.select("transaction_id", *sender, "to_account")).select("account_id", "bank", "to_account").distinct()
    groups = formats.unionByName(receivers, allowMissingColumns=True).groupBy("account_id", "bank")
    added = ["total_txns", "suspicious_txns", "total_volume_usd", "cross_currency_txns"]
    return finish_sender_risk(
        groups.agg(
            *[F.sum(c).alias(c) for c in added],
            F.count("to_account").alias("unique_counterparties"),
            F.count("payment_format").alias("payment_formats_used"),
        )
    )


def leaderboard(scored: DataFrame, limit: int | None = 500) -> DataFrame:
    """Senders with a flagged row, highest score first, ties by account then bank."""
    order = [F.col("risk_score").desc_nulls_last(), F.col("account_id").asc_nulls_last(), F.col("bank").asc_nulls_last()]
    return top_k(scored.where(F.col("suspicious_txns") > 0), order, limit)


def account_risk_all(tx: DataFrame) -> DataFrame:
    """Every sender with at least one flagged row, scored, in no order."""
    return sender_risk_measures(tx).where(F.col("suspicious_txns") > 0)


def account_risk(tx: DataFrame, limit: int | None = 500) -> DataFrame:
    """The risk leaderboard: highest scores first, ties by account then bank."""
    return leaderboard(sender_risk_measures(tx), limit)


def hourly_heatmap(tx: DataFrame) -> DataFrame:
    """Per weekday and wall-clock hour that has rows: counts, rate and volume."""
    return (
        tx.groupBy(
            (F.dayofweek("transaction_ts") - 1).cast("int").alias("day_num"),
            F.hour("transaction_ts").cast("int").alias("hour_of_day"),
        )
        .agg(
            rows().alias("total_transactions"),
            count_where(is_flagged()).alias("suspicious_count"),
            money_sum("amount_paid").alias("total_volume_usd"),
        )
        .select(
            weekday_of_day_num("day_num").alias("day_of_week"),
            "day_num",
            "hour_of_day",
            "total_transactions",
            "suspicious_count",
            pct("suspicious_count", "total_transactions", 4).alias("laundering_rate_pct"),
            "total_volume_usd",
        )
    )


SUSPICIOUS_COLUMNS = [
    "transaction_id",
    "transaction_ts",
    "from_bank",
    "from_account",
    "to_bank",
    "to_account",
    "amount_paid",
    "payment_currency",
    "amount_received",
    "receiving_currency",
    "payment_format",
    "is_cross_currency",
]


def suspicious_transactions(tx: DataFrame) -> DataFrame:
    """Every flagged row with a Yes/No cross-currency marker; a narrow, pushed-down scan."""
    return tx.where(F.col("is_laundering")).select(
        *SUSPICIOUS_COLUMNS[:-1],
        F.when(is_cross(), F.lit("Yes")).otherwise(F.lit("No")).alias("is_cross_currency"),
    )


def currency_pair_risk(tx: DataFrame, min_txns: int = 50) -> DataFrame:
    """Per ordered (payment, receiving) currency pair with at least ``min_txns`` rows."""
    return (
        tx.groupBy("payment_currency", "receiving_currency")
        .agg(
            rows().alias("total_transactions"),
            count_where(is_flagged()).alias("suspicious_count"),
            money_sum("amount_paid").alias("total_volume_usd"),
        )
        .where(F.col("total_transactions") >= min_txns)
        .select(
            F.concat("payment_currency", F.lit(PAIR_ARROW), "receiving_currency").alias("currency_pair"),
            "payment_currency",
            "receiving_currency",
            "total_transactions",
            "suspicious_count",
            pct("suspicious_count", "total_transactions", 4).alias("laundering_rate_pct"),
            "total_volume_usd",
        )
    )


# Reference SQL (DuckDB) for each summary, over a view named ledger.

DAILY_SUMMARY_SQL = f"""
SELECT CAST(transaction_ts AS DATE) AS txn_date,
       {weekday_name_sql("CAST(transaction_ts AS DATE)")} AS day_of_week,
       payment_format, payment_currency, receiving_currency,
       COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS suspicious_count,
       COUNT(*) - COUNT(*) FILTER (WHERE is_laundering) AS legitimate_count,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS laundering_rate_pct,
       SUM(amount_paid) AS total_volume_usd,
       SUM(CASE WHEN is_laundering AND amount_paid IS NOT NULL THEN amount_paid ELSE 0 END) AS suspicious_volume_usd
FROM ledger
GROUP BY ALL
"""

PAYMENT_FORMAT_RISK_SQL = f"""
SELECT payment_format,
       COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS suspicious_count,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS laundering_rate_pct,
       SUM(amount_paid) AS total_volume_usd,
       {mean_sql("SUM(amount_paid)", "COUNT(amount_paid)")} AS avg_amount_usd,
       MAX(amount_paid) AS max_amount_usd
FROM ledger
GROUP BY payment_format
"""

BANK_RISK_SQL = f"""
SELECT from_bank AS bank_name,
       COUNT(*) AS outbound_txns,
       COUNT(*) FILTER (WHERE is_laundering) AS outbound_suspicious,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS outbound_laundering_rate_pct,
       SUM(amount_paid) AS outbound_volume_usd,
       SUM(CASE WHEN is_laundering AND amount_paid IS NOT NULL THEN amount_paid ELSE 0 END) AS outbound_suspicious_volume_usd,
       COUNT(DISTINCT from_account) AS unique_accounts
FROM ledger
GROUP BY from_bank
"""

BANK_PAIR_FLOWS_SQL = f"""
SELECT from_bank, to_bank,
       COUNT(*) AS transfers,
       COUNT(*) FILTER (WHERE is_laundering) AS flagged_transfers,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS laundering_rate_pct,
       SUM(amount_paid) AS volume_usd,
       SUM(CASE WHEN is_laundering AND amount_paid IS NOT NULL THEN amount_paid ELSE 0 END) AS flagged_volume_usd,
       COUNT(DISTINCT from_account) AS sending_accounts,
       COALESCE(from_bank = to_bank, false) AS same_bank
FROM ledger
GROUP BY from_bank, to_bank
"""

SENDER_RISK_SQL = f"""
SELECT from_account AS account_id, from_bank AS bank,
       COUNT(*) AS total_txns,
       COUNT(*) FILTER (WHERE is_laundering) AS suspicious_txns,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 2)} AS suspicion_rate_pct,
       SUM(amount_paid) AS total_volume_usd,
       COUNT(*) FILTER (WHERE payment_currency <> receiving_currency) AS cross_currency_txns,
       COUNT(DISTINCT to_account) AS unique_counterparties,
       COUNT(DISTINCT payment_format) AS payment_formats_used,
       LEAST(100.00, {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 2)}
             + 5 * COUNT(DISTINCT payment_format)
             + 0.2 * LEAST(COUNT(*), 50)
             + 2 * COUNT(*) FILTER (WHERE payment_currency <> receiving_currency)) AS risk_score
FROM ledger
GROUP BY from_account, from_bank
"""

ACCOUNT_RISK_ALL_SQL = f"SELECT * FROM ({SENDER_RISK_SQL}) WHERE suspicious_txns > 0"

ACCOUNT_RISK_SQL = f"""
SELECT * FROM ({ACCOUNT_RISK_ALL_SQL})
ORDER BY risk_score DESC, account_id ASC NULLS LAST, bank ASC NULLS LAST
LIMIT 500
"""

HOURLY_HEATMAP_SQL = f"""
SELECT {weekday_name_sql("transaction_ts")} AS day_of_week,
       CAST(dayofweek(transaction_ts) AS INTEGER) AS day_num,
       CAST(hour(transaction_ts) AS INTEGER) AS hour_of_day,
       COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS suspicious_count,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS laundering_rate_pct,
       SUM(amount_paid) AS total_volume_usd
FROM ledger
GROUP BY ALL
"""

SUSPICIOUS_TRANSACTIONS_SQL = """
SELECT transaction_id, transaction_ts, from_bank, from_account, to_bank, to_account,
       amount_paid, payment_currency, amount_received, receiving_currency, payment_format,
       CASE WHEN payment_currency <> receiving_currency THEN 'Yes' ELSE 'No' END AS is_cross_currency
FROM ledger
WHERE is_laundering
"""

CURRENCY_PAIR_RISK_SQL = f"""
SELECT payment_currency || ' → ' || receiving_currency AS currency_pair,
       payment_currency, receiving_currency,
       COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS suspicious_count,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 4)} AS laundering_rate_pct,
       SUM(amount_paid) AS total_volume_usd
FROM ledger
GROUP BY payment_currency, receiving_currency
HAVING COUNT(*) >= 50
"""

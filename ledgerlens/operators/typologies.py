"""Laundering typologies: structuring, pass-through, fan-out, fan-in, round amounts.

Each detector reads flagged rows by default, as the investigation reports do;
``flagged_only=False`` screens the whole ledger instead. Filters are written
before any aggregation so Spark pushes them into the Parquet scan, and every
detector aggregates per account before it joins, so a hub account costs one
partially aggregated row per task, never a self-join of its transfers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exact_sql import mean_sql, pct_sql, ratio_sql
from ledgerlens.functions.measures import (
    count_where,
    is_flagged,
    mean_money,
    money_sum,
    pct,
    ratio,
    rows,
    top_k,
)

# Structuring bands just under the 10,000 and 5,000 reporting thresholds (inclusive).
HIGH_BAND = (Decimal("9000.00"), Decimal("9999.99"))
LOW_BAND = (Decimal("4500.00"), Decimal("4999.99"))


def _select_rows(tx: DataFrame, flagged_only: bool) -> DataFrame:
    return tx.where(F.col("is_laundering")) if flagged_only else tx


def _asc(*names: str):
    return [F.col(n).asc_nulls_last() for n in names]


def structuring_senders(
    tx: DataFrame,
    high_band: tuple[Decimal, Decimal] = HIGH_BAND,
    low_band: tuple[Decimal, Decimal] = LOW_BAND,
    min_hits: int = 3,
    flagged_only: bool = True,
) -> DataFrame:
    """Senders with at least ``min_hits`` payments inside the two bands, uncapped.

    Amounts between the bands count in the totals, mean and times but are
    not hits. Includes ``flagged_count`` and ``_hits`` for ranking.
    """
    lo = min(high_band[0], low_band[0])
    hi = max(high_band[1], low_band[1])
    amt = F.col("amount_paid")
    scoped = _select_rows(tx, flagged_only).where(amt.between(F.lit(lo), F.lit(hi)))
    return (
        scoped.groupBy("from_account", "from_bank")
        .agg(
            rows().alias("transaction_count"),
            count_where(is_flagged()).alias("flagged_count"),
            money_sum(amt).alias("total_amount_usd"),
            F.count(amt).alias("_amounts"),
            count_where(amt.between(F.lit(high_band[0]), F.lit(high_band[1]))).alias("count_in_9k_band"),
            count_where(amt.between(F.lit(low_band[0]), F.lit(low_band[1]))).alias("count_in_4k5_band"),
            F.min("transaction_ts").alias("first_txn"),
            F.max("transaction_ts").alias("last_txn"),
        )
        .withColumn("_hits", F.col("count_in_9k_band") + F.col("count_in_4k5_band"))
        .where(F.col("_hits") >= min_hits)
        .withColumn("avg_amount_usd", mean_money("total_amount_usd", "_amounts"))
    )


def structuring(tx: DataFrame, limit: int | None = 100, **kw) -> DataFrame:
    """Top senders repeatedly paying flagged amounts just under reporting thresholds."""
    found = structuring_senders(tx, flagged_only=True, **kw)
    order = [F.col("_hits").desc(), *_asc("from_account", "from_bank")]
    return top_k(found, order, limit).select(
        "from_account",
        "from_bank",
        "transaction_count",
        "total_amount_usd",
        "avg_amount_usd",
        "count_in_9k_band",
        "count_in_4k5_band",
        "first_txn",
        "last_txn",
    )


def screen_structuring(tx: DataFrame, **kw) -> DataFrame:
    """Structuring over the whole ledger, any label, with the flagged count, uncapped."""
    return structuring_senders(tx, flagged_only=False, **kw).select(
        "from_account",
        "from_bank",
        "transaction_count",
        "flagged_count",
        "total_amount_usd",
        "avg_amount_usd",
        "count_in_9k_band",
        "count_in_4k5_band",
        "first_txn",
        "last_txn",
    )


def outbound_flows(tx: DataFrame, flagged_only: bool = True) -> DataFrame:
    """Per sender: count, paid volume and flagged count of its (flagged) transfers."""
    return _select_rows(tx, flagged_only).groupBy(
        F.col("from_account").alias("account_id"), F.col("from_bank").alias("bank")
    ).agg(
        rows().alias("outbound_count"),
        money_sum("amount_paid").alias("outbound_volume"),
        count_where(is_flagged()).alias("outbound_laundering"),
    )


def inbound_flows(tx: DataFrame, flagged_only: bool = True) -> DataFrame:
    """Per receiver: count, received volume and flagged count of its (flagged) transfers."""
    return _select_rows(tx, flagged_only).groupBy(
        F.col("to_account").alias("account_id"), F.col("to_bank").alias("bank")
    ).agg(
        rows().alias("inbound_count"),
        money_sum("amount_received").alias("inbound_volume"),
        count_where(is_flagged()).alias("inbound_laundering"),
    )


def pass_through_accounts(tx: DataFrame, flagged_only: bool = True) -> DataFrame:
    """Accounts on both sides, matched on equal non-null (account_id, bank), uncapped.

    Both halves are aggregated to one row per account first; the join is
    between those two small tables, never between transfers.
    """
    joined = outbound_flows(tx, flagged_only).join(inbound_flows(tx, flagged_only), ["account_id", "bank"], "inner")
    return joined.select(
        "account_id",
        "bank",
        "outbound_count",
        "outbound_laundering",
        "inbound_count",
        "inbound_laundering",
        ratio("outbound_volume", "inbound_volume", 4).alias("outbound_to_inbound_ratio"),
    )


def pass_through(tx: DataFrame, limit: int | None = 100) -> DataFrame:
    """Top layering suspects: accounts sending and receiving flagged transfers."""
    found = pass_through_accounts(tx, flagged_only=True)
    order = [(F.col("outbound_laundering") + F.col("inbound_laundering")).desc(), *_asc("account_id", "bank")]
    return top_k(found, order, limit)


def screen_pass_through(tx: DataFrame) -> DataFrame:
    """Pass-through over all transfers, any label, uncapped."""
    return pass_through_accounts(tx, flagged_only=False)


def fan_out_senders(tx: DataFrame, min_receivers: int = 5, flagged_only: bool = True) -> DataFrame:
    """Senders paying at least ``min_receivers`` distinct receiving account ids, uncapped."""
    return (
        _select_rows(tx, flagged_only)
        .groupBy("from_account", "from_bank")
        .agg(
            rows().alias("total_transactions"),
            count_where(is_flagged()).alias("laundering_txns"),
            F.count_distinct("to_account").cast("bigint").alias("unique_receivers"),
            money_sum("amount_paid").alias("total_sent_usd"),
        )
        .where(F.col("unique_receivers") >= min_receivers)
    )


def fan_out(tx: DataFrame, min_receivers: int = 5, limit: int | None = 50) -> DataFrame:
    """Top senders spreading flagged transfers over many receivers (placement)."""
    order = [F.col("laundering_txns").desc(), *_asc("from_account", "from_bank")]
    return top_k(fan_out_senders(tx, min_receivers), order, limit)


def screen_fan_out(tx: DataFrame, min_receivers: int = 5) -> DataFrame:
    return fan_out_senders(tx, min_receivers, flagged_only=False)


def fan_out_account_count(tx: DataFrame, min_receivers: int = 5) -> DataFrame:
    """Number of fan-out senders over flagged rows, without the top-50 cut."""
    return fan_out_senders(tx, min_receivers).agg(F.count(F.lit(1)).cast("bigint").alias("fan_out_accounts"))


def fan_in_receivers(tx: DataFrame, min_senders: int = 5, flagged_only: bool = True) -> DataFrame:
    """Receivers paid by at least ``min_senders`` distinct sending account ids, uncapped."""
    return (
        _select_rows(tx, flagged_only)
        .groupBy("to_account", "to_bank")
        .agg(
            rows().alias("total_transactions"),
            count_where(is_flagged()).alias("laundering_txns"),
            F.count_distinct("from_account").cast("bigint").alias("unique_senders"),
            money_sum("amount_received").alias("total_received_usd"),
        )
        .where(F.col("unique_senders") >= min_senders)
    )


def fan_in(tx: DataFrame, min_senders: int = 5, limit: int | None = 50) -> DataFrame:
    """Top receivers collecting flagged transfers from many senders (integration)."""
    order = [F.col("laundering_txns").desc(), *_asc("to_account", "to_bank")]
    return top_k(fan_in_receivers(tx, min_senders), order, limit)


def screen_fan_in(tx: DataFrame, min_senders: int = 5) -> DataFrame:
    return fan_in_receivers(tx, min_senders, flagged_only=False)


def round_amount_groups(
    tx: DataFrame, multiple: int = 1000, min_amount: Decimal = Decimal("5000.00"), flagged_only: bool = True
) -> DataFrame:
    """Per exact round payment amount of at least ``min_amount``: counts, rate, senders."""
    amt = F.col("amount_paid")
    scoped = _select_rows(tx, flagged_only).where((amt >= F.lit(min_amount)) & (amt % F.lit(multiple) == 0))
    return (
        scoped.groupBy("amount_paid")
        .agg(
            rows().alias("transaction_count"),
            count_where(is_flagged()).alias("laundering_count"),
            F.count_distinct("from_account").cast("bigint").alias("unique_senders"),
        )
        .select(
            "amount_paid",
            "transaction_count",
            "laundering_count",
            pct("laundering_count", "transaction_count", 2).alias("laundering_rate_pct"),
            "unique_senders",
        )
    )


def round_amounts(tx: DataFrame, limit: int | None = 50, **kw) -> DataFrame:
    """Top flagged round payment amounts by flagged count."""
    order = [F.col("laundering_count").desc(), F.col("amount_paid").asc_nulls_last()]
    return top_k(round_amount_groups(tx, flagged_only=True, **kw), order, limit)


def screen_round_amounts(tx: DataFrame, **kw) -> DataFrame:
    """Laundering rate of every round amount over all transfers, uncapped."""
    return round_amount_groups(tx, flagged_only=False, **kw)


def typology_account_summary(tx: DataFrame) -> DataFrame:
    """Every account caught by a flagged-row typology, with which ones caught it.

    The four uncapped account sets are stacked with one flag each and folded
    per account: a union and one aggregation, no joins between the sets.
    """
    flags = ["in_structuring", "in_pass_through", "in_fan_out", "in_fan_in"]

    def tagged(df: DataFrame, acct: str, bank: str, which: str) -> DataFrame:
        return df.select(
            F.col(acct).alias("account_id"),
            F.col(bank).alias("bank"),
            *[F.lit(f == which).alias(f) for f in flags],
        )

    stacked = (
        tagged(structuring_senders(tx), "from_account", "from_bank", "in_structuring")
        .unionByName(tagged(pass_through_accounts(tx), "account_id", "bank", "in_pass_through"))
        .unionByName(tagged(fan_out_senders(tx), "from_account", "from_bank", "in_fan_out"))
        .unionByName(tagged(fan_in_receivers(tx), "to_account", "to_bank", "in_fan_in"))
        .where(F.col("account_id").isNotNull() & F.col("bank").isNotNull())
    )
    return (
        stacked.groupBy("account_id", "bank")
        .agg(*[F.max(f).alias(f) for f in flags])
        .withColumn("typology_count", sum(F.col(f).cast("int") for f in flags).cast("int"))
    )


# Reference SQL (DuckDB) over a view named ledger.

_STRUCTURING_CORE = f"""
SELECT from_account, from_bank,
       COUNT(*) AS transaction_count,
       COUNT(*) FILTER (WHERE is_laundering) AS flagged_count,
       SUM(amount_paid) AS total_amount_usd,
       {mean_sql("SUM(amount_paid)", "COUNT(amount_paid)")} AS avg_amount_usd,
       COUNT(*) FILTER (WHERE amount_paid BETWEEN 9000.00 AND 9999.99) AS count_in_9k_band,
       COUNT(*) FILTER (WHERE amount_paid BETWEEN 4500.00 AND 4999.99) AS count_in_4k5_band,
       MIN(transaction_ts) AS first_txn,
       MAX(transaction_ts) AS last_txn
FROM ledger
WHERE amount_paid BETWEEN 4500.00 AND 9999.99 {{where}}
GROUP BY from_account, from_bank
HAVING COUNT(*) FILTER (WHERE amount_paid BETWEEN 9000.00 AND 9999.99)
     + COUNT(*) FILTER (WHERE amount_paid BETWEEN 4500.00 AND 4999.99) >= 3
"""

STRUCTURING_SQL = f"""
SELECT from_account, from_bank, transaction_count, total_amount_usd, avg_amount_usd,
       count_in_9k_band, count_in_4k5_band, first_txn, last_txn
FROM ({_STRUCTURING_CORE.format(where="AND is_laundering")})
ORDER BY count_in_9k_band + count_in_4k5_band DESC, from_account ASC NULLS LAST, from_bank ASC NULLS LAST
LIMIT 100
"""

SCREEN_STRUCTURING_SQL = _STRUCTURING_CORE.format(where="")

_FLOWS_SQL = """
WITH o AS (
  SELECT from_account AS account_id, from_bank AS bank, COUNT(*) AS outbound_count,
         SUM(amount_paid) AS outbound_volume,
         COUNT(*) FILTER (WHERE is_laundering) AS outbound_laundering
  FROM ledger {where} GROUP BY 1, 2
), i AS (
  SELECT to_account AS account_id, to_bank AS bank, COUNT(*) AS inbound_count,
         SUM(amount_received) AS inbound_volume,
         COUNT(*) FILTER (WHERE is_laundering) AS inbound_laundering
  FROM ledger {where} GROUP BY 1, 2
)
"""

OUTBOUND_FLOWS_SQL = _FLOWS_SQL.format(where="WHERE is_laundering") + "SELECT * FROM o"
INBOUND_FLOWS_SQL = _FLOWS_SQL.format(where="WHERE is_laundering") + "SELECT * FROM i"

_PASS_SELECT = f"""
SELECT o.account_id, o.bank, outbound_count, outbound_laundering, inbound_count, inbound_laundering,
       {ratio_sql("outbound_volume", "inbound_volume", 4)} AS outbound_to_inbound_ratio
FROM o JOIN i ON o.account_id = i.account_id AND o.bank = i.bank
"""

PASS_THROUGH_SQL = (
    _FLOWS_SQL.format(where="WHERE is_laundering")
    + _PASS_SELECT
    + "ORDER BY outbound_laundering + inbound_laundering DESC, o.account_id, o.bank LIMIT 100"
)

SCREEN_PASS_THROUGH_SQL = _FLOWS_SQL.format(where="") + _PASS_SELECT

_FAN_OUT_CORE = """
SELECT from_account, from_bank, COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS laundering_txns,
       COUNT(DISTINCT to_account) AS unique_receivers,
       SUM(amount_paid) AS total_sent_usd
FROM ledger {where}
GROUP BY from_account, from_bank
HAVING COUNT(DISTINCT to_account) >= 5
"""

FAN_OUT_SQL = (
    _FAN_OUT_CORE.format(where="WHERE is_laundering")
    + "ORDER BY laundering_txns DESC, from_account ASC NULLS LAST, from_bank ASC NULLS LAST LIMIT 50"
)
SCREEN_FAN_OUT_SQL = _FAN_OUT_CORE.format(where="")
FAN_OUT_ACCOUNT_COUNT_SQL = (
    f"SELECT COUNT(*) AS fan_out_accounts FROM ({_FAN_OUT_CORE.format(where='WHERE is_laundering')})"
)

_FAN_IN_CORE = """
SELECT to_account, to_bank, COUNT(*) AS total_transactions,
       COUNT(*) FILTER (WHERE is_laundering) AS laundering_txns,
       COUNT(DISTINCT from_account) AS unique_senders,
       SUM(amount_received) AS total_received_usd
FROM ledger {where}
GROUP BY to_account, to_bank
HAVING COUNT(DISTINCT from_account) >= 5
"""

FAN_IN_SQL = (
    _FAN_IN_CORE.format(where="WHERE is_laundering")
    + "ORDER BY laundering_txns DESC, to_account ASC NULLS LAST, to_bank ASC NULLS LAST LIMIT 50"
)
SCREEN_FAN_IN_SQL = _FAN_IN_CORE.format(where="")

_ROUND_CORE = f"""
SELECT amount_paid, COUNT(*) AS transaction_count,
       COUNT(*) FILTER (WHERE is_laundering) AS laundering_count,
       {pct_sql("COUNT(*) FILTER (WHERE is_laundering)", "COUNT(*)", 2)} AS laundering_rate_pct,
       COUNT(DISTINCT from_account) AS unique_senders
FROM ledger
WHERE amount_paid >= 5000 AND amount_paid % 1000 = 0 {{where}}
GROUP BY amount_paid
"""

ROUND_AMOUNTS_SQL = _ROUND_CORE.format(where="AND is_laundering") + "ORDER BY laundering_count DESC, amount_paid LIMIT 50"
SCREEN_ROUND_AMOUNTS_SQL = _ROUND_CORE.format(where="")

TYPOLOGY_ACCOUNT_SUMMARY_SQL = f"""
WITH s AS (SELECT from_account AS account_id, from_bank AS bank
           FROM ({_STRUCTURING_CORE.format(where="AND is_laundering")})),
p AS (SELECT account_id, bank FROM ({_FLOWS_SQL.format(where="WHERE is_laundering")} {_PASS_SELECT})),
fo AS (SELECT from_account AS account_id, from_bank AS bank
       FROM ({_FAN_OUT_CORE.format(where="WHERE is_laundering")})),
fi AS (SELECT to_account AS account_id, to_bank AS bank
       FROM ({_FAN_IN_CORE.format(where="WHERE is_laundering")})),
u AS (SELECT account_id, bank, 1 AS s, 0 AS p, 0 AS fo, 0 AS fi FROM s
      UNION ALL SELECT account_id, bank, 0, 1, 0, 0 FROM p
      UNION ALL SELECT account_id, bank, 0, 0, 1, 0 FROM fo
      UNION ALL SELECT account_id, bank, 0, 0, 0, 1 FROM fi)
SELECT account_id, bank,
       MAX(s) = 1 AS in_structuring, MAX(p) = 1 AS in_pass_through,
       MAX(fo) = 1 AS in_fan_out, MAX(fi) = 1 AS in_fan_in,
       CAST(MAX(s) + MAX(p) + MAX(fo) + MAX(fi) AS INTEGER) AS typology_count
FROM u
WHERE account_id IS NOT NULL AND bank IS NOT NULL
GROUP BY account_id, bank
"""

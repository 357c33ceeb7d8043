"""Rapid movement and reactivation: bursts within an hour, and dormant senders that wake up.

Windows are one hour long and start every 15 minutes, aligned to the
clock, so a burst that straddles an hour boundary is still caught whole in
some window. Transfers are first added up per sender and quarter of an hour,
with partial aggregation before the shuffle, so a sender with a third of all
rows has no more rows than the calendar has quarters. Windows are sums of four
quarters. Receivers are counted only in the windows that are reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import count_where, is_flagged, money_sum, rows

# Window length and step of the burst screen.
WINDOW = "1 hour"
STEP_MINUTES = 15
WINDOWS_PER_ROW = 4

# A sender is reported when its busiest window holds at least this many transfers.
MIN_TRANSFERS = 10


EPOCH = dt.datetime(1970, 1, 1)


def sending_quarters(tx: DataFrame) -> DataFrame:
    """Rows with a sender and a time, with ``account_id``, ``bank`` and ``quarter``, the step's number since 1970."""
    start = F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), F.date_trunc("MINUTE", "transaction_ts").cast("timestamp_ntz"))
    sent = tx.where(F.col("from_account").isNotNull() & F.col("transaction_ts").isNotNull())
    return sent.select(
        "*",
        F.col("from_account").alias("account_id"),
        F.col("from_bank").alias("bank"),
        F.floor(start / F.lit(STEP_MINUTES)).alias("quarter"),
    )


def sender_windows(quarters: DataFrame) -> DataFrame:
    """Per sender and sliding one-hour window: its first quarter, transfers, flagged and volume."""
    sums = quarters.groupBy("account_id", "bank", "quarter").agg(
        rows().alias("transfers"), count_where(is_flagged()).alias("flagged_transfers"), money_sum("amount_paid").alias("volume_usd")
    )
    order = Window.partitionBy("account_id", "bank").orderBy("quarter")
    since = F.col("quarter") - F.lag("quarter").over(order)

    def window(back: int) -> Column:
        hour = order.rangeBetween(-back, WINDOWS_PER_ROW - 1 - back)
        return F.struct(
            (F.col("quarter") - back).alias("first"),
            *(F.sum(c).over(hour).alias(c) for c in ("transfers", "flagged_transfers")),
            F.sum("volume_usd").over(hour).cast("decimal(38,2)").alias("volume_usd"),
            # A window belongs to its first quarter with transfers.
            F.coalesce(since > back, F.lit(True)).alias("own"),
        )

    windows = sums.select("account_id", "bank", F.array(*(window(back) for back in range(WINDOWS_PER_ROW))).alias("windows"))
    return windows.select("account_id", "bank", F.explode("windows").alias("w")).select("account_id", "bank", "w.*").where("own").drop("own")


def sender_velocity(tx: DataFrame, min_transfers: int = MIN_TRANSFERS) -> DataFrame:
    """Senders whose busiest one-hour window holds at least ``min_transfers`` transfers.

    One row per such sender: the busiest window (the earliest among equally
    busy ones) with its transfers, flagged transfers, volume and distinct
    receiving accounts, and ``burst_windows``, how many windows reach the
    threshold.
    """
    quarters = sending_quarters(tx)
    busiest = F.min(F.struct((-F.col("transfers")).alias("_rank"), "first", "transfers", "flagged_transfers", "volume_usd"))
    per_sender = sender_windows(quarters).groupBy("account_id", "bank").agg(
        busiest.alias("top"),
        F.count(F.when(F.col("transfers") >= min_transfers, 1)).cast("bigint").alias("burst_windows"),
    )
    found = per_sender.where(F.col("burst_windows") > 0).select("account_id", "bank", "top.*", "burst_windows")
    inside = found.select(
        F.col("account_id").alias("sender"),
        F.col("bank").alias("sender_bank"),
        F.explode(F.sequence("first", F.col("first") + WINDOWS_PER_ROW - 1)).alias("inside"),
    )
    receivers = (
        quarters.where(F.col("to_account").isNotNull())
        .join(
            inside,
            (F.col("account_id") == F.col("sender")) & F.col("bank").eqNullSafe(F.col("sender_bank")) & (F.col("quarter") == F.col("inside")),
        )
        .groupBy("sender", "sender_bank")
        .agg(F.count_distinct(F.struct("to_account", "to_bank")).alias("receivers"))
    )
    start = F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("first") * STEP_MINUTES).cast("int"))
    same_sender = (F.col("account_id") == F.col("sender")) & F.col("bank").eqNullSafe(F.col("sender_bank"))
    return found.join(receivers, same_sender, "left").select(
        "account_id",
        "bank",
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
        "transfers",
        "flagged_transfers",
        "volume_usd",
        F.coalesce("receivers", F.lit(0)).cast("bigint").alias("receivers"),
        "burst_windows",
    )


# Reference SQL (DuckDB) over a view named ledger: each row is placed in the
# four 15-minute-aligned hour windows that contain it.
SENDER_VELOCITY_SQL = f"""
WITH placed AS (
  SELECT from_account AS account_id, from_bank AS bank,
         time_bucket(INTERVAL {STEP_MINUTES} MINUTE, transaction_ts) - k * INTERVAL {STEP_MINUTES} MINUTE AS window_start,
         is_laundering, amount_paid, to_account, to_bank
  FROM ledger, range(0, {WINDOWS_PER_ROW}) AS r(k)
  WHERE from_account IS NOT NULL AND transaction_ts IS NOT NULL),
w AS (
  SELECT account_id, bank, window_start, COUNT(*) AS transfers,
         COUNT(*) FILTER (WHERE is_laundering) AS flagged_transfers,
         CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS volume_usd,
         COUNT(DISTINCT CASE WHEN to_account IS NOT NULL THEN row(to_account, to_bank) END) AS receivers
  FROM placed GROUP BY account_id, bank, window_start),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, bank ORDER BY transfers DESC, window_start) AS pos,
         COUNT(*) FILTER (WHERE transfers >= {MIN_TRANSFERS}) OVER (PARTITION BY account_id, bank) AS burst_windows
  FROM w)
SELECT account_id, bank, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       transfers, flagged_transfers, volume_usd, receivers, burst_windows
FROM ranked
WHERE pos = 1 AND burst_windows > 0
"""


# Dormant accounts that wake up.

# A sender is dormant after this many days without sending.
MIN_GAP_DAYS = 7

# A payment of at least this amount counts as large on a reactivation day.
LARGE_AMOUNT = 10000


def sender_days(tx: DataFrame) -> DataFrame:
    """One row per sender and day it sent anything: counts, flagged, volume, largest payment."""
    sent = tx.where(F.col("from_account").isNotNull() & F.col("transaction_ts").isNotNull())
    return sent.groupBy(
        F.col("from_account").alias("account_id"),
        F.col("from_bank").alias("bank"),
        F.to_date("transaction_ts").alias("active_day"),
    ).agg(
        rows().alias("transfers"),
        count_where(is_flagged()).alias("flagged_transfers"),
        money_sum("amount_paid").alias("volume_usd"),
        F.max("amount_paid").cast("decimal(38,2)").alias("largest_amount"),
    )


def dormant_reactivation(
    tx: DataFrame, min_gap_days: int = MIN_GAP_DAYS, large_amount: int = LARGE_AMOUNT
) -> DataFrame:
    """Days on which a sender, silent for at least ``min_gap_days``, sends flagged or large payments.

    The ledger is first cut to one row per sender and active day, so the
    per-sender ordering that finds the previous active day holds at most one
    row per calendar day, however many transfers a hot sender makes. The
    first active day of a sender has no earlier day and is never reported.
    """
    days = sender_days(tx)
    before = Window.partitionBy("account_id", "bank").orderBy("active_day")
    with_prev = days.withColumn("previous_active_day", F.lag("active_day").over(before))
    gap = F.datediff("active_day", "previous_active_day")
    return with_prev.where(
        (gap >= min_gap_days)
        & ((F.col("flagged_transfers") > 0) | (F.col("largest_amount") >= F.lit(large_amount)))
    ).select(
        "account_id",
        "bank",
        "previous_active_day",
        F.col("active_day").alias("reactivation_day"),
        gap.cast("int").alias("gap_days"),
        "transfers",
        "flagged_transfers",
        "volume_usd",
        "largest_amount",
    )


# Reference SQL (DuckDB) over a view named ledger.
DORMANT_REACTIVATION_SQL = f"""
WITH d AS (
  SELECT from_account AS account_id, from_bank AS bank, CAST(transaction_ts AS DATE) AS active_day,
         COUNT(*) AS transfers, COUNT(*) FILTER (WHERE is_laundering) AS flagged_transfers,
         CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS volume_usd, MAX(amount_paid) AS largest_amount
  FROM ledger
  WHERE from_account IS NOT NULL AND transaction_ts IS NOT NULL
  GROUP BY 1, 2, 3),
p AS (
  SELECT *, LAG(active_day) OVER (PARTITION BY account_id, bank ORDER BY active_day) AS previous_active_day
  FROM d)
SELECT account_id, bank, previous_active_day, active_day AS reactivation_day,
       CAST(active_day - previous_active_day AS INTEGER) AS gap_days,
       transfers, flagged_transfers, volume_usd, largest_amount
FROM p
WHERE active_day - previous_active_day >= {MIN_GAP_DAYS}
  AND (flagged_transfers > 0 OR largest_amount >= {LARGE_AMOUNT})
"""

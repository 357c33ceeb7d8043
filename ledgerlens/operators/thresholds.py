"""What each account screening rule would catch at every possible threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exact_sql import pct_sql
from ledgerlens.functions.measures import RECEIVER, SENDER, count_where, is_flagged, pct
from ledgerlens.operators.typologies import HIGH_BAND, LOW_BAND


def account_measures(tx: DataFrame) -> DataFrame:
    """``rule``, ``account``, ``bank`` and ``measure``: what each rule counts for each account, zeros left out."""
    amount = F.col("amount_paid")
    in_band = amount.between(*map(F.lit, HIGH_BAND)) | amount.between(*map(F.lit, LOW_BAND))
    rules = [
        ("structuring", SENDER, count_where(in_band)),
        ("fan_out", SENDER, F.count_distinct("to_account")),
        ("fan_in", RECEIVER, F.count_distinct("from_account")),
    ]
    measured = None
    for rule, (account, bank), measure in rules:
        by = tx.groupBy(F.col(account).alias("account"), F.col(bank).alias("bank"))
        one = by.agg(measure.alias("measure")).select(F.lit(rule).alias("rule"), "*")
        measured = one if measured is None else measured.unionByName(one)
    return measured.where("account IS NOT NULL AND bank IS NOT NULL AND measure > 0")


def involved_accounts(tx: DataFrame) -> DataFrame:
    """``account`` and ``bank`` of every sender and receiver of a flagged transfer."""
    flagged = tx.where(is_flagged())
    ends = [flagged.select(F.col(a).alias("account"), F.col(b).alias("bank")) for a, b in (SENDER, RECEIVER)]
    return ends[0].unionByName(ends[1]).where("account IS NOT NULL AND bank IS NOT NULL").distinct()


def rule_thresholds(tx: DataFrame) -> DataFrame:
    """Alerts, right alerts, precision and recall of three screening rules at every threshold.

    Accounts are first counted by rule and measure. The running totals from the
    top then run over these histograms, whose size is the number of distinct
    measures and not that of accounts.
    """
    involved = involved_accounts(tx).withColumn("involved", F.lit(True))
    known = account_measures(tx).join(involved, ["account", "bank"], "left")
    histogram = known.groupBy("rule", "measure").agg(F.count(F.lit(1)).alias("n"), F.count("involved").alias("right"))
    from_top = Window.partitionBy("rule").orderBy(F.desc("measure"))
    reached = histogram.select(
        "rule",
        F.col("measure").alias("threshold"),
        F.sum("n").over(from_top).alias("alerts"),
        F.sum("right").over(from_top).alias("true_alerts"),
    )
    total = involved.agg(F.count(F.lit(1)).alias("all_involved"))
    return reached.crossJoin(F.broadcast(total)).select(
        "rule",
        "threshold",
        "alerts",
        "true_alerts",
        pct("true_alerts", "alerts", 2).alias("precision_pct"),
        pct("true_alerts", "all_involved", 2).alias("recall_pct"),
    )


RULE_THRESHOLDS_SQL = f"""
WITH involved AS (
    SELECT from_account AS a, from_bank AS b FROM ledger WHERE is_laundering AND from_account IS NOT NULL AND from_bank IS NOT NULL
    UNION SELECT to_account, to_bank FROM ledger WHERE is_laundering AND to_account IS NOT NULL AND to_bank IS NOT NULL
), measured AS (
    SELECT 'structuring' AS rule, from_account AS a, from_bank AS b, count(*) AS m FROM ledger
    WHERE amount_paid BETWEEN 9000.00 AND 9999.99 OR amount_paid BETWEEN 4500.00 AND 4999.99 GROUP BY ALL
    UNION ALL SELECT 'fan_out', from_account, from_bank, count(DISTINCT to_account) FROM ledger GROUP BY ALL
    UNION ALL SELECT 'fan_in', to_account, to_bank, count(DISTINCT from_account) FROM ledger GROUP BY ALL
), known AS (
    SELECT rule, m, (a, b) IN (SELECT (a, b) FROM involved) AS hit FROM measured WHERE a IS NOT NULL AND b IS NOT NULL AND m > 0
), counted AS (
    SELECT t.rule, t.m AS threshold, count(*) AS alerts, count(*) FILTER (WHERE hit) AS true_alerts
    FROM (SELECT DISTINCT rule, m FROM known) t JOIN known k ON k.rule = t.rule AND k.m >= t.m GROUP BY ALL
)
SELECT *, {pct_sql("true_alerts", "alerts", 2)} AS precision_pct,
    {pct_sql("true_alerts", "(SELECT count(*) FROM involved)", 2)} AS recall_pct
FROM counted
"""

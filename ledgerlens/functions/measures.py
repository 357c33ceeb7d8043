"""Column expressions shared by every report.

All money stays decimal end to end: rates and means are computed as decimal
quotients with enough scale that rounding half up to 2 or 4 places is exact
for any realistic group size, and never pass through a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sender is (from_account, from_bank); a receiver is (to_account, to_bank).
SENDER = ("from_account", "from_bank")
RECEIVER = ("to_account", "to_bank")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_flagged(label: str | Column = "is_laundering") -> Column:
    """True only for a true label; a null label counts as not flagged."""
    return F.coalesce(col(label), F.lit(False))


def is_cross(pay: str | Column = "payment_currency", recv: str | Column = "receiving_currency") -> Column:
    """True when both currencies are present and differ verbatim."""
    return F.coalesce(col(pay) != col(recv), F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows satisfying ``cond``; 0 over an empty input."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def money_sum(c: str | Column) -> Column:
    """Exact sum of non-null amounts; null when there are none."""
    return F.sum(col(c)).cast("decimal(38,2)")


def money_sum_where(cond: Column, c: str | Column) -> Column:
    """Sum of the amount over rows meeting ``cond``; other rows and missing amounts add 0.

    A group without any such amount gives 0; only an empty input gives null.
    """
    return F.sum(F.when(cond & col(c).isNotNull(), col(c)).otherwise(F.lit(0))).cast("decimal(38,2)")


def pct(num: str | Column, den: str | Column, places: int) -> Column:
    """100 * num / den rounded half up to ``places``; null when den is 0 or null.

    ``num * 100`` is formed as a 20-digit integer decimal and divided by a
    19-digit one, which Spark carries at 18 places, so rounding is exact for
    any denominator below 10**14.
    """
    numer = (col(num).cast("bigint") * F.lit(100)).cast("decimal(20,0)")
    denom = F.nullif(col(den).cast("bigint"), F.lit(0)).cast("decimal(19,0)")
    return F.round(F.try_divide(numer, denom), places).cast(f"decimal(38,{places})")


def mean_money(total: str | Column, count: str | Column) -> Column:
    """Decimal mean, total / count, rounded half up to cents."""
    denom = F.nullif(col(count).cast("bigint"), F.lit(0)).cast("decimal(19,0)")
    return F.round(F.try_divide(col(total).cast("decimal(28,2)"), denom), 2).cast("decimal(38,2)")


def ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den of two money sums rounded half up; null when den is 0 or null."""
    denom = F.nullif(col(den), F.lit(0)).cast("decimal(28,2)")
    return F.round(F.try_divide(col(num).cast("decimal(28,2)"), denom), places).cast(f"decimal(38,{places})")


# Weights of the composite account risk score: suspicion rate, then points per
# payment format used, per transfer up to a cap, and per cross-currency transfer.
RISK_FORMAT_POINTS = Decimal("5")
RISK_ACTIVITY_POINTS = Decimal("0.2")
RISK_ACTIVITY_CAP = 50
RISK_CROSS_POINTS = Decimal("2")
RISK_MAX = Decimal("100")


def risk_score(
    s: str | Column,
    n: str | Column,
    formats: str | Column,
    cross: str | Column,
    format_points: Decimal = RISK_FORMAT_POINTS,
    activity_points: Decimal = RISK_ACTIVITY_POINTS,
    activity_cap: int = RISK_ACTIVITY_CAP,
    cross_points: Decimal = RISK_CROSS_POINTS,
    cap: Decimal = RISK_MAX,
) -> Column:
    """min(cap, round half up(100*s/n + 5*formats + 0.2*min(n, 50) + 2*cross, 2)).

    ``s`` flagged rows, ``n`` rows, ``formats`` distinct payment formats and
    ``cross`` cross-currency rows of one sender. Weights are decimals so the
    sum stays exact before its single rounding.
    """
    rate = F.try_divide(
        (col(s).cast("bigint") * F.lit(100)).cast("decimal(20,0)"),
        F.nullif(col(n).cast("bigint"), F.lit(0)).cast("decimal(19,0)"),
    )
    rest = (
        col(formats).cast("decimal(20,0)") * F.lit(format_points)
        + F.least(col(n).cast("bigint"), F.lit(activity_cap)).cast("decimal(20,0)") * F.lit(activity_points)
        + col(cross).cast("decimal(20,0)") * F.lit(cross_points)
    )
    total = F.round(rate + rest, 2)
    return F.least(F.lit(cap).cast("decimal(38,2)"), total).cast("decimal(38,2)")


def dealt_evenly(tx: DataFrame) -> DataFrame:
    """Ledger rows dealt out over all shuffle partitions by transaction id.

    A grouping with nearly as many groups as rows holds all rows of a task in
    memory. Compressed files pack many millions of rows into one scan task;
    after this step a task has an even share of the rows, however they were
    stored, and a busy account's rows are spread like any others.
    """
    return tx.repartition("transaction_id")


def top_k(df, order: list[Column], k: int | None):
    """Sort by ``order`` and keep the first ``k`` rows; ``k=None`` keeps all.

    Spark plans this as a per-partition top-k merged in one final step, so
    only ``k`` rows per partition ever move.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)

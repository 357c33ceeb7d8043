"""DuckDB SQL fragments that round rates and means exactly half up.

The reference SQL kept beside each operator uses these so that it states the
same exact decimal result as the Spark code, using only integer arithmetic
(DuckDB divides decimals in doubles). All inputs are non-negative.
"""

from __future__ import annotations


def _scale(places: int) -> str:
    return f"CAST({10 ** -places:.{places}f} AS DECIMAL({places + 1},{places}))"


def pct_sql(num: str, den: str, places: int) -> str:
    """100 * num / den, half up to ``places``; null when den is 0."""
    k = 2 * 100 * 10**places
    return (
        f"(CAST(({k} * CAST({num} AS HUGEINT) + CAST({den} AS HUGEINT)) "
        f"// NULLIF(2 * CAST({den} AS HUGEINT), 0) AS DECIMAL(38,0)) * {_scale(places)})"
    )


def mean_sql(total: str, count: str) -> str:
    """total / count of a money sum, half up to cents; null when count is 0."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"(CAST((2 * {cents} + CAST({count} AS HUGEINT)) "
        f"// NULLIF(2 * CAST({count} AS HUGEINT), 0) AS DECIMAL(38,0)) * {_scale(2)})"
    )


def ratio_sql(num: str, den: str, places: int) -> str:
    """num / den of two money sums, half up to ``places``; null when den is 0 or null."""
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"(CAST((2 * {10 ** places} * {a} + {b}) // NULLIF(2 * {b}, 0) AS DECIMAL(38,0)) * {_scale(places)})"
    )


# English weekday names, Sunday first, as DuckDB's dayofweek numbers them (0-6).
WEEKDAY_SQL = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday']"


def weekday_name_sql(ts: str) -> str:
    return f"{WEEKDAY_SQL}[dayofweek({ts}) + 1]"

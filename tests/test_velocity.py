"""Burst screen on hand-built transfers against a plain count over every window.

Accounts and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from ledgerlens.operators import velocity
from ledgerlens.sources.tables import LEDGER_SCHEMA

BASE = dt.datetime(2022, 9, 1, 9, 0)
STEP = dt.timedelta(minutes=15)
HOUR = dt.timedelta(hours=1)


def _row(i, minutes, sender, receiver, flagged=False, amount="100.00"):
    ts = None if minutes is None else BASE + dt.timedelta(minutes=minutes)
    return (i, ts, sender[1], sender[0], receiver[1], receiver[0], Decimal(amount), "Euro", Decimal(amount), "Euro", "ACH", flagged)


def built_rows():
    a, b, c = ("A1", "010"), ("B1", "010"), ("C1", None)
    r = [(f"R{k}", "020") for k in range(4)]
    rows = []
    # Four transfers from a straddling 10:00, split two and two by the clock hours.
    for k, minutes in enumerate([50, 55, 62, 70]):
        rows.append(_row(len(rows) + 1, minutes, a, r[k % 3], flagged=k == 0))
    rows.append(_row(len(rows) + 1, 200, a, r[0]))
    # Three transfers from b at the same minute to the same receiver, one with no receiver account.
    for _ in range(3):
        rows.append(_row(len(rows) + 1, 10, b, r[3]))
    rows.append(_row(len(rows) + 1, 10, b, (None, "020")))
    # c has a null bank and a row without a time.
    for minutes in (0, 59, None):
        rows.append(_row(len(rows) + 1, minutes, c, r[1], flagged=True))
    rows.append(_row(len(rows) + 1, 5, (None, "010"), r[1]))
    return rows


def brute(rows, min_transfers):
    windows = defaultdict(list)
    for row in rows:
        ts, bank, account = row[1], row[2], row[3]
        if ts is None or account is None:
            continue
        first = dt.datetime(ts.year, ts.month, ts.day, ts.hour, ts.minute - ts.minute % 15)
        for k in range(4):
            windows[(account, bank, first - k * STEP)].append(row)
    best = {}
    for (account, bank, start), members in windows.items():
        n = len(members)
        key = (account, bank)
        count, _ = best.get(key, (0, None))
        stats = (
            start,
            start + HOUR,
            n,
            sum(1 for m in members if m[11]),
            sum(m[8] for m in members),
            len({(m[5], m[4]) for m in members if m[5] is not None}),
        )
        if n > count or (n == count and start < best[key][1][0]):
            best[key] = (n, stats)
    bursts = defaultdict(int)
    for (account, bank, _), members in windows.items():
        if len(members) >= min_transfers:
            bursts[(account, bank)] += 1
    return {(k[0], k[1], *v[1], bursts[k]) for k, v in best.items() if bursts[k] > 0}


def test_bursts_match_plain_count(spark):
    rows = built_rows()
    tx = spark.createDataFrame(rows, LEDGER_SCHEMA)
    for threshold in (2, 3, 4):
        got = {tuple(r) for r in velocity.sender_velocity(tx, threshold).collect()}
        assert got == brute(rows, threshold), threshold


def test_straddling_burst_found_whole(spark):
    tx = spark.createDataFrame(built_rows(), LEDGER_SCHEMA)
    got = {r["account_id"]: r for r in velocity.sender_velocity(tx, 4).collect()}
    # 09:50-10:10 fits the windows starting 09:15, 09:30 and 09:45; the earliest is
    # reported, while neither clock hour alone holds more than two.
    assert got["A1"]["transfers"] == 4
    assert got["A1"]["window_start"] == dt.datetime(2022, 9, 1, 9, 15)
    assert got["A1"]["burst_windows"] == 3
    assert "B1" in got and got["B1"]["receivers"] == 1


def _day_row(i, day, sender, flagged=False, amount="100.00"):
    ts = None if day is None else dt.datetime(2022, 9, 1, 12, 0) + dt.timedelta(days=day)
    return (i, ts, sender[1], sender[0], "020", "R0", Decimal(amount), "Euro", Decimal(amount), "Euro", "ACH", flagged)


def test_dormant_reactivation_gap_and_triggers(spark):
    # Made-up senders: each line notes why the sender is or is not reported.
    d1, d2, d3, d4 = ("D1", "010"), ("D2", "010"), ("D3", "010"), ("D4", None)
    rows = [
        _day_row(1, 0, d1),
        _day_row(2, 7, d1, flagged=True),  # gap of exactly 7 days, flagged: reported
        _day_row(3, 8, d1, amount="20000.00"),  # gap of 1 day: not reported
        _day_row(4, 0, d2),
        _day_row(5, 6, d2, flagged=True),  # gap of 6 days: not reported
        _day_row(6, 0, d3),
        _day_row(7, 10, d3),  # long gap but small and unflagged: not reported
        _day_row(8, 10, d3, amount="10000.00"),  # same day, large: day reported once
        _day_row(9, 3, d4, flagged=True),  # first active day: never reported
        _day_row(10, None, d4, flagged=True),  # no time: ignored
        _day_row(11, 12, d4, flagged=True),  # null bank still a sender: reported
    ]
    tx = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = {
        (r["account_id"], r["gap_days"], r["transfers"], r["flagged_transfers"])
        for r in velocity.dormant_reactivation(tx).collect()
    }
    assert got == {("D1", 7, 1, 1), ("D3", 10, 2, 0), ("D4", 9, 1, 1)}


def test_transfers_are_not_copied_into_every_window_before_they_are_added_up(spark):
    tx = spark.createDataFrame(built_rows(), LEDGER_SCHEMA)
    windows = velocity.sender_windows(velocity.sending_quarters(tx))
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate") and "Expand" not in plan

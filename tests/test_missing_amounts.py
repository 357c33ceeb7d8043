"""Flagged volume is 0, not missing, where no flagged transfer has an amount."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators.kpis import baseline_kpis
from ledgerlens.operators.summaries import bank_risk, daily_summary
from ledgerlens.sources.tables import LEDGER_SCHEMA


def test_flagged_transfers_without_amount(spark):
    # A made-up transfer whose amounts are missing.
    row = (1, dt.datetime(2022, 9, 1), "1", "A", "2", "B", None, "Euro", None, "Euro", "Wire", True)
    tx = spark.createDataFrame([row], LEDGER_SCHEMA)
    assert daily_summary(tx).first().suspicious_volume_usd == 0
    assert bank_risk(tx).first().outbound_suspicious_volume_usd == 0
    assert baseline_kpis(tx).first().suspicious_volume_usd == 0

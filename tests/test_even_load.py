"""Groupings with nearly as many groups as rows get an even share of the rows in every task."""

from __future__ import annotations

import pytest

from ledgerlens.operators.quality import duplicate_transfers, normalized_ledger
from ledgerlens.operators.summaries import account_risk, account_risk_all
from ledgerlens.sources.tables import read_ledger


def cleaned(tx):
    """The cleaned ledger with a given table of spellings, so that its plan groups only transfers."""
    columns = "column_name string, raw_value string, canonical_value string, rows long"
    return normalized_ledger(tx, tx.sparkSession.createDataFrame([], columns))


@pytest.mark.parametrize("report", [account_risk, account_risk_all, duplicate_transfers, cleaned])
def test_rows_are_dealt_out_before_they_are_grouped(spark, small_dir, report):
    plan = report(read_ledger(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first.
    assert "hashpartitioning(transaction_id" in plan[plan.rindex("HashAggregate") :]


def test_transfers_are_not_multiplied_to_count_distinct_values(spark, small_dir):
    plan = account_risk_all(read_ledger(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan

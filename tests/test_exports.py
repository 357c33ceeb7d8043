"""Stored summaries and their CSV exports hold the same rows."""

from __future__ import annotations

from ledgerlens.plans import store
from ledgerlens.sources.tables import read_ledger


def test_exports_read_back_exactly(spark, odd_dir, root):
    """Values keep their edge spaces; a second run gives the same exports."""
    for _ in range(2):
        counts = store.rebuild_summary_tables(spark, read_ledger(spark, odd_dir), f"{root}/summaries")
        tables = store.read_summaries(spark, f"{root}/summaries")
        exported = store.export_summary_csv(spark, tables, f"{root}/exports")
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, exported.collect()))
        assert sorted(map(tuple, store.summary_row_counts(spark, f"{root}/summaries").collect())) == sorted(
            map(tuple, counts.collect())
        )
        for name, table in tables.items():
            back = store.read_export(spark, f"{root}/exports/{name}", table.schema)
            assert sorted(map(str, back.collect())) == sorted(map(str, table.collect())), name

"""Incremental loads equal one full load, survive a failed run and ignore repeats."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import summaries
from ledgerlens.plans import incremental
from ledgerlens.sources.tables import read_ledger


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ids_unique_and_in_delivery_order(spark, small_dir, root):
    ledger = jobs.append_new_feed_files(spark, small_dir, root)
    ids = [r[0] for r in ledger.select("transaction_id").collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_merged_batches_equal_full_summary(spark, small_dir, root):
    tx = read_ledger(spark, small_dir)
    ranges = jobs.id_ranges(tx, 10)
    assert len(ranges) >= 10
    for key, lo, hi in ranges:
        assert incremental.merge_daily_batch(spark, tx.where(F.col("transaction_id").between(lo, hi)), root, key)
    key, lo, hi = ranges[3]
    assert not incremental.merge_daily_batch(spark, tx.where(F.col("transaction_id").between(lo, hi)), root, key)
    stored = incremental.current_daily_summary(spark, root)
    expected = summaries.daily_summary(tx)
    assert stored.columns == expected.columns
    assert _rows(stored) == _rows(expected)


def test_uncommitted_merge_is_not_read(spark, small_dir, root):
    tx = read_ledger(spark, small_dir)
    incremental.merge_daily_batch(spark, tx, root, "all")
    before = _rows(incremental.current_daily_summary(spark, root))
    # A version folder whose log row was never written.
    summaries.daily_summary(tx.limit(5)).write.parquet(f"{root}/daily_summary/version=99-orphan")
    assert _rows(incremental.current_daily_summary(spark, root)) == before

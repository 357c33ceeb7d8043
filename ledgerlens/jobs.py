"""Runnable reports: each function takes a session and the folder holding the
tables (``ledger.parquet``, ``transfer_feed.parquet``, ``case_requests.parquet``,
``bank_directory.parquet``) and returns the report as a DataFrame.

Parameters default to the standard investigation settings: the busiest
sender for account-level reports, the first ten days of September 2022 for
the date breakdown, and the dashboard's default filters. Jobs that store
tables write under a fresh folder inside ``spark.checkpoint.dir`` unless a
root is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import (
    directory,
    investigate,
    kpis,
    layering,
    models,
    networks,
    quality,
    restatement,
    summaries,
    thresholds,
    typologies,
    velocity,
)
from ledgerlens.plans import incremental, reporting, store
from ledgerlens.session import fresh_dir
from ledgerlens.sources import feed as feed_ops
from ledgerlens.sources.tables import LEDGER_SCHEMA, read_cases, read_directory, read_feed, read_ledger
from ledgerlens.streaming import feed_stream, ledger_streams
from ledgerlens.streaming.runner import changelog_sink, replay

# Date range of the standard flagged-activity breakdown, both days included.
INVESTIGATION_START = dt.date(2022, 9, 1)
INVESTIGATION_END = dt.date(2022, 9, 10)
FULL_PERIOD_END = dt.date(2022, 9, 20)

# Dashboard default filters: the channel card and the currency trend.
DEFAULT_FORMATS = ("ACH", "Wire")
DEFAULT_CURRENCIES = ("US Dollar", "Euro")


# Streams replay their table in this many key ranges, one restart per range.
STREAM_SLICES = 5


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return root or fresh_dir(spark, label)


# Summary tables.


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_summary(read_ledger(spark, data_dir))


def payment_format_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.payment_format_risk(read_ledger(spark, data_dir))


def bank_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.bank_risk(read_ledger(spark, data_dir))


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.account_risk(read_ledger(spark, data_dir))


def account_risk_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.account_risk_all(read_ledger(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hourly_heatmap(read_ledger(spark, data_dir))


def suspicious_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.suspicious_transactions(read_ledger(spark, data_dir))


def currency_pair_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.currency_pair_risk(read_ledger(spark, data_dir))


def bank_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.bank_pair_flows(read_ledger(spark, data_dir))


# KPIs.


def baseline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.baseline_kpis(read_ledger(spark, data_dir))


def approx_baseline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.approx_baseline_kpis(read_ledger(spark, data_dir))


def cross_currency_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.cross_currency_kpis(read_ledger(spark, data_dir))


def approx_bank_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_bank_risk(read_ledger(spark, data_dir))


# Dashboard measures.


def kpi_totals(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] | None = DEFAULT_FORMATS,
    currencies: Sequence[str] | None = None,
) -> DataFrame:
    daily = summaries.daily_summary(read_ledger(spark, data_dir))
    return reporting.kpi_totals(daily, formats, currencies)


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] | None = None,
    currencies: Sequence[str] | None = DEFAULT_CURRENCIES,
) -> DataFrame:
    daily = summaries.daily_summary(read_ledger(spark, data_dir))
    return reporting.daily_trend(daily, formats, currencies)


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.channel_share(read_ledger(spark, data_dir))


def high_risk_account_count(spark: SparkSession, data_dir: str, min_score: int = 75) -> DataFrame:
    return reporting.high_risk_account_count(read_ledger(spark, data_dir), min_score)


def fan_out_account_count(spark: SparkSession, data_dir: str, min_receivers: int = 5) -> DataFrame:
    return typologies.fan_out_account_count(read_ledger(spark, data_dir), min_receivers)


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.heatmap_matrix(read_ledger(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.key_findings(read_ledger(spark, data_dir))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.drill_through_ledger(read_ledger(spark, data_dir))


# Typologies.


def structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.structuring(read_ledger(spark, data_dir))


def screen_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.screen_structuring(read_ledger(spark, data_dir))


def outbound_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.outbound_flows(read_ledger(spark, data_dir))


def inbound_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.inbound_flows(read_ledger(spark, data_dir))


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.pass_through(read_ledger(spark, data_dir))


def screen_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.screen_pass_through(read_ledger(spark, data_dir))


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.fan_out(read_ledger(spark, data_dir))


def screen_fan_out(spark: SparkSession, data_dir: str, min_receivers: int = 5) -> DataFrame:
    return typologies.screen_fan_out(read_ledger(spark, data_dir), min_receivers)


def fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.fan_in(read_ledger(spark, data_dir))


def screen_fan_in(spark: SparkSession, data_dir: str, min_senders: int = 5) -> DataFrame:
    return typologies.screen_fan_in(read_ledger(spark, data_dir), min_senders)


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.round_amounts(read_ledger(spark, data_dir))


def screen_round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.screen_round_amounts(read_ledger(spark, data_dir))


def typology_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return typologies.typology_account_summary(read_ledger(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str, min_transfers: int = velocity.MIN_TRANSFERS) -> DataFrame:
    return velocity.sender_velocity(read_ledger(spark, data_dir), min_transfers)


def dormant_reactivation(spark: SparkSession, data_dir: str, min_gap_days: int = velocity.MIN_GAP_DAYS) -> DataFrame:
    return velocity.dormant_reactivation(read_ledger(spark, data_dir), min_gap_days)


# Investigations.


def account_trace(
    spark: SparkSession, data_dir: str, account: str | None = None, bank: str | None = None
) -> DataFrame:
    """Trace one account; without arguments, the ledger's busiest sender."""
    tx = read_ledger(spark, data_dir)
    if account is None or bank is None:
        account, bank = investigate.busiest_sender(tx) or ("", "")
    return investigate.account_trace(tx, account, bank)


def bank_top_accounts(spark: SparkSession, data_dir: str, bank: str | None = None) -> DataFrame:
    """Top flagged accounts of one bank; without a bank, that of the busiest sender."""
    tx = read_ledger(spark, data_dir)
    if bank is None:
        bank = (investigate.busiest_sender(tx) or ("", ""))[1]
    return investigate.bank_top_accounts(tx, bank)


def bank_top_accounts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigate.bank_top_accounts_all(read_ledger(spark, data_dir))


def suspicious_by_date(
    spark: SparkSession, data_dir: str, start: dt.date = INVESTIGATION_START, end: dt.date = INVESTIGATION_END
) -> DataFrame:
    return investigate.suspicious_by_date(read_ledger(spark, data_dir), start, end)


def approx_suspicious_by_date(
    spark: SparkSession, data_dir: str, start: dt.date = INVESTIGATION_START, end: dt.date = FULL_PERIOD_END
) -> DataFrame:
    return investigate.suspicious_by_date(read_ledger(spark, data_dir), start, end, approx=True)


def case_account_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigate.case_account_traces(read_ledger(spark, data_dir), read_cases(spark, data_dir))


def case_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigate.case_account_profile(read_ledger(spark, data_dir), read_cases(spark, data_dir))


# Account networks.


def match_case_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return investigate.match_case_accounts(read_ledger(spark, data_dir), read_cases(spark, data_dir))


def rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.rule_thresholds(read_ledger(spark, data_dir))


def laundering_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.laundering_components(read_ledger(spark, data_dir))


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.component_summary(read_ledger(spark, data_dir))


def multi_hop_exposure(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    return networks.multi_hop_exposure(read_ledger(spark, data_dir), read_cases(spark, data_dir), max_hops)


def flagged_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.flagged_cycles(read_ledger(spark, data_dir))


def case_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.case_network_report(read_ledger(spark, data_dir), read_cases(spark, data_dir))


def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return layering.layering_chains(read_ledger(spark, data_dir))


def scatter_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    return layering.scatter_gather(read_ledger(spark, data_dir))


def currency_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    return layering.currency_hopping(read_ledger(spark, data_dir))


def flagged_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return layering.flagged_exposure(read_ledger(spark, data_dir))


def distance_to_flagged(spark: SparkSession, data_dir: str, max_hops: int = 4) -> DataFrame:
    return networks.distance_to_flagged(read_ledger(spark, data_dir), max_hops)


# Learned scores.


def transfer_laundering_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.transfer_laundering_scores(read_ledger(spark, data_dir))


def account_laundering_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.unflagged_account_ranking(read_ledger(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.model_scorecard(read_ledger(spark, data_dir))


# Bank directory.


def bank_risk_by_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.bank_risk_by_directory(read_ledger(spark, data_dir), read_directory(spark, data_dir))


def country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.country_risk(read_ledger(spark, data_dir), read_directory(spark, data_dir))


def unknown_bank_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.unknown_bank_references(read_ledger(spark, data_dir), read_directory(spark, data_dir))


# Data quality.


def ledger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ledger_null_profile(read_ledger(spark, data_dir))


def duplicate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_transfers(read_ledger(spark, data_dir))


def value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_variants(read_ledger(spark, data_dir))


def late_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_ledger_rows(read_ledger(spark, data_dir))


def normalize_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    path = f"{_root(spark, root, 'normalized')}/ledger"
    return quality.write_normalized_ledger(spark, read_ledger(spark, data_dir), path)


# Feed ingestion.


def stage_transfer_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    path = f"{_root(spark, root, 'staging')}/staged"
    store.write_table(feed_ops.stage_transfer_files(read_feed(spark, data_dir)), path)
    return spark.read.parquet(path)


def type_staged_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.type_staged_transfers(feed_ops.stage_transfer_files(read_feed(spark, data_dir)))


def assign_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.assign_transaction_ids(read_feed(spark, data_dir))


def ingest_transfer_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    ledger, _ = store.ingest_to_tables(spark, read_feed(spark, data_dir), _root(spark, root, "ingest"))
    return ledger


def quarantine_bad_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    _, quarantine = store.ingest_to_tables(spark, read_feed(spark, data_dir), _root(spark, root, "ingest"))
    return quarantine


def ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    return feed_ops.ingest_check(feed, feed_ops.ingest_transfer_files(feed))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.feed_file_audit(read_feed(spark, data_dir))


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.restated_days(read_feed(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.redelivered_files(read_feed(spark, data_dir))


# Incremental loads.


def append_new_feed_files(spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 4) -> DataFrame:
    """Catch the ledger up with the feed in ``runs`` loads at rising arrival cut-offs.

    Cut-offs are quantiles of the feed's arrival times, the last being the
    latest arrival; a final repeat of the last run loads nothing. Returns
    the ledger as committed after the last run.
    """
    root = _root(spark, root, "appended")
    feed = read_feed(spark, data_dir)
    for cutoff in feed_ops.arrival_cutoffs(feed, runs):
        incremental.append_new_files(spark, feed.where(F.col("arrived_at") <= F.lit(cutoff)), root)
    incremental.append_new_files(spark, feed, root)
    return incremental.appended_ledger(spark, root)


def merge_daily_summary(spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 10) -> DataFrame:
    """Build the stored daily summary by merging the ledger in ``batches`` id ranges.

    Ranges split the span of ``transaction_id`` into equal parts; each is
    merged under its bounds as batch key, so a range applied twice counts once.
    Rows without an id form one more batch. Returns the stored table.
    """
    root = _root(spark, root, "daily-merge")
    tx = read_ledger(spark, data_dir)
    for key, lo, hi in id_ranges(tx, batches):
        rows = tx.where(F.col("transaction_id").isNull()) if lo is None else tx.where(
            F.col("transaction_id").between(lo, hi)
        )
        incremental.merge_daily_batch(spark, rows, root, key)
    stored = incremental.current_daily_summary(spark, root)
    return stored if stored is not None else summaries.daily_summary(tx.limit(0))


def id_ranges(tx: DataFrame, batches: int) -> list[tuple[str, int | None, int | None]]:
    """``batches`` equal, contiguous ranges covering the ledger's ids, as (key, lo, hi).

    A last range without bounds stands for rows with no id, if any.
    """
    lo, hi, missing = tx.agg(
        F.min("transaction_id"), F.max("transaction_id"), F.count(F.when(F.col("transaction_id").isNull(), 1))
    ).first()
    ranges: list[tuple[str, int | None, int | None]] = []
    if lo is not None:
        step = -(-(hi - lo + 1) // batches)
        for start in range(lo, hi + 1, step):
            end = min(start + step - 1, hi)
            ranges.append((f"transaction_id:{start}-{end}", start, end))
    if missing:
        ranges.append(("transaction_id:null", None, None))
    return ranges


# Stored tables and exports.


def rebuild_summary_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store.rebuild_summary_tables(spark, read_ledger(spark, data_dir), _root(spark, root, "summaries"))


def summary_row_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _root(spark, root, "summaries")
    store.rebuild_summary_tables(spark, read_ledger(spark, data_dir), root)
    return store.summary_row_counts(spark, root)


def export_summary_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _root(spark, root, "exports")
    store.rebuild_summary_tables(spark, read_ledger(spark, data_dir), f"{root}/tables")
    return store.export_summary_csv(spark, store.read_summaries(spark, f"{root}/tables"), f"{root}/csv")


def dashboard_from_summaries(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _root(spark, root, "dashboard")
    store.rebuild_summary_tables(spark, read_ledger(spark, data_dir), root)
    return reporting.dashboard(store.read_summaries(spark, root))


def refresh_reporting(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return store.refresh_reporting(spark, read_feed(spark, data_dir), _root(spark, root, "reporting"))


# Streams. Each replays its table into a landing folder in ascending key
# ranges and runs the stream after every range from one checkpoint, so all
# runs after the first are restarts; the result is read from the sink.


def stream_ingest_transfers(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    root = _root(spark, root, "stream-ingest")
    feed = read_feed(spark, data_dir)
    replay(
        spark,
        feed,
        "feed_row_id",
        root,
        slices,
        lambda lines: lines.writeStream.foreachBatch(feed_stream.ingest_batch_writer(f"{root}/tables")),
    )
    schema = T.StructType([T.StructField("source_row_id", T.LongType()), *LEDGER_SCHEMA.fields])
    return feed_stream.read_streamed_ledger(spark, f"{root}/tables", schema)


def _append_stream(spark: SparkSession, table: DataFrame, root: str, slices: int, build) -> DataFrame:
    sink = f"{root}/sink"
    replay(
        spark,
        table,
        "transaction_id",
        root,
        slices,
        lambda rows: build(rows).writeStream.format("parquet").option("path", sink).outputMode("append"),
    )
    return spark.read.parquet(sink)


def _update_stream(spark: SparkSession, table: DataFrame, root: str, slices: int, build):
    sink = f"{root}/changelog"
    replay(
        spark,
        table,
        "transaction_id",
        root,
        slices,
        lambda rows: build(rows).writeStream.outputMode("update").foreachBatch(changelog_sink(sink)),
    )
    return sink, build(table).schema


def stream_suspicious_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    tx = read_ledger(spark, data_dir)
    return _append_stream(spark, tx, _root(spark, root, "alerts"), slices, ledger_streams.suspicious_alerts)


def stream_case_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    tx = read_ledger(spark, data_dir)
    cases = read_cases(spark, data_dir)
    return _append_stream(
        spark, tx, _root(spark, root, "case-alerts"), slices, lambda rows: ledger_streams.case_alerts(rows, cases)
    )


def streaming_daily_summary(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    tx = read_ledger(spark, data_dir)
    sink, schema = _update_stream(spark, tx, _root(spark, root, "daily"), slices, ledger_streams.daily_count_updates)
    return ledger_streams.read_daily_summary(spark, sink, schema)


def streaming_hourly_flags(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    tx = read_ledger(spark, data_dir)
    sink, schema = _update_stream(spark, tx, _root(spark, root, "hourly"), slices, ledger_streams.hourly_flag_updates)
    return ledger_streams.read_hourly_flags(spark, sink, schema)


def streaming_account_risk(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    tx = read_ledger(spark, data_dir)
    sink, schema = _update_stream(
        spark, tx, _root(spark, root, "account-risk"), slices, ledger_streams.sender_state_updates
    )
    return ledger_streams.read_account_risk(spark, sink, schema)


def streaming_baseline_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None, slices: int = STREAM_SLICES
) -> DataFrame:
    tx = read_ledger(spark, data_dir)
    sink, schema = _update_stream(spark, tx, _root(spark, root, "kpis"), slices, ledger_streams.kpi_state_updates)
    return ledger_streams.read_baseline_kpis(spark, sink, schema)

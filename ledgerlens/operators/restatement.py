"""How reported days change once late files have arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import count_where, is_flagged, rows
from ledgerlens.sources.feed import checked_first_lines


def restated_days(feed: DataFrame, report_lag: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Per day of transfer: count, flagged count and volume as first reported and as known now.

    The report on a day holds the lines that arrived less than ``report_lag``
    after the day's end. One aggregate over the loaded lines gives both
    versions, the number of files that missed the report and the last arrival.
    """
    lines = checked_first_lines(feed).where(F.col("reason").isNull()).withColumn("txn_date", F.to_date("transaction_ts"))
    next_day = F.date_add("txn_date", 1).cast("timestamp_ntz")
    reported = F.col("arrived_at") < next_day + F.lit(report_lag)

    def volume(kept: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(kept, F.col("amount_paid"))), F.lit(0)).cast("decimal(38,2)")

    return lines.groupBy("txn_date").agg(
        count_where(reported).alias("reported_count"),
        count_where(reported & is_flagged()).alias("reported_suspicious"),
        volume(reported).alias("reported_volume"),
        rows().alias("final_count"),
        count_where(is_flagged()).alias("final_suspicious"),
        volume(F.lit(True)).alias("final_volume"),
        F.count_distinct(F.when(~reported, F.col("file_name"))).alias("late_files"),
        F.max("arrived_at").alias("last_arrival"),
    )

"""Sender device reports: log volume, inactivity gaps and reconciliation with the sender registry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import (
    HOUR,
    WEEK,
    elapsed,
    floor_time,
    timestamp_literal,
    to_micros,
    utc_day,
)
from logweir.operators.aggregate import time_histogram
from logweir.operators.search import filter_time


def site_severity_totals(entries: DataFrame, senders: DataFrame) -> DataFrame:
    """Roll up entry and sender counts by day, site and severity, with subtotals and a grand total.

    ``depth_no`` is the number of grouping columns. A missing site defaults to ``unknown``.
    """
    rollup_cols = ["event_day", "site", "severity"]
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        entries.filter(F.isnotnull("event_time"))
        .groupBy(
            utc_day(F.col("event_time")).alias("event_day"), "source_ip", "severity"
        )
        .agg(F.count("*").alias("n"))
        .join(senders.select("source_ip", "site"), "source_ip", "left")
        .fillna({"site": "unknown"})
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth_no"),
            F.sum("n").alias("n_entries"),
            F.count_distinct("source_ip").alias("n_senders"),
        )
        .select("depth_no", *rollup_cols, "n_entries", "n_senders")
    )


def sender_audit(entries: DataFrame, senders: DataFrame) -> DataFrame:
    """Return an audit finding and storage usage for every sender in the store or the registry."""
    usage = entries.groupBy("source_ip").agg(
        F.count("*").alias("n_entries"),
        F.sum(F.octet_length("message")).alias("message_bytes"),
        F.max("event_time").alias("last_event"),
    )
    finding = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("n_entries"), "silent")
        .when(~F.col("needed"), "unneeded")
        .when(F.isnull("needed"), "undecided")
        .otherwise("wanted")
    )
    return (
        usage.join(senders.withColumn("listed", F.lit(True)), "source_ip", "full")
        .select("source_ip", "site", finding.alias("finding"), *usage.columns[1:])
        .fillna(0, ["n_entries", "message_bytes"])
    )


def volume_anomalies(
    entries: DataFrame,
    start: datetime,
    end: datetime,
    lookback: timedelta = WEEK,
    z_threshold: int = 4,
    min_entries: int = 5,
) -> DataFrame:
    """Find hours where a sender's volume is over ``z_threshold`` standard deviations above its trailing mean.

    Empty hours count as 0 but need no rows, since they add nothing to the sums. The comparison uses
    exact arithmetic, so rounding cannot affect a count that is right at the threshold.
    """
    n_hours = lookback // HOUR
    hourly_counts = time_histogram(
        filter_time(entries, start - lookback, end), HOUR, ["source_ip"]
    )
    baseline_window = (
        Window.partitionBy("source_ip")
        .orderBy(F.unix_micros("bucket_start"))
        .rangeBetween(-to_micros(lookback), -1)
    )
    count = F.col("n_entries").cast("decimal(14,0)")
    total = F.col("total")
    # The deviation from the mean is scaled by n_hours, and the variance by n_hours squared.
    scaled_deviation = count * n_hours - total
    scaled_variance = F.col("squares") * n_hours - total * total
    return (
        hourly_counts.withColumns(
            {
                "total": F.zeroifnull(F.sum(count).over(baseline_window)),
                "squares": F.zeroifnull(F.sum(count * count).over(baseline_window)),
            }
        )
        .filter(
            (F.col("bucket_start") >= timestamp_literal(start)) & (count >= min_entries)
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "source_ip",
            F.col("bucket_start").alias("hour_start"),
            "n_entries",
            (total.cast("double") / n_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / n_hours).alias("baseline_sd"),
        )
    )


def sender_silences(
    entries: DataFrame, start: datetime, now: datetime, gap_threshold: timedelta
) -> DataFrame:
    """Find each sender's inactivity gaps longer than ``gap_threshold``, including ongoing ones.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so entries are
    pre-aggregated to the first and last timestamp per bucket before sorting.
    """
    second = timedelta(seconds=1)
    sender_window = Window.partitionBy("source_ip").orderBy("first_heard")
    gap_seconds = elapsed(
        F.col("silent_from"), F.coalesce("heard_again", timestamp_literal(now)), second
    )
    return (
        filter_time(entries, start, now)
        .groupBy("source_ip", floor_time(F.col("event_time"), gap_threshold))
        .agg(
            F.min("event_time").alias("first_heard"),
            F.max("event_time").alias("silent_from"),
        )
        .select(
            "source_ip",
            "silent_from",
            F.lead("first_heard").over(sender_window).alias("heard_again"),
        )
        .withColumn("silence_s", gap_seconds)
        .filter(F.col("silence_s") > gap_threshold // second)
    )

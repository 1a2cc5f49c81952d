"""Summaries of the stored entries, their fields and their senders."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.times import HOUR
from logweir.operators import aggregate, devices, sketches
from logweir.operators.search import equals
from logweir.plans.calendar import FIRST_WEEK, NOW, SECOND_WEEK, THIRD_WEEK
from logweir.sources.datasets import read_entries, read_table
from logweir.workspace import new_temp_path


def aggregate_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate firewall traffic (entry count, distinct sources, bytes) by facility, verdict and port."""
    return aggregate.aggregate_by(
        read_entries(spark, data_dir).filter(equals("properties.type", "traffic")),
        keys={
            "facility": "facility",
            "verdict": "properties.action",
            "dst_port": "properties.dstPort",
        },
        metrics={
            "n_sources": ("distinct", "properties.srcip"),
            "bytes_sum": ("sum", "properties.sentbyte"),
            "bytes_min": ("min", "properties.sentbyte"),
            "bytes_max": ("max", "properties.sentbyte"),
            "bytes_mean": ("mean", "properties.sentbyte"),
        },
    )


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per hour and severity."""
    counts = aggregate.time_histogram(read_entries(spark, data_dir), HOUR, ["severity"])
    return counts.withColumnRenamed("bucket_start", "hour_start")


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every property key with its frequency and type."""
    return aggregate.field_catalog(read_entries(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of every field and property."""
    return aggregate.top_values(read_entries(spark, data_dir), 5)


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: properties added, removed or changed in type between the first and third week."""
    entries = read_entries(spark, data_dir)
    return aggregate.field_drift(entries, (FIRST_WEEK, SECOND_WEEK), (THIRD_WEEK, NOW))


def site_severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up log volume by day, site and severity, with subtotals."""
    return devices.site_severity_totals(
        read_entries(spark, data_dir), read_table(spark, data_dir, "senders")
    )


def sender_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unlisted, unneeded and silent senders, and report each sender's storage usage."""
    return devices.sender_audit(
        read_entries(spark, data_dir), read_table(spark, data_dir, "senders")
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume spikes per device in the last two weeks, against a trailing one-week baseline."""
    return devices.volume_anomalies(read_entries(spark, data_dir), SECOND_WEEK, NOW)


def sender_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than eight hours in each device's logs."""
    return devices.sender_silences(
        read_entries(spark, data_dir), FIRST_WEEK, NOW, 8 * HOUR
    )


def approx_rolling_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each day's sources, then estimate daily and weekly distinct counts from the sketches."""
    summaries_path = new_temp_path(spark, "summaries")
    summaries = sketches.daily_source_summaries(read_entries(spark, data_dir))
    summaries.write.parquet(summaries_path)
    return sketches.rolling_sources(
        spark.read.schema(summaries.schema).parquet(summaries_path)
    )


def approx_property_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of every numeric property, per application."""
    return sketches.property_percentiles(read_entries(spark, data_dir))

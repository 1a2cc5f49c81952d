"""Jobs that replay captured records through the streaming monitors in out-of-order batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.times import WEEK
from logweir.schema import RECORD_KEY
from logweir.sources.datasets import read_syslog_records, read_table
from logweir.streaming.alerts import BurstAlerts, CorrelatedFailures, FloodAlerts
from logweir.streaming.monitor import DeduplicatedRecords, Monitor
from logweir.streaming.replay import REPLAY_INTERVAL, replay
from logweir.streaming.sessions import DeniedSessions
from logweir.streaming.totals import TopDestinations, HourlyTotals, SenderStatus
from logweir.workspace import new_temp_path

DELIVERIES = 3
# A replayed batch covers weeks, not seconds as in production, so tables use coarser time partitions.
_SPAN = WEEK


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records in all topics, emitting each record once."""
    return _replay_monitor(
        DeduplicatedRecords, read_table(spark, data_dir, "broker_records")
    ).select(
        *RECORD_KEY,
        "broker_time",
        F.octet_length("record_value").cast("bigint").alias("n_bytes")
    )


def stream_detect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for destinations with 20 or more requests in a ten-minute window."""
    return _replay_monitor(
        BurstAlerts, read_syslog_records(spark, data_dir), span=_SPAN
    )


def stream_flood_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for destinations with 15 or more distinct sources in a ten-minute sliding window."""
    return _replay_monitor(
        FloodAlerts, read_syslog_records(spark, data_dir), span=_SPAN
    )


def stream_failures_with_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate connection errors with matching firewall blocks from the preceding minute."""
    return _replay_monitor(
        CorrelatedFailures, read_syslog_records(spark, data_dir), span=_SPAN
    )


def stream_denied_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's denied requests with a five-minute inactivity gap."""
    return _replay_monitor(
        DeniedSessions, read_syslog_records(spark, data_dir), span=_SPAN
    )


def stream_sender_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts and the latest line for each sender."""
    return _replay_monitor(SenderStatus, read_syslog_records(spark, data_dir))


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's hourly totals, updated as late data arrives."""
    return _replay_monitor(HourlyTotals, read_syslog_records(spark, data_dir))


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate heavy hitters: destinations with at least about 0.5% of all requests."""
    return _replay_monitor(TopDestinations, read_syslog_records(spark, data_dir))


def _replay_monitor(
    monitor_cls: type[Monitor], records: DataFrame, **options: object
) -> DataFrame:
    spark = records.sparkSession
    monitor = monitor_cls(spark, new_temp_path(spark, "monitor"), **options)
    replay(
        records,
        lambda broker: monitor.start(broker.stream(spark, topic=None), REPLAY_INTERVAL),
        DELIVERIES,
    )
    return monitor.read()

"""Health reports for the log pipeline, from sender through broker to consumer."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import quality, records
from logweir.plans.calendar import SUBMIT_TIME
from logweir.sources.datasets import read_syslog_records, read_table
from logweir.workspace import ensure_parallelism


def sender_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's parse failures by reason."""
    return quality.sender_parse_quality(
        ensure_parallelism(read_syslog_records(spark, data_dir))
    )


def property_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties that have both numeric and string values within a daily index."""
    return quality.property_type_conflicts(read_syslog_records(spark, data_dir))


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's delivery latency to the broker and flag suspected clock skew."""
    return quality.delivery_delay(
        ensure_parallelism(read_syslog_records(spark, data_dir))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    return records.consumer_lag(
        read_table(spark, data_dir, "group_commits"),
        read_table(spark, data_dir, "broker_records"),
    )


def skipped_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per partition that an ingestion job submitted at noon on 1 March would skip."""
    return records.skipped_backlog(
        read_table(spark, data_dir, "broker_records"), SUBMIT_TIME
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that were never fetched."""
    return records.offset_gaps(read_table(spark, data_dir, "broker_records"))

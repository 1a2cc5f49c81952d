"""Input tables for the built-in jobs, stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.schema import (
    COMMIT_SCHEMA,
    DEFAULT_TOPIC,
    ENTRY_SCHEMA,
    FLOW_SCHEMA,
    RECORD_SCHEMA,
)
from logweir.sources.broker import FolderBroker
from logweir.sources.logfiles import file_stream
from logweir.workspace import ensure_parallelism

SCHEMAS = {
    "broker_records": RECORD_SCHEMA,
    "group_commits": COMMIT_SCHEMA,
    "archive_lines": "file_name string, line_no bigint, line_text string",
    "traffic_flows": FLOW_SCHEMA,
    "log_entries": f"doc_id bigint, index_name string, {ENTRY_SCHEMA}",
    "dumped_documents": "doc_key string, index_name string, doc_json string",
    "entry_labels": "doc_id bigint, hostile boolean",
    "subject_requests": (
        "request_id bigint, user_name string, request_kind string, received_at timestamp"
    ),
    "senders": "source_ip string, site string, needed boolean",
    "network_zones": "address_range string, zone_name string",
    "index_policies": "policy_name string, index_pattern string, precedence int, keep_days int",
    "access_grants": (
        "role_name string, index_pattern string, facility string, sees_personal boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored log entries."""
    return read_table(spark, data_dir, "log_entries")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines, partitioned for parallel parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "archive_lines"))


def read_syslog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured records of the syslog topic, including redeliveries."""
    return read_table(spark, data_dir, "broker_records").filter(
        F.col("topic") == DEFAULT_TOPIC
    )


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines as a file stream, partitioned for parallel parsing."""
    table_name = "archive_lines"
    lines = (
        file_stream(spark)
        .schema(SCHEMAS[table_name])
        .parquet(_table_glob(data_dir, table_name))
    )
    return ensure_parallelism(lines, like=read_table(spark, data_dir, table_name))


def open_captured_broker(data_dir: str) -> FolderBroker:
    """Return a broker for streaming the captured records."""
    return FolderBroker(_table_glob(data_dir, "broker_records"))


def _table_glob(data_dir: str, table_name: str) -> str:
    # A table may be a single file, which the file stream source only accepts as a glob pattern.
    return f"{data_dir}/{{{table_name}.parquet}}"

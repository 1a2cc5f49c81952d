"""Parsing jobs over archived lines and captured broker records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.priority import decode_facility, decode_severity
from logweir.functions.properties import properties_text
from logweir.operators import formats, loading, parse
from logweir.operators.records import drop_redelivered
from logweir.plans.calendar import TODAY
from logweir.schema import NAME_FIELDS, RECORD_KEY
from logweir.sources.datasets import read_archive, read_syslog_records, read_table
from logweir.sources.store import LogStore, Quarantine
from logweir.workspace import new_temp_path, ensure_parallelism

LINE_ID = ("file_name", "line_no")
RECORD_ID = ("partition_no", "offset_no")


def flatten_entries(entries: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the ten entry fields, with the properties serialized as a string."""
    return entries.select(
        *leading_cols,
        "source_ip",
        "facility",
        "severity",
        "event_time",
        *NAME_FIELDS,
        "message",
        properties_text().alias("properties_text"),
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records from all topics as UTF-8, flagging those where invalid bytes were replaced."""
    records = read_table(spark, data_dir, "broker_records").select(
        *RECORD_KEY, "record_value"
    )
    is_valid_utf8 = F.is_valid_utf8(F.col("record_value").cast("string"))
    return parse.decode_value(drop_redelivered(records)).select(
        *RECORD_KEY,
        "line_text",
        F.octet_length("record_value").cast("bigint").alias("n_bytes"),
        is_valid_utf8.eqNullSafe(False).alias("repaired"),
    )


def split_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw, unvalidated header fields and payload from each archived line that has a header."""
    lines = parse.filter_header(parse.drop_blank(read_archive(spark, data_dir)))
    return parse.extract_payload(parse.extract_header(lines)).select(
        *LINE_ID, "source_ip", "priority_no", "time_text", *NAME_FIELDS, "payload"
    )


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid archived line into an entry with its source file name and line number."""
    return flatten_entries(parse.parse_logs(read_archive(spark, data_dir)), *LINE_ID)


def reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid syslog record with its raw bytes and rejection reason."""
    return (
        _build_quarantine(spark, data_dir)
        .read()
        .select(*RECORD_ID, "line_text", "reason")
    )


def recover_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined records using the fallback formats and report the outcome of each."""
    quarantine = _build_quarantine(spark, data_dir)
    store = LogStore(spark, new_temp_path(spark, "store"))
    loading.recover_quarantined(quarantine, store, TODAY.year)
    stored = store.read().select(
        *RECORD_ID, "line_form", "index_name", "source_ip", "event_time"
    )
    rejected = quarantine.read().select(
        *RECORD_ID, F.lit(formats.REJECTED).alias("line_form"), "reason"
    )
    return stored.unionByName(rejected, allowMissingColumns=True)


def extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all key=value pairs and their positions from each valid archived line."""
    return parse.list_pairs(read_archive(spark, data_dir))


def parse_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed properties of each syslog record, one per row."""
    return parse.list_properties(
        parse.parse_logs(_read_syslog_lines(spark, data_dir)), RECORD_ID
    )


def parse_rfc5424_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived RFC 5424 line into its fields."""
    return formats.split_rfc5424_full(read_archive(spark, data_dir)).select(
        *LINE_ID,
        "source_ip",
        decode_facility(F.col("priority_no")).alias("facility"),
        decode_severity(F.col("priority_no")).alias("severity"),
        "event_time",
        *NAME_FIELDS,
        "structured_data",
        "payload",
    )


def parse_structured_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties of each archived line with structured data, one per row."""
    return formats.list_structured_properties(read_archive(spark, data_dir))


def parse_rfc3164(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived RFC 3164 line into an entry, assuming UTC and the year of ``TODAY``."""
    return flatten_entries(
        formats.parse_rfc3164(read_archive(spark, data_dir), TODAY.year), *LINE_ID
    )


def parse_bracket_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties of each syslog record with ``[key Value]`` items, one per row."""
    return formats.list_bracket_properties(
        _read_syslog_lines(spark, data_dir, containing="[")
    )


def parse_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level members of each syslog record with a JSON payload, one per row."""
    return formats.list_json_members(
        _read_syslog_lines(spark, data_dir, containing="{")
    )


def _build_quarantine(spark: SparkSession, data_dir: str) -> Quarantine:
    quarantine = Quarantine(spark, new_temp_path(spark, "quarantine"))
    lines = parse.decode_value(ensure_parallelism(read_syslog_records(spark, data_dir)))
    quarantine.append(drop_redelivered(parse.reject_lines(lines)))
    return quarantine


def _read_syslog_lines(
    spark: SparkSession, data_dir: str, containing: str = ""
) -> DataFrame:
    records = parse.filter_containing(read_syslog_records(spark, data_dir), containing)
    deduplicated = drop_redelivered(records.select(*RECORD_ID, "record_value"))
    return parse.decode_value(deduplicated).drop("record_value")

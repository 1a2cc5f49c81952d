"""Analyst search queries over the stored log entries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.indices import DEFAULT_PATTERN, matches_pattern
from logweir.functions.priority import HIGHEST_SEVERITIES
from logweir.functions.properties import numeric_prop, prop
from logweir.operators import search
from logweir.plans.calendar import NOW, THIRD_WEEK
from logweir.sources.datasets import read_entries

PAGE_SIZE = 500
FLAT_COLUMNS = {
    "log_id": ("logid", "string"),
    "src_ip": ("srcip", "string"),
    "dst_ip": ("dstIp", "string"),
    "verdict": ("action", "string"),
    "src_port": ("srcport", "int"),
    "dst_port": ("dstPort", "int"),
    "event_millis": ("eventtime", "bigint"),
    "duration_s": ("duration", "double"),
}


def filter_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied requests to well-known ports with severity Warning, Error or Critical."""
    conditions = [
        search.one_of("severity", ["Warning", "Error", "Critical"]),
        search.equals("properties.action", "Denied"),
        search.in_range("properties.dstPort", 1, 1023),
        search.exists("properties.srcip"),
    ]
    return search.filter_fields(read_entries(spark, data_dir), conditions).select(
        "doc_id",
        "event_time",
        "source_ip",
        "severity",
        prop("srcip").alias("src_ip"),
        numeric_prop("dstPort").alias("dst_port"),
    )


def filter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries from the 36 hours around the leap day, across all indices."""
    entries = read_entries(spark, data_dir)
    return search.filter_time(
        entries, datetime(2024, 2, 28, 18), datetime(2024, 3, 1, 6)
    ).select("doc_id", "index_name", "event_time", "source_ip", "severity", "app_name")


def search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries with both "disk" and "timeout" in the message."""
    hits = search.search_text(read_entries(spark, data_dir), ["disk", "timeout"])
    return hits.select("doc_id", "event_time", "source_ip", "message")


def search_any_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries matching any of three terms (two words and an IP address), with the matched terms."""
    hits = search.search_text(
        read_entries(spark, data_dir), ["failed", "gerät", "172.30.1.6"], "any"
    )
    matched_terms = F.array_join("matched_terms", ",").alias("matched_terms")
    return hits.select("doc_id", matched_terms, "event_time", "message")


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries containing the phrase "connection reset", with the match count and first position."""
    hits = search.search_text(
        read_entries(spark, data_dir), ["connection", "reset"], "phrase"
    )
    return hits.select(
        "doc_id",
        F.size("phrase_starts").cast("bigint").alias("n_matches"),
        F.array_min("phrase_starts").alias("first_token_no"),
        "message",
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 messages for "disk timeout failed", ranked by relevance."""
    hits = search.search_ranked(
        read_entries(spark, data_dir), ["disk", "timeout", "failed"], 100
    )
    return hits.select("doc_id", "hit_no", "score", "message")


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search last week's non-Debug syslog entries for "denied"; return the latest page and total hit count."""
    entries = search.filter_fields(
        search.filter_time(read_entries(spark, data_dir), THIRD_WEEK, NOW),
        [
            matches_pattern(F.col("index_name"), F.lit(DEFAULT_PATTERN)),
            ~search.equals("severity", "Debug"),
        ],
    )
    return search.first_page(
        entries, lambda df: search.search_text(df, ["denied"]), PAGE_SIZE
    ).select("doc_id", "hit_no", "event_time", "host_name", "message", "n_hits")


def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of the most recent entries across all indices."""
    return search.latest_entries(read_entries(spark, data_dir), PAGE_SIZE).select(
        "doc_id", "entry_no", "event_time", "source_ip", "severity", "message"
    )


def surrounding_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five entries from the same device before and after each Emergency or Alert."""
    return search.surrounding_entries(
        read_entries(spark, data_dir), F.col("severity").isin(*HIGHEST_SEVERITIES), 5
    )


def flatten_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each entry's firewall properties into typed columns."""
    flattened = search.flatten_properties(read_entries(spark, data_dir), FLAT_COLUMNS)
    return flattened.select("doc_id", *FLAT_COLUMNS)

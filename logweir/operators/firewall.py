"""Firewall troubleshooting: denied traffic, blocked connections and the impact of rule changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.properties import (
    is_allowed,
    is_denied,
    is_finite,
    numeric_prop,
    prop,
)
from logweir.functions.times import HOUR, to_micros, utc_day
from logweir.operators.aggregate import distinct_count
from logweir.operators.parse import filter_containing, parse_records
from logweir.operators.records import drop_redelivered
from logweir.operators.sequences import (
    top_n_per_group,
    running_max,
    running_min,
    with_running_aggregates,
)
from logweir.schema import RECORD_KEY
from logweir.workspace import cached, materialize

_CONNECTION_KEY = ["src_ip", "dst_ip", "dst_port"]


def requests(entries: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten entries into requests: event time, endpoints as strings, deny/allow flags and ``extra_cols``."""
    return entries.select(
        *extra_cols,
        "event_time",
        prop("srcip").alias("src_ip"),
        prop("dstIp").alias("dst_ip"),
        prop("dstPort").alias("dst_port"),
        is_denied().alias("denied"),
        is_allowed().alias("allowed"),
    )


def denied_traffic(
    entries: DataFrame, by: Sequence[str] = ("event_day", "severity")
) -> DataFrame:
    """Count denied requests and their distinct sources per group.

    ``by`` accepts entry fields, ``event_day``, ``dst_ip`` and ``dst_port``.
    """
    return _count_denials(_select_denials(entries, by), by)


def denied_traffic_in_records(
    records: DataFrame, by: Sequence[str] = ("event_day", "severity")
) -> DataFrame:
    """Compute ``denied_traffic`` directly from broker records, counting each record once.

    Lines without ``"Denied"`` are filtered out before parsing, and redeliveries are deduplicated
    after projecting to the few columns that the report needs.
    """
    entries = parse_records(
        filter_containing(records, '"Denied"'), ("action", "srcip", "dstIp", "dstPort")
    )
    return _count_denials(
        drop_redelivered(_select_denials(entries, [*RECORD_KEY, *by])), by
    )


def unreachable_servers(entries: DataFrame) -> DataFrame:
    """Summarize each server and port with denied requests, flagging whether its latest request was denied."""
    denied = F.col("denied")
    allowed = F.col("allowed")
    last_denied = F.col("last_denied")
    last_allowed = F.col("last_allowed")
    return (
        requests(entries)
        .filter(denied | allowed)
        .dropna(subset=["dst_ip", "dst_port"])
        .groupBy("dst_ip", "dst_port")
        .agg(
            F.count_if(denied).alias("n_denied"),
            F.count_if(allowed).alias("n_allowed"),
            F.count_distinct(F.when(denied, F.col("src_ip"))).alias("n_sources"),
            F.max(F.when(denied, F.col("event_time"))).alias("last_denied"),
            F.max(F.when(allowed, F.col("event_time"))).alias("last_allowed"),
        )
        .filter(F.col("n_denied") > 0)
        .withColumn(
            "still_blocked",
            last_denied.isNotNull()
            & (last_allowed.isNull() | (last_allowed < last_denied)),
        )
    )


def top_talkers(entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` source addresses per day by bytes sent."""
    sent_bytes = numeric_prop("sentbyte")
    daily_totals = (
        requests(entries.filter(is_finite(sent_bytes)), sent_bytes.alias("sent"))
        .dropna(subset=["event_time", "src_ip"])
        .groupBy(utc_day(F.col("event_time")).alias("event_day"), "src_ip")
        .agg(
            F.sum("sent").alias("sent_bytes"),
            F.count("*").alias("n_entries"),
            F.count_distinct("dst_ip").alias("n_destinations"),
        )
    )
    ranked = top_n_per_group(
        daily_totals, ["event_day"], [F.desc("sent_bytes"), "src_ip"], k, "rank_no"
    )
    return ranked.select("event_day", "rank_no", *daily_totals.columns[1:])


def blocked_episodes(entries: DataFrame, min_denied: int = 3) -> DataFrame:
    """Find runs of consecutive denials per source, destination and port, and when access was restored.

    A running aggregate in reverse time order gives each request the next allowed request on its
    connection. Denials that share the same next allowed request form one episode.
    """
    event_key = F.struct("event_time", "doc_id")
    attempts = (
        requests(entries, "doc_id")
        .filter(F.col("denied") | F.col("allowed"))
        .dropna(subset=["event_time", *_CONNECTION_KEY])
        .withColumn("success", F.when(F.col("allowed"), event_key))
    )
    descending_order = [F.desc("event_time"), F.desc("doc_id")]
    with cached(attempts):
        with_next_success = with_running_aggregates(
            attempts,
            _CONNECTION_KEY,
            descending_order,
            next_success=running_min("success"),
        )
    return (
        with_next_success.filter("denied")
        .groupBy(*_CONNECTION_KEY, "next_success")
        .agg(
            F.min(event_key).alias("first"),
            F.count("*").alias("n_denied"),
            F.max("event_time").alias("last_denied"),
        )
        .filter(F.col("n_denied") >= min_denied)
        .select(
            F.col("first.doc_id").alias("first_doc_id"),
            *_CONNECTION_KEY,
            "n_denied",
            F.col("first.event_time").alias("first_denied"),
            "last_denied",
            F.col("next_success.event_time").alias("restored_at"),
        )
    )


def denials_after_change(entries: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Count the denied requests that followed each rule change on the same firewall.

    A denial is attributed to the latest change at or before it, if that change is no older than
    ``within``. Changes and denials are unioned into one timeline to avoid a pairwise join.
    """
    is_change = prop("type") == "config"
    relevant_entries = entries.filter(
        F.isnotnull("event_time") & (is_change | is_denied())
    )
    events = materialize(
        relevant_entries.select(
            "source_ip",
            "event_time",
            "doc_id",
            is_change.alias("changed"),
            is_denied().alias("denied"),
            prop("user").alias("changed_by"),
            prop("dstIp").alias("dst_ip"),
        )
    )
    changes = events.filter("changed").withColumns(
        {"change_id": F.col("doc_id"), "changed_at": F.col("event_time")}
    )
    key_cols = ["source_ip", "event_time", "doc_id"]
    timeline = changes.select(
        *key_cols, F.struct("changed_at", "change_id").alias("change")
    ).unionByName(
        events.filter("denied").select(*key_cols, "dst_ip"), allowMissingColumns=True
    )
    is_denial = F.isnull("change")
    changes_first_order = ["event_time", is_denial, "doc_id"]
    change_age_micros = F.unix_micros("event_time") - F.unix_micros("latest.changed_at")
    denial_counts = (
        with_running_aggregates(
            timeline, ["source_ip"], changes_first_order, latest=running_max("change")
        )
        .filter(is_denial & (change_age_micros <= to_micros(within)))
        .groupBy(F.col("latest.change_id").alias("change_id"))
        .agg(
            F.count("*").alias("n_denied"),
            F.count_distinct("dst_ip").alias("n_servers"),
        )
    )
    return (
        changes.select("change_id", "source_ip", "changed_at", "changed_by")
        .join(denial_counts, "change_id", "left")
        .fillna(0, ["n_denied", "n_servers"])
    )


def _select_denials(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    derived_cols = {
        "event_day": utc_day(F.col("event_time")),
        "src_ip": prop("srcip"),
        "dst_ip": prop("dstIp"),
        "dst_port": prop("dstPort"),
    }
    return (
        entries.filter(is_denied()).withColumns(derived_cols).select(*columns, "src_ip")
    )


def _count_denials(denials: DataFrame, by: Sequence[str]) -> DataFrame:
    return denials.groupBy(*by).agg(
        F.count("*").alias("n_denied"),
        distinct_count(denials, "src_ip").alias("n_sources"),
    )

"""Threat detection: request bursts, port scans and brute-force logins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.properties import numeric_prop, prop
from logweir.functions.times import HOUR, MINUTE, floor_time, format_interval, to_micros
from logweir.operators.firewall import requests
from logweir.operators.sequences import running_sum, with_running_aggregates
from logweir.workspace import materialize


def detect_bursts(
    df: DataFrame,
    key: str,
    window_size: timedelta,
    threshold: int,
    slide: timedelta | None = None,
) -> DataFrame:
    """Find time windows in which a single value of ``key`` has at least ``threshold`` requests.

    ``df`` is the output of ``firewall.requests``, either a batch or a stream with a watermark.
    """
    window = F.window(
        "event_time",
        format_interval(window_size),
        format_interval(slide or window_size),
    )
    return (
        df.dropna(subset=[key])
        .groupBy(window, key)
        .agg(F.count("*").alias("n_lines"), F.count_if("denied").alias("n_denied"))
        .filter(F.col("n_lines") >= threshold)
        .select(
            F.col("window.start").alias("window_start"),
            key,
            F.col("window.end").alias("window_end"),
            "n_lines",
            "n_denied",
        )
    )


def port_scans(entries: DataFrame, min_ports: int = 10) -> DataFrame:
    """Find sources that probe at least ``min_ports`` distinct ports on one server within a clock hour."""
    return (
        requests(entries, numeric_prop("dstPort").alias("port"))
        .dropna(subset=["event_time", "src_ip", "dst_ip", "port"])
        .groupBy(
            floor_time(F.col("event_time"), HOUR).alias("hour_start"),
            "src_ip",
            "dst_ip",
        )
        .agg(
            F.count_distinct("port").alias("n_ports"),
            F.count("*").alias("n_entries"),
            F.count_if("denied").alias("n_denied"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(F.col("n_ports") >= min_ports)
    )


def login_guessing(
    entries: DataFrame, lookback: timedelta = 10 * MINUTE, min_failures: int = 3
) -> DataFrame:
    """Find successful logins preceded by at least ``min_failures`` failures on the account within ``lookback``.

    Joining successes to failures would be quadratic for exactly the accounts under attack. Instead,
    each failure increments its account's count when it occurs and decrements it when it expires,
    and each success reads the running count. Distinct sources are counted the same way.
    """
    logins = materialize(
        entries.filter(
            (prop("type") == "login") & prop("result").isin("success", "failure")
        )
        .select(
            "doc_id",
            F.lower(prop("user")).alias("user_name"),
            "event_time",
            prop("srcip").alias("src_ip"),
            (prop("result") == "failure").alias("failed"),
            F.unix_micros("event_time").alias("at"),
        )
        .dropna(subset=["user_name", "event_time"])
    )
    failures = logins.filter("failed")
    ttl_micros = to_micros(lookback) + 1
    deltas = (
        _interval_deltas(
            failures, F.col("at"), F.col("at") + ttl_micros, "failure_step"
        )
        .unionByName(
            _active_source_deltas(failures, lookback, ttl_micros),
            allowMissingColumns=True,
        )
        .groupBy("user_name", "at")
        .agg(
            F.sum("failure_step").alias("failure_step"),
            F.sum("source_step").alias("source_step"),
        )
    )
    timeline = logins.filter(~F.col("failed")).unionByName(
        deltas, allowMissingColumns=True
    )
    deltas_first = ["at", F.asc_nulls_first("doc_id")]
    return (
        with_running_aggregates(
            timeline,
            ["user_name"],
            deltas_first,
            n_failures=running_sum("failure_step"),
            n_failure_sources=running_sum("source_step"),
        )
        .filter(F.isnotnull("doc_id") & (F.col("n_failures") >= min_failures))
        .select(
            "doc_id",
            "user_name",
            "event_time",
            "src_ip",
            "n_failures",
            "n_failure_sources",
        )
    )


def _active_source_deltas(
    failures: DataFrame, lookback: timedelta, ttl_micros: int
) -> DataFrame:
    """Return deltas whose running sum is 1 while a source has a recent failure for the account.

    The failures in one bucket of length ``lookback`` cover one contiguous interval. Starting each
    interval no earlier than the previous one ends avoids double-counting a source.
    """
    intervals = (
        failures.dropna(subset=["src_ip"])
        .groupBy("user_name", "src_ip", floor_time(F.col("event_time"), lookback))
        .agg(F.min("at").alias("start"), (F.max("at") + ttl_micros).alias("end"))
    )
    previous_end = F.lag("end").over(
        Window.partitionBy("user_name", "src_ip").orderBy("start")
    )
    disjoint_intervals = intervals.withColumn(
        "start", F.greatest("start", previous_end)
    )
    return _interval_deltas(
        disjoint_intervals, F.col("start"), F.col("end"), "source_step"
    )


def _interval_deltas(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    increment = F.struct(start.alias("at"), F.lit(1).alias(output_col))
    decrement = F.struct(end.alias("at"), F.lit(-1).alias(output_col))
    return df.select("user_name", F.inline(F.array(increment, decrement)))

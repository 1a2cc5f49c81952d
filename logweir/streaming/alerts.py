"""Live alerts on event-time windows: bursts, distributed floods and failures caused by firewall blocks.

There is no watermark, so late data is not dropped and a skewed clock cannot suppress an alert. Each
micro-batch appends its intermediate results (*evidence*) to a table partitioned by event-time bucket,
and alerts are recomputed only for the affected buckets. An alert therefore appears as soon as its
lines have arrived, in any order, and is updated as more arrive.
"""

import math
from abc import abstractmethod
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.properties import is_denied, prop
from logweir.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    format_interval,
    to_micros,
    count_whole_intervals,
)
from logweir.operators.firewall import requests
from logweir.operators.parse import filter_containing
from logweir.schema import RECORD_KEY
from logweir.sources.table import BatchId, ParquetTable
from logweir.streaming.monitor import Monitor, parse_on_time_entries
from logweir.workspace import cached


@dataclass
class TimeBucketedAlerts(Monitor):
    """Base monitor that partitions evidence and alerts into buckets of length ``span``, numbered from the epoch.

    Both are retained indefinitely unless ``keep`` sets a retention period. A UTC day then expires
    ``keep`` after it ends, measured by the system clock so that event times cannot affect it. Late
    lines for an expired day raise no alerts. Retained alerts are the same as without ``keep``.
    """

    span: timedelta = field(default=10 * MINUTE, kw_only=True)
    keep: timedelta | None = field(default=None, kw_only=True)
    _first_kept: float = field(default=-math.inf, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.keep is not None and self.keep <= timedelta(0):
            raise ValueError("alerts must be kept for some time")

    @property
    def evidence(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/evidence", "part", "part string"
        )

    def update(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._expire()
        evidence = self.evidence
        bucket_offsets = self._reach()
        is_retained = (
            F.col("part").cast("bigint") >= self._first_kept + bucket_offsets.start
        )
        with cached(self._condensed(batch_df).filter(is_retained)) as new_evidence:
            batch_buckets = evidence.partitions_of(new_evidence)
            evidence.append(new_evidence, batch)
        candidate_buckets = {
            int(bucket) - offset
            for bucket in batch_buckets
            for offset in bucket_offsets
        }
        affected_buckets = {
            str(bucket) for bucket in candidate_buckets if bucket >= self._first_kept
        }
        evidence_buckets = {
            str(int(bucket) + offset)
            for bucket in affected_buckets
            for offset in bucket_offsets
        }
        if affected_buckets:
            alerts = self._alerts(evidence.read(evidence_buckets)).filter(
                F.col("part").isin(affected_buckets)
            )
            self.table.rewrite(affected_buckets, lambda _: alerts, batch)

    def _expire(self) -> None:
        """Drop expired partitions. The tables are listed only at startup and when another day expires."""
        if self.keep is None:
            return
        now = timedelta(seconds=datetime.now(timezone.utc).timestamp())
        min_bucket = (now - self.keep) // DAY * DAY // self.span
        if min_bucket > self._first_kept:
            for table, cutoff in (
                (self.table, min_bucket),
                (self.evidence, min_bucket + self._reach().start),
            ):
                if expired := {
                    bucket for bucket in table.partitions() if int(bucket) < cutoff
                }:
                    table.drop(expired)
            self._first_kept = min_bucket

    def _part(self, time_col: str) -> Column:
        return (
            count_whole_intervals(F.unix_micros(time_col), self.span)
            .cast("string")
            .alias("part")
        )

    def _reach(self) -> range:
        """Return the offsets of the evidence buckets an alert may depend on, relative to its own bucket."""
        return range(1)

    @abstractmethod
    def _condensed(self, lines: DataFrame) -> DataFrame:
        """Reduce a micro-batch to evidence rows, including the ``part`` column."""

    @abstractmethod
    def _alerts(self, evidence: DataFrame) -> DataFrame:
        """Compute alerts from evidence rows, including the ``part`` column."""


@dataclass
class BurstAlerts(TimeBucketedAlerts):
    """Detects destinations that receive a burst of requests, as in a denial-of-service attack."""

    size: timedelta = 10 * MINUTE
    min_lines: int = 20

    columns = "window_start timestamp, dst_ip string, window_end timestamp, n_lines bigint, n_denied bigint"

    def observe(self, records: DataFrame) -> DataFrame:
        lines = requests(
            parse_on_time_entries(
                filter_containing(records, "dstIp="), ("dstIp", "action")
            ),
            *RECORD_KEY,
        )
        window_start = floor_time(F.col("event_time"), self.size).alias("window_start")
        return self.each_once(
            lines.select(*RECORD_KEY, window_start, "dst_ip", "denied").dropna()
        )

    def _condensed(self, lines: DataFrame) -> DataFrame:
        return lines.groupBy(self._part("window_start"), "window_start", "dst_ip").agg(
            F.count("*").alias("n_lines"), F.count_if("denied").alias("n_denied")
        )

    def _alerts(self, evidence: DataFrame) -> DataFrame:
        return (
            evidence.groupBy("part", "window_start", "dst_ip")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_denied").alias("n_denied"))
            .filter(F.col("n_lines") >= self.min_lines)
            .withColumn(
                "window_end",
                F.timestamp_micros(
                    F.unix_micros("window_start") + to_micros(self.size)
                ),
            )
        )


@dataclass
class FloodAlerts(TimeBucketedAlerts):
    """Detects destinations hit by many distinct sources within a sliding window.

    Lines are pre-aggregated by destination, source and *slot*, the greatest common divisor of ``size``
    and ``slide``. Only these counts are expanded into windows, and distinct source counts are exact.
    """

    size: timedelta = 10 * MINUTE
    slide: timedelta = 2 * MINUTE
    min_sources: int = 15

    columns = "window_start timestamp, dst_ip string, n_sources bigint, n_lines bigint"

    def observe(self, records: DataFrame) -> DataFrame:
        lines = requests(
            parse_on_time_entries(
                filter_containing(records, "dstIp="), ("srcip", "dstIp")
            ),
            *RECORD_KEY,
        )
        slot = floor_time(
            F.col("event_time"),
            timedelta(
                microseconds=math.gcd(to_micros(self.size), to_micros(self.slide))
            ),
        )
        return self.each_once(
            lines.select(*RECORD_KEY, slot.alias("slot"), "src_ip", "dst_ip").dropna()
        )

    def _reach(self) -> range:
        return range(math.ceil(self.size / self.span) + 1)

    def _condensed(self, lines: DataFrame) -> DataFrame:
        return lines.groupBy(self._part("slot"), "slot", "dst_ip", "src_ip").agg(
            F.count("*").alias("n_lines")
        )

    def _alerts(self, evidence: DataFrame) -> DataFrame:
        window = F.window(
            "slot", format_interval(self.size), format_interval(self.slide)
        )
        return (
            evidence.withColumn("window_start", window["start"])
            .groupBy("window_start", "dst_ip")
            .agg(
                F.count_distinct("src_ip").alias("n_sources"),
                F.sum("n_lines").alias("n_lines"),
            )
            .filter(F.col("n_sources") >= self.min_sources)
            .select(self._part("window_start"), "*")
        )


@dataclass
class CorrelatedFailures(TimeBucketedAlerts):
    """Correlates application connection errors with the firewall blocks that explain them.

    A block matches a failure if it has the same source, destination and port and occurred at most
    ``within`` earlier. A failure is reported immediately and stays unmatched until a matching block
    arrives. Each line is parsed once and stored once.
    """

    within: timedelta = MINUTE

    columns = (
        "partition_no bigint, offset_no bigint, block_partition bigint, block_offset bigint,"
        " source_ip string, failed_at timestamp, dst_ip string, firewall_ip string"
    )

    def observe(self, records: DataFrame) -> DataFrame:
        property_keys = ("type", "action", "srcip", "dstIp", "dstPort")
        is_failure = prop("type").eqNullSafe("connect")
        entries = parse_on_time_entries(
            filter_containing(records, '"connect"', '"Denied"'), property_keys
        ).filter(is_failure | is_denied())
        return self.each_once(
            requests(
                entries, *RECORD_KEY, "source_ip", is_failure.alias("failed")
            ).drop("allowed")
        )

    def _reach(self) -> range:
        return range(-math.ceil(self.within / self.span), 1)

    def _condensed(self, lines: DataFrame) -> DataFrame:
        return lines.select(self._part("event_time"), "*").drop("topic")

    def _alerts(self, evidence: DataFrame) -> DataFrame:
        # Joining on the time slot reduces skew from hot keys. A block may be in its failure's slot or the previous one.
        event_micros = F.unix_micros("event_time")
        slot = count_whole_intervals(event_micros, self.within)
        failures = evidence.filter("failed").select(
            "part",
            "partition_no",
            "offset_no",
            "source_ip",
            F.col("event_time").alias("failed_at"),
            "dst_ip",
            "dst_port",
            F.array(slot, slot - 1).alias("slot"),
        )
        blocks = evidence.filter("denied").select(
            F.col("partition_no").alias("block_partition"),
            F.col("offset_no").alias("block_offset"),
            F.col("source_ip").alias("firewall_ip"),
            F.col("src_ip").alias("source_ip"),
            event_micros.alias("blocked_at"),
            "dst_ip",
            "dst_port",
            slot.alias("slot"),
        )
        matched = (
            failures.withColumn("slot", F.explode("slot"))
            .join(blocks, ["source_ip", "dst_ip", "dst_port", "slot"])
            .filter(
                (F.unix_micros("failed_at") - F.col("blocked_at")).between(
                    0, to_micros(self.within)
                )
            )
        )
        join_keys = ["partition_no", "offset_no"]
        unmatched = failures.join(
            matched.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        return (
            matched.drop("slot", "blocked_at")
            .unionByName(unmatched.drop("slot"), True)
            .drop("dst_port")
        )

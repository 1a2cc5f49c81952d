"""Incremental sessionization of denied requests, with support for out-of-order lines."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.properties import is_denied
from logweir.functions.times import HOUR, MINUTE, floor_time, format_utc, to_micros
from logweir.operators.firewall import requests
from logweir.operators.parse import filter_containing
from logweir.schema import RECORD_KEY
from logweir.sources.table import BatchId
from logweir.streaming.monitor import Monitor, parse_on_time_entries
from logweir.workspace import cached

_SESSION_KEY = ["src_ip", "first_denied", "last_denied"]


@dataclass
class DeniedSessions(Monitor):
    """Sessionize denied requests by source IP, ending a session after inactivity longer than ``gap``.

    The table has one row per session and server, partitioned by the ``span`` in which the session
    ends. Each batch rewrites only the affected partitions. Spark's built-in session windows would not
    emit a session until it closed, and would have to collect all servers a source scans into one value.
    """

    gap: timedelta = 5 * MINUTE
    span: timedelta = HOUR

    columns = "src_ip string, first_denied timestamp, last_denied timestamp, dst_ip string, n_lines bigint"

    def observe(self, records_df: DataFrame) -> DataFrame:
        entries_df = parse_on_time_entries(
            filter_containing(records_df, '"Denied"'), ("action", "srcip", "dstIp")
        )
        denied_df = requests(entries_df.filter(is_denied()), *RECORD_KEY).dropna(
            subset=["src_ip"]
        )
        return self.each_once(
            denied_df.select(*RECORD_KEY, "src_ip", "event_time", "dst_ip")
        ).select(
            "src_ip",
            F.col("event_time").alias("first_denied"),
            F.col("event_time").alias("last_denied"),
            "dst_ip",
            F.lit(1).cast("bigint").alias("n_lines"),
        )

    def update(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            self.table.rewrite(
                self._touched_parts(batch_df),
                lambda stored_df: self._joined(
                    stored_df.drop("part").unionByName(batch_df)
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        per_server_df = super().read()
        return per_server_df.groupBy(*_SESSION_KEY).agg(
            F.sum("n_lines").alias("n_lines"), F.count("dst_ip").alias("n_servers")
        )

    def _part(self, timestamp: Column) -> Column:
        """Return a timestamp's partition key: the start of its span, as a chronologically sortable string."""
        return F.translate(format_utc(floor_time(timestamp, self.span)), ":", "").alias(
            "part"
        )

    def _touched_parts(self, batch_df: DataFrame) -> list[str]:
        """Return the partitions of the new lines and of any stored sessions they may extend."""
        batch_partitions_df = batch_df.select(self._part(F.col("last_denied")))
        min_partition = batch_df.agg(
            self._part(F.min("first_denied") - self.gap)
        ).first()[0]
        stored_df = self.table.read(
            [
                part
                for part in self.table.partitions()
                if min_partition and part >= min_partition
            ]
        )
        time_ranges_df = batch_df.groupBy("src_ip").agg(
            (F.min("first_denied") - self.gap).alias("since"),
            (F.max("last_denied") + self.gap).alias("until"),
        )
        overlaps_range = (F.col("last_denied") >= F.col("since")) & (
            F.col("first_denied") <= F.col("until")
        )
        overlapping_df = (
            stored_df.select("part", *_SESSION_KEY)
            .distinct()
            .join(time_ranges_df, "src_ip")
            .filter(overlaps_range)
        )
        return self.table.partitions_of(
            overlapping_df.select("part").union(batch_partitions_df)
        )

    def _joined(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Merge partial sessions that are at most ``gap`` apart.

        Partial sessions starting in the same ``gap``-sized time slot always merge, so only the slots
        are sorted: a few hundred per source per day, regardless of the line count.
        """
        partial_sessions_df = partial_sessions_df.withColumn(
            "slot", floor_time(F.col("first_denied"), self.gap)
        )
        slot_window = Window.partitionBy("src_ip").orderBy("slot")
        prev_max_end = F.max("end").over(
            slot_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.unix_micros("start") - F.unix_micros(
            prev_max_end
        ) > to_micros(self.gap)
        session_window = Window.partitionBy("src_ip", "session_no")
        bounds_df = (
            partial_sessions_df.groupBy("src_ip", "slot")
            .agg(
                F.min("first_denied").alias("start"), F.max("last_denied").alias("end")
            )
            .withColumn("starts_anew", is_new_session)
            .withColumn("session_no", F.count_if("starts_anew").over(slot_window))
            .select(
                "src_ip",
                "slot",
                F.min("start").over(session_window).alias("first_denied"),
                F.max("end").over(session_window).alias("last_denied"),
            )
        )
        return (
            partial_sessions_df.groupBy("src_ip", "slot", "dst_ip")
            .agg(F.sum("n_lines").alias("n_lines"))
            .join(bounds_df, ["src_ip", "slot"])
            .groupBy(self._part(F.col("last_denied")), *_SESSION_KEY, "dst_ip")
            .agg(F.sum("n_lines").alias("n_lines"))
        )

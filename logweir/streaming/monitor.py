"""Base class and shared helpers for live monitors."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import MINUTE, to_micros, utc_day
from logweir.operators.parse import parse_records
from logweir.operators.records import REDELIVERY_HORIZON, drop_redelivered
from logweir.schema import RECORD_SCHEMA
from logweir.sources.table import READ_GRACE, BatchId, ParquetTable
from logweir.streaming.runner import run_with_restarts, start_stream

# A line whose event time differs from its broker time by more than this is stale or from a skewed clock.
MAX_CLOCK_SKEW = 10 * MINUTE


@dataclass
class Monitor(ABC):
    """A streaming job that incrementally updates one table. ``folder`` holds the table and the checkpoint.

    The table is partitioned by the ``part`` column, usually a date, so that a micro-batch rewrites
    only the affected partitions. Replaying a micro-batch is a no-op. Redelivered records are
    deduplicated for ``horizon`` after their first arrival, or indefinitely if it is ``None``. If the
    broker never redelivers, set ``redelivers=False`` to avoid the deduplication state and shuffle.
    """

    spark: SparkSession
    folder: str
    redelivers: bool = field(default=True, kw_only=True)
    horizon: timedelta | None = field(default=REDELIVERY_HORIZON, kw_only=True)

    columns: ClassVar[str]

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.folder}/table",
            "part",
            f"part string, {self.columns}",
            READ_GRACE,
        )

    def start(
        self, records: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query on a stream of broker records. Without an interval, process only the available data."""
        return start_stream(
            self.observe(records), self.update, f"{self.folder}/progress", interval
        )

    def run(self, records: DataFrame, interval: timedelta | None = None) -> None:
        """Start the query and await termination, restarting it on failure."""
        run_with_restarts(lambda: self.start(records, interval))

    def read(self) -> DataFrame:
        """Return the current results. Safe to call while the job is running."""
        return self.table.read().drop("part")

    def each_once(self, df: DataFrame) -> DataFrame:
        """Deduplicate redelivered records if ``redelivers`` is set."""
        return drop_redelivered(df, self.horizon) if self.redelivers else df

    @abstractmethod
    def observe(self, records: DataFrame) -> DataFrame:
        """Transform broker records into the stream whose micro-batches are passed to ``update``."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Apply one micro-batch to the table."""


@dataclass
class DeduplicatedRecords(Monitor):
    """Writes deduplicated records to the table, for consumers that cannot tolerate redeliveries."""

    columns = RECORD_SCHEMA

    def observe(self, records: DataFrame) -> DataFrame:
        return self.each_once(records).withColumn("part", F.col("topic"))

    def update(self, batch_df: DataFrame, batch: BatchId) -> None:
        self.table.append(batch_df, batch)


def day_partition(time_col: str) -> Column:
    """Return the ``part`` column for a table partitioned by UTC date."""
    return utc_day(F.col(time_col)).cast("string").alias("part")


def parse_on_time_entries(
    records: DataFrame, property_keys: Sequence[str]
) -> DataFrame:
    """Parse entries with the given properties, keeping events within ``MAX_CLOCK_SKEW`` of their broker time."""
    skew_micros = F.abs(F.unix_micros("event_time") - F.unix_micros("broker_time"))
    return parse_records(records, property_keys).filter(
        skew_micros <= to_micros(MAX_CLOCK_SKEW)
    )

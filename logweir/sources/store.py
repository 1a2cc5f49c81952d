"""The central log store of daily indices, and the quarantine table for rejected input."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.indices import (
    DEFAULT_PATTERN,
    DEFAULT_PREFIX,
    validate_prefix,
    build_daily_index_name,
)
from logweir.schema import ENTRY_SCHEMA
from logweir.sources.table import BatchId, ParquetTable
from logweir.workspace import cached, fits_broadcast


class LogStore(ParquetTable):
    """Log entries partitioned by ``index_name``. Ids and other extra columns are preserved."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "index_name", f"index_name string, {ENTRY_SCHEMA}"
        )

    def indices(self, pattern: str = "*") -> list[str]:
        """Return the index names that match ``pattern``, where ``*`` is a wildcard."""
        regex = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
        return [name for name in self.partitions() if regex.fullmatch(name)]

    def load(self, entries: DataFrame, batch: BatchId | None = None) -> None:
        """Bulk-append entries that span many days, rebalancing them into a few evenly sized files."""
        self.append(repartition_by_index(entries), batch)

    def delete(self, to_delete: DataFrame, key: str = "doc_id") -> None:
        """Delete the entries identified by ``index_name`` and ``key``, rewriting only the affected indices."""
        with cached(to_delete.select("index_name", key)) as keys:
            self.rewrite(
                self.partitions_of(keys),
                lambda existing: _exclude_keys(existing, keys.select(key)),
            )

    def upsert(self, entries: DataFrame, key: str = "doc_id") -> None:
        """Insert entries, replacing existing ones with the same key in any index. Input keys must be unique."""
        self.ensure_columns(entries.schema)
        with cached(entries.select(key)) as keys:
            self.rewrite(
                self.partitions_of(self.read().join(keys, key, "left_semi")),
                lambda existing: _exclude_keys(existing, keys).unionByName(
                    repartition_by_index(entries), allowMissingColumns=True
                ),
            )

    def counts(self, count_col: str = "n_entries") -> DataFrame:
        """Count the entries in each index."""
        return self.read().groupBy("index_name").agg(F.count("*").alias(count_col))


class Quarantine(ParquetTable):
    """Raw rejected input, partitioned by rejection ``reason``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "reason", "reason string")


def repartition_by_index(entries: DataFrame) -> DataFrame:
    """Repartition entries by index, splitting large indices across several tasks."""
    return entries.hint("rebalance", "index_name")


def add_daily_index_name(
    entries: DataFrame, prefix: str = DEFAULT_PREFIX, clock: Column | str = "event_time"
) -> DataFrame:
    """Add ``index_name``, built from the prefix and the UTC date of the ``clock`` timestamp.

    ``clock`` defaults to the event time. Pass ``broker_time`` or ``current_timestamp()``
    to index entries by arrival date.
    """
    timestamp = F.col(clock) if isinstance(clock, str) else clock
    return entries.withColumn(
        "index_name", build_daily_index_name(F.lit(validate_prefix(prefix)), timestamp)
    )


def write_logs(entries: DataFrame, path: str) -> LogStore:
    """Append entries that have an ``index_name`` to the store at ``path``, and return the store."""
    store = LogStore(entries.sparkSession, path)
    store.load(entries)
    return store


def read_logs(
    spark: SparkSession, path: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Read all indices that match ``pattern`` into one DataFrame."""
    store = LogStore(spark, path)
    return store.read(store.indices(pattern))


def _exclude_keys(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join entries against ``keys``. A small key set is broadcast to avoid shuffling the entries."""
    if fits_broadcast(keys):
        return entries.join(F.broadcast(keys), keys.columns, "left_anti")
    return repartition_by_index(entries.join(keys, keys.columns, "left_anti"))

"""Partitioned Parquet tables that use commit markers for atomic, idempotent writes.

::

    <table>/<column>=<value>/write=<id>/part-....parquet
    <table>/_markers/<state>.<writer>.<batch number>.<id>/

A write is invisible to readers while its marker is ``open``. A single rename of the marker commits
the write and hides the folders it replaces. The marker is deleted once those folders are gone and its
writer has committed a later batch, so few markers accumulate and appends never list data folders.
Appends may run concurrently with each other and with one rewrite per partition.
"""

import json
import re
import time
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.sources.files import FileSystem
from logweir.workspace import cached, override_settings

# How long a reader of a live table has to finish before the files it listed may be deleted.
READ_GRACE = timedelta(minutes=10)

_OPEN = "open"
_REPLACING = "replacing"
_DONE = "done"
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARALLEL_MOVES = 8
_DISCOVERY_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ConflictError(RuntimeError):
    """Raised when a concurrent job has already replaced the same rows."""


class BatchId(NamedTuple):
    """Identifies a batch by writer and sequence number, so that replays can be detected."""

    writer: str
    number: int


class _CommitMarker(NamedTuple):
    state: str
    writer: str
    number: int
    write: str


class ParquetTable:
    """A Parquet table at ``path``, partitioned by a low-cardinality string column such as a date.

    ``schema`` is the initial schema, which applies even before the first write. Writes may add columns.
    Replaced files are retained for ``grace_period`` so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        schema: str,
        grace_period: timedelta = timedelta(0),
    ):
        if not path:
            raise ValueError("the table's path is missing")
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._grace = grace_period
        self._schema = StructType.fromDDL(schema)
        self._files = FileSystem(spark, self.path)

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(set(map(_parse_partition_value, self._folders())))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed."""
        return self._read(self._folders(partitions))

    def has(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return (
            _last_batch_per_writer(self._markers()).get(batch.writer, -1)
            >= batch.number
        )

    def ensure_columns(self, schema: StructType) -> None:
        """Add any missing columns to the table schema. They are null in existing rows."""
        current = self._columns()
        for field in schema:
            if (
                field.name in current.names
                and current[field.name].simpleString() != field.simpleString()
            ):
                raise ValueError(f"{self.path} holds {field.name} with another type")
        merged = StructType(
            [
                *current,
                *(
                    field
                    for field in schema.toNullable()
                    if field.name not in current.names
                ),
            ]
        )
        if merged != current and not self._files.publish_text(
            f"{self.path}/_columns/{len(merged):05}.json", merged.json()
        ):
            self.ensure_columns(schema)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows without a shuffle. An already committed batch is skipped."""
        self._commit(df, [], batch)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite the given partitions with ``transform(existing rows)``, which may also add rows to others."""
        folders = self._folders(partitions)
        self._commit(transform(self._read(folders)), folders, batch)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
    ) -> None:
        """Merge rows into their partitions. ``combine`` receives the union of existing and new rows."""
        with cached(df):
            self.rewrite(
                self.partitions_of(df),
                lambda existing: combine(existing.unionByName(df)),
                batch,
            )

    def drop(self, partitions: Collection[str]) -> None:
        """Drop the given partitions without reading them."""
        self._commit(None, self._folders(partitions), None)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def usage(self) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes of each partition, without opening the files."""
        if not (folders := self._folders()):
            return {}
        files = self._load(folders, format="binaryFile", recursiveFileLookup=True)
        totals = files.groupBy(F.element_at(F.split("path", "/"), -3)).agg(
            F.count("*"), F.sum("length")
        )
        return {
            _parse_partition_value(directory): (n_files, n_bytes)
            for directory, n_files, n_bytes in totals.collect()
        }

    def retired_folders(self) -> list[str]:
        """List folders that are no longer part of the table but still exist in storage.

        Each commit deletes the replaced folders that the current process wrote, whichever job replaced
        them. Folders written by finished runs are only hidden and must be deleted by the storage owner.
        """
        replaced = self._replaced(self._markers())
        on_disk = self._on_disk(set(map(_parse_partition_value, replaced)))
        return [f"{self.path}/{folder}" for folder in on_disk if folder in replaced]

    def unfinished_folders(self) -> list[str]:
        """List the folders of aborted or in-progress writes. To clean up, delete them in the returned order."""
        markers = [marker for marker in self._markers() if marker.state == _OPEN]
        data_folders = [
            folder
            for m in markers
            for folder in self._files.find(f"{self.partition_by}=*/write={m.write}")
        ]
        return [
            *(f"{self.path}/{folder}" for folder in data_folders),
            *map(self._marker_path, markers),
        ]

    def _commit(
        self, df: DataFrame | None, replaced: list[str], batch: BatchId | None
    ) -> None:
        if batch and self.has(batch):
            # Stateful operators upstream save their state only when the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        marker = _CommitMarker(
            _OPEN, *(batch or BatchId("", 0)), self._files.new_name()
        )
        staging_dir = self._marker_path(marker)
        self._files.make_folder(staging_dir)
        if df is not None:
            self._write(df, f"{staging_dir}/rows", marker.write)
        if replaced:
            if not set(replaced) <= set(
                self._folders(set(map(_parse_partition_value, replaced)))
            ):
                raise ConflictError(self.path)
            self._files.publish_text(
                f"{staging_dir}/replaced.json",
                json.dumps({"at": time.time(), "folders": replaced}),
            )
        self._files.move(
            staging_dir,
            self._marker_path(marker._replace(state=_REPLACING if replaced else _DONE)),
        )
        self._tidy()

    def _write(self, df: DataFrame, staging_dir: str, write_id: str) -> None:
        """Stage the rows and move them into place, as jobs writing to one path share Spark's temporary folder."""

        def move_partition(directory: str) -> None:
            self._files.make_folder(f"{self.path}/{directory}")
            self._files.move(
                f"{staging_dir}/{directory}",
                f"{self.path}/{directory}/write={write_id}",
            )

        self.ensure_columns(df.schema)
        df.write.partitionBy(self.partition_by).parquet(staging_dir)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    move_partition, FileSystem(self.spark, staging_dir).find("*=*")
                )
            )

    def _tidy(self) -> None:
        """Delete this run's replaced folders after the grace period, and clean up markers that no longer hide any."""
        markers = [marker for marker in self._markers() if marker.state != _OPEN]
        last_batches = _last_batch_per_writer(markers)
        for marker in markers:
            path, manifest = self._marker_path(marker), self._note(marker)
            if manifest["at"] > time.time() - self._grace.total_seconds():
                continue
            folders = [f"{self.path}/{folder}" for folder in manifest["folders"]]
            if any(
                map(
                    self._files.exists,
                    [
                        folder
                        for folder in folders
                        if not self._files.remove_if_own(folder)
                    ],
                )
            ):
                continue
            is_removed = last_batches.get(
                marker.writer
            ) != marker.number and self._files.remove_if_own(path)
            if marker.state == _REPLACING and not is_removed:
                # A concurrent job may be renaming the same marker.
                with suppress(OSError, Py4JJavaError):
                    self._files.move(
                        path, self._marker_path(marker._replace(state=_DONE))
                    )

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the data folders committed as of the start of this call, excluding replaced ones."""
        markers = self._markers()
        replaced = self._replaced(markers)
        on_disk = self._on_disk(partitions)
        committed = {marker.write for marker in markers if marker.state != _OPEN}
        uncommitted = {marker.write for marker in markers + self._markers()} - committed
        return [
            folder
            for folder in on_disk
            if folder not in replaced and folder.rpartition("=")[2] not in uncommitted
        ]

    def _on_disk(self, partitions: Collection[str] | None) -> list[str]:
        pattern = f"{self.partition_by}=*"
        if partitions is not None:
            partition_dirs = [
                name
                for name in self._files.find(pattern)
                if _parse_partition_value(name) in partitions
            ]
            pattern = (
                "{"
                + ",".join(re.sub("[,}]", r"\\\g<0>", name) for name in partition_dirs)
                + "}"
            )
        return self._files.find(f"{pattern}/write=*")

    def _read(self, folders: list[str]) -> DataFrame:
        schema = self._columns()
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self._load(folders, format="parquet", schema=schema, basePath=self.path)
        return df.select(*schema.names).fillna({self.partition_by: ""})

    def _load(self, folders: list[str], **options: object) -> DataFrame:
        # Cap partition discovery parallelism; by default Spark starts one listing task per folder.
        with override_settings(
            self.spark, {_DISCOVERY_TASKS: self.spark.sparkContext.defaultParallelism}
        ):
            return self.spark.read.load(
                [f"{self.path}/{folder}" for folder in folders], **options
            )

    def _columns(self) -> StructType:
        schema_files = self._files.find("_columns/*.json")
        if not schema_files:
            return self._schema
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{self.path}/{schema_files[-1]}"))
        )

    def _markers(self) -> list[_CommitMarker]:
        matches = (
            re.fullmatch(r"_markers/(\w+)\.(.*)\.(\d+)\.(\w+)", path)
            for path in self._files.find("_markers/*")
        )
        return [
            _CommitMarker(match[1], match[2], int(match[3]), match[4])
            for match in matches
            if match
        ]

    def _marker_path(self, marker: _CommitMarker) -> str:
        return f"{self.path}/_markers/{'.'.join(map(str, marker))}"

    def _replaced(self, markers: list[_CommitMarker]) -> set[str]:
        return {
            folder for marker in markers for folder in self._note(marker)["folders"]
        }

    def _note(self, marker: _CommitMarker) -> dict:
        """Read which folders a write replaced, and when. If its marker was just removed, they are already deleted."""
        path = f"{self._marker_path(marker)}/replaced.json"
        try:
            if marker.state == _REPLACING:
                return json.loads(self._files.read_text(path))
        except Py4JJavaError:
            if self._files.exists(path):
                raise
        return {"at": 0, "folders": []}


def _last_batch_per_writer(markers: list[_CommitMarker]) -> dict[str, int]:
    return dict(
        sorted(
            (marker.writer, marker.number)
            for marker in markers
            if marker.writer and marker.state != _OPEN
        )
    )


def _parse_partition_value(folder: str) -> str:
    value = unquote(folder.partition("/")[0].partition("=")[2])
    return "" if value == _EMPTY_PARTITION else value

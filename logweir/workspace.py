"""Helpers for storing intermediate results in the cluster's shared directory."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources.files import FileSystem

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when
    the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="logweir-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/logweir/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class IterationCheckpointer:
    """Save each iteration's result as a table, deleting it once the next one is written.

    A Spark checkpoint would retain its plan's size estimate, which every join multiplies until
    query planning stalls. A table reports its actual size, so Spark also knows when to broadcast it.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_temp_path(spark, "steps")
        self._files = FileSystem(spark, self._folder)
        self._latest = ""

    def save(self, rows: DataFrame, **options: object) -> DataFrame:
        """Write ``rows`` with the given writer ``options`` and read them back, deleting the previous result."""
        path = f"{self._folder}/{self._files.new_name()}"
        rows.write.options(**options).parquet(path)
        self._files.remove_if_own(self._latest)
        self._latest = path
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, for data that is read in every iteration of a loop."""
    return IterationCheckpointer(rows.sparkSession).save(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the JSON-serialized size of materialized ``rows`` is within the broadcast limit."""
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a derived table and add a broadcast hint if it is within the size limit.

    Spark cannot estimate the size of an aggregate, so it would shuffle the large side of the join
    before the size is known. Tables over the limit use a shuffle join, where adaptive query
    execution handles skewed keys.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def ensure_parallelism(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan across all cores if its splits would use at most half of them.

    Logs compress so well that a single split can take minutes to parse. For a stream, pass an
    equivalent batch scan as ``like`` to supply the split count.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = (rows if like is None else like).rdd.getNumPartitions()
    return rows.repartition(n_cores) if 2 * n_splits <= n_cores else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def override_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

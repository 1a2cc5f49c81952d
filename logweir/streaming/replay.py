"""Replay captured records through a streaming job for backtests and trial runs."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.sources.broker import FolderBroker
from logweir.sources.files import FileSystem
from logweir.workspace import new_temp_path, override_settings

# Trigger interval at which a job should poll for the next delivery during a replay.
REPLAY_INTERVAL = timedelta(milliseconds=20)

_ROWS_PER_TASK = 10_000


def replay(
    captured_df: DataFrame,
    start_query: Callable[[FolderBroker], StreamingQuery],
    deliveries: int,
    split_by: Column | None = None,
) -> None:
    """Start a query on a new broker and deliver the records unchanged, one batch at a time.

    Each row is assigned to batch ``split_by`` modulo ``deliveries``. The default is round-robin,
    so each batch spans the whole capture and duplicate rows are spread across batches.
    """
    spark = captured_df.sparkSession
    replay_dir = new_temp_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    inbox_dir = f"{replay_dir}/inbox"
    delivery_col = F.pmod(
        F.monotonically_increasing_id() if split_by is None else split_by,
        F.lit(deliveries),
    )
    n_tasks = _estimate_task_count(captured_df)
    if n_tasks > captured_df.rdd.getNumPartitions():
        captured_df = captured_df.repartition(n_tasks)
    captured_df.withColumn("delivery", delivery_col).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)

    fs = FileSystem(spark, replay_dir)
    fs.make_folder(inbox_dir)
    with _cap_shuffle_partitions(spark, n_tasks):
        query = start_query(FolderBroker(inbox_dir))
    try:
        for delivery_id in range(deliveries):
            if fs.exists(f"{staging_dir}/delivery={delivery_id}"):
                fs.move(
                    f"{staging_dir}/delivery={delivery_id}",
                    f"{inbox_dir}/{delivery_id}",
                )
                await_delivery(query)
    finally:
        query.stop()


def await_delivery(query: StreamingQuery) -> None:
    """Block until a running query has processed all available input."""
    # The first call may return early because of a file listing that started just before the delivery.
    query.processAllAvailable()
    query.processAllAvailable()


def limit_partitions_for_capture(
    captured_df: DataFrame,
) -> AbstractContextManager[None]:
    """Return a context manager that caps shuffle partitions for new streams based on the capture size.

    Stateful streams cannot coalesce empty partitions, and each partition writes files in every batch.
    """
    return _cap_shuffle_partitions(
        captured_df.sparkSession, _estimate_task_count(captured_df)
    )


def _estimate_task_count(captured_df: DataFrame) -> int:
    n_cores = captured_df.sparkSession.sparkContext.defaultParallelism
    n_splits = captured_df.rdd.getNumPartitions()
    if n_splits >= n_cores:
        return n_splits
    return min(n_cores, 1 + captured_df.count() // _ROWS_PER_TASK)


def _cap_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    key = "spark.sql.shuffle.partitions"
    return override_settings(
        spark, {key: min(int(spark.conf.get(key)), max_partitions)}
    )

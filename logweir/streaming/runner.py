"""Start streaming queries and restart them on failure."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import timedelta
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import format_interval
from logweir.sources.files import FileSystem
from logweir.sources.table import BatchId, ParquetTable
from logweir.workspace import cached, override_settings

log = logging.getLogger(__name__)

# A failed job is restarted up to 3 times, 10 seconds apart; a running job flushes every 30 seconds.
MAX_RESTARTS = 3
RESTART_PAUSE = timedelta(seconds=10)
FLUSH_INTERVAL = timedelta(seconds=30)

# Applied unless set on the session. State is stored off-heap with changelog checkpointing. No job
# here waits for a watermark to emit output, so no-data micro-batches are unnecessary.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted disk, Spark's default file manager forks several processes per checkpoint file.
MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

Transform = Callable[[DataFrame], DataFrame]


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], None],
    progress: str,
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and checkpoints to ``progress``.

    The query triggers every ``interval``. If omitted, it processes the available data and stops.
    Batch IDs include the checkpoint's query ID because batch numbers reset with a new checkpoint.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        metadata = FileSystem(spark, progress).read_text(f"{progress}/metadata")
        write_batch(batch_df, BatchId(json.loads(metadata)["id"], batch_number))

    trigger = (
        {"processingTime": format_interval(interval)}
        if interval
        else {"availableNow": True}
    )
    is_mounted = FileSystem(spark, progress).qualified(progress).startswith("file:")
    defaults = STREAM_DEFAULTS | (MOUNTED_DISK_DEFAULTS if is_mounted else {})
    missing_settings = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with override_settings(spark, missing_settings):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", progress)
            .trigger(**trigger)
            .start()
        )


def append_stream(
    stream_df: DataFrame,
    outputs: Mapping[ParquetTable, Transform],
    progress: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends each transform's output to its table with exactly-once semantics."""
    output_dfs = {table: transform(stream_df) for table, transform in outputs.items()}
    for table, output_df in output_dfs.items():
        table.ensure_columns(output_df.schema)
    if len(output_dfs) == 1:
        table, output_df = output_dfs.popitem()
        return start_stream(output_df, table.append, progress, interval)

    def append_to_all(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            for table, transform in outputs.items():
                table.append(transform(batch_df), batch_id)

    return start_stream(stream_df, append_to_all, progress, interval)


def run_with_restarts(
    start: Callable[[], StreamingQuery],
    restarts: int = MAX_RESTARTS,
    restart_delay: timedelta = RESTART_PAUSE,
) -> StreamingQuery:
    """Run a query until it terminates, restarting from its checkpoint on failure."""
    while True:
        query = start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException as error:
            if restarts <= 0:
                raise
            log.warning(
                "the stream failed and restarts in %s (%d left): %s",
                restart_delay,
                restarts,
                error,
            )
        restarts -= 1
        sleep(restart_delay.total_seconds())


def require_arguments(**arguments: object) -> None:
    """Raise ``ValueError`` listing every argument that is missing or empty."""
    missing = [name for name, value in arguments.items() if not value]
    if missing:
        raise ValueError(f"missing: {', '.join(missing)}")

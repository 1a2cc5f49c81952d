"""Batch and streaming readers for log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age and limits the bytes per micro-batch."""
    max_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=max_bytes)


def read_lines(spark: SparkSession, log_dir: str, streaming: bool = False) -> DataFrame:
    """Recursively read plain or compressed text files into ``file_name`` and ``line_text`` columns.

    In streaming mode, the directory is monitored and each file is read once. Invalid UTF-8
    sequences are replaced.
    """
    reader = file_stream(spark) if streaming else spark.read
    return (
        reader.option("recursiveFileLookup", "true")
        .text(log_dir)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.make_valid_utf8("value").alias("line_text"),
        )
    )

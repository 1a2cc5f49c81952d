"""Message broker backends: a Kafka cluster, or a directory of Parquet files that emulates one.

Both return records with the same schema, so every job runs on either. Kafka requires the
``spark-sql-kafka-0-10`` package on the classpath.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logweir.functions.times import to_epoch_micros
from logweir.operators.records import (
    is_at_or_after_start,
    filter_from_offsets,
    start_offsets,
)
from logweir.schema import DEFAULT_TOPIC, RECORD_SCHEMA
from logweir.sources.files import FileSystem
from logweir.sources.logfiles import file_stream
from logweir.sources.table import BatchId, ParquetTable

DEFAULT_CLIENT_ID = "logweir"
# Producer settings: leader-only acks, 100 ms of batching, Snappy compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.linger.ms": "100",
    "kafka.compression.type": "snappy",
}
BATCH_RECORDS_PER_CORE = 500_000

_HEADERS_TYPE = "array<struct<key:string,value:binary>>"
_FOLDER_SCHEMA = f"{RECORD_SCHEMA}, headers {_HEADERS_TYPE}"
_SERVER = r"[\w.-]+:\d{1,5}"
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1
# Approximate compressed record size, needed because file source batches are limited in bytes.
_BYTES_PER_RECORD = 50


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. See ``open_broker`` for the settings."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    group: str | None = None
    partitions: Sequence[int] | None = None
    batch_records: int | None = None

    # Spark tracks Kafka offsets in its own checkpoint, so it never fetches a record twice.
    redelivers = False

    def source_options(
        self,
        spark: SparkSession,
        topic: str,
        since: datetime | None = None,
        starts: Mapping[int, int] | None = None,
    ) -> dict[str, str]:
        """Build options to read a topic from the earliest offset, a timestamp, or per-partition ``starts``.

        A backlog is read in bounded micro-batches, each parallelized across all cores.
        """
        partitions, n_cores = self.partitions, spark.sparkContext.defaultParallelism
        if starts:
            # The connector requires an offset for every partition; -2 means earliest.
            partitions = (
                self.list_partitions(spark, topic) if partitions is None else partitions
            )
            start_options = {
                "startingOffsets": json.dumps(
                    {topic: {p: starts.get(p, -2) for p in partitions}}
                )
            }
        elif since is None:
            start_options = {"startingOffsets": "earliest"}
        else:
            start_options = {
                "startingTimestamp": str(to_epoch_micros(since) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            **(
                {"subscribe": topic}
                if partitions is None
                else {"assign": json.dumps({topic: list(partitions)})}
            ),
            **(
                {"kafka.group.id": self.group}
                if self.group
                else {"groupIdPrefix": DEFAULT_CLIENT_ID}
            ),
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(
                self.batch_records or BATCH_RECORDS_PER_CORE * n_cores
            ),
            "maxRecordsPerPartition": str(BATCH_RECORDS_PER_CORE),
            "minPartitions": str(n_cores),
            **start_options,
            **self.options,
        }

    def list_partitions(self, spark: SparkSession, topic: str) -> Sequence[int]:
        """List a topic's partitions using the Kafka admin client bundled with the connector."""
        conf = {
            key.removeprefix("kafka."): value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            {"bootstrap.servers": self.servers, **conf}
        )
        try:
            return range(
                admin.describeTopics([topic])
                .allTopicNames()
                .get()[topic]
                .partitions()
                .size()
            )
        finally:
            admin.close()

    def sink_options(self, client_id: str) -> dict[str, str]:
        """Build the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.client.id": client_id,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def read(
        self,
        spark: SparkSession,
        topic: str = DEFAULT_TOPIC,
        starts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Batch-read a topic, starting each partition at its offset in ``starts`` if given."""
        options = self.source_options(spark, topic, starts=starts)
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def stream(
        self,
        spark: SparkSession,
        topic: str = DEFAULT_TOPIC,
        since: datetime | None = None,
        checkpoint_dir: str | None = None,
        starts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream a topic. The connector checkpoints the starting offsets resolved from ``since`` or ``starts``."""
        options = self.source_options(spark, topic, since, starts)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame, client_id: str = DEFAULT_CLIENT_ID) -> None:
        """Write the output of ``to_messages`` to Kafka."""
        messages.write.format("kafka").options(**self.sink_options(client_id)).save()


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a directory of Parquet files; new files are treated as new deliveries.

    Micro-batches consist of whole files, so ``batch_records`` is only an approximate limit.
    """

    folder: str
    partitions: Sequence[int] | None = None
    batch_records: int | None = None

    redelivers = True

    def read(
        self,
        spark: SparkSession,
        topic: str | None = DEFAULT_TOPIC,
        starts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Batch-read a topic (all topics if None), starting each partition at its offset in ``starts`` if given."""
        return self._records(spark.read, topic, starts)

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = DEFAULT_TOPIC,
        since: datetime | None = None,
        checkpoint_dir: str | None = None,
        starts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream a topic.

        With ``since``, each partition starts at its first offset at or after that timestamp, exposed
        as ``start_offset``. The offsets are resolved on the first call and persisted in
        ``checkpoint_dir``, so they stay the same across restarts.
        """
        reader = file_stream(
            spark, self.batch_records and self.batch_records * _BYTES_PER_RECORD
        )
        records = self._records(reader, topic, starts)
        if since is None:
            return records
        if not checkpoint_dir:
            raise ValueError("starting from a moment needs a progress folder")
        offsets_table = ParquetTable(
            spark, f"{checkpoint_dir}/start_offsets", "topic", "topic string"
        )
        batch_id = BatchId("start_offsets", 0)
        if not offsets_table.has(batch_id):
            offsets_table.append(
                start_offsets(self.read(spark, topic), since), batch_id
            )
        return filter_from_offsets(records, offsets_table.read(), "start_offset")

    def publish(self, messages: DataFrame, client_id: str = DEFAULT_CLIENT_ID) -> None:
        """Append the output of ``to_messages``. Concurrent producers are not supported.

        Each task writes one partition, with offsets greater than any already in the directory.
        """
        row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        messages.select(
            "topic",
            F.spark_partition_id().cast("bigint").alias("partition_no"),
            (row_number + self._next_offset(messages.sparkSession)).alias("offset_no"),
            F.current_timestamp().alias("broker_time"),
            F.lit(0).alias("time_type"),
            F.col("key").alias("record_key"),
            F.col("value").alias("record_value"),
            "headers",
            F.lit(client_id).alias("client_id"),
        ).write.mode("append").parquet(self.folder)

    def _records(
        self,
        reader: DataFrameReader | DataStreamReader,
        topic: str | None,
        starts: Mapping[int, int] | None,
    ) -> DataFrame:
        reader = reader.schema(_FOLDER_SCHEMA).option("recursiveFileLookup", "true")
        records = reader.parquet(self.folder).filter(is_at_or_after_start(starts or {}))
        if self.partitions is not None:
            records = records.filter(F.col("partition_no").isin(*self.partitions))
        return records if topic is None else records.filter(F.col("topic") == topic)

    def _next_offset(self, spark: SparkSession) -> int:
        if not FileSystem(spark, self.folder).exists(self.folder):
            return 0
        return self.read(spark, None).agg(F.max("offset_no") + 1).first()[0] or 0


Broker = KafkaBroker | FolderBroker


def open_broker(
    address: str | Broker,
    options: Mapping[str, str] | None = None,
    group_id: str | None = None,
    partitions: Sequence[int] | None = None,
    batch_records: int | None = None,
) -> Broker:
    """Return a ``KafkaBroker`` for a comma-separated ``host:port`` list, or a ``FolderBroker`` otherwise.

    An existing broker instance is returned unchanged. ``options``, such as security settings, are
    passed to the Kafka connector, and ``group_id`` sets its consumer group. Only the given
    ``partitions`` are read. ``batch_records`` limits the records per micro-batch, deferring the
    rest to later batches; the default scales with the number of cores.
    """
    if not address:
        raise ValueError("the broker's address is missing")
    if not isinstance(address, str):
        return address
    if re.fullmatch(rf"{_SERVER}(,{_SERVER})*", address):
        return KafkaBroker(address, options or {}, group_id, partitions, batch_records)
    return FolderBroker(address, partitions, batch_records)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the broker record schema."""
    return df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").alias("time_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        "headers",
    )


def to_messages(lines: DataFrame, topic: str, headers: Sequence[str] = ()) -> DataFrame:
    """Convert lines to Kafka sink rows with a UTF-8 value and a null key for even partitioning.

    The columns named in ``headers`` are attached as message headers.
    """
    header_structs = [
        F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
        for name in headers
    ]
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("line_text").cast("binary").alias("value"),
        F.array(*header_structs).cast(_HEADERS_TYPE).alias("headers"),
    )


def header_text(name: str) -> Column:
    """Return a message header's value as a string, or null if the header is missing."""
    return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


def publish_lines(
    lines: DataFrame,
    target: str | Broker,
    topic: str = DEFAULT_TOPIC,
    client_id: str = DEFAULT_CLIENT_ID,
    headers: Sequence[str] = (),
) -> None:
    """Publish the ``line_text`` of each row to a broker."""
    if not topic or not client_id:
        raise ValueError("publishing needs a topic and a client id")
    open_broker(target).publish(to_messages(lines, topic, headers), client_id)

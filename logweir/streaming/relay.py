"""Streaming producer that publishes log lines to the broker as they arrive."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.records import deduplicate_stream
from logweir.operators.render import flow_lines
from logweir.schema import DEFAULT_TOPIC, FLOW_SCHEMA
from logweir.sources.broker import DEFAULT_CLIENT_ID, Broker, publish_lines
from logweir.sources.logfiles import file_stream
from logweir.sources.table import BatchId
from logweir.streaming.runner import require_arguments, run_with_restarts, start_stream

log = logging.getLogger(__name__)


def relay_lines(
    lines_df: DataFrame,
    target: str | Broker,
    progress: str,
    topic: str = DEFAULT_TOPIC,
    client_id: str = DEFAULT_CLIENT_ID,
    interval: timedelta | None = None,
) -> None:
    """Publish a stream of lines, e.g. from a monitored log directory or from formatted records.

    Delivery is at-least-once. A failed batch is logged and retried in full, which duplicates any
    lines the broker had already accepted. The job aborts on the fourth failure.
    """
    require_arguments(
        target=target, progress=progress, topic=topic, client_id=client_id
    )

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        try:
            publish_lines(batch_df, target, topic, client_id)
        except Exception:
            log.exception(
                "batch %d was not delivered to topic %s", batch_id.number, topic
            )
            raise

    run_with_restarts(lambda: start_stream(lines_df, publish_batch, progress, interval))


def publish_continuously(
    spark: SparkSession,
    source: str,
    target: str | Broker,
    progress: str,
    topic: str = DEFAULT_TOPIC,
    client_id: str = DEFAULT_CLIENT_ID,
    *,
    horizon: timedelta | None = None,
    interval: timedelta | None = None,
) -> None:
    """Publish flow records arriving as Parquet files under ``source``, including late data.

    Records are deduplicated by ``flow_id``. Deduplication state is kept indefinitely unless
    ``horizon`` bounds how long after a record's first arrival a duplicate can occur.
    """
    require_arguments(source=source)
    flows_df = (
        file_stream(spark)
        .schema(FLOW_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )
    relay_lines(
        flow_lines(deduplicate_stream(flows_df, ["flow_id"], horizon)),
        target,
        progress,
        topic,
        client_id,
        interval,
    )

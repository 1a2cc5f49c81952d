"""Consumer group ingestion, where several jobs split the partitions and can take over from each other.

The group's committed offsets are the source of truth, not a job's checkpoint, and they advance only
after the entries are stored. Records already in the store are skipped, so a crash between the write
and the commit creates no duplicates, even if the job and its checkpoint are permanently lost.
"""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.indices import DEFAULT_PREFIX, validate_prefix
from logweir.operators.loading import store_new_records
from logweir.schema import DEFAULT_TOPIC
from logweir.sources.broker import open_broker
from logweir.sources.positions import OffsetStore
from logweir.sources.store import LogStore
from logweir.sources.table import BatchId
from logweir.streaming.runner import require_arguments, run_with_restarts, start_stream


def ingest_in_group(
    spark: SparkSession,
    source: str,
    store: str,
    positions: str,
    progress: str,
    group: str,
    job: str,
    partitions: Sequence[int] | None = None,
    *,
    options: Mapping[str, str] | None = None,
    batch_records: int | None = None,
    prefix: str = DEFAULT_PREFIX,
    topic: str = DEFAULT_TOPIC,
    interval: timedelta | None = None,
) -> None:
    """Stream the given ``partitions`` (all by default) into the store, starting at the group's committed offsets.

    Jobs in a group must have unique names, recorded on their entries as ``stored_by``, and disjoint
    partition assignments. To reassign partitions, restart a job with the additional partitions.
    ``options`` and ``batch_records`` are passed to ``open_broker``.
    """
    require_arguments(
        source=source,
        store=store,
        positions=positions,
        progress=progress,
        group=group,
        job=job,
    )
    validate_prefix(prefix)
    broker = open_broker(source, options, group, partitions, batch_records)
    log_store = LogStore(spark, store)
    offset_store = OffsetStore(spark, positions)
    # A checkpoint is only valid for the partition assignment it was created with.
    assignment_id = (
        "all"
        if partitions is None
        else hashlib.sha256(str(sorted(partitions)).encode()).hexdigest()
    )

    def store_and_commit(records: DataFrame, _: BatchId) -> None:
        offset_store.commit(
            group, store_new_records(records, log_store, prefix, job), f"{group} {job}"
        )

    def start_query() -> StreamingQuery:
        records = broker.stream(spark, topic, starts=offset_store.offsets(group, topic))
        return start_stream(
            records, store_and_commit, f"{progress}/{assignment_id}", interval
        )

    run_with_restarts(start_query)

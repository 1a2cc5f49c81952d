"""The main ingestion job: parse lines from a broker or from log files and store them by day.

Late data is never dropped, a malformed line never fails the job, and a restart from the ``progress``
checkpoint folder neither loses nor duplicates entries. Every entry point takes a trigger ``interval``
to run continuously; without one it processes the available data and stops.
"""

import hashlib
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.indices import DEFAULT_PREFIX, validate_prefix
from logweir.operators.documents import to_documents
from logweir.operators.formats import (
    REJECTED,
    parse_all_formats,
    parse_any_form,
    reject_all_formats,
)
from logweir.operators.governance import (
    drop_properties,
    filter_senders,
    minimize_message,
)
from logweir.operators.parse import (
    decode_value,
    parse_logs,
    parse_records,
    reject_lines,
)
from logweir.operators.records import REDELIVERY_HORIZON, drop_redelivered
from logweir.schema import DEFAULT_TOPIC, RECORD_KEY
from logweir.sources.broker import Broker, header_text, open_broker
from logweir.sources.bulk import BulkClient, HttpPost, PostFunction, parse_hosts
from logweir.sources.logfiles import read_lines
from logweir.sources.search_cluster import export_bulk, get_rejected_documents
from logweir.sources.store import LogStore, Quarantine, add_daily_index_name
from logweir.sources.table import BatchId, ParquetTable
from logweir.streaming.runner import (
    FLUSH_INTERVAL,
    Transform,
    append_stream,
    require_arguments,
    run_with_restarts,
    start_stream,
)


def ingest_stream(
    spark: SparkSession,
    source: str | Broker,
    store: str,
    progress: str,
    prefix: str = DEFAULT_PREFIX,
    **options,
) -> None:
    """Run the ingestion query until it terminates, restarting it up to three times; see ``start_ingest``.

    ``source`` is a comma-separated list of Kafka servers, or a folder that simulates a broker. To
    set a consumer group, a batch size or connector options, pass a broker created by ``open_broker``.
    """
    require_arguments(source=source, store=store, progress=progress)
    broker = open_broker(source)
    log_store = LogStore(spark, store)
    run_with_restarts(
        lambda: start_ingest(broker, log_store, progress, prefix, **options)
    )


def start_ingest(
    broker: Broker,
    store: LogStore,
    progress: str,
    prefix: str = DEFAULT_PREFIX,
    *,
    topic: str = DEFAULT_TOPIC,
    submit_time: datetime | None = None,
    quarantine: Quarantine | None = None,
    refine: Transform | None = None,
    headers: Sequence[str] = (),
    all_formats: bool = False,
    year: int | None = None,
    horizon: timedelta | None = REDELIVERY_HORIZON,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that parses each record and appends it to the daily index for its broker timestamp.

    With ``submit_time``, a new job skips each partition's backlog. ``refine`` transforms the entries
    before they are stored, and the listed message ``headers`` are stored as extra columns. Invalid
    lines go to ``quarantine``, if given. With ``all_formats``, every line format and payload syntax
    is parsed; see ``parse_all_formats``, which also describes ``year``. Redelivered records are
    deduplicated for ``horizon`` after their first arrival, or indefinitely if it is ``None``.
    """
    validate_prefix(prefix)
    records = broker.stream(store.spark, topic, submit_time, progress)
    records = records.withColumns({name: header_text(name) for name in headers}).drop(
        "headers"
    )
    if broker.redelivers:
        records = drop_redelivered(records, horizon)

    def build_entries(batch_df: DataFrame) -> DataFrame:
        parsed = (
            parse_all_formats(batch_df, year)
            if all_formats
            else parse_records(batch_df)
        )
        entries = add_daily_index_name(parsed, prefix, "broker_time")
        return refine(entries) if refine else entries

    def get_rejected_lines(batch_df: DataFrame) -> DataFrame:
        return (
            reject_all_formats(batch_df, year)
            if all_formats
            else reject_lines(decode_value(batch_df))
        )

    outputs: dict[ParquetTable, Transform] = {store: build_entries}
    if quarantine:
        outputs[quarantine] = get_rejected_lines
    return append_stream(records, outputs, progress, interval)


def make_governance_step(
    senders: DataFrame, sensitive_keys: Sequence[str] = ("user",)
) -> Transform:
    """Build a data minimization ``refine`` step that filters by sender and drops raw lines and ``sensitive_keys``."""

    def apply_governance(entries: DataFrame) -> DataFrame:
        filtered = filter_senders(entries, senders)
        return minimize_message(drop_properties(filtered, sensitive_keys), "drop")

    return apply_governance


def ingest_to_search_cluster(
    spark: SparkSession,
    source: str | Broker,
    hosts: str,
    user: str,
    password: str,
    progress: str,
    prefix: str = DEFAULT_PREFIX,
    *,
    topic: str = DEFAULT_TOPIC,
    submit_time: datetime | None = None,
    quarantine: Quarantine | None = None,
    horizon: timedelta | None = REDELIVERY_HORIZON,
    post: PostFunction | None = None,
    interval: timedelta | None = None,
) -> None:
    """Deliver each record's entry to a search cluster at ``scheme:host:port,...`` as a document.

    The document's id is ``topic:partition:offset``. A retried request or a replayed batch therefore
    only overwrites the same documents. One that the cluster finds faulty goes to the ``quarantine``,
    by default the folder ``refused`` in ``progress``, and the job goes on.
    """
    require_arguments(
        source=source, hosts=hosts, user=user, password=password, progress=progress
    )
    validate_prefix(prefix)
    if interval and interval > FLUSH_INTERVAL:
        raise ValueError(f"documents are sent at least every {FLUSH_INTERVAL}")
    client = BulkClient(parse_hosts(hosts), user, password, post or HttpPost())
    quarantine = quarantine or Quarantine(spark, f"{progress}/refused")
    broker = open_broker(source)
    records = broker.stream(spark, topic, submit_time, progress)
    if broker.redelivers:
        records = drop_redelivered(records, horizon)
    entries = add_daily_index_name(parse_records(records), prefix, "broker_time")
    documents = to_documents(entries).select(
        "index_name", F.concat_ws(":", *RECORD_KEY).alias("document_id"), "document"
    )

    def export_batch(batch_documents: DataFrame, batch: BatchId) -> None:
        quarantine.append(
            get_rejected_documents(export_bulk(batch_documents, client)), batch
        )

    run_with_restarts(lambda: start_stream(documents, export_batch, progress, interval))


def backfill_files(
    spark: SparkSession,
    folder: str,
    store: str,
    prefix: str = DEFAULT_PREFIX,
    *,
    quarantine: str | None = None,
    interval: timedelta | None = None,
) -> None:
    """Load a folder of plain log files, indexing each entry by its event date.

    Processed files are checkpointed in the store, so a repeated load adds only new files.
    Invalid lines go to ``quarantine``, which defaults to the ``_quarantine`` folder in the store.
    """
    require_arguments(folder=folder, store=store)
    validate_prefix(prefix)
    load_id = hashlib.sha256(f"{prefix} {folder.rstrip('/')}".encode()).hexdigest()
    outputs: dict[ParquetTable, Transform] = {
        LogStore(spark, store): lambda batch_df: add_daily_index_name(
            parse_logs(batch_df), prefix
        ),
        Quarantine(spark, quarantine or f"{store}/_quarantine"): reject_lines,
    }
    lines = read_lines(spark, folder, streaming=True)
    run_with_restarts(
        lambda: append_stream(lines, outputs, f"{store}/_loads/{load_id}", interval)
    )


def ingest_mixed_formats(
    lines: DataFrame,
    store: str,
    quarantine: str,
    progress: str,
    year: int,
    prefix: str = DEFAULT_PREFIX,
    *,
    time_zone: str = "UTC",
    interval: timedelta | None = None,
) -> None:
    """Load a stream of plain, full and legacy format lines into one store, indexed by event date.

    ``year`` and ``time_zone`` complete legacy timestamps. Lines that match no format are quarantined.
    """
    require_arguments(store=store, quarantine=quarantine, progress=progress)
    validate_prefix(prefix)
    spark = lines.sparkSession
    is_rejected = F.col("line_form") == REJECTED

    def get_rejected_lines(batch_df: DataFrame) -> DataFrame:
        unparsed = batch_df.filter(is_rejected).withColumnRenamed(
            "message", "line_text"
        )
        return reject_lines(unparsed.select(*lines.columns))

    outputs: dict[ParquetTable, Transform] = {
        LogStore(spark, store): lambda batch_df: add_daily_index_name(
            batch_df.filter(~is_rejected), prefix
        ),
        Quarantine(spark, quarantine): get_rejected_lines,
    }
    entries = parse_any_form(lines, year, time_zone)
    run_with_restarts(lambda: append_stream(entries, outputs, progress, interval))

"""Idempotent batch jobs that load entries into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.headers import FATAL_REJECT_REASONS
from logweir.functions.indices import DEFAULT_PREFIX
from logweir.operators.documents import from_documents
from logweir.operators.formats import REJECTED, parse_any_form
from logweir.operators.parse import (
    inspect_lines,
    parse_logs,
    parse_records,
    valid_lines,
)
from logweir.operators.records import (
    PARTITION_KEY,
    is_at_or_after_start,
    drop_redelivered,
)
from logweir.schema import DEFAULT_TOPIC, ENTRY_FIELDS, RECORD_KEY
from logweir.sources.broker import Broker
from logweir.sources.positions import OffsetStore
from logweir.sources.store import LogStore, Quarantine, add_daily_index_name
from logweir.workspace import broadcast_if_small, materialize

# Lines with many missing copies are replicated in chunks of this size to spread the work across tasks.
_COPIES_PER_CHUNK = 10_000


def ingest_batch(
    broker: Broker,
    store: LogStore,
    offset_store: OffsetStore,
    consumer_group: str,
    prefix: str = DEFAULT_PREFIX,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Read from a consumer group's committed offsets, store the records, then commit the new offsets.

    If the job fails between the write and the commit, the next run rereads the same records and
    skips those already stored. Returns ``n_read`` for each partition that had records.
    """
    offset_ranges = store_new_records(
        broker.read(store.spark, topic, offset_store.offsets(consumer_group, topic)),
        store,
        prefix,
        consumer_group,
    )
    offset_store.commit(consumer_group, offset_ranges, f"{consumer_group} batch")
    return offset_ranges.select(*PARTITION_KEY, "n_read")


def store_new_records(
    records: DataFrame, store: LogStore, prefix: str, stored_by: str
) -> DataFrame:
    """Load one topic's records, skipping those already stored; return ``n_read`` and ``next_offset`` per partition.

    The store scan covers only record keys in the affected indices, from each partition's first offset onward.
    """
    # Records keep arriving, so materialize the batch to give the write and the commit the same snapshot.
    batch = drop_redelivered(records.select(*RECORD_KEY, "broker_time", "record_value"))
    batch = materialize(add_daily_index_name(batch, prefix, "broker_time"))
    offset_ranges = materialize(
        batch.groupBy(*PARTITION_KEY).agg(
            F.count("*").alias("n_read"),
            F.min("offset_no").alias("first_offset"),
            (F.max("offset_no") + 1).alias("next_offset"),
        )
    )
    store.ensure_columns(batch.select(*RECORD_KEY).schema)
    start_offsets = dict(offset_ranges.select("partition_no", "first_offset").collect())
    existing_entries = store.read(store.partitions_of(batch)).filter(
        F.col("partition_no").isin(*start_offsets) & is_at_or_after_start(start_offsets)
    )
    new_records = batch.join(existing_entries, list(RECORD_KEY), "left_anti")
    store.load(parse_records(new_records).withColumn("stored_by", F.lit(stored_by)))
    return offset_ranges


def merge_lines(
    lines: DataFrame, store: LogStore, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Load valid lines missing from the store, indexed by event day, and return the added entries.

    A line that occurs ``s`` times in the store and ``a`` times in ``lines`` ends up with ``max(s, a)``
    copies, preserving legitimate duplicates. On the store side, only digests and counts are shuffled.
    """
    incoming_counts = (
        valid_lines(lines).groupBy("line_text").agg(F.count("*").alias("n_offered"))
    )
    stored_counts = (
        store.read()
        .filter(F.isnotnull("message"))
        .groupBy(F.unhex(F.sha2("message", 256)).alias("digest"))
        .agg(F.count("*").alias("n_stored"))
    )
    n_missing = F.col("n_offered") - F.zeroifnull("n_stored")
    chunk_starts = F.sequence(F.lit(0), n_missing - 1, F.lit(_COPIES_PER_CHUNK))
    n_copies = F.least(n_missing - F.col("piece_start"), F.lit(_COPIES_PER_CHUNK))
    missing_lines = (
        incoming_counts.withColumn("digest", F.unhex(F.sha2("line_text", 256)))
        .join(stored_counts, "digest", "left")
        .filter(n_missing > 0)
        .withColumn("piece_start", F.explode(chunk_starts))
        .repartition(
            lines.sparkSession.sparkContext.defaultParallelism, "digest", "piece_start"
        )
        .select("line_text", F.explode(F.sequence(F.lit(1), n_copies)))
        .select("line_text")
    )
    new_entries = materialize(add_daily_index_name(parse_logs(missing_lines), prefix))
    store.load(new_entries)
    return new_entries


def load_strict(
    lines: DataFrame, store: LogStore, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Load the files that have no fatal lines and return a validation summary per ``file_name``.

    A fatal line rejects its entire file without affecting others. Files already stored are skipped.
    """
    reason = F.col("reason")
    is_fatal = reason.isin(*FATAL_REJECT_REASONS)
    first_fatal = F.min(F.when(is_fatal, F.struct("line_no", "reason")))
    validation_summary = materialize(
        inspect_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(reason.isNull()).alias("n_valid"),
            F.count_if(~is_fatal).alias("n_dropped"),
            F.count_if(is_fatal).alias("n_fatal"),
            first_fatal["line_no"].alias("first_fatal_line"),
            first_fatal["reason"].alias("first_fatal_reason"),
        )
    )
    valid_files = validation_summary.filter(F.col("n_fatal") == 0).select("file_name")
    store.ensure_columns(valid_files.schema)
    new_files = valid_files.join(
        store.read().select("file_name").distinct(), "file_name", "left_anti"
    )
    accepted_lines = lines.join(broadcast_if_small(new_files), "file_name", "left_semi")
    store.load(add_daily_index_name(parse_logs(accepted_lines), prefix))
    return validation_summary


def recover_quarantined(
    quarantine: Quarantine, store: LogStore, year: int, prefix: str = DEFAULT_PREFIX
) -> None:
    """Move quarantined records that parse as full RFC 5424 or RFC 3164 into the store.

    Records are stored before being removed from quarantine. If the job fails between the two steps,
    a rerun does not create duplicates.
    """
    quarantined = quarantine.read().select(
        *RECORD_KEY, "broker_time", "line_text", "reason"
    )
    parsed_entries = parse_any_form(quarantined, year).filter(
        F.col("line_form") != REJECTED
    )
    recovered = materialize(add_daily_index_name(parsed_entries, prefix, "broker_time"))
    keys = recovered.select(*RECORD_KEY)
    store.ensure_columns(keys.schema)
    existing_entries = store.read(store.partitions_of(recovered)).join(
        keys, keys.columns, "left_semi"
    )
    store.load(
        recovered.drop("reason").join(existing_entries, keys.columns, "left_anti")
    )
    quarantine.rewrite(
        quarantine.partitions_of(recovered),
        lambda df: df.join(keys, keys.columns, "left_anti"),
    )


def import_documents(dump: DataFrame, store: LogStore, quarantine: Quarantine) -> None:
    """Upsert a dump's valid ``doc_json`` documents by ``doc_key`` and quarantine invalid ones unchanged."""
    parsed_docs = materialize(from_documents(dump.distinct(), "doc_json"))
    valid_entries = parsed_docs.filter(F.isnull("reason")).select(
        "doc_key", "index_name", *ENTRY_FIELDS
    )
    store.upsert(valid_entries, "doc_key")
    rejected_docs = parsed_docs.filter(F.isnotnull("reason")).select(
        *dump.columns, "reason"
    )
    quarantine.ensure_columns(rejected_docs.schema)
    quarantine.append(
        rejected_docs.subtract(quarantine.read().select(*rejected_docs.columns))
    )

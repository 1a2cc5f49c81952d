"""Store maintenance jobs: retention, compaction, repairs and erasure.

Each job rewrites only the affected indices and commits atomically at the end. An interrupted job
leaves the store unchanged, and every job is idempotent.

The library only deletes files written by the same process. Superseded folders from earlier runs are
removed from the store immediately but remain on disk. Retention and erasure require physical
deletion, so in that case they raise an ``IncompleteDeletionError`` listing those folders.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logweir.functions.evaluation import once
from logweir.functions.indices import (
    DEFAULT_PATTERN,
    build_daily_index_name,
    index_day,
    extract_index_prefix,
    matches_pattern,
)
from logweir.functions.properties import drop_absent_properties
from logweir.functions.times import utc_day
from logweir.operators.formats import payload_items, with_payload
from logweir.operators.governance import find_subject_entries, join_matching_rules
from logweir.operators.skew import join_per_key
from logweir.sources.store import LogStore, repartition_by_index
from logweir.workspace import materialize

RETENTION_DAYS = 7
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Small indices are packed into one compaction task, up to this fraction of the target file size.
_SHARED_TASK_FRACTION = 1 / 8


class IncompleteDeletionError(RuntimeError):
    """Entries were removed from the store, but ``folders`` that may contain them are still on disk."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"{len(folders)} folders must still be deleted, such as {folders[0]}"
        )
        self.folders = folders


def apply_retention(
    store: LogStore,
    as_of: date,
    days: int = RETENTION_DAYS,
    pattern: str = DEFAULT_PATTERN,
    dry_run: bool = True,
) -> DataFrame:
    """Expire the matching indices that are at least ``days`` old, and report on every index.

    Retention applies to whole indices, based on the date in their name. A dry run deletes nothing.
    """
    index_name = F.col("index_name")
    is_past_retention = F.date_diff(F.lit(as_of), "index_day") >= days
    report = (
        store.counts("n_before")
        .withColumn("index_day", index_day(index_name))
        .withColumn(
            "expired",
            F.coalesce(
                matches_pattern(index_name, F.lit(pattern)) & is_past_retention,
                F.lit(False),
            ),
        )
    )
    return _expire(store, report, dry_run)


def apply_policies(
    store: LogStore, policies: DataFrame, as_of: date, dry_run: bool = True
) -> DataFrame:
    """Apply the highest-precedence matching retention policy to each index, and report on every index.

    Ties are broken by the smallest policy name. An index is retained if it has no policy, no date in
    its name, or a policy without ``keep_days``.
    """
    indices = store.counts("n_before")
    policy_sort_key = F.struct(
        -F.col("precedence").cast("bigint"), "policy_name", "keep_days"
    )
    effective_policies = (
        join_matching_rules(indices, policies)
        .groupBy("index_name")
        .agg(F.min(policy_sort_key).alias("policy"))
    )
    age = F.date_diff(F.lit(as_of), index_day(F.col("index_name")))
    report = indices.join(effective_policies, "index_name", "left").select(
        "index_name",
        "policy.policy_name",
        age.alias("age_days"),
        F.coalesce(age >= F.col("policy.keep_days"), F.lit(False)).alias("expired"),
        "n_before",
    )
    return _expire(store, report, dry_run)


def index_usage(store: LogStore) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` for each index."""
    schema = pa.schema(
        {"index_name": pa.string(), "n_files": pa.int64(), "n_bytes": pa.int64()}
    )
    rows = [
        dict(zip(schema.names, (name, *usage))) for name, usage in store.usage().items()
    ]
    return store.spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def compact(
    store: LogStore, today: date, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the indices dated before ``today`` into as few files as the target size allows.

    Open or already compacted indices are skipped. Each task rewrites at most about
    ``target_bytes``, regardless of the store's size. Returns one row per index with its ``closed``
    flag and its file count before compaction (``files_before``).
    """
    plan = index_usage(store).select(
        "index_name",
        F.coalesce(index_day(F.col("index_name")) < F.lit(today), F.lit(False)).alias(
            "closed"
        ),
        F.col("n_files").alias("files_before"),
        "n_bytes",
        F.ceil(F.col("n_bytes") / target_bytes).alias("n_shards"),
    )
    fragmented = plan.filter(
        F.col("closed") & (F.col("files_before") > F.col("n_shards"))
    ).collect()

    def repartition_by_task(entries: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(
            *(name for name in entries.columns if name != "properties")
        )
        task_id = F.col("first_task") + F.pmod(row_hash, "n_shards")
        return (
            entries.join(F.broadcast(store.spark.createDataFrame(tasks)), "index_name")
            .repartitionById(n_tasks, task_id.cast("int"))
            .select(*entries.columns)
        )

    if fragmented:
        bytes_per_core = (
            sum(index.n_bytes for index in fragmented)
            / store.spark.sparkContext.defaultParallelism
        )
        tasks, n_tasks = _assign_tasks(
            fragmented, min(bytes_per_core, target_bytes * _SHARED_TASK_FRACTION)
        )
        store.rewrite({index.index_name for index in fragmented}, repartition_by_task)
    return plan.drop("n_bytes", "n_shards")


def reindex_by_event_day(store: LogStore) -> DataFrame:
    """Move entries to the index for their event date and return their ``doc_id`` and ``old_index``.

    The index prefix is preserved. Entries without an event time and undated indices are skipped.
    """
    index_name = F.col("index_name")
    event_time = F.col("event_time")
    needs_reindex = F.coalesce(
        index_day(index_name) != utc_day(event_time), F.lit(False)
    )

    def reindex(entries: DataFrame) -> DataFrame:
        reindexed = entries.filter(needs_reindex).withColumn(
            "index_name",
            build_daily_index_name(extract_index_prefix(index_name), event_time),
        )
        return entries.filter(~needs_reindex).unionByName(
            repartition_by_index(reindexed)
        )

    entries_to_move = materialize(
        store.read().filter(needs_reindex).select("doc_id", "index_name")
    )
    store.rewrite(store.partitions_of(entries_to_move), reindex)
    return entries_to_move.withColumnRenamed("index_name", "old_index")


def remove_duplicates(store: LogStore) -> DataFrame:
    """Deduplicate entries by message, keeping the smallest ``doc_id``.

    Returns the retained ``doc_id`` and ``n_copies`` for each duplicated message.
    Messages are compared by their SHA-256 digest, so the text itself is never shuffled.
    """
    digest = F.unhex(F.sha2("message", 256)).alias("digest")
    digests = materialize(
        store.read()
        .filter(F.isnotnull("message"))
        .select("doc_id", "index_name", digest)
    )
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    duplicates = join_per_key(digests, originals, ["digest"], "doc_id")
    store.delete(duplicates.filter(F.col("doc_id") != F.col("original_id")))
    return originals.select(F.col("original_id").alias("doc_id"), "n_copies")


def upgrade_properties(store: LogStore) -> DataFrame:
    """Backfill missing properties of stored entries from their JSON or ``[key Value]`` payloads.

    Existing properties are never overwritten. Returns one row per updated entry, with its previous
    property count and the sorted ``added_keys``.
    """
    entries = store.read()
    message = F.col("message")
    payload_properties = payload_items(F.col("payload"))
    missing_properties = F.filter(
        payload_properties,
        lambda item: F.col("properties")[item["key"]]["text"].isNull(),
    )
    entries_to_update = materialize(
        with_payload(
            entries.filter(message.contains("{") | message.contains("[")),
            any_form=False,
        )
        .withColumn("added", once(missing_properties))
        .filter(F.size("added") > 0)
        .drop("payload")
    )
    merged_properties = F.map_concat(
        drop_absent_properties(), F.map_from_entries("added")
    )
    store.upsert(
        entries_to_update.withColumn("properties", merged_properties).select(
            *entries.columns
        )
    )
    return entries_to_update.select(
        "doc_id",
        F.size(drop_absent_properties()).cast("bigint").alias("n_before"),
        F.sort_array("added.key").alias("added_keys"),
    )


def erase_subjects(store: LogStore, requests: DataFrame) -> DataFrame:
    """Delete all entries about the requesting data subjects and return ``n_erased`` per affected index.

    The affected indices are rewritten without those entries. Raises ``IncompleteDeletionError``, even
    on a rerun, as long as the store has ``retired_folders()`` or ``unfinished_folders()``.
    """
    entries_to_delete = materialize(
        find_subject_entries(store.read(), requests)
        .select("doc_id", "index_name")
        .distinct()
    )
    store.delete(entries_to_delete)
    if folders := store.retired_folders() + store.unfinished_folders():
        raise IncompleteDeletionError(folders)
    return entries_to_delete.groupBy("index_name").agg(F.count("*").alias("n_erased"))


def _assign_tasks(indices: list[Row], task_bytes: float) -> tuple[pa.Table, int]:
    """Bin-pack indices into tasks and return each index's ``first_task`` and the total task count.

    Each of an index's ``n_shards`` takes one task. Indices share a task only if their combined size
    fits in ``task_bytes``, which must be smaller than a shard.
    """
    assignments, n_tasks, remaining_bytes = [], 0, 0.0
    for index in sorted(indices, key=lambda index: (-index.n_bytes, index.index_name)):
        if index.n_bytes > remaining_bytes:
            n_tasks = n_tasks + index.n_shards
            remaining_bytes = task_bytes
        remaining_bytes -= index.n_bytes
        first_task = n_tasks - index.n_shards
        assignments.append(
            {
                "index_name": index.index_name,
                "n_shards": index.n_shards,
                "first_task": first_task,
            }
        )
    return pa.Table.from_pylist(assignments), n_tasks


def _expire(store: LogStore, report: DataFrame, dry_run: bool) -> DataFrame:
    if dry_run:
        return report
    report = materialize(report)
    store.drop(store.partitions_of(report.filter("expired")))
    if folders := store.retired_folders():
        raise IncompleteDeletionError(folders)
    return report

"""Store maintenance jobs. Each job runs on its own copy of the stored entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.properties import drop_absent_properties
from logweir.operators import loading, upkeep
from logweir.operators.documents import describe_documents, to_documents
from logweir.plans.calendar import TODAY
from logweir.schema import NAME_FIELDS
from logweir.sources.datasets import read_entries, read_table
from logweir.sources.search_cluster import read_document_files, write_document_files
from logweir.sources.store import LogStore, Quarantine, read_logs, write_logs
from logweir.workspace import new_temp_path

_HEADER_FIELDS = ("source_ip", "facility", "severity", "event_time", *NAME_FIELDS)
_APPENDS_BEFORE_COMPACTION = 4


def create_populated_store(spark: SparkSession, data_dir: str) -> LogStore:
    """Create a temporary store of daily indices and load all entries into it."""
    return write_logs(read_entries(spark, data_dir), new_temp_path(spark, "store"))


def with_counts_after(report: DataFrame, store: LogStore) -> DataFrame:
    """Add ``n_after``, the current entry count of each index, to a per-index report."""
    return report.join(store.counts("n_after"), "index_name", "left").fillna(
        {"n_after": 0}
    )


def read_index_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all indices matching ``syslog*`` into a single DataFrame."""
    return read_logs(spark, create_populated_store(spark, data_dir).path).select(
        "doc_id",
        "index_name",
        *_HEADER_FIELDS,
        _count_properties(drop_absent_properties()).alias("n_properties"),
    )


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete syslog indices that are at least seven days old."""
    store = create_populated_store(spark, data_dir)
    report = upkeep.apply_retention(store, TODAY, dry_run=False)
    return with_counts_after(
        report.select("index_name", "index_day", "expired", "n_before"), store
    )


def retention_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire each index according to its lifecycle policy."""
    store = create_populated_store(spark, data_dir)
    policies = read_table(spark, data_dir, "index_policies")
    return with_counts_after(
        upkeep.apply_policies(store, policies, TODAY, dry_run=False), store
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store in several appends, compact closed indices, and report stats to verify the data is unchanged."""
    entries = read_entries(spark, data_dir)
    store = LogStore(spark, new_temp_path(spark, "store"))
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_APPENDS_BEFORE_COMPACTION))
    for bucket_id in range(_APPENDS_BEFORE_COMPACTION):
        store.load(entries.filter(hash_bucket == bucket_id))
    report = upkeep.compact(store, TODAY)
    index_stats = (
        store.read()
        .groupBy("index_name")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("source_ip").alias("n_senders"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
    )
    return (
        report.join(index_stats, "index_name")
        .join(
            upkeep.index_usage(store).withColumnRenamed("n_files", "files_after"),
            "index_name",
        )
        .select(
            "index_name",
            "closed",
            *index_stats.columns[1:],
            "files_before",
            "files_after",
        )
    )


def reindex_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex entries by event date instead of ingestion date and return the moved entries."""
    store = create_populated_store(spark, data_dir)
    moved = upkeep.reindex_by_event_day(store)
    return moved.join(store.read(), "doc_id").select(
        "doc_id", "old_index", F.col("index_name").alias("new_index"), "event_time"
    )


def remove_restart_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries that were re-ingested under a new ID and return the remaining entries."""
    store = create_populated_store(spark, data_dir)
    originals = upkeep.remove_duplicates(store)
    deduplicated = store.read().select("doc_id", "index_name", "source_ip")
    return deduplicated.join(originals, "doc_id", "left").fillna({"n_copies": 1})


def upgrade_stored_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill properties from JSON and bracket payloads in place and return the updated entries."""
    store = create_populated_store(spark, data_dir)
    updated = upkeep.upgrade_properties(store)
    return updated.join(store.read(), "doc_id").select(
        "doc_id",
        "index_name",
        "n_before",
        _count_properties(drop_absent_properties()).alias("n_after"),
        F.array_join("added_keys", ",").alias("added_keys"),
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored entries as JSON document files and read them back."""
    export_dir = new_temp_path(spark, "documents")
    documents = to_documents(read_entries(spark, data_dir)).withColumnRenamed(
        "doc_id", "document_id"
    )
    write_document_files(documents, export_dir)
    exported = read_document_files(spark, export_dir).select(
        F.col("document_id").cast("bigint").alias("doc_id"), "index_name", "document"
    )
    return describe_documents(exported)


def import_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a search cluster dump into a new store and report whether each document was accepted."""
    import_dir = new_temp_path(spark, "import")
    store = LogStore(spark, f"{import_dir}/store")
    quarantine = Quarantine(spark, f"{import_dir}/quarantine")
    loading.import_documents(
        read_table(spark, data_dir, "dumped_documents"), store, quarantine
    )
    accepted = store.read().select(
        "doc_key",
        "index_name",
        F.lit(True).alias("accepted"),
        *_HEADER_FIELDS,
        "message",
        _count_properties(
            F.map_filter("properties", lambda _, value: value["num"].isNotNull())
        ).alias("n_numbers"),
        _count_properties(
            F.map_filter("properties", lambda _, value: value["num"].isNull())
        ).alias("n_strings"),
    )
    rejected = quarantine.read().select(
        "doc_key", "index_name", F.lit(False).alias("accepted")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _count_properties(properties: Column) -> Column:
    return F.size(properties).cast("bigint")

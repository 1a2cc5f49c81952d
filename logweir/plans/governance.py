"""Data minimization and data protection jobs for the stored entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.properties import drop_absent_properties, properties_text
from logweir.operators import governance, upkeep
from logweir.plans.upkeep import create_populated_store, with_counts_after
from logweir.sources.datasets import read_entries, read_table
from logweir.sources.store import write_logs
from logweir.workspace import materialize, new_temp_path

# For the example job only; real pseudonyms need a long random secret.
EXAMPLE_SECRET = b"example-secret"


def filter_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that pass the sender filter in allowlist (``keep``) and denylist (``remove``) mode."""
    entries = read_entries(spark, data_dir)
    senders = read_table(spark, data_dir, "senders")

    def apply_filter(mode: str) -> DataFrame:
        return governance.filter_senders(entries, senders, keep=mode == "keep").select(
            F.lit(mode).alias("filter_mode"), "doc_id", "source_ip", "index_name"
        )

    return apply_filter("keep").union(apply_filter("remove"))


def restricted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a redacted view of the entries for readers without access to personal data."""
    return governance.restricted_view(read_entries(spark, data_dir)).select(
        "doc_id",
        "index_name",
        "event_time",
        "facility",
        "severity",
        "app_name",
        properties_text().alias("properties_text"),
        "n_hidden",
    )


def pseudonymize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store with keyed pseudonyms for users and addresses, and read it back."""
    pseudonymized_entries = governance.pseudonymize(
        read_entries(spark, data_dir), EXAMPLE_SECRET
    )
    personal_properties = F.map_filter(
        drop_absent_properties(),
        lambda key, _: F.lower(key).isin(*governance.PERSONAL_KEYS),
    )
    store = write_logs(pseudonymized_entries, new_temp_path(spark, "store"))
    return store.read().select(
        "doc_id",
        "index_name",
        "event_time",
        F.col("source_ip").alias("sender_alias"),
        F.col("host_name").alias("host_alias"),
        properties_text().alias("properties_text"),
        F.size(personal_properties).cast("bigint").alias("n_replaced"),
    )


def role_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries each role may read, and whether it may see their personal data."""
    grants = read_table(spark, data_dir, "access_grants")
    return governance.role_views(read_entries(spark, data_dir), grants)


def minimize_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store that keeps only the unparsed text of each message, and report the bytes saved."""
    n_bytes = F.zeroifnull(F.octet_length("message")).cast("bigint")
    entries = read_entries(spark, data_dir).withColumn("original_bytes", n_bytes)
    store = write_logs(
        governance.minimize_message(entries), new_temp_path(spark, "store")
    )
    return store.read().select(
        "doc_id",
        F.col("message").alias("residue"),
        (F.col("original_bytes") - n_bytes).alias("bytes_saved"),
    )


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage each index would save by keeping only the unparsed text of its messages."""
    return governance.storage_savings(read_entries(spark, data_dir))


def sample_routine_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a long-term store with all high-severity entries and a weighted 10% sample of routine ones."""
    sampled_entries = governance.sample_routine_entries(read_entries(spark, data_dir))
    store = write_logs(sampled_entries, new_temp_path(spark, "store"))
    return store.read().select(
        "doc_id", "source_ip", "severity", "event_time", "weight"
    )


def subject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored entries for each data subject access request."""
    return governance.subject_report(
        read_entries(spark, data_dir), _read_subject_requests(spark, data_dir, "inform")
    )


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the entries about each data subject who requested erasure, and count them per index."""
    store = create_populated_store(spark, data_dir)
    counts_before = materialize(store.counts("n_before"))
    erased_counts = upkeep.erase_subjects(
        store, _read_subject_requests(spark, data_dir, "erase")
    )
    return with_counts_after(
        counts_before.join(erased_counts, "index_name", "left").fillna({"n_erased": 0}),
        store,
    )


def _read_subject_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "subject_requests").filter(
        F.col("request_kind") == kind
    )

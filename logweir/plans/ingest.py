"""Jobs that ingest log lines into a store or search cluster, using folder-backed fakes for both services."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.evaluation import once
from logweir.functions.json_members import parse_json_members, members_to_items
from logweir.functions.properties import prop, properties_text
from logweir.functions.times import to_micros, parse_timestamp, utc_day
from logweir.operators import loading
from logweir.operators.documents import describe_documents
from logweir.operators.formats import REJECTED, with_payload
from logweir.operators.parse import decode_value, parse_records
from logweir.operators.records import PARTITION_KEY, drop_redelivered
from logweir.operators.render import format_flows
from logweir.plans.calendar import SUBMIT_TIME, TODAY
from logweir.plans.parsing import LINE_ID, RECORD_ID, flatten_entries
from logweir.schema import NAME_FIELDS
from logweir.sources.broker import FolderBroker, header_text, publish_lines
from logweir.sources.datasets import (
    open_captured_broker,
    read_archive,
    read_syslog_records,
    read_table,
    stream_archive,
)
from logweir.sources.positions import OffsetStore
from logweir.sources.search_cluster import open_folder_cluster, read_accepted
from logweir.sources.store import LogStore, Quarantine, add_daily_index_name, write_logs
from logweir.streaming import ingest
from logweir.streaming.monitor import MAX_CLOCK_SKEW
from logweir.streaming.replay import (
    REPLAY_INTERVAL,
    replay,
    limit_partitions_for_capture,
)
from logweir.workspace import materialize, new_temp_path

BATCH_GROUP = "nightly"


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the syslog topic into a new store of daily indices, and read the store back."""
    return flatten_entries(
        _run_ingest(spark, open_captured_broker(data_dir)), *RECORD_ID, "index_name"
    )


def ingest_from_submit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from noon on 1 March, skipping earlier offsets in each partition."""
    return _run_ingest(
        spark, open_captured_broker(data_dir), submit_time=SUBMIT_TIME
    ).select(
        *RECORD_ID, "start_offset", "index_name", "source_ip", "event_time", "message"
    )


def ingest_governed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only allowlisted senders, dropping raw lines and user names."""
    governance_step = ingest.make_governance_step(
        read_table(spark, data_dir, "senders")
    )
    return _run_ingest(
        spark, open_captured_broker(data_dir), refine=governance_step
    ).select(
        *RECORD_ID,
        "index_name",
        "source_ip",
        "severity",
        "event_time",
        F.isnotnull("message").alias("has_message"),
        properties_text().alias("properties_text"),
    )


def ingest_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three out-of-order batches and count total, late and early entries per index and event day."""
    work_dir = new_temp_path(spark, "ingest")
    store = LogStore(spark, f"{work_dir}/store")
    replay(
        read_syslog_records(spark, data_dir),
        lambda broker: ingest.start_ingest(
            broker, store, f"{work_dir}/progress", interval=REPLAY_INTERVAL
        ),
        deliveries=3,
    )
    delay = F.unix_micros("broker_time") - F.unix_micros("event_time")
    return (
        store.read()
        .groupBy("index_name", utc_day(F.col("event_time")).alias("event_day"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(delay > to_micros(MAX_CLOCK_SKEW)).alias("n_late"),
            F.count_if(delay < -to_micros(MAX_CLOCK_SKEW)).alias("n_early"),
        )
    )


def ingest_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three batches into one store, parsing all supported line and payload formats.

    ``properties_text`` excludes JSON numbers and nested values, which have no canonical string representation.
    """
    work_dir = new_temp_path(spark, "ingest")
    store = LogStore(spark, f"{work_dir}/store")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    options = {
        "quarantine": quarantine,
        "all_formats": True,
        "year": TODAY.year,
        "interval": REPLAY_INTERVAL,
    }
    replay(
        read_syslog_records(spark, data_dir),
        lambda broker: ingest.start_ingest(
            broker, store, f"{work_dir}/progress", **options
        ),
        deliveries=3,
    )
    excluded_keys = members_to_items(
        parse_json_members(F.col("payload")), ("number", "nested")
    )["key"]
    canonical_props = F.map_filter(
        "properties",
        lambda key, _: ~F.array_contains("unspelled", key).eqNullSafe(True),
    )
    numeric_values = F.array_compact(F.map_values("properties")["num"])
    return (
        with_payload(store.read())
        .withColumn("unspelled", once(excluded_keys))
        .select(
            *RECORD_ID,
            *(
                "line_form",
                "index_name",
                "source_ip",
                "facility",
                "severity",
                "event_time",
                *NAME_FIELDS,
                "message",
            ),
            F.size("properties").cast("bigint").alias("n_properties"),
            F.aggregate(numeric_values, F.lit(0.0), lambda acc, x: acc + x).alias(
                "number_sum"
            ),
            properties_text(canonical_props).alias("properties_text"),
        )
    )


def ingest_to_search_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the syslog topic to a fake search cluster and return the accepted documents."""
    work_dir = new_temp_path(spark, "search")
    cluster = open_folder_cluster(spark, f"{work_dir}/cluster")
    # The fake cluster never opens a connection, so the host and credentials are placeholders.
    conn_options = {
        "hosts": "http:stand-in.invalid:9200",
        "user": "stand-in",
        "password": "stand-in",
    }
    broker = open_captured_broker(data_dir)
    with limit_partitions_for_capture(broker.read(spark)):
        ingest.ingest_to_search_cluster(
            spark, broker, **conn_options, progress=f"{work_dir}/progress", post=cluster
        )
    id_parts = F.split("document_id", ":")
    return describe_documents(read_accepted(spark, cluster)).select(
        id_parts[1].cast("bigint").alias("partition_no"),
        id_parts[2].cast("bigint").alias("offset_no"),
        "index_name",
        "document",
        "doc_message",
        parse_timestamp(F.col("doc_timestamp")).alias("doc_time"),
        "n_numbers",
        "n_strings",
        "request_id",
    )


def ingest_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived lines in all three formats into one store; every line is stored or quarantined."""
    work_dir = new_temp_path(spark, "mixed")
    store = LogStore(spark, f"{work_dir}/store")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    lines = stream_archive(spark, data_dir)
    ingest.ingest_mixed_formats(
        lines, store.path, quarantine.path, f"{work_dir}/progress", TODAY.year
    )
    fields = (
        "source_ip",
        "facility",
        "severity",
        "event_time",
        "host_name",
        "app_name",
    )
    stored = store.read().select(*LINE_ID, "line_form", "index_name", *fields)
    rejected = quarantine.read().select(*LINE_ID, F.lit(REJECTED).alias("line_form"))
    return stored.unionByName(rejected, allowMissingColumns=True)


def ingest_scheduled_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one batch ingest for the nightly consumer group and report offsets and counts per partition."""
    work_dir = new_temp_path(spark, "batch")
    store = LogStore(spark, f"{work_dir}/store")
    offset_store = OffsetStore(spark, f"{work_dir}/positions")
    offset_store.append(read_table(spark, data_dir, "group_commits"))

    def read_committed_offsets(alias: str) -> DataFrame:
        group_offsets = offset_store.read().filter(F.col("group_name") == BATCH_GROUP)
        return group_offsets.select(*PARTITION_KEY, F.col("next_offset").alias(alias))

    records = read_syslog_records(spark, data_dir)
    start_offsets = materialize(read_committed_offsets("from_offset"))
    read_counts = loading.ingest_batch(
        open_captured_broker(data_dir), store, offset_store, BATCH_GROUP
    )
    stored_counts = (
        store.read().groupBy(*PARTITION_KEY).agg(F.count("*").alias("n_stored"))
    )
    report = records.select(*PARTITION_KEY).distinct()
    for metrics in (
        start_offsets,
        read_counts,
        stored_counts,
        read_committed_offsets("new_offset"),
    ):
        report = report.join(metrics, PARTITION_KEY, "left")
    return report.drop("topic").fillna(0, ["n_read", "n_stored"])


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store from the broker, backfill it from the archive, and count entries per day and sender."""
    entries = parse_records(drop_redelivered(read_syslog_records(spark, data_dir)))
    store = write_logs(
        add_daily_index_name(entries, clock="broker_time"),
        new_temp_path(spark, "store"),
    )
    existing = store.read()
    inserted = loading.merge_lines(read_archive(spark, data_dir), store)
    stages = {"n_before": existing, "n_added": inserted, "n_after": store.read()}
    day = utc_day(F.col("event_time")).alias("event_day")
    stage_dfs = [
        df.select(day, "source_ip", F.lit(name).alias("stage"))
        for name, df in stages.items()
    ]
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("event_day", "source_ip")
        .agg(*(F.count_if(F.col("stage") == name).alias(name) for name in stages))
    )


def validate_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive in strict mode, rejecting a whole file if any line has a fatal validation error."""
    store = LogStore(spark, new_temp_path(spark, "store"))
    validation_results = loading.load_strict(read_archive(spark, data_dir), store)
    stored_counts = (
        store.read().groupBy("file_name").agg(F.count("*").alias("n_stored"))
    )
    return validation_results.join(stored_counts, "file_name", "left").fillna(
        {"n_stored": 0}
    )


def publish_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flow records as syslog lines, and read them back from the broker."""
    published = _publish_to_broker(spark, data_dir).read(spark)
    flow_id = header_text("flow_id").cast("bigint").alias("flow_id")
    return decode_value(published).select(flow_id, "topic", "line_text")


def publish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, broker and ingest end to end, and report the outcome of each flow record."""
    quarantine = Quarantine(spark, new_temp_path(spark, "quarantine"))
    broker = _publish_to_broker(spark, data_dir)
    entries = _run_ingest(spark, broker, quarantine=quarantine, headers=["flow_id"])
    flow_id = F.col("flow_id").cast("bigint")
    stored = entries.select(
        flow_id,
        F.lit("stored").alias("outcome"),
        "facility",
        "severity",
        "event_time",
        prop("srcip").alias("src_ip"),
        prop("dstIp").alias("dst_ip"),
        prop("action").alias("verdict"),
    )
    rejected = quarantine.read().select(flow_id, F.col("reason").alias("outcome"))
    return (
        read_table(spark, data_dir, "traffic_flows")
        .select("flow_id")
        .distinct()
        .join(stored.unionByName(rejected, allowMissingColumns=True), "flow_id", "left")
        .fillna({"outcome": "unpublished"})
    )


def _run_ingest(spark: SparkSession, broker: FolderBroker, **options) -> DataFrame:
    work_dir = new_temp_path(spark, "ingest")
    store = LogStore(spark, f"{work_dir}/store")
    with limit_partitions_for_capture(broker.read(spark)):
        ingest.ingest_stream(
            spark, broker, store.path, f"{work_dir}/progress", **options
        )
    return store.read()


def _publish_to_broker(spark: SparkSession, data_dir: str) -> FolderBroker:
    broker = FolderBroker(new_temp_path(spark, "broker"))
    publish_lines(
        format_flows(read_table(spark, data_dir, "traffic_flows")),
        broker,
        headers=["flow_id"],
    )
    return broker

"""Offset-based operations on broker records: deduplication, start offsets, consumer lag and gaps."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.times import WEEK, timestamp_literal, format_interval
from logweir.schema import RECORD_KEY
from logweir.workspace import broadcast_if_small

PARTITION_KEY = ["topic", "partition_no"]
# Broker retention defaults to one week, after which a record cannot be redelivered.
REDELIVERY_HORIZON = WEEK

# Search for gaps in blocks of 16,384 offsets so that no task processes a whole partition.
_BLOCK_BITS = 14


def drop_redelivered(
    records: DataFrame, horizon: timedelta | None = REDELIVERY_HORIZON
) -> DataFrame:
    """Deduplicate redelivered records. Identical lines at different offsets are all kept.

    Rows must include the record key and may include any columns derived from the record; fewer columns
    mean a smaller shuffle. ``horizon`` applies only to streams; see ``deduplicate_stream``.
    """
    return (
        deduplicate_stream(records, RECORD_KEY, horizon)
        if records.isStreaming
        else records.distinct()
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], horizon: timedelta | None
) -> DataFrame:
    """Keep the first row per key, retaining state for ``horizon`` after *arrival* (indefinitely if None).

    Watermarking on processing time bounds the state without ever dropping a row as late.
    """
    if horizon is None:
        return stream.dropDuplicates(list(keys))
    return (
        stream.withColumn("arrived_at", F.current_timestamp())
        .withWatermark("arrived_at", format_interval(horizon))
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("arrived_at")
    )


def is_at_or_after_start(offsets: Mapping[int, int]) -> Column:
    """Build a pushdown predicate for records at or after their partition's start offset, if it has one."""
    predicates = (
        f"(partition_no <> {partition:d} OR offset_no >= {offset:d})"
        for partition, offset in offsets.items()
    )
    return F.expr(" AND ".join(predicates) or "true")


def start_offsets(records: DataFrame, since: datetime) -> DataFrame:
    """Return each partition's lowest offset at or after ``since``, falling back to its end offset."""
    first_offset = F.min(
        F.when(F.col("broker_time") >= timestamp_literal(since), F.col("offset_no"))
    )
    return records.groupBy(*PARTITION_KEY).agg(
        F.coalesce(first_offset, F.max("offset_no") + 1).alias("start_offset")
    )


def filter_from_offsets(
    records: DataFrame, offsets: DataFrame, offset_col: str
) -> DataFrame:
    """Keep records at or after their partition's given offset. Partitions without one are kept in full."""
    start_offset = F.col(offset_col)
    return records.join(
        offsets.select(*PARTITION_KEY, offset_col), PARTITION_KEY, "left"
    ).filter(start_offset.isNull() | (F.col("offset_no") >= start_offset))


def skip_backlog(records: DataFrame, since: datetime) -> DataFrame:
    """Drop records before each partition's start offset. Later offsets are kept even if older than ``since``."""
    return filter_from_offsets(
        records, broadcast_if_small(start_offsets(records, since)), "start_offset"
    )


def skipped_backlog(records: DataFrame, since: datetime) -> DataFrame:
    """Count the records per partition that a job starting at ``since`` would consume and skip."""
    deduplicated = drop_redelivered(records.select(*RECORD_KEY, "broker_time"))
    consumed = (
        skip_backlog(deduplicated, since)
        .groupBy(*PARTITION_KEY, "start_offset")
        .agg(F.count("*").alias("n_taken"))
    )
    n_consumed = F.zeroifnull("n_taken")
    return (
        deduplicated.groupBy(*PARTITION_KEY)
        .count()
        .join(consumed, PARTITION_KEY, "left")
        .select(
            *PARTITION_KEY,
            "start_offset",
            n_consumed.alias("n_taken"),
            (F.col("count") - n_consumed).alias("n_skipped"),
        )
    )


def latest_positions(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest commit per partition by commit time, so rewinds are respected."""
    latest = F.max(F.struct("commit_time", "next_offset")).alias("latest")
    return (
        commits.groupBy("group_name", *PARTITION_KEY)
        .agg(latest)
        .select(
            "group_name", *PARTITION_KEY, "latest.next_offset", "latest.commit_time"
        )
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Count each consumer group's unread records in every partition of the topics it consumes."""
    consumer_key = ["group_name", *PARTITION_KEY]
    committed_offsets = latest_positions(commits).withColumnRenamed(
        "next_offset", "committed_offset"
    )
    end_offsets = records.groupBy(*PARTITION_KEY).agg(
        (F.max("offset_no") + 1).alias("end_offset")
    )
    subscriptions = (
        committed_offsets.select("group_name", "topic")
        .distinct()
        .join(end_offsets, "topic")
    )
    consumers = broadcast_if_small(
        committed_offsets.drop("commit_time").join(subscriptions, consumer_key, "full")
    )
    unread = (
        drop_redelivered(records.select(*RECORD_KEY, "broker_time"))
        .join(consumers, PARTITION_KEY)
        .filter(
            F.isnull("committed_offset")
            | (F.col("offset_no") >= F.col("committed_offset"))
        )
        .groupBy(*consumer_key)
        .agg(
            F.count("*").alias("n_unread"), F.min("broker_time").alias("oldest_unread")
        )
    )
    return consumers.join(unread, consumer_key, "left").fillna({"n_unread": 0})


def offset_gaps(records: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Find the offset ranges missing between consecutive fetched records of each partition.

    Adjacent records are compared within each block of offsets, then across block boundaries.
    """
    deduplicated = drop_redelivered(records.select(*RECORD_KEY, "broker_time")).select(
        *PARTITION_KEY,
        F.shiftright("offset_no", block_bits).alias("block_no"),
        F.struct("offset_no", "broker_time").alias("record"),
    )
    within_block_window = Window.partitionBy(*PARTITION_KEY, "block_no").orderBy(
        "record.offset_no"
    )
    within_block_pairs = deduplicated.select(
        *PARTITION_KEY,
        F.col("record").alias("lower"),
        F.lead("record").over(within_block_window).alias("higher"),
    )
    cross_block_window = Window.partitionBy(*PARTITION_KEY).orderBy("block_no")
    cross_block_pairs = (
        deduplicated.groupBy(*PARTITION_KEY, "block_no")
        .agg(F.min("record").alias("first"), F.max("record").alias("lower"))
        .select(
            *PARTITION_KEY,
            "lower",
            F.lead("first").over(cross_block_window).alias("higher"),
        )
    )
    n_missing = F.col("higher.offset_no") - F.col("lower.offset_no") - 1
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(n_missing > 0)
        .select(
            *PARTITION_KEY,
            (F.col("lower.offset_no") + 1).alias("first_missing"),
            (F.col("higher.offset_no") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
            F.col("lower.broker_time").alias("time_before"),
            F.col("higher.broker_time").alias("time_after"),
        )
    )

"""Data quality checks on broker records: rejected lines, type conflicts, delivery delay and clock skew."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.headers import REJECT_REASONS, SENDER_PATTERN
from logweir.functions.indices import DEFAULT_PREFIX
from logweir.functions.times import MINUTE, elapsed
from logweir.operators.parse import (
    decode_value,
    inspect_lines,
    list_properties,
    parse_records,
)
from logweir.operators.records import drop_redelivered
from logweir.operators.sequences import running_sum, with_running_aggregates
from logweir.operators.skew import join_per_key
from logweir.schema import RECORD_KEY
from logweir.sources.store import add_daily_index_name
from logweir.workspace import materialize

_MILLISECOND = timedelta(milliseconds=1)


def sender_parse_quality(records: DataFrame) -> DataFrame:
    """Count deliveries, valid records and rejected records by reason for each sender.

    Lines that do not start with an address are attributed to the sender ``unknown``.
    """
    address = F.nullif(F.regexp_extract("line_text", SENDER_PATTERN, 1), F.lit(""))
    outcomes = (
        inspect_lines(decode_value(records))
        .groupBy(
            *RECORD_KEY, F.coalesce(address, F.lit("unknown")).alias("sender"), "reason"
        )
        .agg(F.count("*").alias("n_deliveries"))
    )
    return outcomes.groupBy("sender").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_records"),
        F.count_if(F.isnull("reason")).alias("n_valid"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in REJECT_REASONS
        ),
        (F.count("reason") / F.count("*")).alias("loss_rate"),
    )


def property_type_conflicts(
    records: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Find properties that arrive as both a number and a string within one daily index.

    A search cluster maps a field's type from its first value and then rejects the other type, so
    the result reports the first type seen and the first conflicting value.
    """
    deduplicated = drop_redelivered(
        records.select(*RECORD_KEY, "broker_time", "record_value")
    )
    entries = add_daily_index_name(parse_records(deduplicated), prefix, "broker_time")
    arrival_order = ("broker_time", "partition_no", "offset_no")
    is_number = F.isnotnull("value_num")
    occurrence = F.struct(*arrival_order, "value_text")
    is_number_first = F.col("first_number") < F.col("first_string")
    return (
        list_properties(entries, ["index_name", *arrival_order])
        .groupBy("index_name", "prop_key")
        .agg(
            F.count_if(is_number).alias("n_numbers"),
            F.count_if(~is_number).alias("n_strings"),
            F.min(F.when(is_number, occurrence)).alias("first_number"),
            F.min(F.when(~is_number, occurrence)).alias("first_string"),
        )
        .filter((F.col("n_numbers") > 0) & (F.col("n_strings") > 0))
        .select(
            "index_name",
            "prop_key",
            "n_numbers",
            "n_strings",
            F.when(is_number_first, "number").otherwise("string").alias("first_type"),
            F.greatest("first_number", "first_string")["value_text"].alias(
                "first_conflict_text"
            ),
        )
    )


def delivery_delay(
    records: DataFrame, clock_tolerance: timedelta = MINUTE
) -> DataFrame:
    """Compute the exact median and 95th percentile of the event-to-broker delay for each sender.

    A median whose absolute value exceeds ``clock_tolerance`` is flagged as suspected clock skew.
    """

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("n_up_to") * 100 >= F.col("n_lines") * percent
        return F.min(F.when(reaches_percentile, F.col("delay_ms")))

    delay = elapsed(F.col("event_time"), F.col("broker_time"), _MILLISECOND).alias(
        "delay_ms"
    )
    delays = drop_redelivered(
        parse_records(records).select(*RECORD_KEY, "source_ip", delay)
    )
    histogram = materialize(
        delays.groupBy("source_ip", "delay_ms").agg(F.count("*").alias("n"))
    )
    totals = histogram.groupBy("source_ip").agg(F.sum("n").alias("n_lines"))
    cumulative = with_running_aggregates(
        histogram, ["source_ip"], ["delay_ms"], n_up_to=running_sum("n")
    )
    return (
        join_per_key(cumulative, totals, ["source_ip"], "delay_ms")
        .groupBy("source_ip", "n_lines")
        .agg(
            F.min("delay_ms").alias("min_ms"),
            percentile(50).alias("median_ms"),
            percentile(95).alias("p95_ms"),
            F.max("delay_ms").alias("max_ms"),
        )
        .withColumn(
            "clock_suspect", F.abs("median_ms") > clock_tolerance // _MILLISECOND
        )
    )

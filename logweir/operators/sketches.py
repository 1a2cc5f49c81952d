"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.properties import is_finite, prop
from logweir.functions.times import utc_day
from logweir.operators.parse import list_properties

# 2**15 HyperLogLog registers: 32 KB per sketch and a standard error of about 0.6%.
REGISTER_BITS = 15
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def daily_source_summaries(entries: DataFrame) -> DataFrame:
    """Compute the entry count and a HyperLogLog sketch of source IPs (``sources``) per day and verdict."""
    return (
        entries.select(
            utc_day(F.col("event_time")).alias("event_day"),
            prop("action").alias("verdict"),
            prop("srcip").alias("src_ip"),
        )
        .dropna()
        .groupBy("event_day", "verdict")
        .agg(
            F.count("*").alias("n_entries"),
            F.hll_sketch_agg(F.xxhash64("src_ip"), REGISTER_BITS).alias("sources"),
        )
    )


def rolling_sources(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct sources per day and over a trailing window of ``days``, using only the sketches."""
    is_current_day = F.col("days_later") == 0
    return (
        summaries.withColumn("days_later", F.explode(F.lit(list(range(days)))))
        .groupBy(F.date_add("event_day", "days_later").alias("event_day"), "verdict")
        .agg(
            F.max(F.when(is_current_day, F.col("n_entries"))).alias("n_entries"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sources"))).alias(
                "sources_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("sources_week"),
        )
        .filter(F.isnotnull("n_entries"))
    )


def property_percentiles(entries: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles per application and numeric property."""
    estimates = F.percentile_approx(
        "value_num", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        list_properties(entries, ["app_name"])
        .filter(is_finite(F.col("value_num")))
        .groupBy("app_name", "prop_key")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value_num").alias("min_value"),
            F.max("value_num").alias("max_value"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )

"""Log entry aggregations for dashboards: grouped metrics, histograms and the field catalog."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.properties import PROPERTY_PREFIX, resolve_field, infer_type
from logweir.functions.times import floor_time, in_period
from logweir.operators.parse import list_properties
from logweir.operators.sequences import top_n_per_group
from logweir.schema import NAME_FIELDS

LABEL_FIELDS = ("source_ip", "facility", "severity", *NAME_FIELDS)

_NUMERIC_METRICS = {"sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg}

Period = tuple[datetime, datetime]


def distinct_count(df: DataFrame, column: Column | str) -> Column:
    """Count distinct values: exactly in batch, approximately in streaming, where Spark has no exact distinct count."""
    return (
        F.approx_count_distinct(column) if df.isStreaming else F.count_distinct(column)
    )


def aggregate_by(
    entries: DataFrame, keys: Mapping[str, str], metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Group by ``{column: field}`` and compute ``n_entries`` and ``{column: (metric, field)}``.

    A field is a column name or ``properties.<key>``; entries missing the property are grouped under null.
    Supported metrics are count and distinct for strings, and sum, min, max and mean for numbers.
    """

    def build_metric(metric: str, name: str) -> Column:
        if metric == "count":
            return F.count(resolve_field(name))
        if metric == "distinct":
            return distinct_count(entries, resolve_field(name))
        if metric in _NUMERIC_METRICS:
            return _NUMERIC_METRICS[metric](resolve_field(name, numeric=True))
        raise ValueError(f"unknown metric {metric!r}")

    return entries.groupBy(
        *(resolve_field(name).alias(column) for column, name in keys.items())
    ).agg(
        F.count("*").alias("n_entries"),
        *(build_metric(*metric).alias(column) for column, metric in metrics.items()),
    )


def time_histogram(
    entries: DataFrame, interval: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Count entries per event-time bucket (``bucket_start``) and the fields in ``by``. Empty buckets are omitted."""
    bucket = floor_time(F.col("event_time"), interval).alias("bucket_start")
    return (
        entries.filter(F.isnotnull("event_time"))
        .groupBy(bucket, *(resolve_field(name).alias(name) for name in by))
        .agg(F.count("*").alias("n_entries"))
    )


def field_catalog(entries: DataFrame) -> DataFrame:
    """Return each property key with its entry count, distinct sender count and inferred type."""
    return (
        list_properties(entries, ["source_ip"])
        .groupBy("prop_key")
        .agg(
            F.count("*").alias("n_entries"),
            F.count("value_num").alias("n_numeric"),
            infer_type(F.count("*"), F.count("value_num")).alias("field_type"),
            F.count_distinct("source_ip").alias("n_senders"),
        )
    )


def top_values(
    entries: DataFrame, k: int, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``k`` most frequent values per field. ``fields`` defaults to all label fields and properties.

    Ties are broken by ascending value. ``share`` is relative to the entries in which the field is non-null.
    """
    field_map = F.create_map(
        *(
            part
            for name in fields or LABEL_FIELDS
            for part in (F.lit(name), resolve_field(name))
        )
    )
    counts = _count_by_all_columns(
        entries.select(F.explode(field_map).alias("field_name", "value_text")).dropna()
    )
    if not fields:
        property_counts = _count_by_all_columns(
            list_properties(entries, []).select("prop_key", "value_text")
        )
        name = F.concat(F.lit(PROPERTY_PREFIX), "prop_key")
        counts = counts.union(property_counts.select(name, "value_text", "n_entries"))
    totals = counts.groupBy("field_name").agg(F.sum("n_entries").alias("n_with_value"))
    sort_order = [F.desc("n_entries"), "value_text"]
    return (
        top_n_per_group(counts, ["field_name"], sort_order, k, "rank_no")
        .join(totals, "field_name")
        .select(
            "field_name",
            "rank_no",
            "value_text",
            "n_entries",
            (F.col("n_entries") / F.col("n_with_value")).alias("share"),
        )
    )


def field_drift(entries: DataFrame, before: Period, after: Period) -> DataFrame:
    """Detect schema drift per application: properties that were added, were removed or changed type.

    Only applications with entries in both periods are compared.
    """
    event_time = F.col("event_time")
    period_entries = entries.filter(
        F.isnotnull("app_name")
        & (in_period(event_time, *before) | in_period(event_time, *after))
    ).withColumns(
        {
            "before": in_period(event_time, *before),
            "after": in_period(event_time, *after),
        }
    )
    active_apps = (
        period_entries.groupBy("app_name")
        .agg((F.bool_or("before") & F.bool_or("after")).alias("in_both"))
        .filter("in_both")
    )

    def infer_type_for_period(period: str) -> Column:
        n_numeric = F.count_if(F.col(period) & F.isnotnull("value_num"))
        return infer_type(F.count_if(period), n_numeric)

    return (
        list_properties(period_entries, ["app_name", "before", "after"])
        .groupBy("app_name", "prop_key")
        .agg(
            F.count_if("before").alias("n_before"),
            F.count_if("after").alias("n_after"),
            infer_type_for_period("before").alias("type_before"),
            infer_type_for_period("after").alias("type_after"),
        )
        .filter(F.col("type_before") != F.col("type_after"))
        .join(active_apps, "app_name", "left_semi")
    )


def _count_by_all_columns(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_entries"))

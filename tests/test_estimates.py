"""Tests for the error bounds of sketches and samples."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logweir.functions.pairs import build_property_value
from logweir.functions.priority import ROUTINE_SEVERITIES
from logweir.operators import governance, sketches
from logweir.plans import dashboards
from logweir.plans.common_sql import ENTRIES
from logweir.plans.dashboards_sql import PROPERTY_ROWS
from logweir.plans.governance import sample_routine_entries
from logweir.sources.datasets import read_entries
from tests.compare import collect_rows, run_sql, collect_sorted_values


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles_within_tolerance(row, values):
    assert (row["n_values"], row["min_value"], row["max_value"]) == (
        len(values),
        values[0],
        values[-1],
    )
    assert row["p50"] <= row["p95"] <= row["p99"]
    for name, quantile in sketches.PERCENTILES.items():
        lower_rank = bisect_left(values, row[name])
        upper_rank = bisect_right(values, row[name])
        assert (
            lower_rank < upper_rank
            and lower_rank <= (quantile + 0.01) * len(values)
            and upper_rank >= (quantile - 0.01) * len(values)
        )


def test_approx_rolling_sources_are_close_to_exact_counts(spark, data_dir):
    source_ips = defaultdict(list)
    for entry in collect_rows(
        run_sql(
            f"SELECT event_time::DATE AS day, verdict, src_ip FROM {ENTRIES}", data_dir
        )
    ):
        if None not in entry.values():
            source_ips[entry["day"], entry["verdict"]].append(entry["src_ip"])
    rows = collect_rows(dashboards.approx_rolling_sources(spark, data_dir))
    assert sorted((row["event_day"], row["verdict"]) for row in rows) == sorted(
        source_ips
    )
    for row in rows:
        daily_ips = [
            source_ips[row["event_day"] - timedelta(days_ago), row["verdict"]]
            for days_ago in range(7)
        ]
        assert row["n_entries"] == len(daily_ips[0])
        assert row["sources_day"] == pytest.approx(
            len(set(daily_ips[0])), rel=0.05, abs=2
        )
        assert row["sources_week"] == pytest.approx(
            len(set().union(*daily_ips)), rel=0.05, abs=2
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    values_by_group = defaultdict(list)
    for prop in collect_rows(
        run_sql(
            f"FROM {PROPERTY_ROWS} WHERE isfinite(value_num) ORDER BY value_num",
            data_dir,
        )
    ):
        values_by_group[prop["app_name"], prop["prop_key"]].append(prop["value_num"])
    for row in collect_rows(dashboards.approx_property_percentiles(spark, data_dir)):
        assert_percentiles_within_tolerance(
            row, values_by_group.pop((row["app_name"], row["prop_key"]))
        )
    assert not values_by_group


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    n_values, id_col = 300_000, F.col("id")
    value = build_property_value(id_col.cast("string"), id_col.cast("double"))
    entries = spark.range(n_values).select(
        F.lit("app").alias("app_name"),
        F.timestamp_seconds(F.lit(0)).alias("event_time"),
        F.create_map(
            F.lit("srcip"),
            value,
            F.lit("action"),
            build_property_value(F.lit("Denied")),
        ).alias("properties"),
    )
    summaries = sketches.daily_source_summaries(entries)
    assert len(summaries.first()["sources"]) < 40_000
    assert sketches.rolling_sources(summaries).first()["sources_week"] == pytest.approx(
        n_values, rel=0.05
    )
    assert_percentiles_within_tolerance(
        sketches.property_percentiles(entries).first(), range(n_values)
    )


def test_samples_ten_percent_of_routine_entries_in_every_group(spark, data_dir):
    weights = {
        row["doc_id"]: row["weight"]
        for row in collect_rows(sample_routine_entries(spark, data_dir))
    }
    routine_counts = Counter()
    sampled_counts = Counter()
    for entry in collect_rows(
        run_sql(
            "SELECT doc_id, severity, source_ip, index_name FROM log_entries", data_dir
        )
    ):
        weight = weights.pop(entry["doc_id"], None)
        if entry["severity"] not in ROUTINE_SEVERITIES:
            assert weight == 1
            continue
        assert weight in (None, 10)
        groups = ["all", ("sender", entry["source_ip"]), ("index", entry["index_name"])]
        routine_counts.update(groups)
        sampled_counts.update(groups if weight else [])
    assert not weights
    for group, count in routine_counts.items():
        assert abs(sampled_counts[group] - count / 10) <= 3 + 1.5 * math.sqrt(count)


def test_sampling_is_independent_of_row_order_and_other_entries(spark, small_dir):
    entries = read_entries(spark, small_dir)
    predicate = F.col("facility") != "Local4"
    sampled_then_filtered = governance.sample_routine_entries(entries).filter(predicate)
    filtered_then_sampled = governance.sample_routine_entries(
        entries.filter(predicate).repartition(5)
    )
    assert collect_sorted_values(
        sampled_then_filtered, "doc_id"
    ) == collect_sorted_values(filtered_then_sampled, "doc_id")

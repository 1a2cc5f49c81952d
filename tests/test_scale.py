"""Tests that force the code paths for large or skewed data to run on small datasets."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweir import workspace
from logweir.operators import governance, graph, sequences, skew
from logweir.operators.components import connected_components
from logweir.operators.records import offset_gaps
from logweir.operators.search import first_page, search_text
from logweir.plans import broker_sql, dashboards, network, search
from logweir.sources.datasets import read_table
from logweir.workspace import broadcast_if_small, override_settings, get_shared_folder
from tests.builders import NOON, make_entries_df, make_entry, make_df
from tests.compare import (
    assert_results_equal,
    physical_plan,
    run_sql,
    collect_sorted_values,
)
from tests.stated_jobs import JOBS


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large data: disable broadcast joins and partition coalescing, and lower the salting threshold."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", -1)
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with override_settings(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share the same key and time."""
    is_hot = F.col("id") % 3 > 0
    return spark.range(3000).select(
        "id",
        F.when(is_hot, 7).otherwise(F.col("id") % 20).alias("key"),
        F.when(is_hot, 5).otherwise(F.pmod(F.hash("id"), F.lit(10))).alias("time"),
        F.when(F.col("id") % 700 < 5, F.hash("id") % 100).alias("value"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "blocked_episodes",
        "denials_after_change",
        "login_guessing",
        "surrounding_entries",
        "delivery_delay",
        "zone_traffic_matrix",
        "role_views",
        "consumer_lag",
        "subject_report",
        "erase_subjects",
        "intrusion_spread",
        "remove_restart_duplicates",
        "remote_access_groups",
        "server_dependency_rank",
    ],
)
def test_job_matches_reference_sql_across_partitions_without_broadcasts(
    spark, as_if_large, awkward_dir, name
):
    job, reference_sql = JOBS[name]
    assert_results_equal(job(spark, awkward_dir), run_sql(reference_sql, awkward_dir))


def test_running_aggregates_match_window_functions(as_if_large, skewed):
    order = [F.desc("time"), "id"]
    window = Window.partitionBy("key").orderBy(*order)
    aggregates = {
        "total": sequences.running_sum("value"),
        "most": sequences.running_max("value"),
        "least": sequences.running_min("value"),
    }
    expected = {
        "total": F.zeroifnull(F.sum("value").over(window)),
        "most": F.max("value").over(window),
        "least": F.min("value").over(window),
    }
    assert_results_equal(
        sequences.with_running_aggregates(skewed, ["key"], order, **aggregates),
        skewed.withColumns(expected),
    )


def test_row_number_matches_window_function_and_splits_hot_key(as_if_large, skewed):
    order = ["key", "time", "id"]
    numbered = sequences.with_row_number(skewed, order, "place")
    assert_results_equal(
        numbered,
        skewed.withColumn(
            "place", F.row_number().over(Window.orderBy(*order)).cast("bigint")
        ),
    )
    assert (
        max(
            collect_sorted_values(
                numbered.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 3000 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(
    as_if_large, monkeypatch, skewed, how
):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 3)
    key_counts = skewed.filter("key > 4").groupBy("key").count()
    joined = skew.join_per_key(skewed, key_counts, ["key"], "id", how)
    assert_results_equal(joined, skewed.join(key_counts, "key", how))
    assert (
        max(
            collect_sorted_values(
                joined.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 3000 / 4
    )


def largest_partition_fraction(df):
    sizes = collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_subject_lookup_applies_bloom_filter_and_splits_hot_key(spark, as_if_large):
    names = ["root" if i % 2 else f"u{i}" for i in range(400)]
    entries = make_entries_df(
        spark,
        [make_entry(i, message=f"traffic of {name}") for i, name in enumerate(names)],
    )
    requests = make_df(spark, [("root",), ("u2",), ("nobody",)], "user_name string")
    matches = governance.find_subject_entries(entries, requests)
    assert (
        collect_sorted_values(matches, "subject") == [*["root"] * 200, "u2"]
        and largest_partition_fraction(matches) < 1 / 3
    )
    tokens = entries.select(F.explode(F.split("message", " ")).alias("subject"))
    assert (
        governance.bloom_filter_by_subject(tokens, requests.toDF("subject")).count()
        == 201
    )


@pytest.mark.parametrize(
    "job", [graph.intrusion_spread, lambda entries: graph.dependency_rank(entries, 2)]
)
def test_edges_of_high_degree_source_are_spread_across_partitions(
    spark, as_if_large, monkeypatch, job
):
    def make_session_entry(i):
        endpoints = {
            "srcip": "10.0.0.1" if i % 2 else f"10.1.0.{i}",
            "dstIp": f"10.2.0.{i}",
        }
        return make_entry(
            i,
            {"action": "Allowed", "dstPort": 22, **endpoints},
            event_time=NOON + timedelta(seconds=i),
        )

    partition_fractions = []
    monkeypatch.setattr(
        graph,
        "cached",
        lambda df: partition_fractions.append(largest_partition_fraction(df))
        or workspace.cached(df),
    )
    intrusion_alert = make_entry(-1, {"type": "intrusion", "srcip": "10.0.0.1"})
    assert job(
        make_entries_df(spark, [intrusion_alert, *map(make_session_entry, range(400))])
    ).count() in (201, 601)
    assert max(partition_fractions) < 1 / 4


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, skewed, small_dir):
    assert (
        "Partial"
        in physical_plan(network.top_talkers(spark, small_dir)).partition(
            ") WindowGroupLimit"
        )[2]
    )
    expected = sequences.top_n_per_group(skewed, ["key"], ["id"], 3, "place").toArrow()
    with override_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        assert_results_equal(
            sequences.top_n_per_group(skewed, ["key"], ["id"], 3, "place"), expected
        )


def test_offset_gaps_are_detected_within_and_between_blocks(spark, awkward_dir):
    gaps = offset_gaps(read_table(spark, awkward_dir, "broker_records"), block_bits=2)
    assert_results_equal(gaps, run_sql(broker_sql.OFFSET_GAPS, awkward_dir))


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    original_save = workspace.IterationCheckpointer.save
    save_calls = []
    monkeypatch.setattr(
        workspace.IterationCheckpointer,
        "save",
        lambda checkpointer, df: save_calls.append(1)
        or original_save(checkpointer, df),
    )
    edges = make_df(
        spark,
        [(f"{node:03}", f"{node + 1:03}") for node in range(500)],
        "src_ip string, dst_ip string",
    )
    assert (
        collect_sorted_values(connected_components(edges), "component") == ["000"] * 501
    )
    assert len(save_calls) <= 12


def test_table_is_broadcast_only_within_size_limit(spark, as_if_large, monkeypatch):
    def get_join_plan():
        return physical_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
        )

    assert "Broadcast" not in get_join_plan()
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" in get_join_plan()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "ReadSchema: struct<severity:string,event_time:timestamp>" in physical_plan(
        dashboards.time_histogram(spark, small_dir)
    )
    assert "EqualTo(topic,syslog)" in physical_plan(
        network.denied_traffic(spark, small_dir)
    )
    page_plan = physical_plan(search.search_page(spark, small_dir))
    assert (
        "StringStartsWith(index_name,syslog)" in page_plan
        and "TakeOrderedAndProject" in page_plan
    )


@pytest.mark.parametrize(
    ("size", "page"), [(1, [0]), (2, [0, 1]), (3, [0, 1, 2]), (9, [0, 1, 2, 3, 4])]
)
def test_first_page_pushes_down_time_filter_and_counts_all_hits(
    spark, tmp_path, size, page
):
    times = [*(NOON - timedelta(seconds=age) for age in (0, 1, 1, 61, 2 * 10**9)), None]
    hits = [
        make_entry(i, message="Denied", event_time=time) for i, time in enumerate(times)
    ]
    make_entries_df(spark, [*hits, make_entry(9, message="undenied")]).write.parquet(
        str(tmp_path / "entries")
    )
    entries = spark.read.parquet(str(tmp_path / "entries"))
    result = first_page(entries, lambda df: search_text(df, ["denied"]), size)
    assert (
        collect_sorted_values(result, "doc_id"),
        set(collect_sorted_values(result, "n_hits")),
    ) == (page, {6})
    assert "GreaterThanOrEqual(event_time" in physical_plan(result)
    assert first_page(entries, lambda df: search_text(df, ["absent"]), size).isEmpty()


def test_local_session_creates_checkpoint_dir_only_if_not_configured():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_dir = get_shared_folder(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    fallback_dir = get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        checkpoint_dirs == [configured_dir, fallback_dir]
        and configured_dir == "hdfs:///shared"
        and Path(fallback_dir).is_dir()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://made-up:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

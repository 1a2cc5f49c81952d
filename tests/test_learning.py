"""Tests for the ML models on held-out or injected data. The injected messages are synthetic."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.functions.times import timestamp_literal
from logweir.learning import forecast, hostile, outliers, peers, templates
from logweir.plans import learning
from logweir.plans.calendar import FIRST_WEEK, NOW, THIRD_WEEK
from logweir.plans.common_sql import ENTRIES
from logweir.sources.datasets import read_entries, read_table
from tests.builders import make_entries_df, make_entry, line
from tests.compare import (
    assert_results_equal,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

NEWER_TRAFFIC = f"""
    SELECT doc_id, hostile FROM {ENTRIES} LEFT JOIN entry_labels USING (doc_id)
    WHERE kind = 'traffic' AND event_time >= '2024-03-04'
"""


def test_classifier_detects_hostile_traffic_without_label_leakage(
    spark, medium_dir, tmp_path
):
    entries = read_entries(spark, medium_dir)
    labels = read_table(spark, medium_dir, "entry_labels")
    scores, quality = hostile.classify_hostile_traffic(
        entries, labels, THIRD_WEEK, str(tmp_path / "model")
    )
    scores = scores.toArrow()
    holdout_labels = {
        row["doc_id"]: row["hostile"]
        for row in collect_rows(run_sql(NEWER_TRAFFIC, medium_dir))
    }
    scores_by_label = defaultdict(list)
    for row in collect_rows(scores):
        assert 0 <= row["score"] <= 1 and row["flagged"] == (row["score"] >= 0.5)
        scores_by_label[holdout_labels.pop(row["doc_id"])].append(row["score"])
    assert not holdout_labels
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[True]
        for neg in scores_by_label[False]
    )
    assert auc >= 0.8
    assert (
        json.loads((tmp_path / "model" / "quality.json").read_text()).items()
        >= quality._asdict().items()
    )
    assert quality == (
        len(scores_by_label[True]),
        len(scores_by_label[False]),
        pytest.approx(auc, abs=0.01),
    )

    train_labels = labels.join(
        entries.filter(F.col("event_time") < timestamp_literal(THIRD_WEEK)),
        "doc_id",
        "left_semi",
    )
    unlabeled_scores, unlabeled_quality = hostile.classify_hostile_traffic(
        entries.repartition(5), train_labels, THIRD_WEEK, str(tmp_path / "b")
    )
    assert_results_equal(unlabeled_scores, scores)
    assert unlabeled_quality == (0, 0, None)


def test_classifier_scores_edge_cases_with_single_class_or_no_labels(
    spark, awkward_dir, tmp_path
):
    expected = sorted(run_sql(NEWER_TRAFFIC, awkward_dir)["doc_id"].to_pylist())
    assert (
        collect_sorted_values(
            learning.classify_hostile_traffic(spark, awkward_dir).filter("score = 0"),
            "doc_id",
        )
        == expected
    )
    entries = read_entries(spark, awkward_dir)
    labels = entries.select("doc_id", F.lit(True).alias("hostile"))
    scores, _ = hostile.classify_hostile_traffic(
        entries, labels, THIRD_WEEK, str(tmp_path / "model")
    )
    assert collect_sorted_values(scores.filter("flagged"), "doc_id") == expected


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_dir):
    hours = run_sql(
        f"SELECT date_trunc('hour', event_time) AS hour FROM {ENTRIES}", medium_dir
    )
    counts = Counter(hours["hour"].to_pylist())
    mean = fmean(counts[FIRST_WEEK + timedelta(hours=hour)] for hour in range(336))
    result = learning.forecast_hourly_volume(spark, medium_dir)
    rows = collect_rows(result.orderBy("hour_start"))
    assert [row["hour_start"] for row in rows] == [
        THIRD_WEEK + timedelta(hours=hour) for hour in range(168)
    ]
    assert all(
        row["n_actual"] == counts[row["hour_start"]] and 0 <= row["forecast"] < math.inf
        for row in rows
    )
    mae = fmean(abs(row["forecast"] - row["n_actual"]) for row in rows)
    assert mae <= 0.9 * fmean(abs(mean - row["n_actual"]) for row in rows)

    history = read_entries(spark, medium_dir).filter(
        F.col("event_time") < timestamp_literal(THIRD_WEEK)
    )
    history_only_forecast = forecast.forecast_hourly_volume(
        history, FIRST_WEEK, THIRD_WEEK, NOW
    )
    assert_results_equal(
        history_only_forecast.drop("n_actual"), result.drop("n_actual")
    )


def test_forecast_is_zero_for_empty_input(spark):
    result = forecast.forecast_hourly_volume(
        make_entries_df(spark, []), FIRST_WEEK, THIRD_WEEK, NOW
    )
    assert collect_sorted_values(result, "forecast") == [0.0] * 168


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_senders_are_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    counts = defaultdict(Counter)
    for entry in collect_rows(
        run_sql("SELECT source_ip, severity, facility FROM log_entries", data_dir)
    ):
        counts[entry["source_ip"]].update(
            [("severity", entry["severity"]), ("facility", entry["facility"])]
        )
    features = sorted(set().union(*counts.values()))
    result = learning.cluster_senders(spark, data_dir).toArrow()
    rows = collect_rows(result)
    assert {row["source_ip"]: row["n_entries"] * 2 for row in rows} == {
        ip: counter.total() for ip, counter in counts.items()
    }

    profiles = np.array(
        [
            [
                counts[row["source_ip"]][feature] / row["n_entries"]
                for feature in features
            ]
            for row in rows
        ]
    )
    clusters = np.array([row["cluster_no"] for row in rows])
    k = min(5, len(np.unique(profiles, axis=0)))
    assert set(clusters) == set(range(k))
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in range(k)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row["distance"] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert_results_equal(
        peers.cluster_senders(read_entries(spark, data_dir).repartition(3)), result
    )


def test_each_message_pattern_yields_one_template(spark):
    names = [
        prefix + suffix
        for prefix in "abcdef"
        for suffix in ("na", "lo", "ri", "mu", "te")
    ]
    payloads = [
        f"basket opened by {name} from 10.0.0.{i}" for i, name in enumerate(names)
    ]
    payloads += [
        f"port {i} went {state} speed={i}" for i in range(5) for state in ("up", "down")
    ]
    payloads += [
        "call chain: " + " < ".join(["step:1"] * depth) for depth in (1, 2, 900)
    ]
    payloads += ['a=1 b="two words"', '{"a": "json"}', "[key Value]", "", "12 34"]
    entries = [
        make_entry(i, message=line(payload)) for i, payload in enumerate(payloads)
    ]
    entries += [
        make_entry(-1),
        make_entry(-2, message="junk"),
        make_entry(-3, message=line("Gerät 7 öffnen"), app_name=None),
    ]
    rows = collect_rows(
        templates.mine_message_templates(make_entries_df(spark, entries))
    )
    assert {
        (row["example_app"], row["template"], row["n_slots"], row["n_entries"])
        for row in rows
    } == {
        ("app", "basket opened by <*> from <*>", 2, 30),
        ("app", "port <*> went up", 1, 5),
        ("app", "port <*> went down", 1, 5),
        ("app", "call chain: <*>", 1, 3),
        (None, "Gerät <*> öffnen", 1, 1),
    }


def test_template_mining_handles_bracket_prefixes_and_all_line_formats(spark):
    payloads = [
        "[1.5] usb device attached",
        "[warn] disk 1 is full",
        "[job 7] backup done",
    ]
    payloads += ['{"cut": off', '["a", "b"]']
    messages = [
        *map(line, payloads),
        "10.0.0.1|<34>Feb 29 17:32:18 gw sshd: session closed",
    ]
    messages.append("10.0.0.1|<13>1 - h.example app - - - fan stopped")
    entries = make_entries_df(
        spark, [make_entry(i, message=text) for i, text in enumerate(messages * 2)]
    )
    assert collect_sorted_values(
        templates.mine_message_templates(entries), "template"
    ) == [
        "<*> usb device attached",
        "[warn] disk <*> is full",
        "backup done",
        "fan stopped",
        "session closed",
        '{"cut": off',
    ]


def test_a_few_templates_cover_all_free_text(spark, medium_dir):
    counts = collect_sorted_values(
        learning.mine_message_templates(spark, medium_dir), "n_entries"
    )
    assert (
        sum(counts)
        == templates.with_masked_payload(read_entries(spark, medium_dir)).count()
    )
    assert len(counts) < sum(counts) / 20


def test_injected_attacks_rank_in_top_percentile_of_outliers(spark, medium_dir):
    attacks = {
        "scan": lambda n: {"dstIp": "10.9.0.1", "dstPort": n, "action": "Denied"},
        "sweep": lambda n: {"dstIp": f"10.9.0.{n}", "dstPort": 22, "action": "Allowed"},
        "spray": lambda n: {"user": f"user{n}", "result": "failure"},
    }
    attack_entries = [
        make_entry(-1, {"srcip": name} | attack(n))
        for name, attack in attacks.items()
        for n in range(40)
    ]
    entries = read_entries(spark, medium_dir).unionByName(
        make_entries_df(spark, attack_entries)
    )
    rows = collect_rows(outliers.score_unusual_sources(entries).orderBy("rank_no"))
    assert {row["src_ip"] for row in rows[: len(rows) // 100]} >= set(attacks)


def test_outlier_score_is_total_surprisal_per_source_hour(spark, awkward_dir):
    result = learning.score_unusual_sources(spark, awkward_dir)
    hourly_sql = f"""
        SELECT src_ip, date_trunc('hour', event_time) AS hour_start, count(*) AS n_entries,
            count(DISTINCT dst_ip) AS n_servers
        FROM {ENTRIES} WHERE src_ip IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    assert_results_equal(
        result.select("src_ip", "hour_start", "n_entries", "n_servers"),
        run_sql(hourly_sql, awkward_dir),
    )
    rows = collect_rows(result.orderBy("rank_no"))
    levels = np.floor(
        2
        * np.log2(
            np.array([[row[name] + 1 for name in outliers.METRICS] for row in rows])
        )
    )
    sources = np.array([row["src_ip"] for row in rows])
    other_hours = (sources[:, None] == sources) & ~np.eye(len(rows), dtype=bool)
    baselines = other_hours @ levels / (other_hours.sum(axis=1, keepdims=True) + 3)
    excess = np.floor(levels - baselines).clip(0)
    surprisal = [
        -np.log2((excess >= row_excess).mean(axis=0)).sum() for row_excess in excess
    ]
    assert (
        [row["score"] for row in rows]
        == pytest.approx(surprisal)
        == sorted(surprisal, reverse=True)
    )
    assert [row["rank_no"] for row in rows] == list(range(1, len(rows) + 1))

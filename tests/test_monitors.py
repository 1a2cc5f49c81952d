"""Tests for the streaming monitors with out-of-order data, redeliveries, restarts and replayed batches."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweir.plans import monitors_sql
from logweir.plans.common_sql import SYSLOG_ENTRIES, text
from logweir.plans.monitors import approx_heavy_destinations
from logweir.sources.broker import FolderBroker
from logweir.sources.datasets import read_syslog_records
from logweir.streaming import runner
from logweir.streaming.alerts import BurstAlerts, CorrelatedFailures, FloodAlerts
from logweir.streaming.monitor import DeduplicatedRecords
from logweir.streaming.replay import REPLAY_INTERVAL, replay
from logweir.streaming.sessions import DeniedSessions
from logweir.streaming.totals import TopDestinations, HourlyTotals, SenderStatus
from logweir.workspace import override_settings
from tests.builders import NOON, deliver_records, line, record
from tests.compare import assert_results_equal, collect_rows, run_sql


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_denied_record(offset, seconds, source="10.0.0.1", server="10.9.0.1"):
    payload = f'srcip={source} dstIp={server} dstPort=22 action="Denied" sentbyte=5'
    return record(offset, line(payload, at(seconds), sender="10.5.0.1"), at(seconds))


def failure(offset, seconds):
    return record(
        offset,
        line('type="connect" dstIp=10.9.0.1 dstPort=22', at(seconds)),
        at(seconds),
    )


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that delivers records, restarts the monitor and collects the selected output columns.

    The first batch fails after its output is written, so it is always replayed.
    """
    monkeypatch.setattr(runner, "sleep", lambda _: None)
    pending_errors = [RuntimeError("lost before the progress was saved")]

    def deliver_and_run(monitor, records, *columns):
        def update(df, batch):
            type(monitor).update(monitor, df, batch)
            if pending_errors:
                raise pending_errors.pop()

        monitor.update = update
        deliver_records(tmp_path / "broker", records)
        with override_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            monitor.run(FolderBroker(str(tmp_path / "broker")).stream(spark))
        return [
            tuple(row.values())
            for row in collect_rows(monitor.read().select(*columns).orderBy(*columns))
        ]

    return deliver_and_run


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "monitor")


ALERTS = {
    "bursts": (BurstAlerts, monitors_sql.STREAM_DETECT_BURSTS),
    "floods": (FloodAlerts, monitors_sql.STREAM_FLOOD_SOURCES),
    "failures": (CorrelatedFailures, monitors_sql.STREAM_FAILURES_WITH_BLOCKS),
    "sessions": (DeniedSessions, monitors_sql.STREAM_DENIED_SESSIONS),
}


@pytest.mark.parametrize("order", ["by partition", "newest first"])
@pytest.mark.parametrize("name", ALERTS)
def test_results_are_independent_of_delivery_order_by_default(
    spark, folder, awkward_dir, name, order
):
    monitor_cls, reference_sql = ALERTS[name]
    monitor = monitor_cls(spark, folder)
    records = read_syslog_records(spark, awkward_dir)
    broker_micros = F.unix_micros("broker_time")
    is_older = (
        broker_micros <= records.agg(F.percentile_approx(broker_micros, 0.5)).first()[0]
    )
    batch_key = (
        F.col("partition_no") if order == "by partition" else is_older.cast("int")
    )
    replay(
        records,
        lambda broker: monitor.start(broker.stream(spark), REPLAY_INTERVAL),
        2,
        batch_key,
    )
    assert_results_equal(monitor.read(), run_sql(reference_sql, awkward_dir))


def test_redeliveries_are_deduplicated_after_restart(spark, feed, folder):
    monitor = DeduplicatedRecords(spark, folder)
    assert feed(
        monitor,
        [make_denied_record(5, 0), make_denied_record(5, 0), make_denied_record(6, 0)],
        "offset_no",
    ) == [(5,), (6,)]
    assert feed(
        monitor,
        [make_denied_record(5, 0), make_denied_record(1, -(10**8))],
        "offset_no",
    ) == [(1,), (5,), (6,)]


def test_burst_is_emitted_for_open_window_and_updated_by_late_data(spark, feed, folder):
    monitor = BurstAlerts(spark, folder, min_lines=2)
    columns = ("window_start", "n_lines")
    assert feed(
        monitor,
        [
            make_denied_record(0, 0),
            make_denied_record(1, 599),
            make_denied_record(2, 600),
            make_denied_record(3, 300_000),
        ],
        *columns,
    ) == [(NOON, 2)]
    assert feed(
        monitor,
        [
            make_denied_record(1, 599),
            make_denied_record(4, 1),
            make_denied_record(5, 601),
        ],
        *columns,
    ) == [(NOON, 3), (at(600), 2)]


@pytest.mark.parametrize(
    ("name", "n_rows"), [("bursts", 1), ("floods", 5), ("failures", 20)]
)
def test_far_future_timestamp_does_not_suppress_alerts(
    spark, feed, folder, name, n_rows
):
    monitor = ALERTS[name][0](spark, folder)
    assert feed(monitor, [make_denied_record(100, 7 * 366 * 86_400)], "dst_ip") == []
    attack = [
        failure(50, 30),
        *(
            make_denied_record(offset, offset, source=f"10.0.0.{offset}")
            for offset in range(2, 22)
        ),
    ]
    attack += [make_denied_record(offset, 0) for offset in range(60, 80)]
    assert len(feed(monitor, attack, "dst_ip")) == n_rows


@pytest.mark.parametrize("kind", [BurstAlerts, FloodAlerts, CorrelatedFailures])
def test_alert_query_is_stateless_and_rewrites_only_affected_partitions(
    spark, tmp_path, folder, kind
):
    monitor = kind(spark, folder, redelivers=False)
    files = []
    for day in range(2):
        attack = [
            make_denied_record(day * 100 + i, day * 86_400, source=f"10.0.0.{i}")
            for i in range(20)
        ]
        deliver_records(
            tmp_path / "broker", [*attack, failure(day * 100 + 50, day * 86_400)]
        )
        query = monitor.start(FolderBroker(str(tmp_path / "broker")).stream(spark))
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
        files.append(set(monitor.table.read().inputFiles()))
    assert set() < files[0] < files[1]


def age_of(seconds):
    return datetime.now(timezone.utc) - at(seconds).replace(tzinfo=timezone.utc)


@pytest.mark.parametrize(
    ("kind", "threshold", "n_alerts"),
    [(BurstAlerts, {"min_lines": 1}, 1), (FloodAlerts, {"min_sources": 1}, 5)],
)
def test_expired_day_is_purged_and_not_restored_by_late_data(
    spark, feed, folder, kind, threshold, n_alerts
):
    monitor = kind(spark, folder, keep=age_of(0), **threshold)
    initial_alerts = feed(
        monitor,
        [make_denied_record(0, 0), make_denied_record(1, 86_400)],
        "window_start",
    )
    assert len(initial_alerts) == 2 * n_alerts
    monitor.keep = age_of(86_400)
    assert (
        feed(monitor, [make_denied_record(2, 0)], "window_start")
        == initial_alerts[n_alerts:]
    )
    assert len(list(Path(folder).glob("evidence/part=*/write=*"))) == 1


def test_failure_after_midnight_correlates_with_block_from_expired_day(
    spark, feed, folder
):
    monitor = CorrelatedFailures(spark, folder, keep=age_of(0))
    midnight = 43_200
    columns = ("offset_no", "block_offset")
    assert feed(
        monitor,
        [make_denied_record(0, midnight - 20), failure(1, midnight - 1)],
        *columns,
    ) == [(1, 0)]
    monitor.keep = age_of(86_400)
    assert feed(
        monitor, [failure(2, midnight), failure(3, midnight - 2)], *columns
    ) == [(2, 0)]


def test_zero_alert_retention_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="kept"):
        BurstAlerts(spark, folder, keep=timedelta(0))


def test_deduplication_state_expires_only_after_configured_horizon(spark, feed, folder):
    bounded_monitor = DeduplicatedRecords(
        spark, f"{folder}/brief", horizon=timedelta(milliseconds=1)
    )
    unbounded_monitor = DeduplicatedRecords(spark, f"{folder}/lasting", horizon=None)
    for offset in (0, 1, 2, 0):
        rows = feed(bounded_monitor, [make_denied_record(offset, 0)], "offset_no")
    assert rows == [(0,), (0,), (1,), (2,)]
    assert feed(unbounded_monitor, [], "offset_no") == [(0,), (1,), (2,)]


def test_flood_alert_counts_distinct_sources_per_window(spark, feed, folder):
    monitor = FloodAlerts(spark, folder, min_sources=2)
    columns = ("window_start", "n_sources", "n_lines")
    assert (
        feed(
            monitor, [make_denied_record(0, 480), make_denied_record(1, 481)], *columns
        )
        == []
    )
    second_batch = [
        make_denied_record(1, 481),
        make_denied_record(2, 482),
        make_denied_record(3, 119, source="10.0.0.2"),
    ]
    assert feed(monitor, second_batch, *columns) == [(NOON, 2, 4)]


def test_failures_correlate_with_blocks_in_any_arrival_order(spark, feed, folder):
    monitor = CorrelatedFailures(spark, folder)
    columns = ("offset_no", "block_offset")
    assert feed(monitor, [failure(0, 60), make_denied_record(1, 1000)], *columns) == [
        (0, None)
    ]
    second_batch = [
        failure(0, 60),
        make_denied_record(2, -1),
        make_denied_record(3, 0),
        make_denied_record(4, 60),
        failure(5, 1030),
        failure(6, 999),
    ]
    assert feed(monitor, second_batch, *columns) == [(0, 3), (0, 4), (5, 1), (6, None)]


def test_late_record_merges_two_sessions_across_midnight(spark, feed, folder):
    monitor = DeniedSessions(spark, folder)
    columns = ("first_denied", "n_lines", "n_servers")
    midnight = 12 * 3600
    first_batch = [
        make_denied_record(0, midnight - 300),
        make_denied_record(1, midnight + 300),
        make_denied_record(2, midnight + 601),
    ]
    assert len(feed(monitor, first_batch, *columns)) == 3
    merged = feed(
        monitor,
        [make_denied_record(3, midnight, server="10.9.0.2"), first_batch[0]],
        *columns,
    )
    assert merged == [(at(midnight - 300), 3, 2), (at(midnight + 601), 1, 1)]


def test_only_partitions_of_affected_sessions_are_rewritten(spark, feed, folder):
    monitor = DeniedSessions(spark, folder)
    feed(
        monitor,
        [
            *(make_denied_record(offset, offset * 300) for offset in range(1, 40)),
            make_denied_record(40, 86_400),
        ],
        "n_lines",
    )
    long_session_partition, next_day_partition = monitor.table.partitions()
    files = monitor.table.read([next_day_partition]).inputFiles()
    assert feed(monitor, [make_denied_record(0, 0)], "first_denied", "n_lines") == [
        (NOON, 40),
        (at(86_400), 1),
    ]
    assert monitor.table.partitions() == [long_session_partition, next_day_partition]
    assert monitor.table.read([next_day_partition]).inputFiles() == files


def test_late_records_update_past_hourly_totals(spark, feed, folder):
    monitor = HourlyTotals(spark, folder)
    columns = ("hour_start", "n_lines", "sent_bytes")
    next_year = 366 * 86_400
    feed(
        monitor, [make_denied_record(0, 0), make_denied_record(1, next_year)], *columns
    )
    assert feed(
        monitor, [make_denied_record(0, 0), make_denied_record(2, 3599)], *columns
    ) == [(NOON, 2, 10.0), (at(next_year), 1, 5.0)]


def test_late_record_is_counted_without_overwriting_last_message(spark, feed, folder):
    monitor = SenderStatus(spark, folder)
    columns = ("n_lines", "first_seen", "last_message")
    feed(monitor, [record(0, line("new"))], *columns)
    assert feed(monitor, [record(1, line("old"), at(-1))], *columns) == [
        (2, at(-1), line("new"))
    ]


def test_top_destinations_sketch_respects_size_and_error_bounds(spark, feed, folder):
    monitor = TopDestinations(spark, folder, counters=9, min_share=0)
    rng = random.Random(4)
    servers = sorted(f"10.9.0.{int(rng.paretovariate(0.6)) % 250}" for _ in range(900))
    servers = servers[::2] + servers[1::2]
    for start in (0, 300, 600):
        batch = [
            make_denied_record(offset, 0, server=servers[offset])
            for offset in range(start, start + 300)
        ]
        rows = feed(monitor, batch, "dst_ip", "estimated_lines", "n_total")
        assert len(rows) <= 9 and {n_total for _, _, n_total in rows} == {start + 300}
    estimates = {server: estimate for server, estimate, _ in rows}
    for server, count in Counter(servers).items():
        assert count - 900 / 10 <= estimates.get(server, 0) <= count


def test_heavy_hitters_include_all_frequent_and_no_rare_destinations(spark, medium_dir):
    destinations = run_sql(
        f"SELECT {text('dstIp')} AS dst_ip FROM {SYSLOG_ENTRIES} WHERE dst_ip IS NOT NULL",
        medium_dir,
    )
    counts = Counter(destinations["dst_ip"].to_pylist())
    total = destinations.num_rows
    rows = collect_rows(approx_heavy_destinations(spark, medium_dir))
    assert {row["dst_ip"] for row in rows} >= {
        server for server, count in counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert row["n_total"] == total and counts[row["dst_ip"]] >= 0.004 * total
        assert abs(row["estimated_lines"] - counts[row["dst_ip"]]) <= 0.001 * total

"""Tests for streaming ingestion: argument validation, restarts, replays and starting offsets."""

import gzip
import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from logweir.sources.broker import FolderBroker
from logweir.sources.logfiles import read_lines
from logweir.sources.positions import OffsetStore
from logweir.sources.store import LogStore, Quarantine
from logweir.streaming import ingest, runner
from logweir.streaming.group import ingest_in_group
from tests.builders import NOON, deliver_records, line, record
from tests.compare import plain, collect_rows, collect_sorted_values


@pytest.fixture
def pauses(monkeypatch):
    """Record restart delays instead of sleeping."""
    delays = []
    monkeypatch.setattr(runner, "sleep", delays.append)
    return delays


def run(spark, base_dir, **options):
    store_dir = str(base_dir / "store")
    ingest.ingest_stream(
        spark,
        str(base_dir / "broker"),
        store_dir,
        str(base_dir / "progress"),
        **options,
    )
    return LogStore(spark, store_dir).read()


@pytest.mark.parametrize("missing", ["source", "store", "progress"])
@pytest.mark.parametrize("nothing", [None, ""])
def test_rejects_missing_arguments(spark, tmp_path, missing, nothing):
    arguments = {name: str(tmp_path / name) for name in ("source", "store", "progress")}
    with pytest.raises(ValueError, match=missing):
        ingest.ingest_stream(spark, **arguments | {missing: nothing})


@pytest.mark.parametrize(
    "prefix", ["", None, "Syslog", "sys.log", "sys log", "syslog\n", "süslog"]
)
def test_rejects_invalid_prefixes(spark, tmp_path, prefix):
    with pytest.raises(ValueError, match="prefix"):
        run(spark, tmp_path, prefix=prefix)


def test_crash_after_write_restarts_without_duplicates(
    spark, tmp_path, monkeypatch, pauses
):
    original_append, batch_ids = LogStore.append, []

    def crash_after_first_append(store, rows, batch):
        original_append(store, rows, batch)
        batch_ids.append(batch.number)
        if len(batch_ids) == 1:
            raise RuntimeError("lost before the progress was saved")

    monkeypatch.setattr(LogStore, "append", crash_after_first_append)
    deliver_records(
        tmp_path / "broker", [record(0, line()), record(1, "junk"), record(2, line())]
    )
    assert collect_sorted_values(run(spark, tmp_path, prefix="lab"), "offset_no") == [
        0,
        2,
    ]
    deliver_records(
        tmp_path / "broker",
        [record(2, line()), record(3, line(), NOON - timedelta(days=400))],
    )
    stored = run(spark, tmp_path, prefix="lab")
    assert collect_sorted_values(stored, "index_name") == [
        "lab-2023-01-26",
        "lab-2024-03-01",
        "lab-2024-03-01",
    ]
    assert collect_sorted_values(run(spark, tmp_path, prefix="lab"), "offset_no") == [
        0,
        2,
        3,
    ]
    assert (batch_ids, pauses) == ([0, 0, 1], [10])


def test_persistent_failure_stops_job_after_three_restarts(spark, tmp_path, pauses):
    def fail_batch(*_):
        raise RuntimeError("the disk is full")

    deliver_records(tmp_path / "broker", [record(0, line())])
    records = FolderBroker(str(tmp_path / "broker")).stream(spark)
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        runner.run_with_restarts(
            lambda: runner.start_stream(records, fail_batch, str(tmp_path / "progress"))
        )
    assert pauses == [10, 10, 10]


def test_starting_offsets_stay_fixed_across_restarts(spark, tmp_path):
    before_submit = NOON - timedelta(seconds=1)
    timestamps = [before_submit, NOON, before_submit]
    deliver_records(
        tmp_path / "broker",
        [
            record(offset, line(), timestamp)
            for offset, timestamp in enumerate(timestamps)
        ],
    )
    deliver_records(
        tmp_path / "broker", [record(10, line(), before_submit, partition=1)]
    )
    assert collect_sorted_values(
        run(spark, tmp_path, submit_time=NOON), "offset_no"
    ) == [1, 2]
    deliver_records(
        tmp_path / "broker",
        [
            record(11, line(), before_submit, partition=1),
            record(20, line(), before_submit, partition=2),
        ],
    )
    restart_time = NOON + timedelta(days=1)
    assert collect_sorted_values(
        run(spark, tmp_path, submit_time=restart_time), "offset_no"
    ) == [1, 2, 11, 20]


def test_backfill_rerun_loads_only_new_files_regardless_of_mtime(spark, tmp_path):
    log_dir = tmp_path / "logs"
    store_dir = str(tmp_path / "store")
    (log_dir / "relay").mkdir(parents=True)
    # The invalid UTF-8 byte in the last line is synthetic test data.
    (log_dir / "relay" / "a.log").write_bytes(
        f"{line('a')}\r\n{line('a')}\r\njunk\n{line('b')}".encode() + b"\xff"
    )
    ingest.backfill_files(spark, str(log_dir), store_dir)
    (log_dir / "b.log.gz").write_bytes(gzip.compress(f"{line('c')}\n\n".encode()))
    os.utime(log_dir / "b.log.gz", (10**9, 10**9))
    for _ in range(2):
        ingest.backfill_files(spark, str(log_dir), store_dir)
    assert collect_sorted_values(LogStore(spark, store_dir).read(), "message") == [
        line(text) for text in ("a", "a", "b�", "c")
    ]
    quarantined = collect_rows(
        Quarantine(spark, f"{store_dir}/_quarantine").read().orderBy("file_name")
    )
    assert quarantined == [
        {"file_name": "a.log", "line_text": "junk", "reason": "bad_header"},
        {"file_name": "b.log.gz", "line_text": "", "reason": "blank"},
    ]


def test_mixed_format_files_are_loaded_once_across_restarts(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    store_dir, quarantine_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("store", "quarantine", "progress")
    )
    file_contents = [
        f"{line()}\njunk\n",
        "10.0.0.1|<34>Feb  5 17:32:18 gw up\n10.0.0.1|<34>1 - - - - - -\n",
    ]
    for i, text in enumerate(file_contents):
        (log_dir / f"{i}.log").write_text(text)
        ingest.ingest_mixed_formats(
            read_lines(spark, str(log_dir), streaming=True),
            store_dir,
            quarantine_dir,
            checkpoint_dir,
            2024,
        )
    stored = sorted(
        (row["line_form"], row["index_name"])
        for row in collect_rows(LogStore(spark, store_dir).read())
    )
    assert stored == [
        ("full", "syslog-undated"),
        ("old", "syslog-2024-02-05"),
        ("plain", "syslog-2024-03-01"),
    ]
    assert collect_sorted_values(
        Quarantine(spark, quarantine_dir).read(), "line_text"
    ) == ["junk"]


def test_ingest_uses_no_python_udfs_and_batch_limit_drops_no_records(spark, tmp_path):
    for offset in range(3):
        deliver_records(tmp_path / "broker", [record(offset, line())])
    broker = FolderBroker(str(tmp_path / "broker"), batch_records=1)
    store = LogStore(spark, str(tmp_path / "store"))
    query = ingest.start_ingest(broker, store, str(tmp_path / "progress"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert collect_sorted_values(store.read(), "offset_no") == [0, 1, 2]
    plan = query._jsq.explainInternal(False)
    assert "Deduplicate" in plan and "Arrow" not in plan and "Python" not in plan


def test_ingests_all_formats_into_one_store_and_quarantines_unparseable_lines(
    spark, tmp_path
):
    lines = [
        line("a=1 b=2 [b two] [c 3.5]"),
        '10.0.0.1|<13>1 - h.example app - - [x k="v"] {"x.k": 7, "on": true, "no": null, "text": "[d 1]"}',
        "10.0.0.1|<34>Dec 31 23:59:59 gw sshd: [k 5]",
        "junk",
    ]
    deliver_records(
        tmp_path / "broker",
        [
            record(offset, text, datetime(2025, 1, 1))
            for offset, text in enumerate(lines)
        ],
    )
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    rows = collect_rows(
        run(spark, tmp_path, all_formats=True, quarantine=quarantine).orderBy(
            "offset_no"
        )
    )
    assert [
        (row["line_form"], row["event_time"], plain(row["properties"])) for row in rows
    ] == [
        ("plain", NOON, {"a": 1, "b": "two", "c": 3.5}),
        ("full", None, {"x.k": 7, "on": "true", "text": "[d 1]"}),
        ("old", datetime(2024, 12, 31, 23, 59, 59), {"k": 5}),
    ]
    assert collect_sorted_values(quarantine.read(), "record_value") == [b"junk"]


def test_failover_between_write_and_offset_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def run_job(job_name, partitions):
        ingest_in_group(
            spark, *dirs, str(tmp_path / job_name), "auditors", job_name, partitions
        )

    dirs = [str(tmp_path / name) for name in ("broker", "store", "positions")]
    deliver_records(
        tmp_path / "broker", [record(0, line()), record(10, line(), partition=1)]
    )
    run_job("one", [0])
    with monkeypatch.context() as patch:
        patch.setattr(OffsetStore, "commit", lambda *_: None)
        run_job("other", [1])
    assert OffsetStore(spark, dirs[2]).offsets("auditors", "syslog") == {0: 1}
    deliver_records(
        tmp_path / "broker",
        [
            record(0, line()),
            record(11, line(), partition=1),
            record(12, "junk", partition=1),
        ],
    )
    run_job("one", [0, 1])
    job_by_offset = {
        row["offset_no"]: row["stored_by"]
        for row in collect_rows(LogStore(spark, dirs[1]).read())
    }
    assert (
        job_by_offset == {0: "one", 10: "other", 11: "one"}
        and LogStore(spark, dirs[1]).read().count() == 3
    )
    assert OffsetStore(spark, dirs[2]).offsets("auditors", "syslog") == {0: 1, 1: 13}

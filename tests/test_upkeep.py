"""Tests for idempotency and crash recovery of jobs that modify a store. All personal names are fictional."""

import re
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logweir.operators import loading, upkeep
from logweir.operators.parse import decode_value, reject_lines
from logweir.plans.upkeep import compact_store
from logweir.schema import COMMIT_SCHEMA, RECORD_SCHEMA
from logweir.sources.broker import FolderBroker
from logweir.sources.datasets import read_table
from logweir.sources.files import FileSystem
from logweir.sources.positions import OffsetStore
from logweir.sources.store import LogStore, Quarantine, write_logs
from tests.builders import (
    NOON,
    deliver_records,
    make_entries_df,
    make_entry,
    make_df,
    line,
    make_lines_df,
    record,
)
from tests.compare import (
    assert_results_equal,
    plain,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

TODAY = date(2024, 3, 8)


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def store(spark, tmp_path):
    entries = [
        make_entry(1, message=line("mail for ann.lee")),
        make_entry(
            2,
            {"n": "kept"},
            message=line('{"n": 1, "took": 1.5e3, "tags": ["a"], "ok": true}'),
        ),
        make_entry(3, message=line("mail for ann.lee"), index_name="syslog-2024-03-02"),
        make_entry(4, index_name="audit-2024-02-01", event_time=datetime(2024, 2, 1)),
    ]
    return write_logs(make_entries_df(spark, entries), str(tmp_path / "store"))


@pytest.fixture
def empty_store(spark, tmp_path):
    return LogStore(spark, str(tmp_path / "store"))


def assert_store_unchanged(store, job):
    files_before = sorted(store.read().inputFiles())
    job()
    assert sorted(store.read().inputFiles()) == files_before


def test_retention_defaults_to_dry_run_and_deletes_on_request(spark, store):
    dry_run_df = upkeep.apply_retention(store, TODAY)
    assert collect_sorted_values(dry_run_df.filter("expired"), "index_name") == [
        "syslog-2024-03-01"
    ]
    assert store.read().count() == 4
    upkeep.apply_retention(store, TODAY, dry_run=False)
    assert_store_unchanged(
        store, lambda: upkeep.apply_retention(store, TODAY, dry_run=False)
    )
    store.append(make_entries_df(spark, [make_entry(5)]))
    assert collect_sorted_values(store.read(), "doc_id") == [3, 4, 5]


def test_reindex_recovers_from_crash_and_changes_only_index_name(store, monkeypatch):
    before = store.read().drop("index_name").toArrow()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "publish_text", stop)
        upkeep.reindex_by_event_day(store)
    assert collect_sorted_values(upkeep.reindex_by_event_day(store), "doc_id") == [3]
    assert store.indices() == ["audit-2024-02-01", "syslog-2024-03-01"]
    assert_results_equal(store.read().drop("index_name"), before)
    assert_store_unchanged(store, lambda: upkeep.reindex_by_event_day(store))


def test_removes_duplicates_across_indices(store):
    upkeep.remove_duplicates(store)
    assert collect_sorted_values(store.read(), "doc_id") == [1, 2, 4]
    assert_store_unchanged(store, lambda: upkeep.remove_duplicates(store))


def test_upgrade_adds_typed_properties_and_preserves_existing_values(store):
    upkeep.upgrade_properties(store)
    (row,) = collect_rows(store.read().filter("doc_id = 2"))
    assert plain(row["properties"]) == {
        "n": "kept",
        "took": 1500.0,
        "tags": '["a"]',
        "ok": "true",
    }
    assert_store_unchanged(store, lambda: upkeep.upgrade_properties(store))


def test_erased_entries_are_physically_deleted(spark, store):
    requests_df = make_df(spark, [(" Ann.Lee",)], "user_name string")
    upkeep.erase_subjects(store, requests_df)
    files = Path(store.path).rglob("*.parquet")
    assert sorted(
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ) == [2, 4]
    assert_store_unchanged(store, lambda: upkeep.erase_subjects(store, requests_df))


@pytest.mark.parametrize("job", ["erase", "expire"])
def test_deletion_raises_until_files_from_previous_run_are_removed(
    spark, store, tmp_path, job
):
    previous_run_store = LogStore(
        spark, str(shutil.copytree(store.path, tmp_path / "inherited"))
    )

    def run_job():
        if job == "erase":
            upkeep.erase_subjects(
                previous_run_store, make_df(spark, [("ann.lee",)], "user_name string")
            )
        else:
            upkeep.apply_retention(previous_run_store, TODAY, dry_run=False)

    for _ in range(2):
        with pytest.raises(upkeep.IncompleteDeletionError) as exc_info:
            run_job()
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    run_job()
    assert (
        collect_sorted_values(spark.read.parquet(previous_run_store.path), "doc_id")
        == {"erase": [2, 4], "expire": [3, 4]}[job]
    )


def test_compaction_preserves_data_and_skips_open_indices(spark, awkward_dir):
    report = compact_store(spark, awkward_dir).toArrow()
    expected_sql = """
        SELECT index_name, count(*) AS n_entries, count(DISTINCT source_ip) AS n_senders,
            min(doc_id) AS first_id, max(doc_id) AS last_id
        FROM log_entries GROUP BY ALL
    """
    assert_results_equal(
        report.drop_columns(["closed", "files_before", "files_after"]),
        run_sql(expected_sql, awkward_dir),
    )
    open_indices = {
        "syslog-2024-03-10",
        "syslog-2024-02-30",
        "syslog",
        "_hidden.1",
        "007",
        "",
    }
    for row in collect_rows(report):
        assert row["closed"] == (row["index_name"] not in open_indices)
        assert row["files_before"] >= 4
        assert row["files_after"] == (1 if row["closed"] else row["files_before"])


def test_large_index_is_compacted_into_multiple_files(spark, empty_store):
    empty_store.append(
        make_entries_df(
            spark, [make_entry(doc_id) for doc_id in range(600)]
        ).repartition(30)
    )
    ((_, n_bytes),) = empty_store.usage().values()
    upkeep.compact(empty_store, TODAY, target_bytes=n_bytes // 6 + 1)
    assert 1 < len(empty_store.read().inputFiles()) <= 6
    assert collect_sorted_values(empty_store.read(), "doc_id") == list(range(600))


def test_compaction_tasks_do_not_exceed_target_size(spark, empty_store):
    index_names = [
        f"site{i}-2024-03-01" for i in range(3 * spark.sparkContext.defaultParallelism)
    ]
    for batch_no in range(2):
        entries = [
            make_entry(2 * i + batch_no, index_name=name)
            for i, name in enumerate(index_names)
        ]
        empty_store.append(make_entries_df(spark, entries))
    bytes_by_index = {
        name: n_bytes for name, (_, n_bytes) in empty_store.usage().items()
    }
    target_bytes = 2 * max(bytes_by_index.values())
    bytes_by_task = Counter()
    upkeep.compact(empty_store, TODAY, target_bytes)
    files = [
        re.search(r"index_name=([^/]+)/.*/part-(\d+)", path).groups()
        for path in empty_store.read().inputFiles()
    ]
    for name, task in files:
        bytes_by_task[task] += bytes_by_index[name]
    assert max(bytes_by_task.values()) <= target_bytes
    assert sorted(name for name, _ in files) == sorted(index_names)
    assert collect_sorted_values(empty_store.read(), "doc_id") == list(
        range(2 * len(index_names))
    )


def test_batch_retry_after_crash_creates_no_duplicates(
    spark, empty_store, tmp_path, monkeypatch
):
    def run_batch(n_records):
        deliver_records(
            tmp_path / "broker", [record(offset, line()) for offset in range(n_records)]
        )
        return loading.ingest_batch(
            FolderBroker(str(tmp_path / "broker")), empty_store, offset_store, "nightly"
        )

    offset_store = OffsetStore(spark, str(tmp_path / "positions"))
    offset_store.append(
        make_df(
            spark,
            [(group, "syslog", 0, 1, NOON) for group in ("nightly", "other")],
            COMMIT_SCHEMA,
        )
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(offset_store, "commit", stop)
        run_batch(3)
    assert collect_sorted_values(run_batch(5), "n_read") == [4]
    assert run_batch(5).isEmpty()
    assert collect_sorted_values(empty_store.read(), "offset_no") == [1, 2, 3, 4]
    assert {
        row["group_name"]: row["next_offset"]
        for row in collect_rows(offset_store.read())
    } == {"nightly": 5, "other": 1}


def test_merge_inserts_missing_occurrences_and_is_idempotent(spark, empty_store):
    loading.merge_lines(
        make_lines_df(spark, [line("a"), line("b"), line("b")]), empty_store
    )
    archive_df = make_lines_df(spark, [line("a")] * 25_001 + [line("b"), "junk"])
    assert loading.merge_lines(archive_df, empty_store).count() == 25_000
    assert loading.merge_lines(archive_df, empty_store).isEmpty()
    assert collect_sorted_values(
        empty_store.read().groupBy("message").count(), "count"
    ) == [2, 25_001]


def test_strict_load_rerun_adds_only_repaired_files(spark, empty_store):
    def load(last_line):
        rows = [("good", 1, line("a")), ("bad", 1, line("b")), ("bad", 2, last_line)]
        loading.load_strict(
            make_df(spark, rows, "file_name string, line_no bigint, line_text string"),
            empty_store,
        )
        return collect_sorted_values(empty_store.read(), "file_name")

    assert load(line().replace("<13>", "<200>")) == ["good"]
    assert load(line()) == ["bad", "bad", "good"]


def test_import_is_idempotent(spark, empty_store, tmp_path, awkward_dir):
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    dump_df = read_table(spark, awkward_dir, "dumped_documents")
    for _ in range(2):
        loading.import_documents(dump_df, empty_store, quarantine)
    keys = collect_sorted_values(empty_store.read(), "doc_key") + collect_sorted_values(
        quarantine.read(), "doc_key"
    )
    assert sorted(keys) == collect_sorted_values(dump_df.distinct(), "doc_key")
    assert quarantine.read().select(*dump_df.columns).subtract(dump_df).isEmpty()


def test_quarantine_recovery_retry_after_crash_creates_no_duplicates(
    spark, empty_store, tmp_path, monkeypatch
):
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    records = [record(0, "10.0.0.1|<34>Feb  5 17:32:18 gw sshd: up"), record(1, "junk")]
    quarantine.append(
        reject_lines(decode_value(make_df(spark, records, RECORD_SCHEMA)))
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(quarantine, "rewrite", stop)
        loading.recover_quarantined(quarantine, empty_store, 2024)
    loading.recover_quarantined(quarantine, empty_store, 2024)
    assert (
        collect_sorted_values(empty_store.read(), "offset_no"),
        collect_sorted_values(quarantine.read(), "offset_no"),
    ) == ([0], [1])

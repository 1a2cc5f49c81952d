"""Tests for the log store: atomic writes, batch replays, partition pruning and safe file deletion."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from logweir import workspace
from logweir.operators.search import filter_time
from logweir.schema import ENTRY_FIELDS
from logweir.sources.files import FileSystem
from logweir.sources.store import LogStore, read_logs, add_daily_index_name, write_logs
from logweir.sources.table import BatchId, ConflictError, ParquetTable
from tests.builders import make_entries_df, make_entry
from tests.compare import physical_plan, collect_rows, collect_sorted_values

INDICES = [
    "syslog-2024-03-01",
    "syslog-2024-03-02",
    "syslog_dmz-2024-03-01",
    "audit-2024-03-01",
]


@pytest.fixture
def store(spark, tmp_path):
    entries = [
        make_entry(doc_id, index_name=name) for doc_id, name in enumerate(INDICES)
    ]
    return write_logs(make_entries_df(spark, entries), str(tmp_path / "store"))


def test_new_store_is_empty_with_entry_schema(spark, tmp_path):
    empty_df = LogStore(spark, str(tmp_path)).read()
    assert empty_df.columns == ["index_name", *ENTRY_FIELDS]
    assert empty_df.isEmpty()


def test_index_pattern_reads_only_files_of_matching_indices(spark, store):
    assert collect_sorted_values(read_logs(spark, store.path), "doc_id") == [0, 1, 2]
    (file,) = read_logs(spark, store.path, "syslog_*").inputFiles()
    assert "syslog_dmz" in file
    assert store.indices("syslog.2024*") == store.indices("Syslog*") == []


def test_time_filter_prunes_indices_partitioned_by_event_day(store):
    day_df = filter_time(
        store.read(),
        datetime(2024, 3, 1),
        datetime(2024, 3, 1, 23),
        filed_by_event_day=True,
    )
    plan = physical_plan(day_df)
    assert "PartitionFilters" in plan and "GreaterThanOrEqual(event_time" in plan
    assert collect_sorted_values(day_df, "doc_id") == [0, 2, 3]


def test_entries_are_routed_by_utc_day(spark):
    entries_df = make_entries_df(
        spark,
        [
            make_entry(1, event_time=datetime(2024, 3, 2)),
            make_entry(2, event_time=None),
        ],
    )
    assert collect_sorted_values(
        add_daily_index_name(entries_df, "lab_1"), "index_name"
    ) == ["lab_1-2024-03-02", "lab_1-undated"]


def test_batch_append_is_idempotent_per_writer(spark, store):
    new_df = make_entries_df(spark, [make_entry(9)])
    for batch_id in (BatchId("a", 0), BatchId("a", 0), BatchId("b", 0)):
        store.append(new_df, batch_id)
    assert collect_sorted_values(store.read(), "doc_id") == [0, 1, 2, 3, 9, 9]


def test_failed_rewrite_leaves_store_unchanged(store):
    def fail_midway(existing_df):
        return existing_df.filter(F.assert_true(F.col("doc_id") != 1).isNull())

    with pytest.raises(SparkRuntimeException):
        store.rewrite(INDICES, fail_midway)
    assert collect_sorted_values(store.read(), "doc_id") == [0, 1, 2, 3]
    assert len(store.unfinished_folders()) == 1


def test_rewrite_preserves_concurrent_append(spark, store):
    def filter_with_concurrent_append(existing_df):
        store.append(make_entries_df(spark, [make_entry(9)]))
        return existing_df.filter("doc_id > 0")

    store.rewrite(INDICES, filter_with_concurrent_append)
    assert collect_sorted_values(store.read(), "doc_id") == [1, 2, 3, 9]


def test_rewrite_raises_conflict_on_concurrent_drop(spark, store):
    def replace_with_concurrent_drop(_):
        store.drop(INDICES[:1])
        return make_entries_df(spark, [make_entry(9)])

    with pytest.raises(ConflictError):
        store.rewrite(INDICES, replace_with_concurrent_drop)
    assert collect_sorted_values(store.read(), "doc_id") == [1, 2, 3]


def test_concurrent_appends_support_schema_evolution(spark, store):
    def append(writer_id):
        store.append(
            make_entries_df(spark, [make_entry(writer_id)]).withColumn(
                f"c{writer_id}", F.lit(1)
            ),
            BatchId(str(writer_id), 0),
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(4, 8)))
    assert collect_sorted_values(store.read(), "doc_id") == list(range(8))
    assert sorted(store.read().columns[-4:]) == ["c4", "c5", "c6", "c7"]


def test_uncommitted_write_is_not_visible(spark, store, monkeypatch):
    original_move = FileSystem.move

    def fail_on_commit(fs, source, target):
        if "/done." in target:
            raise InterruptedError
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", fail_on_commit)
        store.append(make_entries_df(spark, [make_entry(9)]), BatchId("a", 0))
    assert collect_sorted_values(store.read(), "doc_id") == [0, 1, 2, 3]
    store.append(make_entries_df(spark, [make_entry(9)]), BatchId("a", 0))
    assert collect_sorted_values(store.read(), "doc_id") == [0, 1, 2, 3, 9]
    assert len(store.unfinished_folders()) == 2


def test_markers_are_cleaned_up_and_replay_of_expired_batch_is_skipped(spark, store):
    for batch_no in range(4):
        store.append(make_entries_df(spark, [make_entry(9)]), BatchId("a", batch_no))
        store.drop(INDICES[:1])
    store.append(make_entries_df(spark, [make_entry(9)]), BatchId("a", 3))
    assert len(list(Path(store.path, "_markers").iterdir())) == 1
    assert store.indices() == sorted(INDICES[1:])
    assert collect_sorted_values(spark.read.parquet(store.path), "doc_id") == [1, 2, 3]


def test_append_file_listing_does_not_grow_with_write_count(spark, store, monkeypatch):
    original_find, listed_paths = FileSystem.find, []
    monkeypatch.setattr(
        FileSystem,
        "find",
        lambda fs, pattern: listed_paths.extend(paths := original_find(fs, pattern))
        or paths,
    )
    store.append(make_entries_df(spark, [make_entry(8)]))
    baseline_count = len(listed_paths)
    for write_id in range(20_000):
        Path(store.path, f"index_name={INDICES[0]}", f"write={write_id}").mkdir()
    store.append(make_entries_df(spark, [make_entry(9)]))
    assert len(listed_paths) == 2 * baseline_count


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    new_df = make_entries_df(spark, [make_entry(9)])
    store.append(new_df.withColumn("weight", F.lit(10)))
    assert collect_sorted_values(store.read().filter(F.isnull("weight")), "doc_id") == [
        0,
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="weight"):
        store.append(new_df.withColumn("weight", F.lit("ten")))


@pytest.mark.parametrize("limit", [0, workspace.BROADCAST_LIMIT_BYTES])
def test_upsert_and_delete_rewrite_only_affected_indices(
    spark, store, monkeypatch, limit
):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", limit)
    unaffected_files = store.read(INDICES[3:]).inputFiles()
    store.upsert(
        make_entries_df(
            spark,
            [
                make_entry(0, index_name=INDICES[1]),
                make_entry(9, index_name=INDICES[1]),
            ],
        )
    )
    store.delete(make_entries_df(spark, [make_entry(2, index_name=INDICES[2])]))
    actual = sorted(
        (row["doc_id"], row["index_name"]) for row in collect_rows(store.read())
    )
    assert actual == [
        (0, INDICES[1]),
        (1, INDICES[1]),
        (3, INDICES[3]),
        (9, INDICES[1]),
    ]
    assert store.read(INDICES[3:]).inputFiles() == unaffected_files


def test_drop_deletes_files_written_by_current_run(store):
    store.drop(INDICES[:1])
    assert not list(Path(store.path).glob(f"*={INDICES[0]}/*"))
    store.drop(INDICES[1:])
    assert not list(Path(store.path).rglob("*.parquet"))
    assert store.retired_folders() == store.unfinished_folders() == []


def test_replaced_files_remain_readable_during_grace_period(spark, store):
    def open_table(grace_period):
        return ParquetTable(
            spark, store.path, "index_name", "index_name string", grace_period
        )

    snapshot_df = store.read()
    open_table(timedelta(hours=1)).drop(INDICES[:1])
    assert collect_sorted_values(snapshot_df, "doc_id") == [0, 1, 2, 3]
    open_table(timedelta(0)).drop(INDICES[1:2])
    assert store.retired_folders() == []


def test_files_from_previous_run_are_only_soft_deleted(spark, store, tmp_path):
    previous_run_store = LogStore(
        spark, str(shutil.copytree(store.path, tmp_path / "inherited"))
    )
    previous_run_store.drop(INDICES[:1])
    assert collect_sorted_values(previous_run_store.read(), "doc_id") == [1, 2, 3]
    (folder,) = previous_run_store.retired_folders()
    assert list(Path(folder).glob("*.parquet"))


def test_active_writer_deletes_own_folders_dropped_by_another_process(
    spark, store, monkeypatch
):
    with monkeypatch.context() as other_process:
        other_process.setattr("logweir.sources.files._RUN_KEY", b"another run")
        store.drop(INDICES[:2])
    assert len(store.retired_folders()) == 2
    store.append(make_entries_df(spark, [make_entry(9)]))
    assert collect_sorted_values(spark.read.parquet(store.path), "doc_id") == [2, 3, 9]


def test_drop_preserves_unmanaged_files(store):
    unmanaged_files = [
        Path(store.path, folder, "notes.txt")
        for folder in (".", f"index_name={INDICES[0]}", "_markers")
    ]
    for file in unmanaged_files:
        file.write_text("not the store's")
    store.drop(INDICES)
    assert all(file.exists() for file in unmanaged_files) and store.indices() == []


def test_paths_outside_owned_folder_cannot_be_deleted(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    owned_dir = f"{tmp_path}/{fs.new_name()}"
    fs.make_folder(owned_dir)
    for path in (
        str(tmp_path),
        f"{owned_dir}/..",
        f"{owned_dir}/../..",
        f"{owned_dir}x",
        "",
    ):
        assert not fs.remove_if_own(path)
    assert fs.remove_if_own(owned_dir)
    assert tmp_path.exists()

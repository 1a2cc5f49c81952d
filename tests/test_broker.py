"""Tests for broker addresses, connector options and publishing. Kafka is not started; its addresses are fake."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from logweir.operators.render import format_flows
from logweir.sources.broker import (
    FolderBroker,
    KafkaBroker,
    from_kafka,
    open_broker,
    publish_lines,
)
from logweir.sources.datasets import read_table
from logweir.sources.logfiles import read_lines
from logweir.streaming import runner
from logweir.streaming.relay import publish_continuously, relay_lines
from tests.builders import NOON, deliver_records, make_df, line, make_lines_df, record
from tests.compare import physical_plan, collect_rows, collect_sorted_values


def test_open_broker_uses_kafka_for_server_lists_and_folder_otherwise():
    assert open_broker("one:9092,two.example:9093") == KafkaBroker(
        "one:9092,two.example:9093"
    )
    assert open_broker("hdfs://name:8020/records") == FolderBroker(
        "hdfs://name:8020/records"
    )
    with pytest.raises(ValueError, match="missing"):
        open_broker("")


def test_kafka_starts_from_earliest_offset_or_timestamp(spark):
    broker = KafkaBroker("one:9092", {"maxOffsetsPerTrigger": "5"})
    expected = {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "logs",
        "maxOffsetsPerTrigger": "5",
    }
    assert (
        broker.source_options(spark, "logs").items()
        >= (expected | {"startingOffsets": "earliest"}).items()
    )
    timestamp_options = broker.source_options(spark, "logs", datetime(1970, 1, 2))
    assert timestamp_options["startingTimestamp"] == "86400000"
    assert timestamp_options["startingOffsetsByTimestampStrategy"] == "latest"
    assert "startingOffsets" not in timestamp_options


def test_kafka_default_batch_limit_and_min_partitions_scale_with_cores(spark):
    options = KafkaBroker("one:9092").source_options(spark, "logs")
    n_cores = spark.sparkContext.defaultParallelism
    assert (options["maxOffsetsPerTrigger"], options["minPartitions"]) == (
        str(500_000 * n_cores),
        str(n_cores),
    )


def test_kafka_applies_group_partitions_connector_options_and_starting_offsets(
    spark, monkeypatch
):
    broker = open_broker(
        "one:9092", {"kafka.security.protocol": "SSL"}, "auditors", [0, 2], 1000
    )
    options = broker.source_options(spark, "logs", starts={0: 7, 1: 9})
    expected = {
        "kafka.security.protocol": "SSL",
        "kafka.group.id": "auditors",
        "maxOffsetsPerTrigger": "1000",
    }
    assert options.items() >= expected.items() and "subscribe" not in options
    assert json.loads(options["assign"]) == {"logs": [0, 2]}
    assert json.loads(options["startingOffsets"]) == {"logs": {"0": 7, "2": -2}}
    monkeypatch.setattr(KafkaBroker, "list_partitions", lambda *_: range(2))
    whole_topic_options = KafkaBroker("one:9092").source_options(
        spark, "logs", starts={1: 9}
    )
    assert json.loads(whole_topic_options["startingOffsets"]) == {
        "logs": {"0": -2, "1": 9}
    }


def test_folder_broker_pushes_down_offset_filter(spark, tmp_path):
    deliver_records(
        tmp_path,
        [
            record(offset + 10 * partition, line(), partition=partition)
            for offset in range(3)
            for partition in range(2)
        ],
    )
    records = FolderBroker(str(tmp_path)).read(spark, starts={0: 2})
    assert collect_sorted_values(records, "offset_no") == [2, 10, 11, 12]
    assert "GreaterThanOrEqual(offset_no,2)" in physical_plan(records)


def test_kafka_publishes_with_leader_acks_linger_and_snappy():
    assert KafkaBroker("one:9092").sink_options("relay-1") == {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.client.id": "relay-1",
        "kafka.acks": "1",
        "kafka.linger.ms": "100",
        "kafka.compression.type": "snappy",
    }


def test_from_kafka_maps_rows_to_folder_broker_schema(spark, tmp_path):
    kafka_df = make_df(
        spark,
        [(None, b"x", "syslog", 3, 7, NOON, 0, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " timestampType int, headers array<struct<key:string,value:binary>>",
    )
    assert from_kafka(kafka_df).dtypes == FolderBroker(str(tmp_path)).read(spark).dtypes
    assert list(collect_rows(from_kafka(kafka_df))[0].values()) == [
        "syslog",
        3,
        7,
        NOON,
        0,
        None,
        b"x",
        None,
    ]


def test_republishing_assigns_new_offsets(spark, tmp_path):
    broker = FolderBroker(str(tmp_path / "broker"))
    for _ in range(2):
        publish_lines(
            make_lines_df(spark, ["ä", "b", "b"]), broker.folder, topic="logs"
        )
    records = collect_rows(broker.read(spark, "logs"))
    assert len({(row["partition_no"], row["offset_no"]) for row in records}) == 6
    assert {(row["record_key"], row["record_value"]) for row in records} == {
        (None, b"\xc3\xa4"),
        (None, b"b"),
    }
    assert broker.read(spark).isEmpty()


def test_relay_publishes_each_new_file_once(spark, tmp_path):
    log_dir = tmp_path / "logs"
    broker = FolderBroker(str(tmp_path / "broker"))
    log_dir.mkdir()
    for name in ("first", "second"):
        (log_dir / name).write_text(name)
        relay_lines(
            read_lines(spark, str(log_dir), streaming=True),
            broker,
            str(tmp_path / "progress"),
        )
    assert collect_sorted_values(broker.read(spark), "record_value") == [
        b"first",
        b"second",
    ]


def test_producer_publishes_each_flow_once_and_reports_failures(
    spark, tmp_path, small_dir, monkeypatch, caplog
):
    def append_and_publish():
        flows.write.mode("append").parquet(str(tmp_path / "flows"))
        publish_continuously(
            spark, str(tmp_path / "flows"), broker, str(tmp_path / "progress")
        )

    def fail_publish(*_):
        raise ConnectionError("no leader")

    flows = read_table(spark, small_dir, "traffic_flows")
    broker = FolderBroker(str(tmp_path / "broker"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no leader"
    ):
        patch.setattr(runner, "sleep", lambda _: None)
        patch.setattr(FolderBroker, "publish", fail_publish)
        append_and_publish()
    assert "batch 0 was not delivered" in caplog.text
    for _ in range(2):
        append_and_publish()
        assert broker.read(spark).count() == format_flows(flows).count()

"""Tests for document serialization and bulk export. Hosts and credentials are fake; no connections are opened."""

import http.client
import json
import math
from collections import Counter
from datetime import timedelta
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PythonException

from logweir.operators.documents import MEMBER_NAMES
from logweir.plans import ingest as ingest_plans
from logweir.plans.common_sql import ENTRIES, SYSLOG_ENTRIES
from logweir.plans.upkeep import export_documents
from logweir.sources.bulk import (
    BulkClient,
    DeliveryError,
    FolderCluster,
    HttpPost,
    parse_hosts,
)
from logweir.sources.search_cluster import (
    export_bulk,
    open_folder_cluster,
    read_accepted,
)
from logweir.sources.store import Quarantine
from logweir.streaming.ingest import ingest_to_search_cluster
from tests.builders import deliver_records, make_df, line, record
from tests.compare import collect_rows, run_sql, collect_sorted_values

URLS = ["http://one.invalid:9200", "http://two.invalid:9200"]
ACCEPTED = (200, b'{"errors": false}')


def partial_failure_response(status):
    items = [{"index": {"status": 201}}, {"index": {"status": status}}]
    return 200, json.dumps({"errors": True, "items": items}).encode()


def make_scripted_client(*responses):
    """Return a client stubbed with the given responses, plus lists recording its requests and backoff delays."""
    calls, delays = [], []

    def post(url, headers, body):
        calls.append((url, headers, body))
        response = responses[len(calls) - 1]
        if isinstance(response, Exception):
            raise response
        return response

    return (
        BulkClient(URLS, "writer", "not-a-secret", post, delays.append),
        calls,
        delays,
    )


def assert_document_matches_entry(row, entry):
    def to_json_value(value):
        return (
            value["num"]
            if value["num"] is not None and math.isfinite(value["num"])
            else value["text"]
        )

    event_time = entry["event_time"]
    expected = {member: entry[field] for field, member in MEMBER_NAMES.items()} | {
        "properties": {key: to_json_value(value) for key, value in entry["properties"]},
        "timestamp": event_time and event_time.isoformat(timespec="milliseconds") + "Z",
    }
    assert json.loads(row["document"], parse_int=float) == expected
    assert "\n" not in row["document"] and row["doc_message"] == entry["message"]
    type_counts = Counter(type(value) for value in expected["properties"].values())
    assert (row["n_numbers"], row["n_strings"]) == (
        type_counts[float],
        type_counts[str],
    )


def test_parse_hosts_builds_urls_from_scheme_host_and_port():
    assert parse_hosts("http:one:9200,https:two.example:443") == [
        "http://one:9200",
        "https://two.example:443",
    ]


@pytest.mark.parametrize(
    "hosts",
    ["", "one:9200", "http://one:9200", "ftp:one:21", "http:one:99999", "http:one:1,"],
)
def test_parse_hosts_rejects_invalid_hosts(hosts):
    with pytest.raises(ValueError, match="scheme:host:port"):
        parse_hosts(hosts)


@pytest.mark.parametrize(
    "wrong",
    [
        {"source": ""},
        {"hosts": None},
        {"user": None},
        {"password": ""},
        {"interval": timedelta(seconds=31)},
    ],
)
def test_ingest_rejects_missing_or_invalid_settings(spark, tmp_path, wrong):
    settings = {
        "source": str(tmp_path),
        "hosts": "http:one.invalid:1",
        "user": "u",
        "password": "p",
    }
    with pytest.raises(ValueError, match="missing|at least every"):
        ingest_to_search_cluster(
            spark, progress=str(tmp_path / "progress"), **settings | wrong
        )


def test_transient_failures_are_retried_on_next_host_with_exponential_backoff():
    client, calls, delays = make_scripted_client(
        (503, b""), ConnectionError(), partial_failure_response(429), ACCEPTED
    )
    assert client.send(["a\n", "b\n"]).n_attempts == 4
    assert delays == [1, 2, 4]
    assert {url for url, _, _ in calls[:2]} == {f"{url}/_bulk" for url in URLS}
    assert [body for _, _, body in calls] == [*[b"a\nb\n"] * 3, b"b\n"]
    assert calls[0][1]["Authorization"].startswith("Basic ")
    assert "not-a-secret" not in repr(client)


def test_delivery_fails_after_five_retries():
    client, _, delays = make_scripted_client(*[(429, b"")] * 6)
    with pytest.raises(DeliveryError, match="5 retries"):
        client.send(["a\n"])
    assert delays == [1, 2, 4, 8, 16]


@pytest.mark.parametrize(
    "answer", [(401, b""), (400, b""), partial_failure_response(403)]
)
def test_non_retryable_errors_fail_immediately(answer):
    client, _, delays = make_scripted_client(answer)
    with pytest.raises(DeliveryError, match="40"):
        client.send(["a\n", "b\n"])
    assert delays == []


def test_export_bulk_limits_requests_to_100_documents_and_propagates_failures(
    spark, tmp_path
):
    schema = "index_name string, document_id bigint, document string"
    documents_df = make_df(
        spark, [("logs", doc_id, "{}") for doc_id in range(250)], schema
    ).coalesce(1)
    cluster = open_folder_cluster(spark, str(tmp_path))
    for _ in range(2):
        assert collect_sorted_values(
            export_bulk(documents_df, BulkClient(URLS, "u", "p", cluster)),
            "n_documents",
        ) == [50, 100, 100]
    assert read_accepted(spark, cluster).count() == 250
    with pytest.raises(PythonException, match="gave up"):
        export_bulk(
            documents_df,
            BulkClient(URLS, "u", "p", lambda *_: (503, b""), lambda _: None),
        ).collect()


def test_rejected_document_is_quarantined_and_others_are_indexed_once(spark, tmp_path):
    cluster = open_folder_cluster(spark, str(tmp_path / "cluster"))

    def reject_string_ports(url, headers, body):
        lines = body.splitlines(keepends=True)
        actions = {
            action + document: b'"port":"' in document
            for action, document in zip(lines[::2], lines[1::2])
        }
        cluster(
            url,
            headers,
            b"".join(
                action for action, is_invalid in actions.items() if not is_invalid
            ),
        )
        outcomes = [
            {"status": 400, "error": "not a number"} if is_invalid else {"status": 201}
            for is_invalid in actions.values()
        ]
        return (
            200,
            json.dumps(
                {"errors": True, "items": [{"index": outcome} for outcome in outcomes]}
            ).encode(),
        )

    deliver_records(
        tmp_path / "broker",
        [
            record(offset, line('port="ssh"' if offset == 7 else "port=22"))
            for offset in range(150)
        ],
    )
    source = str(tmp_path / "broker")
    checkpoint_dir = str(tmp_path / "progress")
    ingest_to_search_cluster(
        spark,
        source,
        "http:one.invalid:1",
        "u",
        "p",
        checkpoint_dir,
        post=reject_string_ports,
    )
    assert collect_sorted_values(spark.read.json(cluster.folder), "_id") == sorted(
        f"syslog:0:{offset}" for offset in range(150) if offset != 7
    )
    (quarantined,) = collect_rows(Quarantine(spark, f"{checkpoint_dir}/refused").read())
    assert (quarantined["index_name"], quarantined["document_id"]) == (
        "syslog-2024-03-01",
        "syslog:0:7",
    )
    assert quarantined["error"] == '"not a number"'
    assert json.loads(quarantined["document"])["properties"] == {"port": "ssh"}


def test_connection_is_reused_per_host_and_reopened_after_error(monkeypatch):
    connect, post = MagicMock(), HttpPost()
    monkeypatch.setattr(http.client, "HTTPConnection", connect)
    for url in URLS * 3:
        post(f"{url}/_bulk", {}, b"")
    assert [call.args for call in connect.call_args_list] == [
        ("one.invalid:9200",),
        ("two.invalid:9200",),
    ]
    connect.return_value.request.side_effect = [http.client.BadStatusLine(""), None]
    with pytest.raises(OSError):
        post(f"{URLS[0]}/_bulk", {}, b"")
    post(f"{URLS[0]}/_bulk", {}, b"")
    assert connect.call_count == 3


def test_folder_cluster_requires_fully_qualified_uri(spark, tmp_path):
    assert open_folder_cluster(spark, str(tmp_path)).folder == tmp_path.as_uri()
    with pytest.raises(ValueError, match="scheme"):
        FolderCluster(str(tmp_path))


def test_restart_sends_only_new_records(spark, tmp_path):
    cluster = open_folder_cluster(spark, str(tmp_path / "cluster"))
    for offset in range(2):
        deliver_records(tmp_path / "broker", [record(offset, line())])
        ingest_to_search_cluster(
            spark,
            str(tmp_path / "broker"),
            "http:one.invalid:1",
            "u",
            "p",
            str(tmp_path / "progress"),
            post=cluster,
        )
    assert collect_sorted_values(spark.read.json(cluster.folder), "_id") == [
        "syslog:0:0",
        "syslog:0:1",
    ]


def test_each_valid_record_is_indexed_as_one_document(spark, awkward_dir):
    entries = {
        (entry["partition_no"], entry["offset_no"]): entry
        for entry in collect_rows(run_sql(SYSLOG_ENTRIES, awkward_dir))
    }
    rows = collect_rows(ingest_plans.ingest_to_search_cluster(spark, awkward_dir))
    for row in rows:
        entry = entries.pop((row["partition_no"], row["offset_no"]))
        assert_document_matches_entry(row, entry)
        assert (row["index_name"], row["doc_time"]) == (
            f"syslog-{entry['broker_time']:%F}",
            entry["event_time"],
        )
    assert not entries
    assert max(Counter(row["request_id"] for row in rows).values()) <= 100


def test_exported_files_contain_all_entries(spark, awkward_dir):
    entries = {
        entry["doc_id"]: entry for entry in collect_rows(run_sql(ENTRIES, awkward_dir))
    }
    for row in collect_rows(export_documents(spark, awkward_dir)):
        entry = entries.pop(row["doc_id"])
        assert_document_matches_entry(row, entry)
        assert row["index_name"] == entry["index_name"]
        assert row["doc_timestamp"] == json.loads(row["document"])["timestamp"]
    assert not entries

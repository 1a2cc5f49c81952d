"""Small test cases with hand-computed results, covering boundary values, ties and nulls. All names are fictional."""

import hmac
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logweir.functions.pseudonyms import hmac_sha256
from logweir.operators import formats
from logweir.plans import (
    broker,
    dashboards,
    governance,
    ingest,
    network,
    search,
    upkeep,
)
from tests.awkward import write_tables
from tests.builders import NOON, make_entries_df, make_entry, line, record
from tests.compare import plain, collect_rows

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects selected columns as sorted tuples, nulls first."""

    def run_job(job, columns, **tables):
        result_df = (
            job(spark, write_tables(tmp_path, tables))
            .select(*columns.split())
            .orderBy(*columns.split())
        )
        return [tuple(row.values()) for row in collect_rows(result_df)]

    return run_job


def make_numbered_entries(*properties, **fields):
    return [
        make_entry(doc_id, entry_properties, **fields)
        for doc_id, entry_properties in enumerate(properties)
    ]


def test_aggregate_by_property(result):
    denied = {"type": "traffic", "action": "Denied"}
    entries = make_numbered_entries(
        denied | {"dstPort": 22, "srcip": "a", "sentbyte": 10},
        denied | {"dstPort": "22", "srcip": "a", "sentbyte": 30},
        denied | {"dstPort": 22, "srcip": "b", "sentbyte": "999"},
        denied | {"action": "denied"},
        {"type": "traffic"},
        {"type": "login", "action": "Denied"},
    )
    columns = (
        "verdict dst_port n_entries n_sources bytes_sum bytes_min bytes_max bytes_mean"
    )
    assert result(dashboards.aggregate_by_property, columns, log_entries=entries) == [
        (None, None, 1, 0, None, None, None, None),
        ("Denied", "22", 3, 2, 40, 10, 30, 20),
        ("denied", None, 1, 0, None, None, None, None),
    ]


def test_field_catalog(result):
    entries = [
        *make_numbered_entries({"n": 1, "N": "x"}, {"n": "1", "m": 2}, {}),
        make_entry(9, {"m": 3}, source_ip="10.0.0.2"),
    ]
    columns = "prop_key n_entries n_numeric field_type n_senders"
    assert result(dashboards.field_catalog, columns, log_entries=entries) == [
        ("N", 1, 0, "string", 1),
        ("m", 2, 2, "number", 2),
        ("n", 2, 1, "mixed", 1),
    ]


def test_field_drift(result):
    entries = [
        make_entry(
            1,
            {"gone": 1, "retyped": 1, "same": "x"},
            event_time=datetime(2024, 2, 26) - SECOND,
        ),
        make_entry(2, {"between": 1}, event_time=datetime(2024, 2, 26)),
        make_entry(
            3, {"new": "x", "retyped": 1, "same": "y"}, event_time=datetime(2024, 3, 4)
        ),
        make_entry(4, {"retyped": "1"}, event_time=datetime(2024, 3, 10)),
        make_entry(
            5, {"one_week_only": 1}, event_time=datetime(2024, 3, 4), app_name="other"
        ),
    ]
    assert result(
        dashboards.field_drift,
        "prop_key n_before n_after type_before type_after",
        log_entries=entries,
    ) == [
        ("gone", 1, 0, "number", "absent"),
        ("new", 0, 1, "absent", "string"),
        ("retyped", 1, 2, "number", "mixed"),
    ]


def test_latest_entries(result):
    entries = [
        make_entry(4, message="B"),
        make_entry(3, message="a"),
        make_entry(2, message="a"),
        make_entry(1),
        make_entry(0, event_time=None),
    ]
    entries += [
        make_entry(doc_id, event_time=NOON - doc_id * SECOND)
        for doc_id in range(5, 600)
    ]
    expected = list(enumerate([4, 2, 3, 1, *range(5, 501)], 1))
    assert (
        result(search.latest_entries, "entry_no doc_id", log_entries=entries)
        == expected
    )


def test_search_ranked(result):
    messages = ["DISK disk", "disk failed a b", "other words", "Disk, disk", "!!", None]
    entries = [make_entry(doc_id, message=text) for doc_id, text in enumerate(messages)]
    # BM25 inputs: four entries have tokens, 2.5 on average; three contain "disk" and one contains "failed".
    disk_idf = math.log(1 + 1.5 / 3.5)
    failed_idf = math.log(1 + 3.5 / 1.5)
    assert result(search.search_ranked, "hit_no doc_id score", log_entries=entries) == [
        (1, 1, pytest.approx((disk_idf + failed_idf) * 2.2 / 2.74)),
        (2, 0, pytest.approx(disk_idf * 4.4 / 3.02)),
        (3, 3, pytest.approx(disk_idf * 4.4 / 3.02)),
    ]


def test_flatten_properties(result):
    numeric_strings = [
        "1712165585007123457",
        "9223372036854775807.00",
        "9223372036854775808",
    ]
    numeric_strings += ["1712165585007123457.5", "1e3", ".0"]
    values = [{"text": text, "num": float(text)} for text in numeric_strings]
    entries = [
        make_entry(doc_id) | {"properties": [("eventtime", value)]}
        for doc_id, value in enumerate(values)
    ]
    entries.append(make_entry(9, {"eventtime": "17"}))
    actual = result(
        search.flatten_properties, "doc_id event_millis", log_entries=entries
    )
    assert [millis for _, millis in actual] == [
        1712165585007123457,
        2**63 - 1,
        None,
        None,
        1000,
        0,
        None,
    ]


def test_filter_senders(result):
    entries = [
        make_entry(doc_id, source_ip=name)
        for doc_id, name in enumerate(["needed", "not", "undecided", "unlisted"])
    ]
    senders = [("needed", None, True), ("not", None, False), ("undecided", None, None)]
    actual = result(
        governance.filter_senders,
        "filter_mode doc_id",
        log_entries=entries,
        senders=senders,
    )
    assert actual == [("keep", 0), ("remove", 0), ("remove", 2), ("remove", 3)]


def test_restricted_view(result):
    entries = make_numbered_entries(
        {"USER": "ann", "dstIp": "a", "users": 2, "Z": "z"}, {"ip": "a"}, {}
    )
    actual = result(
        governance.restricted_view,
        "doc_id properties_text n_hidden",
        log_entries=entries,
    )
    assert actual == [(0, 'Z="z" users=2', 2), (1, "", 1), (2, "", 0)]


def test_pseudonymize_store(result):
    def pseudonymize(text):
        return hmac.new(b"example-secret", text.encode(), "sha256").hexdigest()

    entries = [
        make_entry(0, {"User": " ÄNN", "ip": 7, "n": 1}, host_name="10.0.0.1"),
        make_entry(1),
    ]
    columns = "doc_id sender_alias host_alias properties_text n_replaced"
    assert result(governance.pseudonymize_store, columns, log_entries=entries) == [
        (
            0,
            pseudonymize("10.0.0.1"),
            pseudonymize("10.0.0.1"),
            f'User="{pseudonymize(" änn")}" ip="{pseudonymize("7")}" n=1',
            2,
        ),
        (1, pseudonymize("10.0.0.1"), None, "", 0),
    ]


def test_hmac_hashes_secret_longer_than_block_size(spark):
    secret = b"made up " * 9
    assert (
        spark.range(1).select(hmac_sha256(F.lit(""), secret)).first()[0]
        == hmac.new(secret, b"", "sha256").hexdigest()
    )


def test_role_views(result):
    entries = [
        make_entry(0, {"user": "ann"}, index_name="a_1"),
        make_entry(1, index_name="ab1", facility="Ftp"),
    ]
    grants = [("ops", "a*", None, None), ("ops", "a_*", None, True)]
    grants += [("ftp", "*", "Ftp", False), ("none", "A*", None, True)]
    columns = "role_name doc_id sees_personal source_ip user_name"
    assert result(
        governance.role_views, columns, log_entries=entries, access_grants=grants
    ) == [
        ("ftp", 1, False, None, None),
        ("ops", 0, True, "10.0.0.1", "ann"),
        ("ops", 1, False, None, None),
    ]


def test_storage_savings(result):
    entries = [
        make_entry(0, message=line("voll ä a=1")),
        make_entry(1, message="junk"),
        make_entry(2, index_name="empty"),
    ]
    columns = "index_name n_entries message_bytes residue_bytes share_saved"
    # The header is 48 bytes, the payload 11 and its unparsed remainder 7; "junk" is retained in full.
    assert result(governance.storage_savings, columns, log_entries=entries) == [
        ("empty", 1, 0, 0, None),
        ("syslog-2024-03-01", 2, 63, 11, pytest.approx(52 / 63)),
    ]


def test_retention_by_policy(result):
    index_names = [
        "a-2024-03-07",
        "a-2024-03-08",
        "a-undated",
        "b-2020-01-01",
        "c-2020-01-01",
    ]
    policies = [
        ("tie2", "a*", 5, 1),
        ("tie1", "a-*", 5, 3),
        ("weak", "b*", 1, 1),
        ("keep", "b-*", 2, None),
    ]
    entries = [
        make_entry(doc_id, index_name=name) for doc_id, name in enumerate(index_names)
    ]
    columns = "index_name policy_name age_days expired n_after"
    assert result(
        upkeep.retention_by_policy,
        columns,
        log_entries=entries,
        index_policies=policies,
    ) == [
        ("a-2024-03-07", "tie1", 3, True, 0),
        ("a-2024-03-08", "tie1", 2, False, 1),
        ("a-undated", "tie1", None, False, 1),
        ("b-2020-01-01", "keep", 1530, False, 1),
        ("c-2020-01-01", None, 1530, False, 1),
    ]


def test_ingest_governed(result):
    records = [
        record(offset, line('User="ann" n=1', sender=f"10.0.0.{offset}"))
        for offset in (1, 1, 2, 3)
    ]
    senders = [("10.0.0.1", None, True), ("10.0.0.2", None, None)]
    columns = "offset_no has_message properties_text"
    actual = result(
        ingest.ingest_governed, columns, broker_records=records, senders=senders
    )
    assert actual == [(1, False, "n=1")]


def test_intrusion_spread(result):
    def make_session(source, target, hours, port=22):
        properties = {
            "action": "Allowed",
            "srcip": source,
            "dstIp": target,
            "dstPort": port,
        }
        return make_entry(0, properties, event_time=NOON + hours * HOUR)

    entries = [make_entry(0, {"type": "intrusion", "srcip": "a"})]
    entries += [
        make_entry(0, {"type": "intrusion", "srcip": "d"}, event_time=NOON + 9 * HOUR)
    ]
    entries += [
        make_session("a", "early", -1),
        make_session("a", "web", 1, 80),
        make_session("a", "text", 1, "22"),
    ]
    entries += [
        make_session("a", "b", 0),
        make_session("a", "c", 5),
        make_session("b", "c", 1),
    ]
    entries += [make_session("c", "d", 2), make_session("d", "a", 3)]
    assert result(
        network.intrusion_spread, "address exposed_at has_alarm", log_entries=entries
    ) == [
        ("a", NOON, True),
        ("b", NOON, False),
        ("c", NOON + HOUR, False),
        ("d", NOON + 2 * HOUR, True),
    ]


def test_volume_anomalies(result):
    def make_entries(sender, hours_ago, count):
        return [
            make_entry(0, source_ip=sender, event_time=NOON - hours_ago * HOUR)
        ] * count

    log_entries = [
        *make_entries("new", 0, 5),
        *make_entries("few", 0, 4),
        *make_entries("forgotten", 169, 99),
        *make_entries("forgotten", 0, 5),
    ]
    log_entries += [*make_entries("usual", 168, 21), *make_entries("usual", 0, 6)]
    log_entries += [*make_entries("louder", 168, 21), *make_entries("louder", 0, 7)]
    # With 21 entries in one of 168 baseline hours, the mean is 1/8, the variance 21/8 - 1/64 and the threshold 6.59.
    columns = "source_ip n_entries baseline_mean baseline_sd"
    assert result(dashboards.volume_anomalies, columns, log_entries=log_entries) == [
        ("forgotten", 5, 0, 0),
        ("louder", 7, 0.125, pytest.approx(math.sqrt(167) / 8)),
        ("new", 5, 0, 0),
    ]


def test_consumer_lag(result):
    records = [
        record(3, ""),
        record(5, "", NOON + HOUR),
        record(9, "", NOON + SECOND),
        record(0, "", partition=1),
    ] * 2
    commits = [
        ("g", "syslog", 0, 9, NOON),
        ("g", "syslog", 0, 4, NOON + HOUR),
        ("g", "syslog", 0, 5, NOON + HOUR),
    ]
    commits.append(("g", "syslog", 7, 1, NOON))
    columns = "partition_no committed_offset end_offset n_unread oldest_unread"
    assert result(
        broker.consumer_lag, columns, broker_records=records, group_commits=commits
    ) == [
        (0, 5, 10, 2, NOON + SECOND),
        (1, None, 1, 1, NOON),
        (7, 1, None, 0, None),
    ]


def test_skipped_backlog(result):
    records = [
        record(0, "", NOON - SECOND),
        record(1, ""),
        record(1, ""),
        record(2, "", NOON - HOUR),
    ]
    records.append(record(5, "", NOON - SECOND, partition=1))
    report = result(
        broker.skipped_backlog, "partition_no n_taken n_skipped", broker_records=records
    )
    assert report == [(0, 2, 1), (1, 0, 1)]


def test_zone_traffic_matrix(result):
    zones = [
        ("10.9.9.9/8", "wide"),
        ("10.1.0.0/16", "lab b"),
        ("10.1.0.0/16", "lab a"),
        ("10.1.2.0/33", "broken"),
    ]
    traffic = {"type": "traffic", "srcip": "10.1.255.255", "dstIp": "10.2.0.0"}
    entries = make_numbered_entries(
        traffic | {"action": "Allowed"},
        traffic | {"action": "Denied"},
        traffic | {"action": "denied"},
        {"type": "traffic", "srcip": "10.1.0.256"},
    )
    columns = "src_zone dst_zone n_entries n_allowed n_denied"
    assert result(
        network.zone_traffic_matrix, columns, log_entries=entries, network_zones=zones
    ) == [
        ("lab a", "wide", 3, 1, 1),
        ("unknown", "unknown", 1, 0, 0),
    ]


@pytest.mark.parametrize(
    "header",
    ["10.0.0.1|<13>1 - h.example app - - - ", "10.0.0.1|<34>Feb 29 17:32:18 gw sshd: "],
)
def test_payload_formats_are_parsed_in_rfc5424_and_rfc3164_lines(spark, header):
    stored_entries = [
        make_entry(0, message=header + '{"a": 1}'),
        make_entry(1, {"k": "old"}, message=header + "[k 5]"),
    ]
    entries_df = make_entries_df(spark, stored_entries)
    rows = collect_rows(
        formats.parse_json_payload(formats.parse_bracket_payload(entries_df)).orderBy(
            "doc_id"
        )
    )
    assert [plain(row["properties"]) for row in rows] == [{"a": 1}, {"k": 5}]

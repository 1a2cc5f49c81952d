"""The plain parser. The broken lines are made up for the tests."""

import random
import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from logweir.functions.priority import decode_facility, decode_severity, encode_priority
from logweir.operators.parse import decode_value, drop_blank, parse_logs, reject_lines
from logweir.operators.render import format_lines, quoted
from logweir.sources.datasets import read_table
from tests.builders import make_df, line, make_lines_df
from tests.compare import physical_plan, plain, collect_rows, collect_sorted_values

BASE_LINE = "10.0.0.1|<13>1 2024-01-02T03:04:05Z h app - - - a=1"
NO_PAYLOAD = BASE_LINE.removesuffix(" a=1")

EXPECTED_REASONS = {
    BASE_LINE: None,
    None: "blank",
    "": "blank",
    "  ": "bad_header",
    " " + BASE_LINE: "bad_header",
    BASE_LINE.replace("10.0.0.1", "::1"): "bad_header",
    BASE_LINE.replace("10.0.0.1", "999.999.999.999"): None,
    BASE_LINE.replace("<13>", "<191>"): None,
    BASE_LINE.replace("<13>", "<192>"): "bad_priority",
    BASE_LINE.replace("<13>", "<1000>"): "bad_header",
    BASE_LINE.replace(">1 ", ">2 "): "bad_header",
    BASE_LINE.replace("05Z", "05.123Z"): "bad_header",
    BASE_LINE.replace("05Z", "05+01:00"): "bad_header",
    BASE_LINE.replace("01-02", "02-30"): "bad_timestamp",
    BASE_LINE.replace("03:04:05", "24:00:00"): "bad_timestamp",
    BASE_LINE.replace("03:04:05", "23:59:60"): "bad_timestamp",
    BASE_LINE.replace(" h ", " h.example.org "): "bad_header",
    BASE_LINE.replace("- a=1", '[x y="1"] a=1'): "bad_header",
    NO_PAYLOAD: "no_payload",
    NO_PAYLOAD + " ": None,
    NO_PAYLOAD.replace("01-02", "13-02"): "no_payload",
    NO_PAYLOAD.replace("01-02", "13-02").replace("<13>", "<200>"): "bad_priority",
}

EXPECTED_PROPERTIES = {
    'a="007" b=007 m="two words"': {"a": "007", "b": 7.0, "m": "two words"},
    "a=1.5 b=1. c=.5 d=.": {"a": 1.5, "b": 1.0, "c": 0.5, "d": "."},
    "ip=10.0.0.1 t=17:33:05 e=1..": {"ip": "10.0.0.1", "t": "17:33:05", "e": "1.."},
    'user=alice n=-5 e="" path="/a/b"': {},
    "dur=12ms day=2024-04-03 x=1e5 h=0x1F": {
        "dur": 12.0,
        "day": 2024.0,
        "x": 1.0,
        "h": 0.0,
    },
    'v6=2001:db8::1 url="/x?id=7" src-ip=1.2.3.4': {
        "v6": "2001:",
        "id": 7.0,
        "ip": "1.2.3.4",
    },
    'a=1 A=2 a="x",b=3c=4': {"a": "x", "A": 2.0, "b": 3.0, "c": 4.0},
    '{"a": 1} [key Value]': {},
}


def parsed_properties(spark, payloads, keys=None):
    entries = parse_logs(
        make_lines_df(spark, [line(payload) for payload in payloads]), keys=keys
    )
    return [
        plain(row["properties"]) for row in collect_rows(entries.orderBy("line_no"))
    ]


def test_parses_all_fields_of_firewall_line(spark):
    text = (
        "192.168.7.31|<52>1 2024-05-06T17:08:09Z edge-01 gatekeeper - - - eventtime=1715015289007"
        ' logid="0000000042" srcip=192.168.7.90 dstPort=380 action="Denied"'
    )
    (row,) = collect_rows(parse_logs(make_lines_df(spark, [text])).drop("line_no"))
    assert row | {"properties": plain(row["properties"])} == {
        "source_ip": "192.168.7.31",
        "facility": "Printer",
        "severity": "Warning",
        "properties": {
            "eventtime": 1715015289007.0,
            "logid": "0000000042",
            "srcip": "192.168.7.90",
            "dstPort": 380.0,
            "action": "Denied",
        },
        "message": text,
        "event_time": datetime(2024, 5, 6, 17, 8, 9),
        "host_name": "edge-01",
        "app_name": "gatekeeper",
        "proc_id": "-",
        "msg_id": "-",
    }


def test_every_line_is_parsed_or_rejected_with_first_matching_reason(spark):
    lines = make_lines_df(spark, list(EXPECTED_REASONS))
    outcomes = [
        (row["line_text"], row["reason"]) for row in collect_rows(reject_lines(lines))
    ]
    outcomes += [
        (message, None)
        for message in collect_sorted_values(parse_logs(lines), "message")
    ]
    assert len(outcomes) == len(EXPECTED_REASONS)
    assert dict(outcomes) == EXPECTED_REASONS


def test_blank_lines_are_dropped_without_trimming(spark):
    assert collect_sorted_values(
        drop_blank(make_lines_df(spark, [None, "", " ", "x"])), "line_text"
    ) == [" ", "x"]


@pytest.mark.parametrize("reason", ["bad_priority", "no_payload", "bad_timestamp"])
def test_strict_parse_fails_on_invalid_fields(spark, reason):
    text = next(
        text
        for text, expected_reason in EXPECTED_REASONS.items()
        if expected_reason == reason
    )
    with pytest.raises(SparkRuntimeException, match=reason):
        parse_logs(make_lines_df(spark, [BASE_LINE, text]), on_error="fail").collect()


def test_strict_parse_still_drops_blank_lines_and_bad_headers(spark):
    lines = make_lines_df(spark, [BASE_LINE, None, "", "junk"])
    assert collect_sorted_values(parse_logs(lines, on_error="fail"), "message") == [
        BASE_LINE
    ]
    with pytest.raises(ValueError, match="on_error"):
        parse_logs(lines, on_error="ignore")


def test_parses_key_value_pairs(spark):
    assert parsed_properties(spark, EXPECTED_PROPERTIES) == list(
        EXPECTED_PROPERTIES.values()
    )


def test_random_payloads_match_reference_parser(spark):
    def parse_reference(payload):
        properties = {}
        for key, quoted_value, unquoted_value in re.findall(
            r'(\w+)=(?:"([\w .:-]+)"|([\d.:]+))', payload, re.ASCII
        ):
            properties[key] = (
                float(unquoted_value)
                if re.fullmatch(r"\d+\.?\d*|\.\d+", unquoted_value)
                else quoted_value or unquoted_value
            )
        return properties

    rng = random.Random(1)
    tokens = [
        "a",
        "b",
        "a=",
        "b=",
        '="',
        "=",
        '"',
        "1",
        "1",
        "0",
        ".",
        ".",
        ":",
        " ",
        "-",
        "é",
        "\n",
        "𝒜",
    ]
    payloads = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(5000)]
    expected = [parse_reference(payload) for payload in payloads]
    assert parsed_properties(spark, payloads) == expected
    keys = ("a", "1", "ab")
    expected_subset = [
        {key: properties[key] for key in keys if key in properties}
        for properties in expected
    ]
    assert parsed_properties(spark, payloads, keys) == expected_subset


def test_priorities_decode_to_labels(spark):
    priority = F.col("id").cast("int")
    rows = (
        spark.range(193)
        .select(decode_facility(priority), decode_severity(priority))
        .collect()
    )
    labels = [tuple(row) for row in rows]
    assert len(set(labels)) == 193
    assert [labels[code] for code in (0, 7, 34, 126, 165, 191, 192)] == [
        ("Kernel", "Emergency"),
        ("Kernel", "Debug"),
        ("Authorization", "Critical"),
        ("ClockDaemon", "Informational"),
        ("Local4", "Notice"),
        ("Local7", "Debug"),
        (None, "Emergency"),
    ]
    codes = [
        encode_priority(F.lit(facility), F.lit(severity))
        for facility, severity in [(20, 5), (24, 0), (0, 8)]
    ]
    assert tuple(spark.range(1).select(*codes).first()) == (165, None, None)


def test_format_and_parse_round_trip(spark):
    event_time = datetime(2024, 3, 10, 2, 30)
    df = make_df(
        spark,
        [
            ("10.0.0.1", 4, 2, event_time, "gw", "12", 12),
            ("10.0.0.2", 4, 2, event_time, "gw", None, 7),
        ],
        "source_ip string, facility_code int, severity_code int, event_time timestamp, host_name string,"
        " label string, amount int",
    )
    lines = format_lines(
        df, {"label": quoted(F.col("label")), "amount": F.col("amount")}
    )
    first, second = collect_rows(
        parse_logs(lines.select("line_text")).orderBy("source_ip")
    )
    assert (first["facility"], first["severity"], first["event_time"]) == (
        "Authorization",
        "Critical",
        event_time,
    )
    assert (first["host_name"], first["app_name"]) == ("gw", "-")
    assert plain(first["properties"]) == {"label": "12", "amount": 12.0}
    assert plain(second["properties"]) == {"amount": 7.0}


def test_random_bytes_decode_with_standard_unicode_replacement(spark):
    rng = random.Random(2)
    alphabet = bytes.fromhex(
        "41 80 8f 90 9f a0 bd bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    values = [(bytes(rng.choices(alphabet, k=rng.randrange(7))),) for _ in range(5000)]
    for row in collect_rows(
        decode_value(make_df(spark, values, "record_value binary"))
    ):
        assert row["line_text"] == row["record_value"].decode(errors="replace")


def test_parser_runs_in_single_stage_and_evaluates_each_regex_once(spark, small_dir):
    lines = read_table(spark, small_dir, "archive_lines")
    filtered = parse_logs(lines, keys=["a", "b"]).filter("properties['a'].num > 1")
    for plan in map(physical_plan, (parse_logs(lines), filtered)):
        assert "Exchange" not in plan and "Python" not in plan
        assert plan.count("regexp_extract(") == plan.count("regexp_extract_all(") == 1

"""The further line forms and payload syntaxes. The corrupted JSON is made up for the tests."""

import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from logweir.functions.json_members import parse_json_members
from logweir.operators import formats
from logweir.operators.parse import parse_logs
from logweir.schema import ENTRY_FIELDS
from tests.builders import line, make_lines_df
from tests.compare import plain, collect_rows

RFC5424_LINE = '10.0.0.1|<165>1 2024-01-02T03:04:05.120+01:00 gw.example.org app 42 ID1 [meta zone="dmz"]'
RFC3164_LINE = "10.0.0.1|<34>Feb  5 17:32:18 gw sshd[42]: port=22"


def test_parses_rfc5424_with_or_without_payload(spark):
    entries = formats.parse_rfc5424_full(
        make_lines_df(spark, [f"{RFC5424_LINE} a=1", RFC5424_LINE, RFC3164_LINE])
    )
    assert entries.columns == ["line_no", *ENTRY_FIELDS]
    first, second = collect_rows(entries.orderBy("line_no"))
    assert (first["facility"], first["severity"], first["host_name"]) == (
        "Local4",
        "Notice",
        "gw.example.org",
    )
    assert first["event_time"] == datetime(2024, 1, 2, 2, 4, 5, 120_000)
    assert plain(first["properties"]) == {"meta.zone": "dmz", "a": 1.0}
    assert plain(second["properties"]) == {"meta.zone": "dmz"}


def test_rfc3164_uses_given_year_and_time_zone(spark):
    lines = make_lines_df(
        spark, [RFC3164_LINE, RFC3164_LINE.replace(" 5", "29"), RFC5424_LINE]
    )
    (row,) = collect_rows(formats.parse_rfc3164(lines, 2023, "Europe/Berlin"))
    assert row["event_time"] == datetime(2023, 2, 5, 16, 32, 18)
    assert (row["app_name"], row["proc_id"], row["msg_id"]) == ("sshd", "42", "-")
    assert plain(row["properties"]) == {"port": 22.0}


def test_merges_bracket_and_json_payloads_into_properties(spark):
    payloads = [
        "[user alice] [port 22] port=1 n=2",
        '{"k": 69, "who": "bob", "n": null, "o": [1.50]}',
        "n=3",
    ]
    entries = parse_logs(make_lines_df(spark, [line(payload) for payload in payloads]))
    enriched = formats.parse_json_payload(formats.parse_bracket_payload(entries))
    assert enriched.columns == entries.columns
    assert [
        plain(row["properties"]) for row in collect_rows(enriched.orderBy("line_no"))
    ] == [
        {"user": "alice", "port": 22.0, "n": 2.0},
        {"k": 69.0, "who": "bob", "o": "[1.50]"},
        {"n": 3.0},
    ]


def test_parses_long_adversarial_lines_without_truncation(spark):
    # Inputs crafted to cause quadratic runtime or a stack overflow in a backtracking regex.
    n = 200_000
    expected_property_counts = {
        "w" * n + " end=1": 1,
        'a="' + "x " * n: 0,
        "a=1 " * n + "end=2": 2,
        "[k " * n: 0,
        '{"a": "' + '\\"' * n + '", "b": ' + "9" * n + "}": 2,
        '{"a": "' + '\\"' * n: 0,
        '{"a": ' + "[" * n: 0,
    }
    texts = [
        *map(line, expected_property_counts),
        RFC5424_LINE + '[e p="\\]"]' * (n // 10),
    ]
    entries = formats.parse_any_form(make_lines_df(spark, texts), 2024)
    rows = collect_rows(
        formats.parse_json_payload(formats.parse_bracket_payload(entries)).orderBy(
            "line_no"
        )
    )
    assert [len(row["properties"]) for row in rows] == [
        *expected_property_counts.values(),
        2,
    ]
    assert [row["message"] for row in rows] == texts


def test_parse_json_members_matches_stdlib_parser(spark):
    rng = random.Random(3)

    def random_text():
        return "".join(
            rng.choices(
                ["a", "|", '"', "\\", "1", ",", "}", "é", "\n", "end"],
                k=rng.randrange(4),
            )
        )

    def random_value(depth):
        choice = rng.randrange(5 if depth else 3)
        if choice == 3:
            return [random_value(depth - 1) for _ in range(rng.randrange(3))]
        if choice == 4:
            return random_object(depth - 1)
        return (
            random_text()
            if choice
            else rng.choice([None, True, False, 0, -12, 1.5, 1e-7, 10**30])
        )

    def random_object(depth):
        return {random_text(): random_value(depth) for _ in range(rng.randrange(4))}

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", *'"\\,:{}[]01.-e '])
            + text[pos + rng.randrange(2) :]
        )

    def parse_with_stdlib(text):
        try:
            value = json.loads(text, parse_int=float)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    def decode_member(member):
        if member["kind"] in ("nested", "boolean"):
            return json.loads(member["text"], parse_int=float)
        return member["num"] if member["kind"] == "number" else member["text"]

    texts = [
        json.dumps(random_object(2), ensure_ascii=rng.random() < 0.5)
        for _ in range(2000)
    ]
    texts += [mutate(text) for text in texts * 3]
    for row in collect_rows(
        make_lines_df(spark, texts).withColumn(
            "members", parse_json_members(F.col("line_text"))
        )
    ):
        actual = (
            None
            if row["members"] is None
            else {member["key"]: decode_member(member) for member in row["members"]}
        )
        assert actual == parse_with_stdlib(row["line_text"]), row["line_text"]

"""Tests for tool call linking, ordering, validation and serialization. All conversations are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from logweir import workspace
from logweir.llm import json_values
from logweir.llm.tool_calls import CALLS_TYPE, format_conversations
from logweir.operators import skew
from tests.builders import make_df
from tests.compare import collect_rows

SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "additionalProperties": False,
    }
}


def call(call_id, *depends_on, name="add", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_message(turn, text, role="user", conv_id=1):
    return (conv_id, turn, role, text, None, None)


def calls(turn, *tool_calls, conv_id=1):
    return (conv_id, turn, "assistant", None, list(tool_calls), None)


def result(turn, call_id, text="ok", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


def formatted(spark, messages, **options):
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("kind", "place", "json", "part", "call_id", "conversation")
    }
    rows = collect_rows(
        format_conversations(
            make_df(spark, messages, SCHEMA).withColumns(conflicting_columns),
            TOOLS,
            **options,
        )
    )
    return {(row["conv_id"], row["part"]): row for row in rows}


def summarize_messages(row):
    """Summarize each message: ``<id>`` for a tool call, ``=<id>`` for a result, otherwise its content."""
    assert row["json"] == json_values.to_canonical_json(json.loads(row["json"]))
    return [
        (
            msg["tool_calls"][0]["id"]
            if "tool_calls" in msg
            else f"={msg['tool_call_id']}" if "tool_call_id" in msg else msg["content"]
        )
        for msg in json.loads(row["json"])["messages"]
    ]


def test_serializes_conversation_as_canonical_json(spark):
    messages = [
        result(2, "a", "3"),
        calls(1, call("a", arguments=' { "n" : 3.0e0 } ')),
        make_message(0, 'Zähl "3"\x1f\n'),
    ]
    assert formatted(spark, messages)[1, 0] == {
        "conv_id": 1,
        "part": 0,
        "n_messages": 3,
        "n_calls": 1,
        "problems": [],
        "json": '{"messages":[{"content":"Zähl \\"3\\"\\u001f\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"n":3},"id":"a","name":"add"}]},'
        '{"content":"3","role":"tool","tool_call_id":"a"}]}',
    }


def test_orders_calls_after_dependencies_and_late_results_after_their_calls(spark):
    messages = [
        calls(0, call("first")),
        calls(
            1,
            call("sum", "left", "right"),
            call("right", "left", "first"),
            call("free"),
            call("left"),
        ),
        make_message(2, "still there?"),
        *(result(3, call_id) for call_id in ("sum", "left", "right", "free", "first")),
        result(0, "sum", conv_id=2),
    ]
    rows = formatted(spark, messages)
    expected = [
        label
        for call_id in ("first", "free", "left", "right", "sum")
        for label in (call_id, f"={call_id}")
    ]
    assert (summarize_messages(rows[1, 0]), rows[1, 0]["problems"]) == (
        [*expected, "still there?"],
        [],
    )
    assert rows[2, 0]["problems"] == ["sum: result without call"]


def test_sorts_calls_and_detects_cycles_across_rows_of_same_turn(spark):
    chain = [
        calls(None, call("c0")),
        *(calls(None, call(f"c{i + 1}", f"c{i}")) for i in range(7)),
    ]
    interleaved = [
        calls(0, call("z", "y"), call("x"), call("end", "z"), conv_id=2),
        calls(0, call("y", "x"), conv_id=2),
    ]
    cycle = [calls(0, call(*ids), conv_id=None) for ids in ("ab", "ba", "c")]
    results = [result(9, f"c{i}") for i in range(8)] + [
        result(1, call_id, conv_id=None) for call_id in "abc"
    ]
    rows = formatted(spark, [*chain, *chain[:3], *interleaved, *cycle, *results])
    expected = [label for i in range(8) for label in (f"c{i}", f"=c{i}")]
    assert (summarize_messages(rows[1, 0]), rows[1, 0]["problems"]) == (expected, [])
    assert summarize_messages(rows[2, 0]) == ["x", "y", "z", "end"]
    assert sorted(rows[None, 0]["problems"]) == [
        "a: dependency cycle",
        "b: dependency cycle",
    ]


def test_reports_all_problems_without_dropping_messages(spark):
    messages = [
        calls(
            0,
            call("a", name="nope"),
            call("b", arguments='{"n":'),
            call("c", arguments='{"n":true,"m":1}'),
        ),
        calls(1, call("d", "e"), call("e", "d"), call("f", "g", "never")),
        calls(2, call("g"), call("a"), call(None), None),
        *(result(3, call_id) for call_id in "abcdef"),
        result(4, "b", "again"),
        result(5, None),
    ]
    row = formatted(spark, messages)[1, 0]
    assert (row["n_messages"], row["n_calls"]) == (17, 9)
    assert row["problems"] == [
        "a: unknown tool",
        "b: malformed arguments",
        "b: repeated result",
        "c: invalid argument $.m not allowed",
        "c: invalid argument $.n type",
        "f: no earlier call g",
        "f: no earlier call never",
        "d: dependency cycle",
        "e: dependency cycle",
        "g: no result",
        "a: repeated id",
        "(no id): no result",
        "(no id): result without call",
    ]


def test_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    tied = [make_message(1, "one"), make_message(1, "other")]
    messages = [
        make_message(None, "last"),
        make_message(0, None, None),
        make_message(0, None, None),
        make_message(2, "z" * 10**6),
        make_message(3, ""),
    ]
    messages += [calls(0, call("a"), conv_id=None), result(1, "a", conv_id=None)]
    rows = formatted(spark, [*tied, *messages])
    contents = summarize_messages(rows[1, 0])
    assert [contents[0], set(contents[1:3]), *contents[3:]] == [
        None,
        {"one", "other"},
        "z" * 10**6,
        "",
        "last",
    ]
    assert (summarize_messages(rows[None, 0]), rows[None, 0]["problems"]) == (
        ["a", "=a"],
        [],
    )
    assert formatted(spark, [*messages, *reversed(tied)]) == rows
    assert formatted(spark, []) == {}


def test_splits_large_conversation_into_bounded_parts_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    messages = [calls(turn, call(f"c{turn}")) for turn in range(60)] + [
        result(99, f"c{turn}") for turn in range(60)
    ]
    messages += [result(100 + turn, "c59") for turn in range(100)]
    rows = formatted(
        spark,
        [*messages, *messages[:9], make_message(0, "short", conv_id=2)],
        part_rows=50,
    )
    assert [rows[1, part]["n_messages"] for part in range(5)] == [
        50,
        50,
        50,
        50,
        20,
    ] and len(rows) == 6
    expected = [label for turn in range(60) for label in (f"c{turn}", f"=c{turn}")] + [
        "=c59"
    ] * 100
    assert [
        label for part in range(5) for label in summarize_messages(rows[1, part])
    ] == expected


@pytest.mark.parametrize(
    "text", ["{", '{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "{} x", "[" * 10**5]
)
def test_rejects_non_strict_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (2.5, {"type": ["integer", "null"]}, ["$ type"]),
        (True, {"enum": [1, "true"]}, ["$ enum"]),
        (
            5,
            {"minimum": 5, "exclusiveMaximum": 5, "minLength": 9},
            ["$ exclusiveMaximum"],
        ),
        (
            "ab",
            {
                "maxLength": 1,
                "pattern": "^a",
                "anyOf": [{"type": "null"}, {"minLength": 2}],
            },
            ["$ maxLength"],
        ),
        (
            [{"a": 1}, {}],
            {"maxItems": 1, "items": {"required": ["a"]}},
            ["$ maxItems", "$[1].a required"],
        ),
    ],
)
def test_violations_include_path_and_keyword(value, schema, broken):
    assert list(json_values.iter_violations(value, schema)) == broken


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.check_schema({"properties": {"n": {"multipleOf": 2}}})


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (1, {"enum": [1.0, 2.5]}, []),
        (True, {"const": 1}, ["$ const"]),
        (None, {"const": None}, []),
        (3, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, ["$ oneOf"]),
        (1, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, []),
        (1, {"allOf": [{"type": "string"}, {"minimum": 2}]}, ["$ type", "$ minimum"]),
        ("a", {"not": {"type": "string"}}, ["$ not"]),
        ([1, True], {"uniqueItems": True}, []),
        ([{"a": 1}, {"a": 1}], {"uniqueItems": True}, ["$ uniqueItems"]),
        (
            [1, 2, 3],
            {"prefixItems": [True, {"type": "string"}], "items": False},
            ["$[1] type", "$[2] not allowed"],
        ),
    ],
)
def test_validates_composition_constant_and_array_keywords(value, schema, broken):
    assert (
        list(json_values.iter_violations(value, json_values.check_schema(schema)))
        == broken
    )


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"items": {"type": "float"}}, "float"),
        ({"$ref": "#/$defs/missing"}, "missing"),
        (
            {
                "$ref": "#/$defs/tree",
                "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
            },
            "tree",
        ),
    ],
)
def test_schema_check_rejects_unknown_types_and_missing_or_recursive_refs(
    schema, reason
):
    with pytest.raises(ValueError, match=reason):
        json_values.check_schema(schema)


def test_argument_validation_resolves_schema_refs(spark):
    point_ref = {"$ref": "#/$defs/point"}
    tools = {
        "move": {
            "properties": {"from": point_ref, "to": point_ref},
            "$defs": {"point": {"required": ["x"]}},
        }
    }
    messages = [
        calls(1, call("a", name="move", arguments='{"from":{"x":1},"to":{}}')),
        result(2, "a"),
    ]
    [row] = collect_rows(format_conversations(make_df(spark, messages, SCHEMA), tools))
    assert row["problems"] == ["a: invalid argument $.to.x required"]


def test_invalid_utf8_in_any_field_becomes_replacement_characters(spark):
    # The invalid bytes are synthetic test data.
    invalid_utf8 = F.lit(b"a\xff").cast("string")
    fields = [invalid_utf8.alias(name) for name in ("id", "name", "arguments")]
    tool_calls = F.array(
        F.lit(None),
        F.struct(
            *fields, F.array(F.concat(invalid_utf8, invalid_utf8)).alias("depends_on")
        ),
    )
    is_call = F.col("turn") == 1
    messages = make_df(
        spark, [make_message(1, None), make_message(2, "ok")], SCHEMA
    ).withColumns(
        {
            "role": invalid_utf8,
            "tool_calls": F.when(is_call, tool_calls),
            "tool_call_id": F.when(~is_call, invalid_utf8),
        }
    )
    [row] = collect_rows(format_conversations(messages, TOOLS))
    assert summarize_messages(row) == ["a�", "=a�"]
    expected_problems = ["malformed arguments", "no earlier call a�a�", "unknown tool"]
    assert sorted(row["problems"]) == [
        f"a�: {problem}" for problem in expected_problems
    ]

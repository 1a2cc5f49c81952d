"""Tests for search and aggregation operator arguments that the built-in jobs do not use."""

import pytest

from logweir.operators import aggregate, firewall, governance, search
from logweir.sources.broker import FolderBroker
from logweir.streaming.runner import start_stream
from tests.builders import deliver_records, make_entries_df, make_entry, line, record
from tests.compare import collect_rows, collect_sorted_values


@pytest.fixture(scope="module")
def entries(spark):
    denied = {"action": "Denied", "dstIp": "10.9.0.1"}
    return make_entries_df(
        spark,
        [
            make_entry(
                1, denied | {"dstPort": 443, "srcip": "10.0.0.2"}, message="a a a b"
            ),
            make_entry(
                2,
                denied | {"dstPort": "443", "srcip": "10.0.0.2"},
                message="Straße, ÉTÉ",
            ),
            make_entry(3, {"dstPort": 22}),
        ],
    )


def test_equals_compares_as_string_or_number(entries):
    def get_matching_ids(value):
        return collect_sorted_values(
            search.filter_fields(entries, [search.equals("properties.dstPort", value)]),
            "doc_id",
        )

    assert (get_matching_ids("443"), get_matching_ids(443)) == ([1, 2], [1])
    assert search.filter_fields(entries, []).count() == 3


def test_search_is_case_insensitive_and_finds_overlapping_phrases(entries):
    assert collect_sorted_values(
        search.search_text(entries, ["Été", "straße"]), "doc_id"
    ) == [2]
    assert collect_sorted_values(
        search.search_text(entries, ["A", "a"], "phrase"), "phrase_starts"
    ) == [[1, 2]]


def test_top_values_for_selected_fields(entries):
    (row,) = collect_rows(aggregate.top_values(entries, 1, ["properties.dstPort"]))
    assert (row["value_text"], row["n_entries"], row["share"]) == (
        "443",
        2,
        pytest.approx(2 / 3),
    )


def test_denied_traffic_by_server(entries):
    assert collect_rows(
        firewall.denied_traffic(entries, by=["dst_ip", "dst_port"])
    ) == [{"dst_ip": "10.9.0.1", "dst_port": "443", "n_denied": 2, "n_sources": 1}]


def test_denied_traffic_report_supports_streaming_input(spark, tmp_path):
    sources = {0: "10.0.0.2", 1: "10.0.0.2", 2: "10.0.0.3"}
    records = [
        record(offset, line(f'action="Denied" srcip={source}'))
        for offset, source in sources.items()
    ]
    deliver_records(tmp_path / "broker", records * 2)
    report = firewall.denied_traffic_in_records(
        FolderBroker(str(tmp_path / "broker")).stream(spark), ["severity"]
    )
    output_rows = []
    start_stream(
        report,
        lambda df, _: output_rows.extend(collect_rows(df)),
        str(tmp_path / "progress"),
        output_mode="complete",
    ).awaitTermination()
    assert output_rows == [{"severity": "Notice", "n_denied": 3, "n_sources": 2}]


@pytest.mark.parametrize(
    "call",
    [
        lambda df: search.flatten_properties(
            df, {"dstIp": ("dstIp", "string"), "dstip": ("dstip", "string")}
        ),
        lambda df: search.flatten_properties(df, {"Message": ("msg", "string")}),
        lambda df: search.flatten_properties(df, {"port": ("dstPort", "date")}),
        lambda df: search.search_text(df, []),
        lambda df: search.search_text(df, "disk"),
        lambda df: search.search_text(df, ["disk"], "fuzzy"),
        lambda df: aggregate.aggregate_by(
            df, {}, {"m": ("median", "properties.dstPort")}
        ),
        lambda df: governance.minimize_message(df, "shorten"),
    ],
)
def test_invalid_arguments_raise_value_error(entries, call):
    with pytest.raises(ValueError):
        call(entries)

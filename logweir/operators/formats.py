"""Opt-in parsers for syslog and payload formats beyond the plain one. All share the same entry schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import headers
from logweir.functions.evaluation import once
from logweir.functions.json_members import parse_json_members, members_to_items
from logweir.functions.pairs import (
    extract_bracket_items,
    build_properties,
    deduplicate_by_key,
    extract_pair_items,
    extract_structured_data_items,
)
from logweir.functions.times import utc_day
from logweir.operators.parse import (
    decode_value,
    entry_columns,
    passthrough_columns,
    record_lines,
    reject_lines,
    valid_lines,
)

REJECTED = "rejected"

_JSON_VALUE_KINDS = ("string", "number", "boolean", "nested")
# When only the payload of an RFC 3164 line is needed, any year that includes 29 February works.
_LEAP_YEAR = 2000


def split_rfc5424_full(lines: DataFrame) -> DataFrame:
    """Split full RFC 5424 lines into header fields, ``structured_data`` and ``payload``; drop other lines."""
    parts = _expand_parts(lines, headers.parse_rfc5424_line(F.col("line_text")))
    return parts.filter(F.col("line_form").isNotNull())


def parse_rfc5424_full(lines: DataFrame) -> DataFrame:
    """Parse RFC 5424 lines into entries; ``[id name="value"]`` becomes the property ``id.name``."""
    return _build_entries(split_rfc5424_full(lines), passthrough_columns(lines))


def parse_rfc3164(lines: DataFrame, year: int, time_zone: str = "UTC") -> DataFrame:
    """Parse RFC 3164 lines into entries. Missing IDs default to ``-``."""
    parts = _expand_parts(
        lines, headers.parse_rfc3164_line(F.col("line_text"), year, time_zone)
    )
    return _build_entries(
        parts.filter(F.col("line_form").isNotNull()), passthrough_columns(lines)
    )


def parse_any_form(lines: DataFrame, year: int, time_zone: str = "UTC") -> DataFrame:
    """Parse each line using the first matching ``line_form``: plain, full RFC 5424 or RFC 3164.

    Unmatched lines are marked ``rejected``, and ``message`` is their only populated entry field.
    """
    parts = _expand_parts(
        lines, headers.parse_syslog_line(F.col("line_text"), year, time_zone)
    ).fillna({"line_form": REJECTED})
    return _build_entries(parts, [*passthrough_columns(lines), "line_form"])


def parse_all_formats(
    records: DataFrame, year: int | None = None, time_zone: str = "UTC"
) -> DataFrame:
    """Parse broker records in any supported line and payload format into entries with a ``line_form``.

    Property precedence, lowest to highest: structured data, key-value pairs, then JSON members (or
    bracket items for non-JSON payloads). Unless ``year`` is given, the year of an RFC 3164 line is
    inferred from the broker timestamp.
    """
    lines = record_lines(records)
    parts = _expand_parts(lines, _parse_record(year, time_zone)).filter(
        F.isnotnull("line_form")
    )
    return _build_entries(
        parts,
        [*passthrough_columns(lines), "line_form"],
        payload_items(F.col("payload")),
    )


def reject_all_formats(
    records: DataFrame, year: int | None = None, time_zone: str = "UTC"
) -> DataFrame:
    """Return exactly the records ``parse_all_formats`` drops, with raw bytes and the plain-format reject reason."""
    return reject_lines(
        decode_value(records).filter(_parse_record(year, time_zone).isNull())
    )


def parse_bracket_payload(entries: DataFrame) -> DataFrame:
    """Add each payload's ``[key Value]`` items as properties, overriding pairs with the same key."""
    return _add_items(entries, extract_bracket_items(F.col("payload")))


def parse_json_payload(entries: DataFrame) -> DataFrame:
    """Add top-level JSON payload members as properties. Nested values stay JSON text; nulls are skipped."""
    return _add_items(entries, json_items(F.col("payload")))


def json_items(payload: Column) -> Column:
    """Return the non-null members of a JSON payload as items, or null if it is not a JSON object."""
    return members_to_items(parse_json_members(payload), _JSON_VALUE_KINDS)


def payload_items(payload: Column) -> Column:
    """Extract a payload's JSON members, falling back to bracket items, deduplicated by key."""
    return F.coalesce(
        json_items(payload), deduplicate_by_key(extract_bracket_items(payload))
    )


def with_payload(entries: DataFrame, any_form: bool = True) -> DataFrame:
    """Add each message's ``payload``, or null if unparseable. ``any_form=False`` accepts only the plain format."""
    message = F.col("message")
    payload = (
        headers.parse_syslog_line(message, _LEAP_YEAR)["payload"]
        if any_form
        else headers.extract_valid_payload(message)
    )
    return entries.withColumn("payload", once(payload))


def list_structured_properties(lines: DataFrame) -> DataFrame:
    """Return one row per property for lines with structured data; ``from_element`` flags its source."""
    candidate_lines = lines.filter(F.col("line_text").contains(" ["))
    parts = (
        split_rfc5424_full(candidate_lines)
        .dropna(subset=["structured_data"])
        .fillna({"payload": ""})
    )
    items = F.concat(
        _tag_items(extract_structured_data_items(F.col("structured_data")), True),
        _tag_items(extract_pair_items(F.col("payload")), False),
    )
    return _explode_tagged_items(
        parts, passthrough_columns(lines), items, "from_element"
    )


def list_bracket_properties(lines: DataFrame) -> DataFrame:
    """Return one row per property for valid lines with bracket items; ``from_item`` flags its source."""
    parts = valid_lines(lines).withColumn(
        "items", once(extract_bracket_items(F.col("payload")))
    )
    items = F.concat(
        _tag_items(extract_pair_items(F.col("payload")), False),
        _tag_items(F.col("items"), True),
    )
    return _explode_tagged_items(
        parts.filter(F.size("items") > 0),
        passthrough_columns(lines),
        items,
        "from_item",
    )


def list_json_members(lines: DataFrame) -> DataFrame:
    """Return one row per top-level member for valid lines whose payload is a JSON object."""
    passthrough_cols = passthrough_columns(lines)
    kind = F.col("kind")
    return (
        valid_lines(lines)
        .select(*passthrough_cols, F.inline(parse_json_members(F.col("payload"))))
        .select(
            *passthrough_cols,
            F.col("key").alias("prop_key"),
            kind.alias("json_kind"),
            F.when(kind.isin("string", "boolean"), F.col("text")).alias("value_text"),
            F.col("num").alias("value_num"),
            F.when(kind == "nested", F.col("text")).alias("nested_json"),
        )
    )


def _expand_parts(lines: DataFrame, parts: Column) -> DataFrame:
    return lines.withColumn("parts", once(parts)).select(*lines.columns, "parts.*")


def _parse_record(year: int | None, time_zone: str) -> Column:
    line = F.col("line_text")
    broker_day = utc_day(F.col("broker_time"))
    is_from_last_year = (F.month(broker_day) == 1) & F.substring_index(
        line, " ", 1
    ).endswith(">Dec")
    return headers.parse_syslog_line(
        line, year or F.year(broker_day) - is_from_last_year.cast("int"), time_zone
    )


def _build_entries(
    parts: DataFrame, passthrough_cols: Sequence[str], *extra_items: Column
) -> DataFrame:
    items = F.concat(
        extract_structured_data_items(F.col("structured_data")),
        extract_pair_items(F.col("payload")),
        *extra_items,
    )
    filled_parts = parts.fillna("", ["structured_data", "payload"])
    return filled_parts.select(
        *passthrough_cols, *entry_columns(build_properties(items))
    )


def _add_items(entries: DataFrame, items: Column) -> DataFrame:
    merged_properties = build_properties(F.concat(F.map_entries("properties"), items))
    return (
        with_payload(entries)
        .withColumn("properties", F.coalesce(merged_properties, "properties"))
        .drop("payload")
    )


def _tag_items(items: Column, tag: bool) -> Column:
    return F.transform(items, lambda item: item.withField("mark", F.lit(tag)))


def _explode_tagged_items(
    parts: DataFrame, passthrough_cols: Sequence[str], items: Column, tag_col: str
) -> DataFrame:
    return parts.select(*passthrough_cols, F.inline(deduplicate_by_key(items))).select(
        *passthrough_cols,
        F.col("key").alias("prop_key"),
        F.col("value.text").alias("value_text"),
        F.col("value.num").alias("value_num"),
        F.col("mark").alias(tag_col),
    )

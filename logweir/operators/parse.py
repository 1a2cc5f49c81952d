"""Parse raw log lines into typed entries.

Every operator takes a batch or streaming DataFrame with a ``line_text`` column and passes the
other columns through. All of them run in the JVM without a shuffle.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import headers, pairs
from logweir.functions.evaluation import once
from logweir.functions.priority import decode_facility, decode_severity
from logweir.functions.times import parse_timestamp
from logweir.schema import NAME_FIELDS

_TRANSPORT_COLUMNS = ("time_type", "record_key", "record_value", "headers")


def decode_value(records: DataFrame) -> DataFrame:
    """Decode the record value as UTF-8 into ``line_text``, replacing invalid byte sequences with U+FFFD."""
    return records.withColumn(
        "line_text", F.make_valid_utf8(F.col("record_value").cast("string"))
    )


def record_lines(records: DataFrame) -> DataFrame:
    """Add the decoded ``line_text`` and drop the raw transport columns."""
    return decode_value(records).drop(*_TRANSPORT_COLUMNS)


def filter_containing(records: DataFrame, *substrings: str) -> DataFrame:
    """Keep records whose raw value contains any of the substrings, as a cheap prefilter before parsing."""
    return records.filter(
        reduce(
            operator.or_, map(F.col("record_value").cast("string").contains, substrings)
        )
    )


def drop_blank(lines: DataFrame) -> DataFrame:
    """Drop null and empty lines. Lines are not trimmed, so whitespace-only lines are kept."""
    return lines.filter(F.col("line_text") != "")


def filter_header(lines: DataFrame) -> DataFrame:
    """Keep lines that start with a well-formed header, without validating its values."""
    return lines.filter(F.col("line_text").rlike(headers.PLAIN_HEADER_PATTERN))


def extract_header(lines: DataFrame) -> DataFrame:
    """Add ``header`` and its unvalidated fields, which are null for lines without a header."""
    header = F.col("header")
    return lines.withColumn(
        "header", once(headers.extract_plain_header(F.col("line_text")))
    ).withColumns(
        {
            **headers.extract_header_fields(header),
            "time_text": headers.extract_timestamp_text(header),
        }
    )


def extract_payload(lines: DataFrame) -> DataFrame:
    """Add ``payload`` to the result of ``extract_header``."""
    return lines.withColumn(
        "payload", headers.payload_after(F.col("line_text"), F.col("header"))
    )


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add the header fields, payload, ``event_time`` and reject ``reason`` (null if valid) to every line."""
    with_header = extract_header(lines).withColumn(
        "event_time", once(parse_timestamp(F.col("time_text")))
    )
    reason = headers.get_reject_reason(
        F.col("line_text"), F.col("header"), F.col("event_time")
    )
    return extract_payload(with_header).withColumn("reason", reason)


def valid_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Return the valid rows from ``inspect_lines``.

    With ``on_error="fail"``, a line with a well-formed header but invalid values raises an error.
    Blank and headerless lines are dropped in both modes.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error is 'drop' or 'fail', not {on_error!r}")
    reason = F.col("reason")
    is_valid = reason.isNull()
    if on_error == "fail":
        error = F.raise_error(F.concat_ws(": ", reason, "header"))
        is_valid = F.when(reason.isin(*headers.FATAL_REJECT_REASONS), error).otherwise(
            is_valid
        )
    return inspect_lines(lines).filter(is_valid)


def parse_logs(
    lines: DataFrame, on_error: str = "drop", keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse each valid line into an entry with ten fields.

    Pass ``keys`` to extract only those properties and avoid the cost of building the rest.
    """
    valid_df = valid_lines(lines, on_error)
    if keys:
        valid_df = valid_df.withColumn(
            "listing", once(pairs.serialize_pairs(F.col("payload")))
        )
        properties = pairs.select_properties(F.col("listing"), keys)
    else:
        properties = pairs.build_properties(pairs.extract_pair_items(F.col("payload")))
    return valid_df.select(*passthrough_columns(lines), *entry_columns(properties))


def parse_records(records: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Parse valid records into entries and drop the raw bytes. Redeliveries are not deduplicated."""
    return parse_logs(record_lines(records), keys=keys)


def reject_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that ``parse_logs`` drops, each with its reject ``reason``."""
    return (
        inspect_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def list_pairs(lines: DataFrame) -> DataFrame:
    """Explode each valid line into one row per key=value pair, numbered from 1 and including duplicates."""
    passthrough_cols = passthrough_columns(lines)
    pair = F.col("pair")
    exploded_pairs = F.posexplode(pairs.extract_pairs(F.col("payload"))).alias(
        "at", "pair"
    )
    return (
        valid_lines(lines)
        .select(*passthrough_cols, exploded_pairs)
        .select(
            *passthrough_cols,
            (F.col("at") + 1).alias("pair_no"),
            pairs.extract_pair_key(pair).alias("prop_key"),
            pairs.parse_pair_value(pair)["text"].alias("value_text"),
            pair.endswith('"').alias("quoted"),
        )
    )


def list_properties(entries: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each entry into one row per property, with ``prop_key``, ``value_text`` and ``value_num``."""
    exploded = entries.select(
        *passthrough_cols, F.explode_outer("properties").alias("prop_key", "value")
    )
    return exploded.filter(F.col("value.text").isNotNull()).select(
        *passthrough_cols,
        "prop_key",
        F.col("value.text").alias("value_text"),
        F.col("value.num").alias("value_num"),
    )


def passthrough_columns(lines: DataFrame) -> list[str]:
    """Return the names of all columns except ``line_text``."""
    return [name for name in lines.columns if name != "line_text"]


def entry_columns(properties: Column) -> list[Column | str]:
    """Return the ten entry columns to select from a parsed line."""
    return [
        "source_ip",
        decode_facility(F.col("priority_no")).alias("facility"),
        decode_severity(F.col("priority_no")).alias("severity"),
        properties.alias("properties"),
        F.col("line_text").alias("message"),
        "event_time",
        *NAME_FIELDS,
    ]

"""Parse syslog headers in three formats. Every line starts with the sender's IP address and a pipe.

plain
    ``10.0.0.1|<13>1 2024-01-02T03:04:05Z host app proc msgid - payload``: the subset of RFC 5424
    with simple names, whole-second UTC timestamps and no structured data. The default for ingestion.
full
    The complete RFC 5424 format.
old
    ``10.0.0.1|<34>Feb  5 17:32:18 host tag[42]: payload``, as in RFC 3164.

One anchored regex per format matches the header; fields are then extracted from that short substring.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.evaluation import let
from logweir.functions.pairs import SD_ELEMENT_PATTERN
from logweir.functions.priority import MAX_PRIORITY
from logweir.functions.times import parse_timestamp
from logweir.schema import NAME_FIELDS, NIL

# Reasons for rejecting a plain-format line, in order of precedence.
REJECT_REASONS = ("blank", "bad_header", "bad_priority", "no_payload", "bad_timestamp")
# The header is well-formed but the content is invalid, which indicates a faulty sender.
FATAL_REJECT_REASONS = ("bad_priority", "no_payload", "bad_timestamp")

# Regex fragments for the header patterns. Sender IP octets are not checked against the 255 limit.
SENDER_PATTERN = r"^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})\|"
_HEADER_PREFIX_PATTERN = SENDER_PATTERN + r"<\d{1,3}>"
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ZONED_DATETIME_PATTERN = _DATETIME_PATTERN + r"(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"
_BOM = "\ufeff"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

PLAIN_HEADER_PATTERN = (
    rf"{_HEADER_PREFIX_PATTERN}1 {_DATETIME_PATTERN}Z(?: [\w-]++){{5}}"
)
RFC5424_HEADER_PATTERN = rf"{_HEADER_PREFIX_PATTERN}1 (?:-|{_ZONED_DATETIME_PATTERN})(?: [!-~]++){{4}} (?:-|(?:{SD_ELEMENT_PATTERN})++)(?= |\z)"
RFC3164_HEADER_PATTERN = rf"{_HEADER_PREFIX_PATTERN}({_MONTH_PATTERN} [ \d]\d \d\d:\d\d:\d\d) ([!-~]++) (?:([\w./-]++)(?:\[(\d++)\])?: ?)?"


def extract_plain_header(line: Column) -> Column:
    """Return a line's plain-format header, or an empty string if there is no match."""
    return F.regexp_extract(line, PLAIN_HEADER_PATTERN, 0)


def extract_priority(header: Column) -> Column:
    """Extract the ``<PRI>`` value from a header in any format."""
    digits = F.substring_index(F.substring_index(header, ">", 1), "<", -1)
    return F.when(header != "", digits.cast("int"))


def extract_timestamp_text(header: Column) -> Column:
    """Extract the raw timestamp string from a plain or RFC 5424 header."""
    return F.when(
        header != "", F.substring_index(F.substring_index(header, " ", 2), " ", -1)
    )


def extract_header_fields(header: Column) -> dict[str, Column]:
    """Extract the source IP, priority and ``NAME_FIELDS`` from a plain or RFC 5424 header."""
    parts = F.split(header, " ", 7)
    return {
        "source_ip": F.when(header != "", F.substring_index(header, "|", 1)),
        "priority_no": extract_priority(header),
        **{
            name: F.get(parts, position)
            for position, name in enumerate(NAME_FIELDS, start=2)
        },
    }


def payload_after(line: Column, header: Column) -> Column:
    """Return the text after the header and a one-character separator, or null for a header-only line."""
    header_length = F.octet_length(header)
    has_payload = (header_length > 0) & (F.octet_length(line) > header_length)
    return F.when(has_payload, F.substr(line, F.length(header) + 2))


def get_reject_reason(line: Column, header: Column, event_time: Column) -> Column:
    """Return the first matching reason in ``REJECT_REASONS``, or null for a valid line."""
    return (
        F.when(line.isNull() | (line == ""), "blank")
        .when(header == "", "bad_header")
        .when(extract_priority(header) > MAX_PRIORITY, "bad_priority")
        .when(F.octet_length(line) == F.octet_length(header), "no_payload")
        .when(event_time.isNull(), "bad_timestamp")
    )


def parse_plain_line(line: Column) -> Column:
    """Parse a plain-format line into a struct, or return null if it is invalid."""

    def parse_with_header(header: Column) -> Column:
        def build_if_valid(event_time: Column) -> Column:
            parsed = _build_line_struct(
                "plain",
                extract_header_fields(header),
                event_time,
                payload_after(line, header),
            )
            return F.when(get_reject_reason(line, header, event_time).isNull(), parsed)

        return let(parse_timestamp(extract_timestamp_text(header)), build_if_valid)

    return let(extract_plain_header(line), parse_with_header)


def parse_rfc5424_line(line: Column) -> Column:
    """Parse an RFC 5424 line into a struct, or return null if it is invalid."""

    def parse_with_header(header: Column) -> Column:
        def build_if_valid(event_time: Column) -> Column:
            payload = payload_after(line, header)
            payload = F.when(
                payload.startswith(_BOM), F.substr(payload, F.lit(2))
            ).otherwise(payload)
            structured_data = F.when(header.endswith("]"), F.split(header, " ", 7)[6])
            parsed = _build_line_struct(
                "full",
                extract_header_fields(header),
                event_time,
                payload,
                structured_data,
            )
            has_valid_timestamp = event_time.isNotNull() | (timestamp_text == NIL)
            return F.when(
                (extract_priority(header) <= MAX_PRIORITY) & has_valid_timestamp, parsed
            )

        timestamp_text = extract_timestamp_text(header)
        return let(
            parse_timestamp(F.when(timestamp_text != NIL, timestamp_text)),
            build_if_valid,
        )

    return let(F.regexp_extract(line, RFC5424_HEADER_PATTERN, 0), parse_with_header)


def parse_rfc3164_line(
    line: Column, year: int | Column, time_zone: str = "UTC"
) -> Column:
    """Parse an RFC 3164 line into a struct, or return null if it is invalid.

    The format has no year or time zone, so both come from the arguments.
    """

    def parse_with_header(header: Column) -> Column:
        def extract_group(index: int) -> Column:
            return F.nullif(
                F.regexp_extract(header, RFC3164_HEADER_PATTERN, index), F.lit("")
            )

        padded_timestamp = F.replace(extract_group(2), F.lit("  "), F.lit(" 0"))
        event_time = F.try_to_timestamp(
            F.concat(
                F.lpad(F.lit(year).cast("string"), 4, "0"),
                F.lit(" "),
                padded_timestamp,
                F.lit(f" {time_zone}"),
            ),
            F.lit("yyyy MMM dd HH:mm:ss VV"),
        )
        fields = {
            "source_ip": extract_group(1),
            "priority_no": extract_priority(header),
            "host_name": extract_group(3),
            "app_name": F.coalesce(extract_group(4), F.lit(NIL)),
            "proc_id": F.coalesce(extract_group(5), F.lit(NIL)),
            "msg_id": F.lit(NIL),
        }
        is_valid = (extract_priority(header) <= MAX_PRIORITY) & event_time.isNotNull()
        return F.when(
            is_valid,
            _build_line_struct(
                "old", fields, event_time, F.substr(line, F.length(header) + 1)
            ),
        )

    return let(F.regexp_extract(line, RFC3164_HEADER_PATTERN, 0), parse_with_header)


def parse_syslog_line(
    line: Column, year: int | Column, time_zone: str = "UTC"
) -> Column:
    """Parse a line as plain, RFC 5424 or RFC 3164, in that order; return null if none matches."""
    return F.coalesce(
        parse_plain_line(line),
        parse_rfc5424_line(line),
        parse_rfc3164_line(line, year, time_zone),
    )


def extract_valid_payload(line: Column) -> Column:
    """Return the payload of a plain-format line, or null if the line is invalid."""

    def extract_payload(header: Column) -> Column:
        reason = get_reject_reason(
            line, header, parse_timestamp(extract_timestamp_text(header))
        )
        return F.when(reason.isNull(), payload_after(line, header))

    return let(extract_plain_header(line), extract_payload)


def _build_line_struct(
    line_format: str,
    fields: dict[str, Column],
    event_time: Column,
    payload: Column,
    structured_data: Column | None = None,
) -> Column:
    if structured_data is None:
        structured_data = F.lit(None).cast("string")
    return F.struct(
        F.lit(line_format).alias("line_form"),
        *(column.alias(name) for name, column in fields.items()),
        event_time.alias("event_time"),
        structured_data.alias("structured_data"),
        payload.alias("payload"),
    )

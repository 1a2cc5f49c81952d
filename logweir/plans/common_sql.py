"""Shared SQL fragments for the DuckDB reference queries of the predefined jobs.

The queries favor simplicity, using pairwise joins and whole-table windows, and share no logic
with the Spark code. They expect a view for each input table.
"""

from logweir.functions.priority import FACILITIES, SEVERITIES

SENDER_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PAIR_PATTERN = r'(\w+)=("[\w .:-]+"|[\d.:]+)'
BRACKET_ITEM_PATTERN = r"\[(\w+) ([^\[\]]+)\]"
SD_NAME = r"[!#-<>-\\^-~]+"
SD_VALUE = r'(?:[^"\\]|\\.)*'
SD_ELEMENT = rf'\[{SD_NAME}(?: {SD_NAME}="{SD_VALUE}")*\]'
SD_PARAMETERS = rf"""flatten(list_transform(
    regexp_extract_all(structured_data, '(?s){SD_ELEMENT}'),
    lambda element: list_transform(
        regexp_extract_all(element, '(?s) ({SD_NAME})="({SD_VALUE})"', ['name', 'escaped']),
        lambda p: {{
            'key': regexp_extract(element[2:], '{SD_NAME}') || '.' || p.name,
            'text': regexp_replace(coalesce(p.escaped, ''), '\\(["\\\]])', '\1', 'g')
        }}
    )
))"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_PLAIN_PATTERN = rf"(?s)^({SENDER_PATTERN})\|<(\d{{1,3}})>1 ({_TIMESTAMP_PATTERN}Z) ([\w-]+) ([\w-]+) ([\w-]+) ([\w-]+) [\w-]+(.*)"
_RFC5424_PATTERN = (
    rf"(?s)^({SENDER_PATTERN})\|<(\d{{1,3}})>1 (?:-|({_TIMESTAMP_PATTERN})(?:\.(\d{{1,6}}))?(?:Z|([+-])(\d\d):([0-5]\d)))"
    rf" ([!-~]+) ([!-~]+) ([!-~]+) ([!-~]+) (-|(?:{SD_ELEMENT})+)( .*)?$"
)
_RFC3164_PATTERN = (
    rf"(?s)^({SENDER_PATTERN})\|<(\d{{1,3}})>((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" [ \d]\d \d\d:\d\d:\d\d) ([!-~]+) (?:([\w./-]+)(?:\[(\d+)\])?: ?)?(.*)"
)

# Patterns for hex-encoded UTF-8: a complete character, and the longest incomplete prefix of one.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION})"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION})"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_3_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = (
    f"{_UTF8_3_BYTE_PREFIX}|{_UTF8_4_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|.."
)

ENTRY_COLUMNS = (
    "source_ip, facility, severity, event_time, host_name, app_name, proc_id, msg_id"
)
_LABELS = (
    f"{list(FACILITIES)}[priority_no // 8 + 1] AS facility,"
    f" {list(SEVERITIES)}[priority_no % 8 + 1] AS severity"
)


def utc(column: str) -> str:
    """Convert a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def text(key: str) -> str:
    """Select the text value of a property."""
    return f"properties['{key}'].text"


def num(key: str) -> str:
    """Select the numeric value of a property."""
    return f"properties['{key}'].num"


def number(raw_value: str) -> str:
    """Cast an unquoted value to DOUBLE, or NULL if it is not numeric."""
    return rf"CASE WHEN regexp_full_match({raw_value}, '\d+\.?\d*|\.\d+') THEN try_cast({raw_value} AS DOUBLE) END"


def deduplicate_by_key(items: str) -> str:
    """Deduplicate a list of structs by key, keeping the last occurrence."""
    return (
        f"list_filter({items}, lambda one, i:"
        f" NOT list_contains(list_transform({items}[i + 1:], lambda later: later.key), one.key))"
    )


def properties_text(condition: str = "true") -> str:
    """Format the properties ``p`` that satisfy ``condition`` as one line of sorted ``key=value`` pairs."""
    return f"""coalesce(array_to_string(list_transform(
        list_sort(list_filter(map_entries(properties), lambda p: {condition})),
        lambda p: p.key || '=' || if(p.value.num IS NULL, '"' || p.value.text || '"', p.value.text)
    ), ' '), '')"""


def index_name(timestamp: str) -> str:
    """Build the daily syslog index name for a timestamp."""
    return f"'syslog-' || coalesce(strftime({timestamp}, '%Y-%m-%d'), 'undated')"


def matches_pattern(name: str, pattern: str) -> str:
    """Check whether a name matches an index pattern."""
    return rf"regexp_full_match({name}, '(?s)' || replace(regexp_escape({pattern}), '\*', '.*'))"


def is_json_object(document: str) -> str:
    """Check whether a string is one strict JSON object; DuckDB by itself accepts trailing commas and NaN."""
    masked_json = rf"""regexp_replace({document}, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g')"""
    return (
        rf"coalesce(json_valid({document}) AND regexp_matches({document}, '^\s*\{{')"
        rf" AND NOT regexp_matches({masked_json}, ',\s*[\]}}]|[nN]'), false)"
    )


def json_members(relation: str, document: str, key_columns: str) -> str:
    """Explode each row's JSON object into members with type and text, keeping the last of any duplicate name."""
    return f"""(
        SELECT r.*, member.key AS prop_key, member.value ->> '$' AS member_text,
            CASE member.type
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'nested' WHEN 'ARRAY' THEN 'nested' ELSE 'number'
            END AS json_kind
        FROM {relation} r, json_each(if({is_json_object(document)}, {document}, '{{}}')) member
        QUALIFY row_number() OVER (PARTITION BY {key_columns}, member.key ORDER BY member.id DESC) = 1
    )"""


def inspect_lines(lines: str) -> str:
    """Parse each ``line_text`` into plain header fields, a payload and a rejection reason (NULL if valid)."""
    return f"""(
        SELECT * EXCLUDE (h), h.source_ip, try_cast(h.priority AS INTEGER) AS priority_no, h.time_text,
            h.host_name, h.app_name, h.proc_id, h.msg_id, if(h.rest <> '', h.rest[2:], NULL) AS payload,
            try_strptime(h.time_text, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
            CASE
                WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN priority_no IS NULL THEN 'bad_header'
                WHEN priority_no > 191 THEN 'bad_priority'
                WHEN payload IS NULL THEN 'no_payload'
                WHEN event_time IS NULL THEN 'bad_timestamp'
            END AS reason
        FROM (
            SELECT *, regexp_extract(line_text, '{_PLAIN_PATTERN}', [
                'source_ip', 'priority', 'time_text', 'host_name', 'app_name', 'proc_id', 'msg_id', 'rest'
            ]) AS h FROM {lines}
        )
    )"""


def with_properties(parsed_lines: str) -> str:
    """Add facility and severity labels, ordered key-value ``pairs`` and ``properties`` to parsed lines."""
    return f"""(
        SELECT *, line_text AS message, {_LABELS},
            map_from_entries(list_transform({deduplicate_by_key("pairs")}, lambda p: {{
                'key': p.key, 'value': {{'text': trim(p.written, '"'), 'num': {number("p.written")}}}
            }})) AS properties
        FROM (
            SELECT *, regexp_extract_all(coalesce(payload, ''), '{PAIR_PATTERN}', ['key', 'written']) AS pairs
            FROM {parsed_lines}
        )
    )"""


def parsed(lines: str) -> str:
    """Parse lines into log entries, dropping invalid lines."""
    return with_properties(f"(FROM {inspect_lines(lines)} WHERE reason IS NULL)")


def parse_rfc5424(lines: str) -> str:
    """Parse RFC 5424 lines into log entries, dropping all other lines."""
    return with_properties(f"""(
        SELECT * EXCLUDE (h), h.source_ip, try_cast(h.priority AS INTEGER) AS priority_no,
            coalesce(try_cast(h.hours AS INTEGER) * 60 + try_cast(h.minutes AS INTEGER), 0) AS zone_minutes,
            try_strptime(h.seconds, '%Y-%m-%dT%H:%M:%S')
                + to_microseconds(rpad(coalesce(h.fraction, ''), 6, '0')::BIGINT)
                - to_minutes(if(h.sign = '-', -1, 1) * zone_minutes) AS event_time,
            h.host_name, h.app_name, h.proc_id, h.msg_id, nullif(h.data, '-') AS structured_data,
            if(h.rest <> '', regexp_replace(h.rest[2:], '^' || chr(65279), ''), NULL) AS payload
        FROM (
            SELECT *, regexp_extract(line_text, '{_RFC5424_PATTERN}', [
                'source_ip', 'priority', 'seconds', 'fraction', 'sign', 'hours', 'minutes',
                'host_name', 'app_name', 'proc_id', 'msg_id', 'data', 'rest'
            ]) AS h FROM {lines}
        )
        WHERE priority_no <= 191 AND zone_minutes <= 18 * 60
            AND (coalesce(h.seconds, '') = '' OR event_time IS NOT NULL)
    )""")


def parse_rfc3164(lines: str) -> str:
    """Parse RFC 3164 lines into log entries, dropping all other lines."""
    return with_properties(f"""(
        SELECT * EXCLUDE (h), h.source_ip, try_cast(h.priority AS INTEGER) AS priority_no,
            try_strptime('2024 ' || replace(h.time, '  ', ' 0'), '%Y %b %d %H:%M:%S') AS event_time,
            h.host_name, coalesce(nullif(h.tag, ''), '-') AS app_name,
            coalesce(nullif(h.pid, ''), '-') AS proc_id, '-' AS msg_id, h.payload
        FROM (
            SELECT *, regexp_extract(line_text, '{_RFC3164_PATTERN}', [
                'source_ip', 'priority', 'time', 'host_name', 'tag', 'pid', 'payload'
            ]) AS h FROM {lines}
        )
        WHERE priority_no <= 191 AND event_time IS NOT NULL
    )""")


RECORDS = f"""(
    SELECT *, coalesce(try(decode(record_value)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(record_value), '{_UTF8_CHARACTER}|{_UTF8_INVALID_SEQUENCE}'),
        lambda piece: if(regexp_full_match(piece, '{_UTF8_CHARACTER}'), piece, 'EFBFBD')
    ), '')))) AS line_text
    FROM (
        SELECT topic, partition_no, offset_no, {utc("broker_time")} AS broker_time, record_value,
            count(*) AS n_deliveries
        FROM broker_records GROUP BY ALL
    )
)"""
SYSLOG_RECORDS = f"(FROM {RECORDS} WHERE topic = 'syslog')"
SYSLOG_ENTRIES = parsed(SYSLOG_RECORDS)
ARCHIVE_ENTRIES = parsed("archive_lines")

# Stored entries with absent properties dropped and commonly used derived columns added.
ENTRIES = rf"""(
    SELECT *, {text("type")} AS kind, {text("action")} AS verdict, {text("srcip")} AS src_ip,
        {text("dstIp")} AS dst_ip, {text("dstPort")} AS dst_port,
        try_cast(regexp_extract(index_name, '-(\d{{4}}-\d\d-\d\d)$', 1) AS DATE) AS index_day,
        regexp_extract_all(lower(coalesce(message, '')), '[\p{{L}}\p{{Nd}}_.]+') AS tokens
    FROM (
        SELECT * REPLACE (
            {utc("event_time")} AS event_time,
            map_from_entries(list_filter(map_entries(properties), lambda p: p.value.text IS NOT NULL))
                AS properties
        ) FROM log_entries
    )
)"""

LATEST_COMMITS = """(
    FROM group_commits QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY commit_time DESC, next_offset DESC
    ) = 1
)"""

"""DuckDB reference queries for the parsing jobs."""

from logweir.plans import common_sql as sql

DECODE_RECORDS = f"""
SELECT topic, partition_no, offset_no, line_text, octet_length(record_value) AS n_bytes,
    coalesce(encode(line_text) <> record_value, false) AS repaired
FROM {sql.RECORDS}
"""

SPLIT_HEADER = f"""
SELECT file_name, line_no, source_ip, priority_no, time_text, host_name, app_name, proc_id, msg_id, payload
FROM {sql.inspect_lines("archive_lines")} WHERE priority_no IS NOT NULL
"""

PARSE_LOGS = f"""
SELECT file_name, line_no, {sql.ENTRY_COLUMNS}, message, {sql.properties_text()} AS properties_text
FROM {sql.ARCHIVE_ENTRIES}
"""

REJECT_LINES = f"""
SELECT partition_no, offset_no, line_text, reason
FROM {sql.inspect_lines(sql.SYSLOG_RECORDS)} WHERE reason IS NOT NULL
"""

RECOVER_QUARANTINED = f"""
WITH held AS (
    SELECT partition_no, offset_no, broker_time, line_text, reason
    FROM {sql.inspect_lines(sql.SYSLOG_RECORDS)} WHERE reason IS NOT NULL
),
readings AS (
    SELECT partition_no, offset_no, 'full' AS form, source_ip, event_time FROM {sql.parse_rfc5424("held")}
    UNION ALL SELECT partition_no, offset_no, 'old', source_ip, event_time FROM {sql.parse_rfc3164("held")}
)
SELECT partition_no, offset_no, coalesce(form, 'rejected') AS line_form,
    if(form IS NULL, NULL, {sql.index_name("broker_time")}) AS index_name, source_ip, event_time,
    if(form IS NULL, reason, NULL) AS reason
FROM held LEFT JOIN readings USING (partition_no, offset_no)
"""

EXTRACT_PAIRS = f"""
SELECT file_name, line_no, pair_no::INTEGER AS pair_no, pair.key AS prop_key,
    trim(pair.written, '"') AS value_text, starts_with(pair.written, '"') AS quoted
FROM (
    SELECT file_name, line_no, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS pair_no
    FROM {sql.ARCHIVE_ENTRIES}
)
"""

PARSE_PROPERTIES = f"""
SELECT partition_no, offset_no, p.key AS prop_key, p.value.text AS value_text, p.value.num AS value_num
FROM (SELECT partition_no, offset_no, unnest(map_entries(properties)) AS p FROM {sql.SYSLOG_ENTRIES})
"""

PARSE_RFC5424_FULL = f"""
SELECT file_name, line_no, {sql.ENTRY_COLUMNS}, structured_data, payload FROM {sql.parse_rfc5424("archive_lines")}
"""

PARSE_STRUCTURED_DATA = f"""
WITH lines AS (FROM {sql.parse_rfc5424("archive_lines")} WHERE structured_data IS NOT NULL),
listed AS (SELECT file_name, line_no, {sql.SD_PARAMETERS} AS parameters FROM lines)
SELECT file_name, line_no, p.key AS prop_key, p.text AS value_text, NULL::DOUBLE AS value_num,
    true AS from_element
FROM (SELECT file_name, line_no, unnest({sql.deduplicate_by_key("parameters")}) AS p FROM listed)
UNION ALL
SELECT file_name, line_no, p.key, p.value.text, p.value.num, false
FROM (SELECT file_name, line_no, unnest(map_entries(properties)) AS p FROM lines)
"""

PARSE_RFC3164 = f"""
SELECT file_name, line_no, {sql.ENTRY_COLUMNS}, message, {sql.properties_text()} AS properties_text
FROM {sql.parse_rfc3164("archive_lines")}
"""

PARSE_BRACKET_PAYLOAD = f"""
WITH lines AS (
    SELECT partition_no, offset_no, properties,
        regexp_extract_all(payload, '{sql.BRACKET_ITEM_PATTERN}', ['key', 'text']) AS items
    FROM {sql.SYSLOG_ENTRIES} WHERE len(items) > 0
),
found AS (
    SELECT partition_no, offset_no, p.key AS prop_key, p.text AS value_text,
        {sql.number("p.text")} AS value_num, true AS from_item
    FROM (SELECT partition_no, offset_no, unnest({sql.deduplicate_by_key("items")}) AS p FROM lines)
    UNION ALL
    SELECT partition_no, offset_no, p.key, p.value.text, p.value.num, false
    FROM (SELECT partition_no, offset_no, unnest(map_entries(properties)) AS p FROM lines)
)
FROM found
QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no, prop_key ORDER BY from_item DESC) = 1
"""

PARSE_JSON_PAYLOAD = f"""
SELECT partition_no, offset_no, prop_key, json_kind,
    if(json_kind IN ('string', 'boolean'), member_text, NULL) AS value_text,
    if(json_kind = 'number', member_text::DOUBLE, NULL) AS value_num,
    if(json_kind = 'nested', member_text, NULL) AS nested_json
FROM {sql.json_members(sql.SYSLOG_ENTRIES, "payload", "partition_no, offset_no")}
"""

"""DuckDB reference queries for the ingest jobs."""

from logweir.plans import common_sql as sql

_ARRIVAL_INDEX_COLUMN = f"{sql.index_name('broker_time')} AS index_name"

INGEST_STREAM = f"""
SELECT partition_no, offset_no, {_ARRIVAL_INDEX_COLUMN}, {sql.ENTRY_COLUMNS}, message,
    {sql.properties_text()} AS properties_text
FROM {sql.SYSLOG_ENTRIES}
"""

INGEST_FROM_SUBMIT_TIME = f"""
SELECT partition_no, offset_no, start_offset, {_ARRIVAL_INDEX_COLUMN}, source_ip, event_time, message
FROM {sql.SYSLOG_ENTRIES} JOIN (
    SELECT partition_no, min(offset_no) AS start_offset FROM {sql.SYSLOG_RECORDS}
    WHERE broker_time >= '2024-03-01 12:00:00' GROUP BY ALL
) USING (partition_no)
WHERE offset_no >= start_offset
"""

INGEST_GOVERNED = f"""
SELECT partition_no, offset_no, {_ARRIVAL_INDEX_COLUMN}, source_ip, severity, event_time, false AS has_message,
    {sql.properties_text("lower(p.key) <> 'user'")} AS properties_text
FROM {sql.SYSLOG_ENTRIES} WHERE source_ip IN (SELECT source_ip FROM senders WHERE needed)
"""

INGEST_LATE = f"""
SELECT {_ARRIVAL_INDEX_COLUMN}, event_time::DATE AS event_day, count(*) AS n_entries,
    count(*) FILTER (broker_time > event_time + INTERVAL 10 MINUTE) AS n_late,
    count(*) FILTER (broker_time < event_time - INTERVAL 10 MINUTE) AS n_early
FROM {sql.SYSLOG_ENTRIES} GROUP BY ALL
"""

INGEST_MIXED_FORMATS = f"""
WITH readings AS (
    SELECT file_name, line_no, 1 AS choice, 'plain' AS form, {sql.ENTRY_COLUMNS} FROM {sql.ARCHIVE_ENTRIES}
    UNION ALL SELECT file_name, line_no, 2, 'full', {sql.ENTRY_COLUMNS} FROM {sql.parse_rfc5424("archive_lines")}
    UNION ALL SELECT file_name, line_no, 3, 'old', {sql.ENTRY_COLUMNS} FROM {sql.parse_rfc3164("archive_lines")}
)
SELECT file_name, line_no, coalesce(form, 'rejected') AS line_form,
    if(form IS NULL, NULL, {sql.index_name("event_time")}) AS index_name,
    source_ip, facility, severity, event_time, host_name, app_name
FROM archive_lines LEFT JOIN readings USING (file_name, line_no)
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY choice) = 1
"""

_PARSED_COLUMNS = f"partition_no, offset_no, broker_time, {sql.ENTRY_COLUMNS}, message, payload, properties"

INGEST_ALL_FORMATS = f"""
WITH records AS MATERIALIZED {sql.SYSLOG_RECORDS},
entries AS MATERIALIZED (
    FROM (
        SELECT {_PARSED_COLUMNS}, 1 AS choice, 'plain' AS line_form, NULL AS structured_data FROM {sql.parsed("records")}
        UNION ALL SELECT {_PARSED_COLUMNS}, 2, 'full', structured_data FROM {sql.parse_rfc5424("records")}
        UNION ALL SELECT {_PARSED_COLUMNS}, 3, 'old', NULL FROM {sql.parse_rfc3164("records")}
    )
    QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY choice) = 1
),
listed AS (
    SELECT *, {sql.SD_PARAMETERS} AS parameters, regexp_extract_all(
        if({sql.is_json_object("payload")}, '', coalesce(payload, '')), '{sql.BRACKET_ITEM_PATTERN}', ['key', 'text']
    ) AS items FROM entries
),
found AS (
    SELECT partition_no, offset_no, 1 AS turn, p.key, p.text, NULL::DOUBLE AS num, true AS spelled
    FROM (SELECT partition_no, offset_no, unnest({sql.deduplicate_by_key("parameters")}) AS p FROM listed)
    UNION ALL
    SELECT partition_no, offset_no, 2, p.key, p.value.text, p.value.num, true
    FROM (SELECT partition_no, offset_no, unnest(map_entries(properties)) AS p FROM entries)
    UNION ALL
    SELECT partition_no, offset_no, 3, p.key, p.text, {sql.number("p.text")}, true
    FROM (SELECT partition_no, offset_no, unnest({sql.deduplicate_by_key("items")}) AS p FROM listed)
    UNION ALL
    SELECT partition_no, offset_no, 3, prop_key, member_text, if(json_kind = 'number', member_text::DOUBLE, NULL),
        json_kind IN ('string', 'boolean')
    FROM {sql.json_members("entries", "payload", "partition_no, offset_no")} WHERE json_kind <> 'null'
),
summed AS (
    SELECT partition_no, offset_no, count(*) AS n, sum(num) AS total,
        string_agg(key || '=' || if(num IS NULL, '"' || text || '"', text), ' ' ORDER BY key) FILTER (spelled) AS pairs
    FROM (FROM found QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no, key ORDER BY turn DESC) = 1)
    GROUP BY ALL
)
SELECT partition_no, offset_no, line_form, {_ARRIVAL_INDEX_COLUMN}, {sql.ENTRY_COLUMNS}, message,
    coalesce(n, 0) AS n_properties, coalesce(total, 0) AS number_sum, coalesce(pairs, '') AS properties_text
FROM entries LEFT JOIN summed USING (partition_no, offset_no)
"""

INGEST_SCHEDULED_BATCH = f"""
SELECT partition_no, from_offset, count(*) FILTER (unread) AS n_read,
    count(*) FILTER (unread AND reason IS NULL) AS n_stored,
    coalesce(max(offset_no) FILTER (unread) + 1, from_offset) AS new_offset
FROM (
    SELECT *, next_offset AS from_offset, coalesce(offset_no >= next_offset, true) AS unread
    FROM {sql.inspect_lines(sql.SYSLOG_RECORDS)}
    LEFT JOIN (FROM {sql.LATEST_COMMITS} WHERE group_name = 'nightly') USING (topic, partition_no)
)
GROUP BY partition_no, from_offset
"""

BACKFILL_MERGE = f"""
WITH lines AS (
    SELECT event_time, source_ip, message, true AS stored FROM {sql.SYSLOG_ENTRIES}
    UNION ALL SELECT event_time, source_ip, message, false FROM {sql.ARCHIVE_ENTRIES}
),
counted AS (
    SELECT event_time, source_ip, message, count(*) FILTER (stored) AS s, count(*) FILTER (NOT stored) AS a
    FROM lines GROUP BY ALL
)
SELECT event_time::DATE AS event_day, source_ip, sum(s)::BIGINT AS n_before,
    sum(greatest(a - s, 0))::BIGINT AS n_added, sum(greatest(a, s))::BIGINT AS n_after
FROM counted GROUP BY ALL
"""

VALIDATE_FILES_STRICT = f"""
SELECT file_name, count(*) FILTER (reason IS NULL) AS n_valid, count(*) FILTER (NOT fatal) AS n_dropped,
    count(*) FILTER (fatal) AS n_fatal, min(line_no) FILTER (fatal) AS first_fatal_line,
    arg_min(reason, line_no) FILTER (fatal) AS first_fatal_reason, if(n_fatal = 0, n_valid, 0) AS n_stored
FROM (SELECT *, reason NOT IN ('blank', 'bad_header') AS fatal FROM {sql.inspect_lines("archive_lines")})
GROUP BY file_name
"""

PUBLISH_FLOWS = f"""
SELECT DISTINCT flow_id, 'syslog' AS topic, concat(
    source_ip, '|<', facility_code * 8 + severity_code, '>1 ',
    strftime({sql.utc("event_time")}, '%Y-%m-%dT%H:%M:%SZ'), ' ', host_name, ' ', app_name,
    ' - - - eventtime=', (epoch_us(event_time) - (epoch_us(event_time) % 1000 + 1000) % 1000) // 1000,
    ' logid="' || log_id || '"', ' type="traffic" subtype="forward" level="notice"',
    ' srcip=' || src_ip, ' srcport=' || src_port, ' dstIp=' || dst_ip, ' dstPort=' || dst_port,
    ' action="' || verdict || '"'
) AS line_text
FROM traffic_flows
WHERE source_ip IS NOT NULL AND event_time IS NOT NULL AND host_name IS NOT NULL AND app_name IS NOT NULL
    AND facility_code BETWEEN 0 AND 23 AND severity_code BETWEEN 0 AND 7
"""

PUBLISH_AND_INGEST = f"""
WITH published AS ({PUBLISH_FLOWS})
SELECT flow_id, coalesce(outcome, 'unpublished') AS outcome, facility, severity, event_time,
    {sql.text("srcip")} AS src_ip, {sql.text("dstIp")} AS dst_ip, {sql.text("action")} AS verdict
FROM (SELECT DISTINCT flow_id FROM traffic_flows)
LEFT JOIN (
    SELECT flow_id, coalesce(reason, 'stored') AS outcome FROM {sql.inspect_lines("published")}
) USING (flow_id)
LEFT JOIN {sql.parsed("published")} USING (flow_id)
"""

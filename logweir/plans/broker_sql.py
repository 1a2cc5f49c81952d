"""DuckDB reference queries for the broker reports."""

from logweir.plans import common_sql as sql

SENDER_PARSE_QUALITY = rf"""
SELECT coalesce(nullif(regexp_extract(line_text, '^({sql.SENDER_PATTERN})\|', 1), ''), 'unknown') AS sender,
    sum(n_deliveries)::BIGINT AS n_deliveries, count(*) AS n_records,
    count(*) FILTER (reason IS NULL) AS n_valid,
    count(*) FILTER (reason = 'blank') AS n_blank,
    count(*) FILTER (reason = 'bad_header') AS n_bad_header,
    count(*) FILTER (reason = 'bad_priority') AS n_bad_priority,
    count(*) FILTER (reason = 'no_payload') AS n_no_payload,
    count(*) FILTER (reason = 'bad_timestamp') AS n_bad_timestamp,
    count(reason) / count(*) AS loss_rate
FROM {sql.inspect_lines(sql.SYSLOG_RECORDS)} GROUP BY ALL
"""

PROPERTY_TYPE_CONFLICTS = f"""
WITH sightings AS (
    SELECT {sql.index_name("broker_time")} AS index_name, p.key AS prop_key, p.value.text AS value_text,
        if(p.value.num IS NULL, 'string', 'number') AS kind,
        first_value(kind) OVER in_order AS first_type, row_number() OVER in_order AS place
    FROM (
        SELECT broker_time, partition_no, offset_no, unnest(map_entries(properties)) AS p
        FROM {sql.SYSLOG_ENTRIES}
    )
    WINDOW in_order AS (PARTITION BY index_name, prop_key ORDER BY broker_time, partition_no, offset_no)
)
SELECT index_name, prop_key, count(*) FILTER (kind = 'number') AS n_numbers,
    count(*) FILTER (kind = 'string') AS n_strings, first_type,
    arg_min(value_text, place) FILTER (kind <> first_type) AS first_conflict_text
FROM sightings GROUP BY ALL HAVING n_numbers > 0 AND n_strings > 0
"""

DELIVERY_DELAY = f"""
SELECT source_ip, len(delays) AS n_lines, delays[1] AS min_ms, delays[(n_lines + 1) // 2] AS median_ms,
    delays[(n_lines * 95 + 99) // 100] AS p95_ms, delays[-1] AS max_ms, abs(median_ms) > 60000 AS clock_suspect
FROM (
    SELECT source_ip, list_sort(list(epoch_us(broker_time) // 1000 - epoch_ms(event_time))) AS delays
    FROM {sql.SYSLOG_ENTRIES} GROUP BY ALL
)
"""

CONSUMER_LAG = f"""
WITH records AS (
    SELECT DISTINCT topic, partition_no, offset_no, {sql.utc("broker_time")} AS broker_time FROM broker_records
),
readers AS (
    SELECT group_name, topic, partition_no FROM group_commits
    UNION SELECT group_name, topic, partition_no
    FROM (SELECT DISTINCT group_name, topic FROM group_commits) JOIN records USING (topic)
)
SELECT group_name, topic, partition_no, next_offset AS committed_offset, max(offset_no) + 1 AS end_offset,
    count(offset_no) FILTER (coalesce(offset_no >= next_offset, true)) AS n_unread,
    min(broker_time) FILTER (coalesce(offset_no >= next_offset, true)) AS oldest_unread
FROM readers LEFT JOIN {sql.LATEST_COMMITS} USING (group_name, topic, partition_no)
LEFT JOIN records USING (topic, partition_no)
GROUP BY ALL
"""

SKIPPED_BACKLOG = f"""
SELECT topic, partition_no, start_offset, count(*) FILTER (offset_no >= start_offset) AS n_taken,
    count(*) - n_taken AS n_skipped
FROM (
    SELECT *, min(offset_no) FILTER (broker_time >= '2024-03-01 12:00:00')
        OVER (PARTITION BY topic, partition_no) AS start_offset
    FROM {sql.RECORDS}
)
GROUP BY topic, partition_no, start_offset
"""

OFFSET_GAPS = f"""
SELECT topic, partition_no, offset_no + 1 AS first_missing, lead(offset_no) OVER in_order - 1 AS last_missing,
    last_missing - offset_no AS n_missing, broker_time AS time_before,
    lead(broker_time) OVER in_order AS time_after
FROM {sql.RECORDS}
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
"""

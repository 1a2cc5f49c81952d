"""DuckDB reference queries for the dashboard summaries."""

from logweir.plans import common_sql as sql

PROPERTY_ROWS = f"""(
    SELECT source_ip, app_name, event_time, p.key AS prop_key, p.value.text AS value_text,
        p.value.num AS value_num
    FROM (SELECT source_ip, app_name, event_time, unnest(map_entries(properties)) AS p FROM {sql.ENTRIES})
)"""
_FIRST_WEEK_FILTER = "event_time >= '2024-02-19' AND event_time < '2024-02-26'"
_THIRD_WEEK_FILTER = "event_time >= '2024-03-04' AND event_time < '2024-03-11'"


def _infer_type(condition: str) -> str:
    return f"""CASE
        WHEN count(*) FILTER ({condition}) = 0 THEN 'absent'
        WHEN bool_and(value_num IS NOT NULL) FILTER ({condition}) THEN 'number'
        WHEN bool_and(value_num IS NULL) FILTER ({condition}) THEN 'string'
        ELSE 'mixed'
    END"""


AGGREGATE_BY_PROPERTY = f"""
SELECT facility, verdict, dst_port, count(*) AS n_entries, count(DISTINCT src_ip) AS n_sources,
    sum(sent) AS bytes_sum, min(sent) AS bytes_min, max(sent) AS bytes_max, avg(sent) AS bytes_mean
FROM (SELECT *, {sql.num("sentbyte")} AS sent FROM {sql.ENTRIES}) WHERE kind = 'traffic' GROUP BY ALL
"""

TIME_HISTOGRAM = f"""
SELECT date_trunc('hour', event_time) AS hour_start, severity, count(*) AS n_entries
FROM {sql.ENTRIES} WHERE event_time IS NOT NULL GROUP BY ALL
"""

FIELD_CATALOG = f"""
SELECT prop_key, count(*) AS n_entries, count(value_num) AS n_numeric, {_infer_type("true")} AS field_type,
    count(DISTINCT source_ip) AS n_senders
FROM {PROPERTY_ROWS} GROUP BY ALL
"""

TOP_VALUES = f"""
WITH field_values AS (
    UNPIVOT (SELECT source_ip, facility, severity, host_name, app_name, proc_id, msg_id FROM log_entries)
        ON COLUMNS(*) INTO NAME field_name VALUE value_text
),
counted AS (
    SELECT field_name, value_text, count(*) AS n_entries
    FROM (FROM field_values UNION ALL SELECT 'properties.' || prop_key, value_text FROM {PROPERTY_ROWS})
    GROUP BY ALL
)
SELECT field_name,
    (row_number() OVER (PARTITION BY field_name ORDER BY n_entries DESC, value_text))::INTEGER AS rank_no,
    value_text, n_entries, n_entries / sum(n_entries) OVER (PARTITION BY field_name) AS share
FROM counted QUALIFY rank_no <= 5
"""

FIELD_DRIFT = f"""
SELECT app_name, prop_key, count(*) FILTER ({_FIRST_WEEK_FILTER}) AS n_before,
    count(*) FILTER ({_THIRD_WEEK_FILTER}) AS n_after,
    {_infer_type(_FIRST_WEEK_FILTER)} AS type_before, {_infer_type(_THIRD_WEEK_FILTER)} AS type_after
FROM {PROPERTY_ROWS}
WHERE app_name IN (SELECT app_name FROM {sql.ENTRIES} WHERE {_FIRST_WEEK_FILTER})
    AND app_name IN (SELECT app_name FROM {sql.ENTRIES} WHERE {_THIRD_WEEK_FILTER})
GROUP BY ALL HAVING type_before <> type_after
"""

SITE_SEVERITY_TOTALS = f"""
SELECT (3 - bit_count(grouping(event_day, site, severity)))::INTEGER AS depth_no, event_day, site, severity,
    count(*) AS n_entries, count(DISTINCT source_ip) AS n_senders
FROM (
    SELECT event_time::DATE AS event_day, coalesce(site, 'unknown') AS site, severity, source_ip
    FROM {sql.ENTRIES} LEFT JOIN senders USING (source_ip) WHERE event_time IS NOT NULL
)
GROUP BY ROLLUP (event_day, site, severity) HAVING n_entries > 0
"""

SENDER_AUDIT = f"""
SELECT coalesce(e.source_ip, s.source_ip) AS source_ip, site,
    CASE
        WHEN s.source_ip IS NULL THEN 'unlisted' WHEN e.source_ip IS NULL THEN 'silent'
        WHEN NOT needed THEN 'unneeded' WHEN needed IS NULL THEN 'undecided' ELSE 'wanted'
    END AS finding,
    count(doc_id) AS n_entries, coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
    max(event_time) AS last_event
FROM {sql.ENTRIES} e FULL JOIN senders s ON e.source_ip = s.source_ip GROUP BY ALL
"""

VOLUME_ANOMALIES = f"""
WITH hourly AS (
    SELECT source_ip, date_trunc('hour', event_time) AS hour_start, count(*) AS n_entries
    FROM {sql.ENTRIES} GROUP BY ALL
),
busy AS (
    SELECT *, hour_start - to_hours(unnest(range(1, 169))) AS earlier FROM hourly
    WHERE hour_start >= '2024-02-26' AND hour_start < '2024-03-11' AND n_entries >= 5
)
SELECT busy.source_ip, busy.hour_start, busy.n_entries,
    avg(coalesce(hourly.n_entries, 0)) AS baseline_mean, stddev_pop(coalesce(hourly.n_entries, 0)) AS baseline_sd
FROM busy LEFT JOIN hourly ON hourly.source_ip = busy.source_ip AND hourly.hour_start = earlier
GROUP BY ALL HAVING busy.n_entries > baseline_mean + 4 * baseline_sd
"""

SENDER_SILENCES = f"""
SELECT source_ip, event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY source_ip ORDER BY event_time) AS heard_again,
    (epoch_us(coalesce(heard_again, TIMESTAMP '2024-03-11')) - epoch_us(event_time)) // 1000000 AS silence_s
FROM (
    SELECT DISTINCT source_ip, event_time FROM {sql.ENTRIES}
    WHERE event_time >= '2024-02-19' AND event_time < '2024-03-11'
)
QUALIFY silence_s > 28800
"""

"""DuckDB reference queries for the state of the streaming monitors once all records have arrived."""

from logweir.plans import common_sql as sql

_ON_TIME_ENTRIES = f"""(
    SELECT partition_no, offset_no, source_ip, event_time, {sql.text("type")} AS kind,
        {sql.text("action")} AS verdict, {sql.text("srcip")} AS src_ip, {sql.text("dstIp")} AS dst_ip,
        {sql.text("dstPort")} AS dst_port
    FROM {sql.SYSLOG_ENTRIES}
    WHERE event_time BETWEEN broker_time - INTERVAL 10 MINUTE AND broker_time + INTERVAL 10 MINUTE
)"""

STREAM_DROP_REDELIVERED = f"""
SELECT topic, partition_no, offset_no, broker_time, octet_length(record_value) AS n_bytes FROM {sql.RECORDS}
"""

STREAM_DETECT_BURSTS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, dst_ip,
    window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_lines,
    count(*) FILTER (verdict = 'Denied') AS n_denied
FROM {_ON_TIME_ENTRIES} WHERE dst_ip IS NOT NULL GROUP BY window_start, dst_ip HAVING n_lines >= 20
"""

STREAM_FLOOD_SOURCES = f"""
SELECT window_start, dst_ip, count(DISTINCT src_ip) AS n_sources, count(*) AS n_lines
FROM (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, event_time) - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start
    FROM {_ON_TIME_ENTRIES} WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
)
GROUP BY ALL HAVING n_sources >= 15
"""

STREAM_FAILURES_WITH_BLOCKS = f"""
WITH lines AS {_ON_TIME_ENTRIES}
SELECT f.partition_no, f.offset_no, b.partition_no AS block_partition, b.offset_no AS block_offset,
    f.source_ip, f.event_time AS failed_at, f.dst_ip, b.source_ip AS firewall_ip
FROM lines f LEFT JOIN lines b
    ON b.verdict = 'Denied' AND b.src_ip = f.source_ip AND b.dst_ip = f.dst_ip AND b.dst_port = f.dst_port
    AND b.event_time BETWEEN f.event_time - INTERVAL 60 SECOND AND f.event_time
WHERE f.kind = 'connect'
"""

STREAM_DENIED_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time) + INTERVAL 5 MINUTE
        AS starts_anew
    FROM {_ON_TIME_ENTRIES} WHERE src_ip IS NOT NULL AND verdict = 'Denied'
)
SELECT src_ip, min(event_time) AS first_denied, max(event_time) AS last_denied, count(*) AS n_lines,
    count(DISTINCT dst_ip) AS n_servers
FROM (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY src_ip ORDER BY event_time) AS session_no
    FROM marked
)
GROUP BY src_ip, session_no
"""

STREAM_SENDER_STATUS = f"""
SELECT source_ip, count(*) OVER sender AS n_lines,
    count(*) FILTER (severity IN ('Emergency', 'Alert', 'Critical', 'Error')) OVER sender AS n_serious,
    min(broker_time) OVER sender AS first_seen, broker_time AS last_seen, host_name AS last_host,
    severity AS last_severity, message AS last_message
FROM {sql.SYSLOG_ENTRIES}
WINDOW sender AS (PARTITION BY source_ip)
QUALIFY row_number() OVER (sender ORDER BY broker_time DESC, partition_no DESC, offset_no DESC) = 1
"""

STREAM_HOURLY_TOTALS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, facility, severity, count(*) AS n_lines,
    count(*) FILTER ({sql.text("action")} = 'Denied') AS n_denied,
    coalesce(sum({sql.num("sentbyte")}), 0) AS sent_bytes
FROM {sql.SYSLOG_ENTRIES} GROUP BY ALL
"""

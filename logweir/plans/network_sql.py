"""DuckDB reference queries for the firewall traffic reports."""

from logweir.plans import common_sql as sql

_TIMESTAMPED_ENTRIES = f"(FROM {sql.ENTRIES} WHERE event_time IS NOT NULL)"
_REMOTE_SESSION_FILTER = (
    f"verdict = 'Allowed' AND {sql.num('dstPort')} IN (22, 3389) AND src_ip <> dst_ip"
)


def _ip_to_int(address: str) -> str:
    octets = f"string_split({address}, '.')::BIGINT[]"
    return f"""CASE WHEN regexp_full_match({address}, '{sql.SENDER_PATTERN}') THEN
        if(list_max({octets}) <= 255, list_reduce({octets}, lambda so_far, part: so_far * 256 + part), NULL)
    END"""


DENIED_TRAFFIC = f"""
SELECT event_time::DATE AS event_day, severity, count(*) AS n_denied,
    count(DISTINCT {sql.text("srcip")}) AS n_sources
FROM {sql.SYSLOG_ENTRIES} WHERE {sql.text("action")} = 'Denied' GROUP BY ALL
"""

UNREACHABLE_SERVERS = f"""
SELECT dst_ip, dst_port, count(*) FILTER (verdict = 'Denied') AS n_denied,
    count(*) FILTER (verdict = 'Allowed') AS n_allowed,
    count(DISTINCT src_ip) FILTER (verdict = 'Denied') AS n_sources,
    max(event_time) FILTER (verdict = 'Denied') AS last_denied,
    max(event_time) FILTER (verdict = 'Allowed') AS last_allowed,
    coalesce(last_denied > coalesce(last_allowed, '-infinity'), false) AS still_blocked
FROM {sql.ENTRIES} WHERE dst_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY dst_ip, dst_port HAVING n_denied > 0
"""

TOP_TALKERS = f"""
SELECT event_day,
    (row_number() OVER (PARTITION BY event_day ORDER BY sent_bytes DESC, src_ip))::INTEGER AS rank_no,
    src_ip, sent_bytes, n_entries, n_destinations
FROM (
    SELECT event_time::DATE AS event_day, src_ip, sum({sql.num("sentbyte")}) AS sent_bytes,
        count(*) AS n_entries, count(DISTINCT dst_ip) AS n_destinations
    FROM {_TIMESTAMPED_ENTRIES} WHERE src_ip IS NOT NULL AND isfinite({sql.num("sentbyte")}) GROUP BY ALL
)
QUALIFY rank_no <= 10
"""

BLOCKED_EPISODES = f"""
WITH attempts AS (
    SELECT doc_id, src_ip, dst_ip, dst_port, event_time, verdict = 'Denied' AS denied,
        count(*) FILTER (verdict = 'Allowed') OVER (
            PARTITION BY src_ip, dst_ip, dst_port ORDER BY event_time, doc_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS episode_no
    FROM {_TIMESTAMPED_ENTRIES}
    WHERE verdict IN ('Allowed', 'Denied') AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL
)
SELECT first(doc_id ORDER BY event_time, doc_id) AS first_doc_id, src_ip, dst_ip, dst_port,
    count(*) FILTER (denied) AS n_denied, min(event_time) AS first_denied,
    max(event_time) FILTER (denied) AS last_denied, max(event_time) FILTER (NOT denied) AS restored_at
FROM attempts GROUP BY src_ip, dst_ip, dst_port, episode_no HAVING n_denied >= 3
"""

DENIALS_AFTER_CHANGE = f"""
WITH changes AS (
    SELECT doc_id AS change_id, source_ip, event_time AS changed_at, {sql.text("user")} AS changed_by
    FROM {_TIMESTAMPED_ENTRIES} WHERE kind = 'config'
),
attributed AS (
    SELECT doc_id, dst_ip, change_id FROM {_TIMESTAMPED_ENTRIES} JOIN changes USING (source_ip)
    WHERE verdict = 'Denied' AND changed_at BETWEEN event_time - INTERVAL 1 HOUR AND event_time
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT change_id, source_ip, changed_at, changed_by, count(doc_id) AS n_denied,
    count(DISTINCT dst_ip) AS n_servers
FROM changes LEFT JOIN attributed USING (change_id) GROUP BY ALL
"""

ZONE_TRAFFIC_MATRIX = rf"""
WITH traffic AS (SELECT src_ip, dst_ip, verdict FROM {sql.ENTRIES} WHERE kind = 'traffic'),
ranges AS (
    SELECT zone_name, {_ip_to_int("split_part(address_range, '/', 1)")} AS network,
        try_cast(split_part(address_range, '/', 2) AS INTEGER) AS bits
    FROM network_zones
    WHERE regexp_full_match(address_range, '[^/]+/\d\d?') AND bits <= 32 AND zone_name IS NOT NULL
),
placed AS (
    SELECT address, first(zone_name ORDER BY bits DESC, zone_name) AS zone_name
    FROM (
        SELECT address, {_ip_to_int("address")} AS number
        FROM (SELECT DISTINCT unnest([src_ip, dst_ip]) AS address FROM traffic)
    ) JOIN ranges ON number >> (32 - bits) = network >> (32 - bits)
    GROUP BY ALL
)
SELECT coalesce(src.zone_name, 'unknown') AS src_zone, coalesce(dst.zone_name, 'unknown') AS dst_zone,
    count(*) AS n_entries, count(*) FILTER (verdict = 'Allowed') AS n_allowed,
    count(*) FILTER (verdict = 'Denied') AS n_denied
FROM traffic LEFT JOIN placed src ON src.address = src_ip LEFT JOIN placed dst ON dst.address = dst_ip
GROUP BY ALL
"""

DETECT_BURSTS = f"""
SELECT window_start, src_ip, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS n_lines,
    count(*) FILTER (verdict = 'Denied') AS n_denied
FROM (
    SELECT src_ip, verdict,
        time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM {_TIMESTAMPED_ENTRIES} WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
)
GROUP BY window_start, src_ip HAVING n_lines >= 20
"""

PORT_SCANS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, src_ip, dst_ip,
    count(DISTINCT {sql.num("dstPort")}) AS n_ports, count(*) AS n_entries,
    count(*) FILTER (verdict = 'Denied') AS n_denied, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_TIMESTAMPED_ENTRIES} WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND {sql.num("dstPort")} IS NOT NULL
GROUP BY ALL HAVING n_ports >= 10
"""

LOGIN_GUESSING = f"""
WITH logins AS (
    SELECT doc_id, lower({sql.text("user")}) AS user_name, event_time, src_ip, {sql.text("result")} AS result
    FROM {_TIMESTAMPED_ENTRIES} WHERE kind = 'login'
)
SELECT success.doc_id, user_name, success.event_time, success.src_ip, count(*) AS n_failures,
    count(DISTINCT failure.src_ip) AS n_failure_sources
FROM logins success JOIN logins failure USING (user_name)
WHERE success.result = 'success' AND failure.result = 'failure'
    AND failure.event_time BETWEEN success.event_time - INTERVAL 10 MINUTE AND success.event_time
GROUP BY ALL HAVING n_failures >= 3
"""

REMOTE_ACCESS_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([src_ip, dst_ip]) AS address, unnest([dst_ip, src_ip]) AS other
    FROM {sql.ENTRIES} WHERE {_REMOTE_SESSION_FILTER}
),
reached AS (
    SELECT address, address AS origin FROM links GROUP BY ALL HAVING address < min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (address) WHERE other > origin
)
SELECT address, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS n_members
FROM reached GROUP BY address
"""

INTRUSION_SPREAD = f"""
WITH RECURSIVE sessions AS (SELECT src_ip, dst_ip, event_time FROM {_TIMESTAMPED_ENTRIES} WHERE {_REMOTE_SESSION_FILTER}),
exposures AS (
    SELECT src_ip AS address, event_time AS since, true AS by_alarm FROM {_TIMESTAMPED_ENTRIES}
    WHERE kind = 'intrusion' AND src_ip IS NOT NULL
    UNION SELECT dst_ip, event_time, false FROM exposures JOIN sessions ON src_ip = address AND event_time >= since
)
SELECT address, min(since) AS exposed_at, bool_or(by_alarm) AS has_alarm FROM exposures GROUP BY ALL
"""

SERVER_DEPENDENCY_RANK = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT src_ip, dst_ip FROM {sql.ENTRIES} WHERE verdict = 'Allowed' AND src_ip <> dst_ip
),
nodes AS (
    SELECT address, count(*) FILTER (address = dst_ip) AS n_in, count(*) FILTER (address = src_ip) AS n_out,
        count(*) OVER () AS n
    FROM (SELECT *, unnest([src_ip, dst_ip]) AS address FROM edges) GROUP BY address
),
ranks AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, address, n_in, n_out, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(n_out = 0, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT dst_ip, sum(score / n_out) AS inflow FROM ranks JOIN edges ON src_ip = address GROUP BY ALL
    ) ON dst_ip = address
    WHERE step < 20
)
SELECT address, n_in, n_out, score FROM ranks WHERE step = 20
"""

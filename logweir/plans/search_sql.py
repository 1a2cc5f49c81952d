"""DuckDB reference SQL for the search queries."""

from logweir.plans import common_sql as sql

_NEWEST_FIRST = "ORDER BY event_time DESC, message NULLS LAST, doc_id"


def _string_property(key: str) -> str:
    return f"if({sql.num(key)} IS NULL, {sql.text(key)}, NULL)"


def _integer_property(key: str, sql_type: str) -> str:
    return f"if({sql.num(key)} = floor({sql.num(key)}), try_cast({sql.num(key)} AS {sql_type}), NULL)"


def _exact_bigint_property(key: str) -> str:
    return rf"""CASE
        WHEN {sql.num(key)} IS NULL OR {sql.number(sql.text(key))} IS NULL THEN {_integer_property(key, "BIGINT")}
        WHEN regexp_full_match({sql.text(key)}, '\d*(\.0*)?')
            THEN try_cast('0' || split_part({sql.text(key)}, '.', 1) AS BIGINT)
    END"""


FILTER_FIELDS = f"""
SELECT doc_id, event_time, source_ip, severity, src_ip, {sql.num("dstPort")} AS dst_port
FROM {sql.ENTRIES}
WHERE severity IN ('Warning', 'Error', 'Critical') AND verdict = 'Denied'
    AND {sql.num("dstPort")} BETWEEN 1 AND 1023 AND src_ip IS NOT NULL
"""

FILTER_TIME = f"""
SELECT doc_id, index_name, event_time, source_ip, severity, app_name FROM {sql.ENTRIES}
WHERE event_time >= '2024-02-28 18:00:00' AND event_time < '2024-03-01 06:00:00'
"""

SEARCH_ALL_TERMS = f"""
SELECT doc_id, event_time, source_ip, message FROM {sql.ENTRIES}
WHERE list_has_all(tokens, ['disk', 'timeout'])
"""

SEARCH_ANY_TERMS = f"""
SELECT doc_id, array_to_string(list_sort(found), ',') AS matched_terms, event_time, message
FROM (SELECT *, list_intersect(tokens, ['failed', 'gerät', '172.30.1.6']) AS found FROM {sql.ENTRIES})
WHERE len(found) > 0
"""

SEARCH_PHRASE = f"""
SELECT doc_id, len(starts) AS n_matches, starts[1]::INTEGER AS first_token_no, message
FROM (
    SELECT *, list_filter(
        range(1, len(tokens)), lambda i: tokens[i] = 'connection' AND tokens[i + 1] = 'reset'
    ) AS starts FROM {sql.ENTRIES}
)
WHERE len(starts) > 0
"""

SEARCH_RANKED = f"""
WITH texts AS (SELECT doc_id, message, tokens, len(tokens) AS length FROM {sql.ENTRIES} WHERE len(tokens) > 0),
found AS (
    SELECT doc_id, message, length, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT doc_id, message, length, unnest(tokens) AS term FROM texts)
    WHERE term IN ('disk', 'timeout', 'failed') GROUP BY doc_id, message, length, term
),
scored AS (
    SELECT doc_id, message, sum(
        ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM texts)))
    ) AS score FROM found GROUP BY ALL
)
SELECT doc_id, (row_number() OVER (ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS hit_no, score, message
FROM scored QUALIFY hit_no <= 100
"""

SEARCH_PAGE = f"""
SELECT doc_id, (row_number() OVER ({_NEWEST_FIRST}))::INTEGER AS hit_no, event_time, host_name, message,
    count(*) OVER () AS n_hits
FROM {sql.ENTRIES}
WHERE starts_with(index_name, 'syslog') AND event_time >= '2024-03-04' AND event_time < '2024-03-11'
    AND severity <> 'Debug' AND list_contains(tokens, 'denied')
QUALIFY hit_no <= 500
"""

LATEST_ENTRIES = f"""
SELECT doc_id, (row_number() OVER ({_NEWEST_FIRST}))::INTEGER AS entry_no, event_time, source_ip,
    severity, message
FROM {sql.ENTRIES} WHERE event_time IS NOT NULL QUALIFY entry_no <= 500
"""

SURROUNDING_ENTRIES = f"""
WITH timeline AS (
    SELECT doc_id, source_ip, event_time, severity,
        row_number() OVER (PARTITION BY source_ip ORDER BY event_time, doc_id) AS place
    FROM {sql.ENTRIES} WHERE event_time IS NOT NULL
)
SELECT anchor.doc_id AS anchor_id, (near.place - anchor.place)::INTEGER AS step_no,
    near.doc_id, near.event_time, near.severity
FROM timeline anchor JOIN timeline near USING (source_ip)
WHERE anchor.severity IN ('Emergency', 'Alert') AND abs(near.place - anchor.place) BETWEEN 1 AND 5
"""

FLATTEN_PROPERTIES = f"""
SELECT doc_id, {_string_property("logid")} AS log_id, {_string_property("srcip")} AS src_ip, {_string_property("dstIp")} AS dst_ip,
    {_string_property("action")} AS verdict, {_integer_property("srcport", "INTEGER")} AS src_port,
    {_integer_property("dstPort", "INTEGER")} AS dst_port, {_exact_bigint_property("eventtime")} AS event_millis,
    {sql.num("duration")} AS duration_s
FROM {sql.ENTRIES}
"""

"""DuckDB reference queries for the governance jobs."""

from logweir.plans import common_sql as sql
from logweir.plans.upkeep_sql import VALID_PAYLOADS

_PERSONAL_KEY_FILTER = "lower(p.key) IN ('user', 'srcip', 'dstip', 'ip')"
_REQUESTS = "(SELECT *, nullif(trim(lower(user_name), ' '), '') AS subject FROM subject_requests)"
_MENTIONS = f"""(
    SELECT DISTINCT doc_id, source_ip, index_name, event_time,
        unnest(list_append(tokens, lower({sql.text("user")}))) AS subject
    FROM {sql.ENTRIES}
)"""


def _pseudonym(text: str) -> str:
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in b"example-secret".ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode(lower({text})))))"


PSEUDONYMIZE_STORE = f"""
SELECT doc_id, index_name, event_time, {_pseudonym("source_ip")} AS sender_alias,
    {_pseudonym("host_name")} AS host_alias, {sql.properties_text()} AS properties_text,
    len(list_filter(map_entries(properties), lambda p: {_PERSONAL_KEY_FILTER})) AS n_replaced
FROM (
    SELECT * REPLACE (map_from_entries(list_transform(map_entries(properties), lambda p: {{
        'key': p.key, 'value': if({_PERSONAL_KEY_FILTER}, {{'text': {_pseudonym("p.value.text")}, 'num': NULL::DOUBLE}}, p.value)
    }})) AS properties) FROM {sql.ENTRIES}
)
"""

FILTER_SENDERS = """
SELECT 'keep' AS filter_mode, doc_id, source_ip, index_name FROM log_entries
WHERE source_ip IN (SELECT source_ip FROM senders WHERE needed)
UNION ALL
SELECT 'remove', doc_id, source_ip, index_name FROM log_entries
WHERE source_ip NOT IN (SELECT source_ip FROM senders WHERE NOT needed)
"""

RESTRICTED_VIEW = f"""
SELECT doc_id, index_name, event_time, facility, severity, app_name,
    {sql.properties_text(f"NOT {_PERSONAL_KEY_FILTER}")} AS properties_text,
    len(list_filter(map_entries(properties), lambda p: {_PERSONAL_KEY_FILTER})) AS n_hidden
FROM {sql.ENTRIES}
"""

ROLE_VIEWS = f"""
SELECT role_name, doc_id, index_name, facility, cleared AS sees_personal,
    if(cleared, source_ip, NULL) AS source_ip, if(cleared, user_name, NULL) AS user_name
FROM (
    SELECT role_name, doc_id, index_name, e.facility, source_ip, {sql.text("user")} AS user_name,
        coalesce(bool_or(sees_personal), false) AS cleared
    FROM {sql.ENTRIES} e JOIN access_grants g
        ON {sql.matches_pattern("index_name", "index_pattern")} AND coalesce(g.facility = e.facility, true)
    GROUP BY ALL
)
"""

MINIMIZE_MESSAGE = f"""
SELECT doc_id,
    coalesce(trim(regexp_replace(regexp_replace(payload, '{sql.PAIR_PATTERN}', '', 'g'), ' +', ' ', 'g'), ' '), message)
        AS residue,
    coalesce(strlen(message) - strlen(residue), 0) AS bytes_saved
FROM log_entries LEFT JOIN {VALID_PAYLOADS} USING (doc_id)
"""

STORAGE_SAVINGS = f"""
SELECT index_name, count(*) AS n_entries, coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
    coalesce(sum(strlen(residue)), 0)::BIGINT AS residue_bytes,
    sum(bytes_saved) / nullif(message_bytes, 0) AS share_saved
FROM log_entries JOIN ({MINIMIZE_MESSAGE}) USING (doc_id) GROUP BY index_name
"""

SUBJECT_REPORT = f"""
SELECT request_id, count(doc_id) AS n_entries, count(DISTINCT source_ip) AS n_senders,
    count(DISTINCT index_name) AS n_indices, min(event_time) AS first_event, max(event_time) AS last_event
FROM {_REQUESTS} LEFT JOIN {_MENTIONS} USING (subject) WHERE request_kind = 'inform' GROUP BY ALL
"""

ERASE_SUBJECTS = f"""
WITH doomed AS (SELECT doc_id FROM {_REQUESTS} JOIN {_MENTIONS} USING (subject) WHERE request_kind = 'erase')
SELECT index_name, count(*) AS n_before, count(*) FILTER (doc_id IN (FROM doomed)) AS n_erased,
    n_before - n_erased AS n_after
FROM log_entries GROUP BY index_name
"""

"""DuckDB reference SQL for the store maintenance jobs."""

from logweir.plans import common_sql as sql

_INDICES = f"(SELECT index_name, index_day, count(*) AS n_before FROM {sql.ENTRIES} GROUP BY ALL)"
_MESSAGES = sql.inspect_lines("(SELECT doc_id, message AS line_text FROM log_entries)")
VALID_PAYLOADS = f"(SELECT doc_id, payload FROM {_MESSAGES} WHERE reason IS NULL)"


def _json_member_text(key: str, json_type: str = "string") -> str:
    return f"max(member_text) FILTER (prop_key = '{key}' AND json_kind = '{json_type}')"


READ_INDEX_PATTERN = f"""
SELECT doc_id, index_name, {sql.ENTRY_COLUMNS}, cardinality(properties)::BIGINT AS n_properties
FROM {sql.ENTRIES} WHERE starts_with(index_name, 'syslog')
"""

APPLY_RETENTION = f"""
SELECT index_name, index_day,
    coalesce(starts_with(index_name, 'syslog') AND index_day <= '2024-03-03', false) AS expired,
    n_before, if(expired, 0, n_before) AS n_after
FROM {_INDICES}
"""

RETENTION_BY_POLICY = f"""
SELECT index_name, policy_name, (DATE '2024-03-10' - index_day)::INTEGER AS age_days,
    coalesce(age_days >= keep_days, false) AS expired, n_before, if(expired, 0, n_before) AS n_after
FROM {_INDICES} LEFT JOIN index_policies ON {sql.matches_pattern("index_name", "index_pattern")}
QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY precedence DESC, policy_name) = 1
"""

REINDEX_BY_EVENT_DAY = f"""
SELECT doc_id, index_name AS old_index, index_name[:-11] || strftime(event_time, '%Y-%m-%d') AS new_index,
    event_time
FROM {sql.ENTRIES} WHERE index_day <> event_time::DATE
"""

REMOVE_RESTART_DUPLICATES = """
SELECT min(doc_id) AS doc_id, arg_min(index_name, doc_id) AS index_name,
    arg_min(source_ip, doc_id) AS source_ip, count(*) AS n_copies
FROM log_entries e GROUP BY message, if(message IS NULL, e.doc_id, NULL)
"""

UPGRADE_STORED_PROPERTIES = f"""
WITH offered AS (
    SELECT doc_id, prop_key FROM {sql.json_members(VALID_PAYLOADS, "payload", "doc_id")}
    WHERE json_kind <> 'null'
    UNION SELECT doc_id, unnest(regexp_extract_all(payload, '{sql.BRACKET_ITEM_PATTERN}', 1)) FROM {VALID_PAYLOADS}
    WHERE NOT {sql.is_json_object("payload")}
)
SELECT doc_id, index_name, n_before, n_before + count(*) AS n_after,
    string_agg(prop_key, ',' ORDER BY prop_key) AS added_keys
FROM (SELECT *, cardinality(properties)::BIGINT AS n_before FROM {sql.ENTRIES}) JOIN offered USING (doc_id)
WHERE NOT map_contains(properties, prop_key) GROUP BY doc_id, index_name, n_before
"""

IMPORT_DOCUMENTS = rf"""
WITH dump AS (SELECT DISTINCT * FROM dumped_documents),
fields AS (
    SELECT doc_key, {_json_member_text("sourceIp")} AS source_ip, {_json_member_text("facility")} AS facility,
        {_json_member_text("severity")} AS severity, {_json_member_text("timestamp")} AS time_text,
        {_json_member_text("hostName")} AS host_name, {_json_member_text("appName")} AS app_name, {_json_member_text("procId")} AS proc_id,
        {_json_member_text("msgId")} AS msg_id, {_json_member_text("message")} AS message, {_json_member_text("properties", "nested")} AS bag
    FROM {sql.json_members("dump", "doc_json", "doc_key")} GROUP BY doc_key
),
sound AS (
    SELECT *, try_strptime(
        regexp_extract(time_text, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{3}})?Z$'),
        ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ']
    ) AS event_time
    FROM fields
    WHERE source_ip IS NOT NULL AND facility IS NOT NULL AND severity IS NOT NULL AND starts_with(bag, '{{')
),
counted AS (
    SELECT doc_key, count(*) FILTER (json_kind = 'number') AS n_numbers,
        count(*) FILTER (json_kind = 'string') AS n_strings
    FROM sound LEFT JOIN {sql.json_members("sound", "bag", "doc_key")} USING (doc_key) GROUP BY ALL
)
SELECT doc_key, index_name, bag IS NOT NULL AS accepted, {sql.ENTRY_COLUMNS}, message, n_numbers, n_strings
FROM dump LEFT JOIN sound USING (doc_key) LEFT JOIN counted USING (doc_key)
"""

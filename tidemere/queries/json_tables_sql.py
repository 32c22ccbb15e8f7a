"""DuckDB SQL equivalents of the queries in `json_tables`."""

from tidemere.queries.common_sql import NOT_DELETE, latest_per_key_sql

_TEXT = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_BOOLEAN = "'BOOLEAN'"


def _json_field_sql(path: str, json_types: str, sql_type: str = "VARCHAR") -> str:
    value = f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN (doc ->> '$.{path}')::{sql_type} END"
    return f"{value} AS {path.replace('.', '_').lower()}"


_DOCUMENTS = """(
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
    FROM device_lines
)"""

_DEVICES = f"""(
    SELECT line_id, batch_no, body, regexp_extract(file_path, '(.*)/', 1) AS folder,
           doc, doc IS NULL AS is_malformed, {_json_field_sql("device_id", f"{_TEXT}, {_INTEGER}")},
           {_json_field_sql("ts", _INTEGER, "BIGINT")}, {_json_field_sql("Op", _TEXT)}, {_json_field_sql("model", _TEXT)},
           {_json_field_sql("battery", _INTEGER + ", 'DOUBLE'", "DOUBLE")}, {_json_field_sql("pairing_word", _TEXT)},
           {_json_field_sql("app.version", _TEXT)}, {_json_field_sql("app.channel", _TEXT)},
           {_json_field_sql("screen.width", _INTEGER, "BIGINT")}, {_json_field_sql("screen.glow.enabled", _BOOLEAN, "BOOLEAN")},
           CASE WHEN json_type(doc, '$.codecs') = 'ARRAY' THEN json_array_length(doc, '$.codecs')::INT END AS n_codecs
    FROM {_DOCUMENTS}
)"""

_LATEST_LINE_FIRST = "ts DESC NULLS LAST, line_id DESC"
_DEVICES_AFTER_TWO_COMMITS = latest_per_key_sql(
    _DEVICES,
    "device_id",
    "device_id IS NOT NULL",
    f"batch_no > 12 DESC, {_LATEST_LINE_FIRST}",
)

_COLUMN_TYPE = """CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                       WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"""


def _members(documents_sql: str) -> str:
    """Return SQL listing the path and type of each non-null JSON field, without descending into arrays."""
    return f"""(
        SELECT l.line_id, l.batch_no, l.file_path, replace(substr(m.fullkey, 3), '"', '') AS column_path,
               CASE m.type WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'bigint'
                           ELSE lower(m.type) END AS kind
        FROM {documents_sql} l, json_tree(l.doc) m
        WHERE m.fullkey <> '$' AND m.fullkey NOT LIKE '%[%' AND m.type <> 'NULL'
    )"""


RAW_TO_PROCESSED_RECRAWL_SQL = f"""
SELECT device_id, folder, ts, model, battery, screen_width, NULL::VARCHAR AS rejected_body
FROM {latest_per_key_sql(_DEVICES, "device_id", "device_id IS NOT NULL", "ts DESC NULLS LAST, folder DESC, body DESC")}
WHERE {NOT_DELETE}
UNION ALL BY NAME SELECT body AS rejected_body FROM {_DEVICES} WHERE device_id IS NULL
"""

CATALOG_READ_JSON_TABLE_SQL = f"""
SELECT line_id, is_malformed, device_id, ts, model, battery, app_version, app_channel, screen_width, n_codecs
FROM {_DEVICES}
"""

RAW_TO_PROCESSED_JSON_SQL = f"""
SELECT device_id, line_id, ts, op, model, app_version
FROM {latest_per_key_sql(_DEVICES, "device_id", "device_id IS NOT NULL", _LATEST_LINE_FIRST)} WHERE {NOT_DELETE}
"""

MERGE_NEW_COLUMNS_SQL = f"""
SELECT device_id, line_id, pairing_word, app_version, app_channel, screen_width, screen_glow_enabled
FROM {_DEVICES_AFTER_TWO_COMMITS} WHERE {NOT_DELETE}
"""

_NUMBER_TYPE = "if(bool_or(kind = 'double'), 'double', 'bigint')"

MERGE_CHANGED_COLUMN_TYPE_SQL = f"""
WITH levels AS (FROM {_members(_DOCUMENTS)} WHERE column_path = 'battery')
SELECT device_id, line_id, battery,
       CASE WHEN battery IS NULL THEN nullif((doc -> '$.battery')::VARCHAR, 'null') END AS refused_battery,
       if(batch_no > 12, stored_as, (SELECT {_NUMBER_TYPE} FROM levels WHERE batch_no <= 12)) AS written_as,
       stored_as
FROM (SELECT *, (SELECT {_NUMBER_TYPE} FROM levels) AS stored_as FROM {_DEVICES_AFTER_TWO_COMMITS}) WHERE {NOT_DELETE}
"""

CRAWL_RAW_TABLE_SQL = f"""
WITH sampled AS (
    FROM {_DOCUMENTS}
    QUALIFY dense_rank() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/', 1) ORDER BY file_path) <= 249
)
SELECT column_path, {_COLUMN_TYPE} AS column_type, count(*) < (SELECT count(doc) FROM sampled) AS nullable,
       count(DISTINCT file_path) AS n_files
FROM {_members("sampled")} GROUP BY column_path
"""

CRAWL_MERGE_NEW_COLUMNS_SQL = f"""
SELECT column_path, arg_min(column_type, crawl) AS column_type,
       CASE WHEN count(*) = 2 THEN 'both' ELSE min(crawl) END AS found_by,
       count(DISTINCT column_type) > 1 AS type_conflict
FROM (
    SELECT column_path, CASE WHEN batch_no <= 12 THEN 'first' ELSE 'second' END AS crawl, {_COLUMN_TYPE} AS column_type
    FROM {_members(_DOCUMENTS)} GROUP BY column_path, crawl
) GROUP BY column_path
"""

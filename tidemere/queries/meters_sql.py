"""DuckDB SQL equivalents of the queries in `meters`."""

from tidemere.queries.common_sql import (
    LATEST_FIRST,
    NOT_DELETE,
    latest_per_key_sql,
    timed,
)

_TABLE_ID_COLUMNS = "schema_name, table_name"
_TYPE_WIDENING_ORDER = "['int', 'bigint', 'double', 'string']"

MERGE_RETYPED_READINGS_SQL = f"""
WITH changes AS (
    SELECT *, batch_no > 12 AS is_late,
           CASE reading_type WHEN 'int' THEN reading_int WHEN 'bigint' THEN reading_bigint END AS whole,
           reading_type = 'string' OR coalesce(abs(whole::HUGEINT) > 9007199254740992, false) AS is_no_double
    FROM {timed("meter_changes")}
), runs AS (
    SELECT {_TABLE_ID_COLUMNS}, is_late, max(list_position({_TYPE_WIDENING_ORDER}, reading_type)) AS width,
           bool_or(reading_type = 'double') AS has_double, bool_or(is_no_double) AS has_no_double,
           count(meter_id) > 0 AS has_key
    FROM changes GROUP BY ALL
), first_runs AS (
    FROM runs WHERE NOT is_late AND NOT (has_double AND has_no_double)
), inexact AS (
    SELECT DISTINCT {_TABLE_ID_COLUMNS}, true AS is_inexact FROM {latest_per_key_sql("changes", f"{_TABLE_ID_COLUMNS}, meter_id", "NOT is_late")}
    SEMI JOIN first_runs USING ({_TABLE_ID_COLUMNS}) WHERE meter_id IS NOT NULL AND {NOT_DELETE} AND is_no_double
), accepted AS (
    FROM first_runs
    UNION ALL
    SELECT r.* FROM runs r LEFT JOIN first_runs f USING ({_TABLE_ID_COLUMNS}) LEFT JOIN inexact USING ({_TABLE_ID_COLUMNS})
    WHERE r.is_late AND NOT coalesce(
        (r.has_double OR f.has_double) AND (r.has_no_double OR f.width = 4 OR (is_inexact AND r.has_key)), false
    )
), outcomes AS (
    SELECT {_TABLE_ID_COLUMNS}, {_TYPE_WIDENING_ORDER}[max(a.width) FILTER (a.has_key OR NOT is_late)] AS stored_as,
           (count(*) - count(a.width))::INT AS n_refused_runs
    FROM runs LEFT JOIN accepted a USING ({_TABLE_ID_COLUMNS}, is_late) GROUP BY ALL
), loaded AS (
    FROM changes SEMI JOIN accepted USING ({_TABLE_ID_COLUMNS}, is_late) WHERE meter_id IS NOT NULL
), live AS (
    FROM {latest_per_key_sql("loaded", f"{_TABLE_ID_COLUMNS}, meter_id", order=f"is_late DESC, {LATEST_FIRST}")} WHERE {NOT_DELETE}
)
SELECT {_TABLE_ID_COLUMNS}, stored_as, n_refused_runs, meter_id, change_id,
       if(stored_as = 'int', whole, NULL)::INT AS reading_int, if(stored_as = 'bigint', whole, NULL) AS reading_bigint,
       if(stored_as = 'double', if(reading_type = 'double', reading_double, whole), NULL) AS reading_double,
       if(stored_as = 'string', if(reading_type = 'string', reading_string, whole::VARCHAR), NULL) AS reading_string
FROM outcomes LEFT JOIN live USING ({_TABLE_ID_COLUMNS})
"""

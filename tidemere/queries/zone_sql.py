"""DuckDB SQL equivalents of the queries in `zone`."""

from tidemere.queries.common_sql import ALL_FEEDS, CONFIGURED_ROWS, NOT_DELETE, SETTINGS

OP_COUNTS = """count(*) FILTER (op <> 'D') AS n_upserts, count(*) FILTER (op = 'D') AS n_deletes,
               count(*) FILTER (op IS NULL) AS n_null_op"""

ZONE_ROUTE_BY_TABLE_SQL = f"""
SELECT schema_name || '/' || table_name AS folder, count(*) AS n_rows, count(DISTINCT change_id) AS n_changes,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM {ALL_FEEDS} GROUP BY ALL
"""

ZONE_CHANGE_SUMMARY_SQL = f"""
SELECT schema_name, table_name, batch_no, count(*) AS n_rows, {OP_COUNTS} FROM {ALL_FEEDS} GROUP BY ALL
"""

ZONE_CHANGED_DATABASES_SQL = f"""
SELECT schema_name, count(DISTINCT table_name) AS n_tables, count(*) AS n_rows FROM {ALL_FEEDS} GROUP BY ALL
"""

ZONE_LOAD_PLAN_SQL = f"""
SELECT schema_name, table_name, storage_type, n_rows, primary_key, partition_key, target_exists,
       CASE WHEN NOT is_object THEN 'invalid' WHEN primary_key IS NULL THEN 'append'
            WHEN target_exists THEN 'incremental' ELSE 'initial' END AS load_mode
FROM (
    SELECT *, EXISTS (
        FROM catalog_entries c
        WHERE c.database_name = t.schema_name AND c.table_name = t.table_name || if(storage_type = 'MoR', '_ro', '')
    ) AS target_exists
    FROM (
        SELECT *, unnest(['CoW', 'MoR']) AS storage_type
        FROM (SELECT schema_name, table_name, count(*) AS n_rows FROM {ALL_FEEDS} GROUP BY ALL)
    ) t
) LEFT JOIN {SETTINGS} ON setting_name = 'lakehouse-table-' || schema_name || '.' || table_name
"""

ZONE_VALIDATE_CHANGES_SQL = f"""
SELECT * FROM (
    SELECT schema_name, table_name, change_id,
           unnest([
               CASE WHEN null_key THEN 'null_key' END,
               CASE WHEN partition_key IS NOT NULL AND partition_value IS NULL THEN 'null_partition' END,
               CASE WHEN update_ts_dms IS NULL THEN 'bad_time' END,
               CASE WHEN op IS NULL AND batch_no > 0 THEN 'null_op' END,
               CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op' END,
               CASE WHEN n_copies > 1 THEN 'repeated' END
           ]) AS problem, n_copies
    FROM (SELECT *, count(*) AS n_copies FROM {CONFIGURED_ROWS} GROUP BY ALL)
) WHERE problem IS NOT NULL
"""

_ENVELOPE_COLUMNS = (
    "change_id, batch_no, landed_at, op, update_ts_dms, schema_name, table_name, db"
)

ZONE_COLUMN_FILL_SQL = "\nUNION ALL\n".join(
    f"""SELECT schema_name, table_name, column_name, count(*) AS n_rows, count(*) FILTER (filled) AS n_filled,
               min(batch_no) FILTER (filled) AS first_batch_no, max(batch_no) FILTER (filled) AS last_batch_no,
               count(DISTINCT batch_no) - count(DISTINCT batch_no) FILTER (filled) AS n_batches_without
        FROM (
            UNPIVOT (SELECT schema_name, table_name, batch_no, COLUMNS(* EXCLUDE ({_ENVELOPE_COLUMNS})) IS NOT NULL
                     FROM {feed} WHERE {NOT_DELETE})
            ON COLUMNS(* EXCLUDE (schema_name, table_name, batch_no)) INTO NAME column_name VALUE filled
        )
        GROUP BY ALL"""
    for feed in (
        "account_changes",
        "rating_changes",
        "watchlist_changes",
        "play_changes",
    )
)

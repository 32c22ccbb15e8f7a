"""DuckDB SQL equivalents of the queries in `table_jobs`."""

from tidemere.queries.common_sql import NOT_DELETE, latest_per_key_sql

_LATEST_PROFILE_ORDER = "ts DESC NULLS LAST, change_id DESC"
_PROFILE_CHANGES_WITH_RUN_NO = "(SELECT *, 1 + (batch_no > 8)::INT + (batch_no > 16)::INT AS run_no FROM profile_changes)"

RAW_TO_PROCESSED_UPSERT_SQL = f"""
SELECT userid, change_id, op, ts, cohort, curiosity, patience, self_portrait
FROM {latest_per_key_sql("profile_changes", "userid", "userid IS NOT NULL", _LATEST_PROFILE_ORDER)} WHERE {NOT_DELETE}
"""

RAW_TO_PROCESSED_BOOKMARKED_SQL = f"""
SELECT userid, run_no, change_id, op, ts, cohort, curiosity, patience
FROM {latest_per_key_sql(_PROFILE_CHANGES_WITH_RUN_NO, "userid", "userid IS NOT NULL", f"run_no DESC, {_LATEST_PROFILE_ORDER}")} WHERE {NOT_DELETE}
"""

_RAW_TABLES = " UNION ALL ".join(
    f"SELECT '{table}' AS catalog_source_table, change_id, op, to_json(t) AS doc FROM {table} t"
    for table in (
        "profile_changes",
        "account_changes",
        "rating_changes",
        "watchlist_changes",
    )
)

# Rows are serialized to JSON to look up columns by name. Numbers sort numerically and timestamps sort as strings.
RAW_TO_PROCESSED_ALL_JOBS_SQL = f"""
WITH job_rows AS (
    SELECT *, list_transform(string_split(primary_key_column, ','), lambda k: doc ->> trim(k)) AS key_values,
           doc ->> duplicate_ranking_column AS rank_text, json_type(doc, duplicate_ranking_column) AS rank_type,
           replace(catalog_source_database, 'raw', 'processed') AS target_database
    FROM job_specs JOIN ({_RAW_TABLES}) USING (catalog_source_table)
)
SELECT job_name, change_id, target_database,
       catalog_source_datasource || '/' || target_database || '/' || catalog_source_table AS target_path
FROM job_rows
WHERE rank_type IS NOT NULL AND len(list_filter(key_values, lambda v: v IS NULL)) = 0
QUALIFY row_number() OVER (
    PARTITION BY job_name, key_values
    ORDER BY CASE WHEN rank_type <> 'VARCHAR' THEN try_cast(rank_text AS DECIMAL(38, 9)) END DESC NULLS LAST,
             rank_text DESC NULLS LAST, change_id DESC
) = 1 AND {NOT_DELETE}
"""

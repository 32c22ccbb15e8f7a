"""DuckDB SQL equivalents of the queries in `streams`, each evaluated over the full feed as a single batch."""

from tidemere.queries.common_sql import (
    ACCOUNT_SELECT_LIST,
    ALL_FEEDS,
    CONFIGURED_ROWS,
    NOT_DELETE,
    latest_per_key_sql,
    op_aware_merge_sql,
    timed,
)
from tidemere.queries.merge_on_read_sql import (
    DELTA_LOG,
    apply_log_sql,
    build_pending_commits_cte,
)
from tidemere.queries.zone_sql import OP_COUNTS

STREAM_MERGE_CURRENT_STATE_SQL = f"SELECT * FROM {op_aware_merge_sql('account_id')}"

STREAM_APPEND_EXACTLY_ONCE_SQL = f"""
SELECT schema_name, table_name, change_id, update_ts_dms, account_id, film_id, play_date, seconds_played
FROM {timed("play_changes")}
"""

STREAM_MULTI_TABLE_MERGE_SQL = f"""
SELECT schema_name, table_name, change_id, update_ts_dms
FROM {latest_per_key_sql(CONFIGURED_ROWS, "schema_name, table_name, key_values", "NOT null_key")} AS deciding
ANTI JOIN play_changes USING (schema_name, table_name)
WHERE {NOT_DELETE}
"""

_COMMITS_PER_BATCH = f"""(
    SELECT 'account' AS name, batch_no, count(DISTINCT commit_no) AS commits FROM {DELTA_LOG} GROUP BY batch_no
)"""

STREAM_MOR_WITH_COMPACTION_SQL = f"""
{build_pending_commits_cte(_COMMITS_PER_BATCH)},
folded AS (FROM {DELTA_LOG} WHERE batch_no <= (SELECT max(batch_no) FROM walk WHERE pending >= 20))
SELECT {ACCOUNT_SELECT_LIST}, base_change_id
FROM {apply_log_sql(DELTA_LOG)}
LEFT JOIN (SELECT account_id, change_id AS base_change_id FROM {apply_log_sql("folded")}) USING (account_id)
"""

STREAM_CHANGE_COUNTS_SQL = f"""
SELECT schema_name, table_name, date_trunc('hour', update_ts_dms) AS hour_start, {OP_COUNTS},
       count(*) FILTER (landed_at > update_ts_dms + INTERVAL 1 HOUR) AS n_late
FROM {ALL_FEEDS} GROUP BY ALL
"""

# Among duplicates, keep the row with the lowest change ID in the earliest micro-batch that contains one.
STREAM_DROP_REPLAYS_SQL = """
SELECT arg_min(change_id, (batch_no > 16, batch_no > 8, change_id)) AS change_id,
       schema_name, rating_id, op, update_ts_dms, account_id, film_id, stars
FROM rating_changes
GROUP BY op, update_ts_dms, schema_name, table_name, db, rating_id, account_id, film_id, rated_year, stars, review
"""

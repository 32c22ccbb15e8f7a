"""DuckDB SQL equivalents of the queries in `merge_on_read`."""

from tidemere.queries.common_sql import (
    ACCOUNT_SELECT_LIST,
    ACCOUNT_CHANGES,
    latest_per_key_sql,
)

DELTA_LOG = f"""(
    SELECT dense_rank() OVER (ORDER BY batch_no, is_delete)::INT AS commit_no, *
    FROM (
        SELECT batch_no, false AS is_delete, {ACCOUNT_SELECT_LIST}
        FROM {latest_per_key_sql(ACCOUNT_CHANGES, "batch_no, account_id", "op <> 'D'")}
        UNION ALL BY NAME
        SELECT DISTINCT batch_no, true AS is_delete, account_id FROM {ACCOUNT_CHANGES} WHERE op = 'D'
    )
)"""


def apply_log_sql(log_entries: str) -> str:
    """Return SQL that applies the given log entries to the stored accounts."""
    return f"""(
        SELECT {ACCOUNT_SELECT_LIST}, false AS from_log FROM account_stored
        WHERE account_id NOT IN (SELECT account_id FROM {log_entries})
        UNION ALL
        SELECT {ACCOUNT_SELECT_LIST}, true FROM {latest_per_key_sql(log_entries, "account_id", order="commit_no DESC")} WHERE NOT is_delete
    )"""


def build_pending_commits_cte(commits_per_batch: str) -> str:
    """Build the recursive CTE `walk` over rows of (name, batch_no, commits).

    Its `pending` column counts the uncompacted commits after each batch, before any compaction it triggers.
    """
    return f"""WITH RECURSIVE
    steps AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_no) AS step FROM {commits_per_batch}),
    walk AS (
        SELECT name, step, batch_no, commits, commits AS pending FROM steps WHERE step = 1
        UNION ALL
        SELECT s.name, s.step, s.batch_no, s.commits, s.commits + CASE WHEN w.pending >= 20 THEN 0 ELSE w.pending END
        FROM walk w JOIN steps s ON s.name = w.name AND s.step = w.step + 1
    )"""


MOR_DELTA_LOG_SQL = f"SELECT * FROM {DELTA_LOG}"

MOR_REALTIME_VIEW_SQL = f"SELECT * FROM {apply_log_sql(DELTA_LOG)}"

MOR_COMPACTION_SQL = f"""
SELECT 'ro' AS view_name, {ACCOUNT_SELECT_LIST}
FROM {apply_log_sql(f"(FROM {DELTA_LOG} WHERE batch_no <= 12 QUALIFY max(commit_no) OVER () >= 20)")}
UNION ALL SELECT 'rt', {ACCOUNT_SELECT_LIST} FROM {apply_log_sql(DELTA_LOG)}
"""

_LOG_COMMITS_PER_TABLE = """(
    SELECT [schema_name, table_name] AS name, batch_no,
           CASE WHEN batch_no = min(batch_no) OVER (PARTITION BY schema_name, table_name) THEN 0
                ELSE count(DISTINCT op = 'D') END AS commits
    FROM (FROM account_changes UNION ALL BY NAME FROM rating_changes UNION ALL BY NAME FROM watchlist_changes)
    GROUP BY schema_name, table_name, batch_no
)"""

MOR_COMPACTION_DUE_SQL = f"""
{build_pending_commits_cte(_LOG_COMMITS_PER_TABLE)}
SELECT name[1] AS schema_name, name[2] AS table_name, sum(commits)::BIGINT AS n_commits,
       count(*) FILTER (pending >= 20) AS n_compactions,
       arg_max(CASE WHEN pending >= 20 THEN 0 ELSE pending END, step) AS n_pending,
       min(batch_no) FILTER (pending >= 20) AS first_due_batch, max(batch_no) FILTER (pending >= 20) AS last_due_batch
FROM walk GROUP BY name
"""

MOR_VIEW_STALENESS_SQL = f"""
SELECT market, count(*) FILTER (sign < 0) AS n_ro, count(*) FILTER (sign > 0) AS n_rt,
       count(*) FILTER (sign < 0 AND account_id IN (SELECT account_id FROM {DELTA_LOG})) AS n_stale,
       coalesce(sum(sign * balance_cents), 0)::BIGINT AS balance_gap_cents
FROM (SELECT {ACCOUNT_SELECT_LIST}, -1 AS sign FROM account_stored UNION ALL SELECT {ACCOUNT_SELECT_LIST}, 1 FROM {apply_log_sql(DELTA_LOG)})
GROUP BY market
"""

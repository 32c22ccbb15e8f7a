"""DuckDB SQL equivalents of the queries in `repairs`."""

from tidemere.queries.audits_sql import CURRENT_RATINGS, DELETED_ACCOUNTS
from tidemere.queries.common_sql import (
    ACCOUNT_CHANGES,
    latest_per_key_sql,
    op_aware_merge_sql,
    timed,
    two_phase_merge_sql,
)

CASCADE_DELETES_SQL = f"""
WITH RECURSIVE live AS (FROM {op_aware_merge_sql("account_id", shown="account_id, parent_id")}),
below AS (
    SELECT account_id, parent_id AS deleted_ancestor_id, 1 AS depth FROM live WHERE parent_id IN {DELETED_ACCOUNTS}
    UNION ALL
    SELECT live.account_id, deleted_ancestor_id, depth + 1 FROM live JOIN below ON live.parent_id = below.account_id
)
SELECT * FROM below
"""

ERASE_DELETED_ACCOUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS dataset, count(e.account_id) AS n_erased, count(*) - count(e.account_id) AS n_kept,
               count(DISTINCT e.account_id) AS n_accounts
        FROM {table} t LEFT JOIN {DELETED_ACCOUNTS} e ON t.account_id = e.account_id"""
    for table in (
        "account_stored",
        "account_changes",
        "rating_changes",
        "watchlist_changes",
        "play_changes",
    )
)

APPEND_TABLE_DEDUP_SQL = """
SELECT change_id, schema_name, table_name, batch_no, account_id, film_id, play_date, seconds_played,
       count(*) OVER copies AS n_copies, max(batch_no) OVER copies AS last_batch_no
FROM play_changes
WINDOW copies AS (
    PARTITION BY op, update_ts_dms, schema_name, table_name, db, account_id, film_id, play_date, seconds_played, fee,
    bitrate_kbps
)
QUALIFY row_number() OVER (copies ORDER BY change_id) = 1
"""

CURRENT_RATINGS_BY_MARKET_SQL = f"""
SELECT market, tier, count(*) AS n_ratings, count(DISTINCT account_id) AS n_raters, count(DISTINCT film_id) AS n_films,
       avg(stars) FILTER (isfinite(stars)) AS mean_stars
FROM {CURRENT_RATINGS} JOIN {op_aware_merge_sql("account_id")} USING (account_id) GROUP BY market, tier
"""

_VALUE_COLUMNS = (
    "market, tier, balance_cents, parent_id, email, address, interests, remark"
)
_PAYLOAD_COLUMNS = f"schema_name, {_VALUE_COLUMNS}"


def _build_column_diff_sql(column_names: str) -> str:
    return ", ".join(
        f"if(r.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
        for name in column_names.split(", ")
    )


RECONCILE_IGNORED_RELOADS_SQL = f"""
SELECT r.account_id, if(s.account_id IS NULL, 'I', 'U') AS op, r.change_id,
       if(s.account_id IS NULL, NULL, concat_ws(',', {_build_column_diff_sql(_PAYLOAD_COLUMNS)})) AS changed_columns
FROM (FROM {latest_per_key_sql(ACCOUNT_CHANGES, "account_id")} WHERE op IS NULL) r
LEFT JOIN {two_phase_merge_sql("account_id", f"account_id, {_PAYLOAD_COLUMNS}")} s ON r.account_id = s.account_id
WHERE changed_columns IS DISTINCT FROM ''
"""

RECONCILE_COMPLETE_RELOAD_SQL = f"""
SELECT coalesce(r.account_id, s.account_id) AS account_id,
       CASE WHEN s.account_id IS NULL THEN 'I' WHEN r.account_id IS NULL THEN 'D' ELSE 'U' END AS op, r.change_id,
       if(op = 'U', concat_ws(',', {_build_column_diff_sql(_VALUE_COLUMNS)}), NULL) AS changed_columns
FROM {latest_per_key_sql(timed("account_reload"), "account_id", "account_id IS NOT NULL")} r
FULL JOIN {op_aware_merge_sql("account_id", shown=f"account_id, {_VALUE_COLUMNS}")} s ON r.account_id = s.account_id
WHERE changed_columns IS DISTINCT FROM ''
"""

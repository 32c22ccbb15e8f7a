"""DuckDB reference SQL for the `audits` queries."""

from tidemere.queries.common_sql import (
    ACCOUNT_CHANGES,
    LATEST_FIRST,
    NOT_DELETE,
    latest_per_key_sql,
    op_aware_merge_sql,
    timed,
    two_phase_merge_sql,
)

DELETED_ACCOUNTS = f"(SELECT account_id FROM {latest_per_key_sql(ACCOUNT_CHANGES, 'account_id')} WHERE op = 'D')"
CURRENT_RATINGS = f"""
(FROM {latest_per_key_sql(timed('rating_changes'), 'schema_name, rating_id', 'rating_id IS NOT NULL')} WHERE {NOT_DELETE})
"""

_TIMED_CHANGES = f"""(
    SELECT DISTINCT change_id, account_id, batch_no, update_ts_dms, op
    FROM {ACCOUNT_CHANGES} WHERE update_ts_dms IS NOT NULL
)"""

AUDIT_LOADER_DISAGREEMENT_SQL = f"""
SELECT account_id,
       CASE WHEN t.change_id IS NULL THEN 'only_op_aware' WHEN o.change_id IS NULL THEN 'only_two_phase'
            ELSE 'other_row' END AS difference,
       o.change_id AS op_aware_change_id, t.change_id AS two_phase_change_id
FROM {op_aware_merge_sql("account_id")} o FULL JOIN {two_phase_merge_sql("account_id")} t USING (account_id)
WHERE o.change_id IS DISTINCT FROM t.change_id
"""

AUDIT_STALE_PARTITION_COPIES_SQL = f"""
SELECT account_id, m.market, m.change_id, CASE WHEN l.op = 'D' THEN 'deleted' ELSE 'moved' END AS reason,
       l.change_id AS latest_change_id, l.market AS latest_market
FROM {op_aware_merge_sql("market, account_id")} m JOIN {latest_per_key_sql(ACCOUNT_CHANGES, "account_id")} l USING (account_id)
WHERE m.market IS DISTINCT FROM l.market
"""

AUDIT_LATE_CHANGES_SQL = f"""
SELECT change_id, account_id, batch_no, update_ts_dms,
       max(update_ts_dms) OVER (
           PARTITION BY account_id ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_earlier_ts,
       row_number() OVER (PARTITION BY account_id, batch_no ORDER BY {LATEST_FIRST}) = 1 AS wins_its_batch
FROM {_TIMED_CHANGES} QUALIFY newest_earlier_ts > update_ts_dms
"""

AUDIT_OP_SEQUENCE_SQL = f"""
SELECT change_id, account_id,
       CASE op WHEN 'I' THEN 'insert_of_present' WHEN 'U' THEN 'update_of_absent'
               ELSE 'delete_of_absent' END AS problem,
       previous_change_id
FROM (
    SELECT *, lag(change_id) OVER w AS previous_change_id,
           coalesce(lag({NOT_DELETE}) OVER w, account_id IN (SELECT account_id FROM account_stored)) AS present
    FROM {_TIMED_CHANGES} WINDOW w AS (PARTITION BY account_id ORDER BY update_ts_dms, change_id)
) WHERE (op = 'I' AND present) OR (op IN ('U', 'D') AND NOT present)
"""

_LATEST_ENTRIES = latest_per_key_sql(
    timed("watchlist_changes"),
    "account_id, list_name, film_title",
    "list_name IS NOT NULL AND film_title IS NOT NULL",
)

AUDIT_ORPHAN_ROWS_SQL = f"""
SELECT * FROM (
    SELECT schema_name, table_name, change_id, account_id,
           CASE WHEN account_id IN {DELETED_ACCOUNTS} THEN 'deleted'
                WHEN account_id NOT IN (SELECT account_id FROM account_stored
                                        UNION SELECT account_id FROM {ACCOUNT_CHANGES})
                THEN 'unknown' END AS reason
    FROM (FROM {CURRENT_RATINGS} UNION ALL BY NAME FROM {_LATEST_ENTRIES} WHERE {NOT_DELETE})
    WHERE account_id IS NOT NULL
) WHERE reason IS NOT NULL
"""

"""DuckDB reference SQL for the `history` queries."""

from tidemere.queries.common_sql import (
    ACCOUNT_SELECT_LIST,
    ACCOUNT_CHANGES,
    LATEST_FIRST,
    NOT_DELETE,
    latest_per_key_sql,
    op_aware_merge_sql,
    null_safe_equal_sql,
    timed,
)

_EVENTS = f"""(
    SELECT {ACCOUNT_SELECT_LIST}, NULL AS op, 0 AS commit_no FROM account_stored
    UNION ALL SELECT {ACCOUNT_SELECT_LIST}, op, batch_no FROM {latest_per_key_sql(ACCOUNT_CHANGES, "batch_no, account_id")}
)"""
_COMMITS = "(SELECT 0 AS at_commit UNION SELECT batch_no FROM account_changes)"
_EVENTS_UP_TO_EACH_COMMIT = f"{_COMMITS} JOIN {_EVENTS} ON commit_no <= at_commit"
_OLDEST_RETAINED_COMMIT = (
    f"(SELECT min(at_commit) FROM (FROM {_COMMITS} ORDER BY at_commit DESC LIMIT 10))"
)

# Full table snapshot after each commit.
_SNAPSHOTS = f"""(
    FROM {latest_per_key_sql(_EVENTS_UP_TO_EACH_COMMIT, "at_commit, account_id", order="commit_no DESC")}
    WHERE {NOT_DELETE}
)"""


def _snapshot_sql(commit_filter: str) -> str:
    return f"""
        (SELECT {ACCOUNT_SELECT_LIST}, commit_no FROM {latest_per_key_sql(_EVENTS, 'account_id', commit_filter, 'commit_no DESC')} WHERE {NOT_DELETE})
    """


RETENTION_CLEAN_SQL = f"""
SELECT DISTINCT account_id, commit_no,
       (SELECT min(e.commit_no) FROM {_EVENTS} e
           WHERE e.account_id = s.account_id AND e.commit_no > s.commit_no) AS ended_commit_no,
       change_id, balance_cents
FROM {_SNAPSHOTS} s WHERE at_commit >= {_OLDEST_RETAINED_COMMIT}
"""

READ_AS_OF_COMMIT_SQL = f"""
SELECT *, {_OLDEST_RETAINED_COMMIT} AS as_of_commit FROM {_snapshot_sql(f'commit_no <= {_OLDEST_RETAINED_COMMIT}')}
"""

ROLLBACK_AND_RESUME_SQL = f"SELECT * FROM {_snapshot_sql('commit_no <> 18')}"

CHANGES_BETWEEN_COMMITS_SQL = f"""
SELECT account_id,
       CASE WHEN o.commit_no IS NULL THEN 'insert' WHEN n.commit_no IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       o.change_id AS old_change_id, n.change_id AS new_change_id, o.market AS old_market, n.market AS new_market,
       o.balance_cents AS old_balance_cents, n.balance_cents AS new_balance_cents
FROM {_snapshot_sql("commit_no <= 15")} o FULL JOIN {_snapshot_sql("true")} n USING (account_id)
WHERE o.commit_no IS DISTINCT FROM n.commit_no
"""

COMMIT_WRITE_STATS_SQL = f"""
WITH snapshots AS MATERIALIZED (SELECT at_commit, account_id FROM {_SNAPSHOTS}),
commits AS (SELECT at_commit, lag(at_commit) OVER (ORDER BY at_commit) AS previous FROM {_COMMITS}),
deciding AS (
    SELECT c.at_commit, e.account_id, e.op IS NOT DISTINCT FROM 'D' AS deletes, s.account_id IS NOT NULL AS present
    FROM commits c LEFT JOIN {_EVENTS} e ON e.commit_no = c.at_commit
    LEFT JOIN snapshots s ON s.at_commit = c.previous AND s.account_id = e.account_id
)
SELECT at_commit AS commit_no,
       count(account_id) FILTER (NOT deletes AND NOT present) AS n_inserted,
       count(account_id) FILTER (NOT deletes AND present) AS n_updated,
       count(account_id) FILTER (deletes AND present) AS n_deleted,
       count(account_id) FILTER (deletes AND NOT present) AS n_missed_deletes,
       (SELECT count(*) FROM snapshots s WHERE s.at_commit = d.at_commit) AS n_live
FROM deciding d WHERE at_commit > 0 GROUP BY at_commit
"""

ROLLUP_FROM_CHANGES_SQL = f"""
SELECT at_commit AS commit_no, market, count(*) AS n_accounts, coalesce(sum(balance_cents), 0)::BIGINT AS balance_cents
FROM {_SNAPSHOTS} GROUP BY at_commit, market
"""

_TIMELINE = latest_per_key_sql(
    f"(SELECT {ACCOUNT_SELECT_LIST}, op, 1 AS is_change FROM {ACCOUNT_CHANGES} "
    f"UNION ALL SELECT {ACCOUNT_SELECT_LIST}, NULL, 0 FROM account_stored)",
    "account_id, update_ts_dms",
    "update_ts_dms IS NOT NULL",
    "is_change DESC, change_id DESC",
)

VERSION_HISTORY_SQL = f"""
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY update_ts_dms) AS version_no,
       update_ts_dms AS valid_from, valid_to, ended_by_delete, change_id, market, tier, balance_cents
FROM (
    SELECT *, lead(update_ts_dms) OVER w AS valid_to, coalesce(lead(op) OVER w = 'D', false) AS ended_by_delete
    FROM {_TIMELINE} WINDOW w AS (PARTITION BY account_id ORDER BY update_ts_dms)
) WHERE {NOT_DELETE}
"""

AS_OF_ENRICHMENT_SQL = f"""
SELECT p.*, a.state.change_id AS account_change_id, a.state.market AS market, a.state.tier AS tier,
       a.state.balance_cents AS balance_cents
FROM (SELECT DISTINCT change_id, account_id, update_ts_dms AS played_at FROM {timed("play_changes")}) p
ASOF LEFT JOIN (SELECT account_id, update_ts_dms, CASE WHEN {NOT_DELETE} THEN t END AS state FROM {_TIMELINE} t) a
ON p.account_id = a.account_id AND p.played_at >= a.update_ts_dms
"""

_MARKET_ACCOUNT_KEY = "market, account_id"
_STATE_BEFORE_FAULT = op_aware_merge_sql(
    _MARKET_ACCOUNT_KEY, changes=f"(FROM {ACCOUNT_CHANGES} WHERE batch_no < 18)"
)

RESTORE_AND_RESUME_SQL = f"""
SELECT * FROM {op_aware_merge_sql(_MARKET_ACCOUNT_KEY, _STATE_BEFORE_FAULT, f"(FROM {ACCOUNT_CHANGES} WHERE batch_no > 18)")}
"""

COMMIT_WRITE_AMPLIFICATION_SQL = f"""
WITH touched AS (
    SELECT batch_no AS commit_no, market, count(DISTINCT account_id) AS n FROM {ACCOUNT_CHANGES} GROUP BY ALL
),
so_far AS (
    FROM (SELECT DISTINCT commit_no FROM touched)
    JOIN (SELECT {ACCOUNT_SELECT_LIST}, 0 AS batch_no FROM account_stored UNION ALL BY NAME FROM {ACCOUNT_CHANGES})
    ON batch_no <= commit_no
),
sizes AS (
    SELECT commit_no, market, count(*) AS size
    FROM {latest_per_key_sql("so_far", f"commit_no, {_MARKET_ACCOUNT_KEY}", order=f"batch_no DESC, {LATEST_FIRST}")}
    WHERE {NOT_DELETE} GROUP BY ALL
)
SELECT t.commit_no, sum(n)::BIGINT AS n_changed, count(*) AS n_partitions,
       coalesce(sum(size), 0)::BIGINT AS n_rewritten,
       coalesce((SELECT sum(size) FROM sizes a WHERE a.commit_no = t.commit_no), 0)::BIGINT AS n_live
FROM touched t LEFT JOIN sizes s ON {null_safe_equal_sql("commit_no, market", "t", "s")}
GROUP BY t.commit_no
"""

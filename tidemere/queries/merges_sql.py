"""DuckDB SQL equivalents of the queries in `merges`."""

from tidemere.queries.common_sql import (
    ACCOUNT_SELECT_LIST,
    ACCOUNT_CHANGES,
    LATEST_FIRST,
    NOT_DELETE,
    latest_per_key_sql,
    op_aware_merge_sql,
    null_safe_equal_sql,
    timed,
    upsert_sql,
    apply_deletes_sql,
)

PRECOMBINE_LATEST_SQL = f"""
SELECT {ACCOUNT_SELECT_LIST}, op, remark, n_rows, n_changes
FROM {latest_per_key_sql(ACCOUNT_CHANGES, "account_id")}
JOIN (SELECT account_id, count(*) AS n_rows, count(DISTINCT change_id) AS n_changes FROM account_changes GROUP BY ALL)
USING (account_id)
"""

UPSERT_BY_KEY_SQL = f"""
SELECT *, CASE WHEN account_id NOT IN (SELECT account_id FROM account_stored) THEN 'inserted'
               WHEN account_id IN (SELECT account_id FROM {ACCOUNT_CHANGES} WHERE op <> 'D') THEN 'updated'
               ELSE 'kept' END AS outcome
FROM {upsert_sql("account_id")}
"""

UPSERT_PARTITIONED_SQL = f"SELECT * FROM {upsert_sql('market, account_id')}"

DELETE_BY_KEY_SQL = f"SELECT {ACCOUNT_SELECT_LIST} FROM {apply_deletes_sql('account_id', 'account_stored')}"

DELETE_PARTITIONED_SQL = f"SELECT {ACCOUNT_SELECT_LIST} FROM {apply_deletes_sql('market, account_id', 'account_stored')}"

MERGE_OP_AWARE_SQL = f"""
SELECT {ACCOUNT_SELECT_LIST}, parent_id, email, address.city AS city, len(interests)::INT AS n_interests, remark
FROM {op_aware_merge_sql("account_id", shown=f"{ACCOUNT_SELECT_LIST}, parent_id, email, address, interests, remark")}
"""

_STORED_AND_CHANGES = f"""(
    SELECT {ACCOUNT_SELECT_LIST}, op, true AS is_change FROM {ACCOUNT_CHANGES}
    UNION ALL SELECT {ACCOUNT_SELECT_LIST}, NULL, false FROM account_stored
)"""

MERGE_NEWEST_WINS_SQL = f"""
SELECT {ACCOUNT_SELECT_LIST}
FROM {latest_per_key_sql(_STORED_AND_CHANGES, "account_id", order="update_ts_dms DESC NULLS LAST, is_change DESC, change_id DESC")}
WHERE {NOT_DELETE}
"""

MERGE_GLOBAL_KEY_SQL = f"""
SELECT m.*, s.account_id IS NOT NULL AS moved, s.market AS old_market
FROM {op_aware_merge_sql("account_id")} m
LEFT JOIN account_stored s ON s.account_id = m.account_id AND s.market IS DISTINCT FROM m.market
"""

_WATCHLIST_KEY_COLUMNS = "account_id, list_name, film_title"
_HAS_WATCHLIST_KEY = (
    "account_id IS NOT NULL AND list_name IS NOT NULL AND film_title IS NOT NULL"
)

MERGE_COMPOSITE_KEY_SQL = f"""
SELECT {_WATCHLIST_KEY_COLUMNS}, change_id, update_ts_dms, slot
FROM {latest_per_key_sql(timed("watchlist_changes"), _WATCHLIST_KEY_COLUMNS, _HAS_WATCHLIST_KEY, f"batch_no > 0 DESC, {LATEST_FIRST}")}
WHERE {NOT_DELETE}
"""

_BACKLOG_AND_DAILY_CTES = f"""
WITH changes AS (
    SELECT *, batch_no = (SELECT max(batch_no) FROM account_changes) AS from_daily_batch FROM {ACCOUNT_CHANGES}
),
backlog AS (FROM changes WHERE NOT from_daily_batch),
daily AS (FROM changes WHERE from_daily_batch)"""

MERGE_DAILY_BATCH_SQL = f"""{_BACKLOG_AND_DAILY_CTES},
first_commit AS (SELECT *, false AS from_daily_batch FROM {op_aware_merge_sql("market, account_id", changes="backlog")})
SELECT *, EXISTS (FROM daily d WHERE {null_safe_equal_sql("market", "d", "m")}) AS market_touched
FROM {op_aware_merge_sql("market, account_id", "first_commit", "daily", f"{ACCOUNT_SELECT_LIST}, from_daily_batch")} m
"""

# Equivalent of `merge_key_buckets` without the bucket columns, because DuckDB lacks the bucketing hash function.
ACCOUNTS_AFTER_LATEST_ARRIVAL = f"""
WITH changes AS (SELECT *, landed_at = (SELECT max(landed_at) FROM account_changes) AS is_last FROM {ACCOUNT_CHANGES}),
backlog AS (FROM changes WHERE NOT is_last),
trickle AS (FROM changes WHERE is_last)
SELECT * FROM {op_aware_merge_sql("account_id", op_aware_merge_sql("account_id", changes="backlog"), "trickle")}
"""

MERGE_SOFT_DELETE_SQL = f"""
WITH deleted AS (
    SELECT account_id, update_ts_dms AS deleted_at FROM {latest_per_key_sql(ACCOUNT_CHANGES, "account_id")} WHERE op = 'D'
)
SELECT account_id, deleted.account_id IS NOT NULL AS is_deleted, deleted_at, change_id, market, tier, balance_cents
FROM {op_aware_merge_sql("account_id", changes=f"(FROM {ACCOUNT_CHANGES} WHERE {NOT_DELETE})")}
FULL JOIN deleted USING (account_id)
"""

_LAST_NON_NULL_EXPRS = ", ".join(
    f"arg_max({name}, place) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("cohort", "curiosity", "patience", "self_portrait")
)

MERGE_PARTIAL_UPDATE_SQL = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY userid ORDER BY ts NULLS FIRST, change_id) AS place
    FROM profile_changes WHERE userid IS NOT NULL
)
SELECT userid, arg_max(change_id, place) AS change_id, arg_max_null(ts, place) AS ts, {_LAST_NON_NULL_EXPRS}
FROM (FROM numbered QUALIFY place > max(CASE WHEN op = 'D' THEN place ELSE 0 END) OVER (PARTITION BY userid))
GROUP BY userid
"""

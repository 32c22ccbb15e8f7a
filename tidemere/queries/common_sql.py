"""Shared SQL fragments for the DuckDB reference queries used in tests.

They use plain windows and joins for clarity and are not designed to scale.
"""

LATEST_FIRST = "update_ts_dms DESC NULLS LAST, change_id DESC"
ACCOUNT_SELECT_LIST = (
    "account_id, change_id, update_ts_dms, market, tier, balance_cents"
)
NOT_DELETE = "op IS DISTINCT FROM 'D'"


def timed(feed: str) -> str:
    """Build a subquery that parses the feed's source time as a timestamp."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    timestamp_expr = f"CASE WHEN regexp_full_match(update_ts_dms, '{timestamp_pattern}') THEN try_cast(update_ts_dms AS TIMESTAMP) END"
    return f"(SELECT * REPLACE ({timestamp_expr} AS update_ts_dms) FROM {feed})"


def latest_per_key_sql(
    relation: str, keys: str, where: str = "true", order: str = LATEST_FIRST
) -> str:
    """Build a subquery that deduplicates by key, keeping the first row in the given order."""
    return f"(SELECT * FROM {relation} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def null_safe_equal_sql(keys: str, left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys.split(", ")
    )


ACCOUNT_CHANGES = (
    f"(SELECT * FROM {timed('account_changes')} WHERE account_id IS NOT NULL)"
)

ALL_FEEDS = timed(
    "(FROM account_changes UNION ALL BY NAME FROM rating_changes "
    "UNION ALL BY NAME FROM watchlist_changes UNION ALL BY NAME FROM play_changes)"
)

SETTINGS = """(
    SELECT setting_name, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(doc, '$.primaryKey') = 'VARCHAR' THEN doc ->> '$.primaryKey' END AS primary_key,
           CASE WHEN json_type(doc, '$.partitionKey') = 'VARCHAR' THEN doc ->> '$.partitionKey' END AS partition_key
    FROM (SELECT setting_name, try_cast(setting_value AS JSON) AS doc FROM table_settings)
)"""

# All feed rows, with the values of the primary key and partition columns configured for their table.
CONFIGURED_ROWS = f"""(
    SELECT *, len(list_filter(key_values, lambda v: v IS NULL)) > 0 AS null_key
    FROM (
        SELECT schema_name, table_name, change_id, batch_no, op, update_ts_dms, primary_key, partition_key,
               list_transform(string_split(primary_key, ','), lambda k: to_json(f) ->> trim(k)) AS key_values,
               to_json(f) ->> partition_key AS partition_value
        FROM {ALL_FEEDS} f
        LEFT JOIN {SETTINGS} s ON s.setting_name = 'lakehouse-table-' || schema_name || '.' || table_name
    )
)"""


def op_aware_merge_sql(
    keys: str,
    target: str = "account_stored",
    changes: str = ACCOUNT_CHANGES,
    shown: str = ACCOUNT_SELECT_LIST,
) -> str:
    """Build a subquery that unions unchanged target rows with each key's latest change, unless it is a delete."""
    return f"""(
        SELECT {shown} FROM {target} s WHERE NOT EXISTS (FROM {changes} c WHERE {null_safe_equal_sql(keys, "s", "c")})
        UNION ALL
        SELECT {shown} FROM {latest_per_key_sql(changes, keys)} WHERE {NOT_DELETE}
    )"""


def upsert_sql(keys: str, shown: str = ACCOUNT_SELECT_LIST) -> str:
    return op_aware_merge_sql(
        keys, changes=f"(FROM {ACCOUNT_CHANGES} WHERE op <> 'D')", shown=shown
    )


def apply_deletes_sql(keys: str, relation: str) -> str:
    return f"(FROM {relation} r WHERE NOT EXISTS (FROM {ACCOUNT_CHANGES} d WHERE d.op = 'D' AND {null_safe_equal_sql(keys, 'r', 'd')}))"


def two_phase_merge_sql(keys: str, shown: str = ACCOUNT_SELECT_LIST) -> str:
    """Build a subquery that applies all upserts and then all deletes to the stored accounts."""
    return apply_deletes_sql(keys, upsert_sql(keys, shown))

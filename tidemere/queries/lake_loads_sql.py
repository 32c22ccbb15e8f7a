"""DuckDB SQL equivalents of the queries in `lake_loads`."""

from tidemere.functions.partitions import MAX_UNHASHED_BYTES
from tidemere.queries.common_sql import (
    ACCOUNT_SELECT_LIST,
    ACCOUNT_CHANGES,
    CONFIGURED_ROWS,
    NOT_DELETE,
    latest_per_key_sql,
    null_safe_equal_sql,
    timed,
    two_phase_merge_sql,
)

_ROW_KEY_COLUMNS = "schema_name, table_name, key_values, partition_value"
STORED_COLUMNS = f"{_ROW_KEY_COLUMNS}, partition_key, change_id, update_ts_dms"
_RATING_COLUMNS = "schema_name, rating_id, change_id, update_ts_dms, account_id, film_id, stars, review"


def apply_batch_sql(target: str, batch: str) -> str:
    """Return SQL that applies a batch's upserts, then its deletes, to the keyed tables and selects `STORED_COLUMNS`."""
    return f"""(
        FROM (
            SELECT {STORED_COLUMNS} FROM {target} s
            WHERE NOT EXISTS (FROM {batch} u WHERE u.op <> 'D' AND {null_safe_equal_sql(_ROW_KEY_COLUMNS, "s", "u")})
            UNION ALL SELECT {STORED_COLUMNS} FROM {latest_per_key_sql(batch, _ROW_KEY_COLUMNS, "op <> 'D'")}
        ) r WHERE NOT EXISTS (FROM {batch} d WHERE d.op = 'D' AND {null_safe_equal_sql(_ROW_KEY_COLUMNS, "r", "d")})
    )"""


def build_loader_ctes(last_batches: list[int], existing: str = "false") -> str:
    """Build CTEs that simulate the loader: `appended`, `bulk`, and the keyed tables after each run, ending in `final`."""
    run_index_sql = " + ".join(
        f"(batch_no > {last_batch})::INT" for last_batch in last_batches
    )
    ctes = [
        f"feed AS MATERIALIZED (SELECT *, 1 + {run_index_sql} AS run FROM {CONFIGURED_ROWS})",
        "appended AS (FROM feed WHERE primary_key IS NULL)",
        f"""keyed AS (
            SELECT *, run = min(run) OVER (PARTITION BY schema_name, table_name)
                      AND NOT ({existing} AND schema_name = 'members' AND table_name = 'account') AS is_bulk
            FROM feed WHERE NOT null_key
        )""",
        f"bulk AS (SELECT {STORED_COLUMNS} FROM keyed WHERE is_bulk)",
        f"""after_0 AS (
            FROM bulk UNION ALL
            SELECT 'members', 'account', [account_id::VARCHAR], market, 'market', change_id, update_ts_dms
            FROM account_stored WHERE {existing}
        )""",
    ]
    for run_no in range(1, len(last_batches) + 2):
        batch = f"(FROM keyed WHERE run = {run_no} AND NOT is_bulk)"
        ctes.append(
            f"after_{run_no} AS {apply_batch_sql(f'after_{run_no - 1}', batch)}"
        )
    return "WITH " + ",\n".join(
        [*ctes, f"final AS (FROM after_{len(last_batches) + 1})"]
    )


LAKE_LOAD_COPY_ON_WRITE_SQL = f"""
{build_loader_ctes([1, 12], existing="true")}
SELECT schema_name, table_name, change_id, update_ts_dms, partition_key || '=' || partition_value AS partition_path
FROM (FROM final UNION ALL SELECT {STORED_COLUMNS} FROM appended)
"""

LAKE_LOAD_MERGE_ON_READ_SQL = f"""
{build_loader_ctes([1, 12])}
SELECT schema_name, table_name AS view_name, change_id, update_ts_dms FROM appended
UNION ALL SELECT schema_name, table_name || '_ro', change_id, update_ts_dms FROM bulk
UNION ALL SELECT schema_name, table_name || '_rt', change_id, update_ts_dms FROM final
"""

LAKE_LOAD_RESTART_SQL = f"""
{build_loader_ctes([0])}
SELECT schema_name, table_name, change_id, count(*) AS n_copies
FROM (FROM final UNION ALL SELECT {STORED_COLUMNS} FROM appended) GROUP BY ALL
"""

LAKE_REBUILD_CHANGED_SETTINGS_SQL = f"""
WITH feed AS MATERIALIZED (FROM {CONFIGURED_ROWS}),
first_run AS (FROM {latest_per_key_sql("feed", _ROW_KEY_COLUMNS, "NOT null_key AND batch_no <= 12")} WHERE {NOT_DELETE}),
final AS (
    FROM {apply_batch_sql("first_run", "(FROM feed WHERE NOT null_key AND batch_no > 12)")}
    UNION ALL SELECT {STORED_COLUMNS} FROM feed WHERE primary_key IS NULL
)
SELECT schema_name, table_name, change_id, partition_key || '=' || partition_value AS partition_path, rebuilt
FROM final JOIN (
    SELECT schema_name, table_name,
           bool_or(batch_no <= 12 AND coalesce(primary_key, partition_key) IS NOT NULL) AS rebuilt
    FROM feed GROUP BY ALL
) USING (schema_name, table_name)
"""

INITIAL_LOAD_UNPARTITIONED_SQL = f"SELECT {_RATING_COLUMNS} FROM {timed('rating_changes')} WHERE rating_id IS NOT NULL"

INITIAL_LOAD_CLEAN_SQL = f"""
SELECT {_RATING_COLUMNS} FROM {latest_per_key_sql(timed("rating_changes"), "schema_name, rating_id", "rating_id IS NOT NULL")}
WHERE {NOT_DELETE}
"""

INITIAL_LOAD_PARTITIONED_SQL = f"SELECT {ACCOUNT_SELECT_LIST}, 'market=' || market AS partition_path FROM {ACCOUNT_CHANGES}"

INCREMENTAL_LOAD_UNPARTITIONED_SQL = f"SELECT * FROM {two_phase_merge_sql('account_id', f'{ACCOUNT_SELECT_LIST}, email')}"

INCREMENTAL_LOAD_PARTITIONED_SQL = f"""
SELECT *, 'market=' || market AS partition_path FROM {two_phase_merge_sql('market, account_id')}
"""

CATALOG_SYNC_PARTITIONS_SQL = f"""
SELECT *, CASE WHEN n_before = 0 THEN 'added'
               WHEN n_after = 0 THEN 'dropped'
               WHEN EXISTS (FROM {ACCOUNT_CHANGES} c WHERE op IS NOT NULL AND {null_safe_equal_sql("market", "c", "m")})
               THEN 'refreshed'
               ELSE 'untouched' END AS sync_action
FROM (
    SELECT market, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
    FROM (SELECT market, false AS is_after FROM account_stored
        UNION ALL SELECT market, true FROM {two_phase_merge_sql("market, account_id")})
    GROUP BY market
) m
"""

# Partitions whose value is too long for a directory name can't be pruned, so every read scans them.
CATALOG_READ_BY_PARTITION_SQL = f"""
WITH markets AS (
    SELECT market, count(change_id) AS n_rows, coalesce(sum(balance_cents), 0)::BIGINT AS balance_cents,
           max(change_id) AS last_change_id, coalesce(strlen(market) > {MAX_UNHASHED_BYTES}, false) AS is_long
    FROM (
        FROM {two_phase_merge_sql("market, account_id")}
        UNION ALL BY NAME SELECT market FROM account_stored UNION ALL BY NAME SELECT market FROM account_changes
    ) GROUP BY market
)
SELECT * EXCLUDE is_long,
       ((n_rows > 0 AND NOT is_long)::INT + count_if(n_rows > 0 AND is_long) OVER ())::INT AS n_partitions_opened
FROM markets
"""

APPEND_LOAD_PARTITIONED_SQL = f"""
SELECT schema_name, table_name, play_date, count(*) AS n_rows, count(DISTINCT change_id) AS n_changes,
       coalesce(sum(seconds_played), 0)::BIGINT AS seconds_played, max(update_ts_dms) AS last_update
FROM {timed("play_changes")} GROUP BY ALL
"""

APPEND_TABLE_CONSOLIDATION_SQL = """
SELECT schema_name, table_name, play_date, count(*) AS rows_before, count(*) AS rows_after,
       count(DISTINCT batch_no > 12) AS partitions_before, 1::BIGINT AS partitions_after
FROM play_changes GROUP BY ALL
"""

"""A last-write-wins merge that ranks stored rows and changes together, so batch order doesn't matter.

Every batch is deduplicated to one merge candidate per key, which stores its own rank. Selecting the
top candidate is associative and idempotent, so candidates can be merged immediately, later or repeatedly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import is_delete
from tidemere.functions.names import column, columns, quoted_list
from tidemere.functions.partitions import BucketSpec
from tidemere.operators.changes import Ranking, latest_per_key, row_struct
from tidemere.operators.joins import distinct_keys_sql, join_condition_sql

RANK = "_rank"
TOMBSTONE = "_tombstone"


def to_merge_candidates(
    df: DataFrame, keys: Sequence[str], stored_columns: Sequence[str], ranking: Ranking
) -> DataFrame:
    """Select the stored columns and add `_rank` and `_tombstone`.

    A delete becomes a tombstone: it keeps only its key and rank, to stop older changes from reinserting the key.
    """
    value_columns = [name for name in stored_columns if name not in keys]
    rank = F.struct(
        *(
            column(rank_column).alias(f"_{index}")
            for index, rank_column in enumerate(ranking)
        )
    )
    ranked_df = df.select(
        *columns(keys),
        F.when(~is_delete(), row_struct(value_columns)).alias("_values"),
        rank.alias(RANK),
        is_delete().alias(TOMBSTONE),
    )
    return ranked_df.select("*", "_values.*").select(
        *columns(stored_columns), RANK, TOMBSTONE
    )


def latest_candidates(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-ranked candidate for each key, including tombstones."""
    return latest_per_key(candidates_df, keys, [RANK]).select(
        columns(candidates_df.columns)
    )


def live_rows_query(
    base_table: str,
    delta_table: str,
    keys: Sequence[str],
    stored_columns: Sequence[str],
    buckets: BucketSpec | None = None,
) -> str:
    """Build SQL that selects each key's highest-ranked candidate, unless it is a tombstone.

    `base_table` holds most of the data and has one candidate per key; `delta_table` may have several. Only
    base rows whose key is in `delta_table` are ranked. The rest pass through unchanged and, with `buckets`,
    need no shuffle regardless of how many keys `delta_table` has.
    """
    changed_keys_sql = f"{distinct_keys_sql(delta_table, keys, buckets)} AS contested"
    join_condition = join_condition_sql("settled", "contested", keys, buckets)
    return f"""
        SELECT {quoted_list(stored_columns)}
        FROM (
            SELECT *, 1 AS _place FROM {base_table} AS settled LEFT ANTI JOIN {changed_keys_sql} ON {join_condition}
            UNION ALL
            SELECT *, row_number() OVER (PARTITION BY {quoted_list(keys)} ORDER BY {RANK} DESC)
            FROM (
                SELECT * FROM {base_table} AS settled LEFT SEMI JOIN {changed_keys_sql} ON {join_condition}
                UNION ALL
                SELECT * FROM {delta_table}
            )
        )
        WHERE _place = 1 AND NOT {TOMBSTONE}
    """

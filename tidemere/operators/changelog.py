"""Merge-on-read log operations: build log entries, query the real-time view and schedule compaction."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    BATCH_NO,
    SOURCE_TIME_ORDER,
    OP,
    SOURCE_TABLE,
    has_key,
    is_delete,
    is_upsert,
)
from tidemere.functions.names import column, columns, quoted_list
from tidemere.functions.partitions import BucketSpec
from tidemere.operators.changes import Ranking, latest_value, ranking_key, row_struct
from tidemere.operators.joins import distinct_keys_sql, join_condition_sql

DELIVERY_NO = "_delivery_no"
LOG_COMMIT_NO = "_commit_no"
LOGGED_DELETE = "_is_delete"

# Number of pending log commits at which compaction is due.
COMMITS_PER_COMPACTION = 20


def build_log_entries(
    changes: DataFrame,
    keys: Sequence[str],
    stored_columns: Sequence[str],
    batch_col: str | Column = BATCH_NO,
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Return the latest upsert per batch and key, plus a tombstone with no payload if the key has a delete.

    Rows with a null op are skipped. All batches are aggregated in a single shuffle.
    """
    value_columns = [name for name in stored_columns if name not in keys]
    entries = (
        changes.filter(F.col(OP).isNotNull())
        .groupBy(
            column(batch_col).alias(DELIVERY_NO),
            is_delete().alias(LOGGED_DELETE),
            *columns(keys),
        )
        .agg(
            latest_value(row_struct(value_columns), ranking, among=~is_delete()).alias(
                "_values"
            )
        )
    )
    return entries.select(DELIVERY_NO, LOGGED_DELETE, *columns(keys), "_values.*")


class BaseLayout(NamedTuple):
    """Physical layout of the base table, used to avoid shuffling it when joining with the log.

    Attributes:
        buckets: The base table's bucket spec. Log keys are repartitioned to match, so the base isn't shuffled.
        crowded: Skewed buckets that are too large for one task and must still be shuffled.
        folder: If keys are unique within a partition, the SQL expressions for the base's partition column and
            for a log entry's partition value. Partitions without log entries then bypass the join.
    """

    buckets: BucketSpec | None = None
    crowded: Collection[int] = ()
    folder: tuple[str, str] | None = None


def _unlogged_from_clauses(
    base_table: str, log_table: str, keys: Sequence[str], layout: BaseLayout
) -> list[str]:
    """Build FROM clauses that together select the base rows with no log entry. Each scans only its own partitions."""

    def build_anti_join(condition: str, buckets: BucketSpec | None = None) -> str:
        log_keys = distinct_keys_sql(log_table, keys, buckets)
        join_condition = join_condition_sql("base", "logged", keys, buckets)
        return f"(SELECT * FROM {base_table} WHERE {condition}) AS base LEFT ANTI JOIN {log_keys} AS logged ON {join_condition}"

    if layout.crowded:
        is_skewed = f"{layout.buckets.column_name} IN ({', '.join(map(str, sorted(layout.crowded)))})"
        return [
            build_anti_join(f"NOT {is_skewed}", layout.buckets),
            build_anti_join(is_skewed),
        ]
    if layout.folder and not layout.buckets:
        base_partition, log_partition = layout.folder
        has_entries = f"array_contains((SELECT collect_set(array({log_partition})) FROM {log_table}), array({base_partition}))"
        return [f"{base_table} WHERE NOT {has_entries}", build_anti_join(has_entries)]
    return [build_anti_join("true", layout.buckets)]


def realtime_query(
    base_table: str,
    log_table: str,
    keys: Sequence[str],
    stored_columns: Sequence[str],
    layout: BaseLayout = BaseLayout(),
) -> str:
    """Build the real-time view SQL: base rows with no log entry, plus each key's latest entry if it is an upsert.

    `_commit_no` is the commit that logged the row, or null for base rows. A key has at most one entry
    per commit, so each window partition is bounded by the number of commits in the log.
    """
    select_list = quoted_list(stored_columns)
    unlogged_sql = " UNION ALL ".join(
        f"SELECT {select_list}, CAST(NULL AS INT) AS {LOG_COMMIT_NO} FROM {from_clause}"
        for from_clause in _unlogged_from_clauses(base_table, log_table, keys, layout)
    )
    return f"""
        {unlogged_sql}
        UNION ALL
        SELECT {select_list}, {LOG_COMMIT_NO}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {quoted_list(keys)} ORDER BY {LOG_COMMIT_NO} DESC) AS _age
            FROM {log_table}
        )
        WHERE _age = 1 AND NOT {LOGGED_DELETE}
    """


def compaction_schedule(
    changes: DataFrame, threshold: int = COMMITS_PER_COMPACTION
) -> DataFrame:
    """Count each source table's log commits and determine after which batches compaction is due.

    A table's first batch is its initial load and isn't logged. The pending count resets after each
    compaction, so it is computed by folding over an array with one small struct per batch.
    """
    commit_count = F.max(is_upsert()).cast("bigint") + F.max(is_delete()).cast("bigint")
    batches_per_table = (
        changes.groupBy(*SOURCE_TABLE, BATCH_NO)
        .agg(commit_count.alias("commits"))
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.sort_array(F.collect_list(F.struct(BATCH_NO, "commits"))).alias(
                "deliveries"
            )
        )
    )

    def update_state(state: Column, batch: Column) -> Column:
        pending = state.n_pending + batch.commits
        is_due = pending >= threshold
        due_batch = F.when(is_due, batch[BATCH_NO])
        return F.struct(
            (state.n_commits + batch.commits).alias("n_commits"),
            (state.n_compactions + is_due.cast("bigint")).alias("n_compactions"),
            F.when(is_due, 0).otherwise(pending).alias("n_pending"),
            F.coalesce(state.first_due_batch, due_batch).alias("first_due_batch"),
            F.coalesce(due_batch, state.last_due_batch).alias("last_due_batch"),
        )

    initial_state = F.expr("struct(0, 0, 0, NULL, NULL)").cast(
        "struct<n_commits bigint, n_compactions bigint, n_pending bigint, first_due_batch int, last_due_batch int>"
    )
    incremental_batches = F.filter("deliveries", lambda _, index: index > 0)
    return batches_per_table.select(
        *SOURCE_TABLE,
        F.inline(
            F.array(F.aggregate(incremental_batches, initial_state, update_state))
        ),
    )


def view_staleness(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    group_col: str,
    amount_col: str,
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Compare the read-optimized view (`n_ro` rows) with the real-time view (`n_rt` rows) for each group.

    `n_stale` counts the base rows that have a log entry; `gap` is the real-time sum of `amount_col` minus
    the base sum. A key's latest log entry is the delete in its last batch, if any, or else that batch's
    latest upsert, so a single aggregation yields both views of every key.
    """
    payload = F.struct(
        column(group_col).alias("group"),
        F.zeroifnull(column(amount_col)).alias("amount"),
    )
    log_entries = changes.filter(has_key(keys) & F.col(OP).isNotNull()).select(
        *columns(keys),
        F.when(~is_delete(), payload).alias("logged"),
        ranking_key([BATCH_NO, is_delete(), *ranking]).alias("rank"),
    )
    per_key = (
        log_entries.unionByName(
            base.select(*columns(keys), payload.alias("ro")), allowMissingColumns=True
        )
        .groupBy(columns(keys))
        .agg(
            F.first("ro", ignorenulls=True).alias("ro"),
            F.max_by("logged", "rank").alias("logged"),
            (F.count("rank") > 0).alias("stale"),
        )
    )
    realtime_row = F.when(F.col("stale"), F.col("logged")).otherwise(F.col("ro"))
    view_rows = per_key.select(
        "stale", F.posexplode(F.array("ro", realtime_row)).alias("side", "row")
    ).dropna(subset="row")
    is_base_row = F.col("side") == 0
    return view_rows.groupBy(F.col("row.group").alias(group_col)).agg(
        F.count_if(is_base_row).alias("n_ro"),
        F.count_if(~is_base_row).alias("n_rt"),
        F.count_if(is_base_row & F.col("stale")).alias("n_stale"),
        F.sum(
            F.when(is_base_row, -F.col("row.amount")).otherwise(F.col("row.amount"))
        ).alias("gap"),
    )

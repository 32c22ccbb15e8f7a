"""Table history by commit: every row version, with the commits that wrote and ended it.

Each batch is one commit, which applies the batch's latest change per key. All commits are computed
together: changes are first deduplicated to one row per key and commit, so a key's window holds at most
one row per commit, regardless of how many changes the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    BATCH_NO,
    SOURCE_TIME_ORDER,
    OP,
    has_key,
    is_delete,
)
from tidemere.functions.names import column, columns
from tidemere.operators.changes import Ranking, latest_per_key, row_struct

COMMIT_NO = "commit_no"
ENDED_COMMIT_NO = "ended_commit_no"


def _commit_events(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], ranking: Ranking
) -> DataFrame:
    """Union the stored rows with the latest change per key and commit. Stored rows default to commit 0."""
    if COMMIT_NO not in stored_df.columns:
        stored_df = stored_df.withColumn(COMMIT_NO, F.lit(0))
    with_commit_df = changes_df.withColumn(COMMIT_NO, F.col(BATCH_NO))
    latest_df = latest_per_key(
        with_commit_df, [*keys, COMMIT_NO], ranking, [*stored_df.columns, OP]
    )
    return stored_df.unionByName(latest_df, allowMissingColumns=True)


def _commit_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*columns(keys)).orderBy(COMMIT_NO)


def row_versions(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Return every version's stored columns with `commit_no` and `ended_commit_no` (null for current versions)."""
    events_df = _commit_events(
        stored_df, changes_df.filter(has_key(keys)), keys, ranking
    )
    return (
        events_df.withColumn(
            ENDED_COMMIT_NO, F.lead(COMMIT_NO).over(_commit_window(keys))
        )
        .filter(~is_delete())
        .drop(OP)
    )


def visible_at(commit: int | None) -> Column:
    """Build a predicate for the versions visible just after `commit`. None means the latest commit."""
    is_current = F.col(ENDED_COMMIT_NO).isNull()
    if commit is None:
        return is_current
    return (F.col(COMMIT_NO) <= commit) & (
        is_current | (F.col(ENDED_COMMIT_NO) > commit)
    )


def net_changes(
    versions_df: DataFrame,
    keys: Sequence[str],
    from_commit: int,
    to_commit: int | None = None,
) -> DataFrame:
    """Return one row per key changed between two commits, with `change_kind` and the structs `old` and `new`.

    A key rewritten with identical values counts as an update; one inserted and then deleted produces no row.
    """
    row = row_struct(
        [name for name in versions_df.columns if name not in (*keys, ENDED_COMMIT_NO)]
    )
    visible_before = visible_at(from_commit)
    visible_after = visible_at(to_commit)
    comparison_df = (
        versions_df.filter(visible_before != visible_after)
        .groupBy(columns(keys))
        .agg(
            F.first(F.when(visible_before, row), ignorenulls=True).alias("old"),
            F.first(F.when(visible_after, row), ignorenulls=True).alias("new"),
        )
    )
    kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return comparison_df.select(*columns(keys), kind.alias("change_kind"), "old", "new")


def write_statistics(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Count each commit's inserted, updated and deleted keys, its unmatched deletes, and the live keys after it.

    Rows with a null key aren't counted, but are retained so that their commit appears in the result.
    """
    events_df = _commit_events(
        stored_df.select(columns(keys)), changes_df, keys, ranking
    )
    events_df = events_df.withColumn(
        "_was_present", F.lag(~is_delete(), 1, False).over(_commit_window(keys))
    )
    was_present = F.col("_was_present")
    is_valid_upsert = has_key(keys) & ~is_delete()
    is_valid_delete = has_key(keys) & is_delete()
    per_commit_df = events_df.groupBy(COMMIT_NO).agg(
        F.count_if(is_valid_upsert & ~was_present).alias("n_inserted"),
        F.count_if(is_valid_upsert & was_present).alias("n_updated"),
        F.count_if(is_valid_delete & was_present).alias("n_deleted"),
        F.count_if(is_valid_delete & ~was_present).alias("n_missed_deletes"),
    )
    live_count = F.sum(F.col("n_inserted") - F.col("n_deleted")).over(
        Window.orderBy(COMMIT_NO)
    )
    return per_commit_df.withColumn("n_live", live_count).filter(F.col(COMMIT_NO) > 0)


def write_amplification(
    stored_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Count the keys each commit changes and the rows that copy-on-write has to rewrite as a result.

    `n_changed` counts the changed keys, each scoped to its partition, and `n_partitions` the affected
    partitions. `n_rewritten` is the row count of those partitions after the commit, and `n_live` that of the table.
    """
    composite_key = [*keys, partition_column]
    events_df = _commit_events(
        stored_df.select(columns(composite_key)),
        changes_df.filter(has_key(keys)),
        composite_key,
        ranking,
    )
    live_flag = (~is_delete()).cast("int")
    per_partition_df = (
        events_df.withColumn(
            "_growth",
            live_flag - F.lag(live_flag, 1, 0).over(_commit_window(composite_key)),
        )
        .groupBy(COMMIT_NO, column(partition_column))
        .agg(F.count("*").alias("n_changed"), F.sum("_growth").alias("_growth"))
        .withColumn("_size", F.sum("_growth").over(_commit_window([partition_column])))
    )
    per_commit_df = per_partition_df.groupBy(COMMIT_NO).agg(
        F.sum("n_changed").alias("n_changed"),
        F.count("*").alias("n_partitions"),
        F.sum("_size").alias("n_rewritten"),
        F.sum("_growth").alias("_growth"),
    )
    live_count = F.sum("_growth").over(Window.orderBy(COMMIT_NO))
    return (
        per_commit_df.withColumn("n_live", live_count)
        .drop("_growth")
        .filter(F.col(COMMIT_NO) > 0)
    )


def rollup_by_commit(
    versions_df: DataFrame,
    group_by: Sequence[str],
    sum_columns: Sequence[str],
    commits: Sequence[int],
    count_as: str = "n_rows",
) -> DataFrame:
    """Return the row count and sums of every non-empty group just after each of `commits`.

    Each version contributes a positive delta when it starts and a negative one when it ends, so the table
    is read once rather than once per commit. Nulls count as 0.
    """
    signed_events = F.array(
        F.struct(F.col(COMMIT_NO).alias("_since"), F.lit(1).alias("_sign")),
        F.struct(F.col(ENDED_COMMIT_NO).alias("_since"), F.lit(-1).alias("_sign")),
    )
    measures = {
        count_as: F.lit(1),
        **{name: F.coalesce(column(name), F.lit(0)) for name in sum_columns},
    }
    deltas_df = (
        versions_df.select("*", F.inline(signed_events))
        .filter(F.col("_since").isNotNull())
        .groupBy(*columns(group_by), "_since")
        .agg(
            *(
                F.sum(measure * F.col("_sign")).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    group_window = Window.partitionBy(*columns(group_by)).orderBy("_since")
    running_totals_df = deltas_df.withColumns(
        {
            "_until": F.lead("_since").over(group_window),
            **{name: F.sum(column(name)).over(group_window) for name in measures},
        }
    )
    commits_in_interval = F.filter(
        F.lit(list(commits)).cast("array<int>"),
        lambda commit: (commit >= F.col("_since"))
        & F.coalesce(commit < F.col("_until"), F.lit(True)),
    )
    return running_totals_df.filter(column(count_as) > 0).select(
        F.explode(commits_in_interval).alias(COMMIT_NO),
        *columns(group_by),
        *columns(measures)
    )

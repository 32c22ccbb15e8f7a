"""Data quality checks for errors caused by a change feed or by the way it is loaded.

The source time must already be parsed to a timestamp. Rows are identified by their change id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    BATCH_NO,
    SOURCE_TIME_ORDER,
    CHANGE_ID,
    CHANGE_TIME,
    DELETE_OP,
    INSERT_OP,
    OP,
    UPDATE_OP,
    has_key,
    is_delete,
)
from tidemere.functions.names import column, columns
from tidemere.operators.changes import latest_value, latest_per_key, row_struct
from tidemere.operators.joins import join_on
from tidemere.operators.ordered import last_non_null_before, scan_in_order

_IS_CHANGE = "_is_change"
_CHANGES_LAST_RANKING = (_IS_CHANGE, *SOURCE_TIME_ORDER)


def _union_stored_and_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Union the identifying columns of both inputs, flagged so that stored rows rank below all changes."""
    common_columns = [*keys, *extra_columns, CHANGE_ID]
    change_rows = changes.filter(has_key(keys)).select(
        *columns(common_columns), CHANGE_TIME, OP, F.lit(True).alias(_IS_CHANGE)
    )
    stored_rows = stored.select(
        *columns(common_columns), F.lit(False).alias(_IS_CHANGE)
    )
    return change_rows.unionByName(stored_rows, allowMissingColumns=True)


def find_loader_mismatches(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys for which the op-aware merge and upsert-then-delete produce different rows.

    The two strategies disagree on keys that are deleted and reinserted, and on rows with a null op.
    """
    surviving_id = F.when(~is_delete(), F.col(CHANGE_ID))
    is_stored_or_has_op = ~F.col(_IS_CHANGE) | F.col(OP).isNotNull()
    merge_results = (
        _union_stored_and_changes(stored, changes, keys)
        .groupBy(columns(keys))
        .agg(
            latest_value(surviving_id, _CHANGES_LAST_RANKING).alias(
                "op_aware_change_id"
            ),
            latest_value(
                surviving_id,
                [is_delete(), *_CHANGES_LAST_RANKING],
                among=is_stored_or_has_op,
            ).alias("two_phase_change_id"),
        )
    )
    op_aware_id = F.col("op_aware_change_id")
    two_phase_id = F.col("two_phase_change_id")
    difference = F.when(two_phase_id.isNull(), "only_op_aware").when(
        op_aware_id.isNull(), "only_two_phase"
    )
    return merge_results.filter(~op_aware_id.eqNullSafe(two_phase_id)).select(
        *columns(keys),
        difference.otherwise("other_row").alias("difference"),
        op_aware_id,
        two_phase_id,
    )


def find_stale_partition_copies(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Return stale rows left by a partition-scoped merge when a key moves to, or is deleted in, another partition.

    Deduplicating first leaves one row per key and partition, which bounds the window size.
    """
    copies = latest_per_key(
        _union_stored_and_changes(stored, changes, keys, [partition_col]),
        [*keys, partition_col],
        _CHANGES_LAST_RANKING,
    )
    latest_change_agg = latest_value(
        row_struct([CHANGE_ID, partition_col, OP]),
        SOURCE_TIME_ORDER,
        among=F.col(_IS_CHANGE),
    )
    copies = copies.withColumn(
        "_last", latest_change_agg.over(Window.partitionBy(*columns(keys)))
    )
    latest_change = F.col("_last")
    return copies.filter(
        ~is_delete()
        & latest_change.isNotNull()
        & ~column(partition_col).eqNullSafe(latest_change[partition_col])
    ).select(
        *columns([*keys, partition_col, CHANGE_ID]),
        F.when(latest_change[OP] == DELETE_OP, "deleted")
        .otherwise("moved")
        .alias("reason"),
        latest_change[CHANGE_ID].alias("latest_change_id"),
        latest_change[partition_col].alias(f"latest_{partition_col}"),
    )


def find_late_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return late-arriving changes: those older than a change to the same key in an earlier batch.

    Changes flagged `wins_its_batch` would overwrite newer data if batches were merged one at a time.
    Only the (key, batch) groups that contain a late change are joined back to the feed.
    """
    group_keys = [*keys, BATCH_NO]
    valid_changes = changes.select(CHANGE_ID, *columns(group_keys), CHANGE_TIME).filter(
        has_key([*keys, CHANGE_TIME])
    )
    time_ranges = valid_changes.groupBy(columns(group_keys)).agg(
        F.min(CHANGE_TIME).alias("_oldest"), F.max(CHANGE_TIME).alias("_newest")
    )
    prior_batches_window = (
        Window.partitionBy(*columns(keys))
        .orderBy(BATCH_NO)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_groups = time_ranges.withColumn(
        "newest_earlier_ts", F.max("_newest").over(prior_batches_window)
    ).filter(F.col("_oldest") < F.col("newest_earlier_ts"))
    late_changes = (
        join_on(valid_changes, late_groups, group_keys)
        .filter(F.col(CHANGE_TIME) < F.col("newest_earlier_ts"))
        .distinct()
    )
    latest_in_batch = late_changes.groupBy(columns(group_keys)).agg(
        F.max(F.when(F.col(CHANGE_TIME) == F.col("_newest"), F.col(CHANGE_ID))).alias(
            "_winner"
        )
    )
    is_latest_in_batch = (
        F.col(CHANGE_ID).eqNullSafe(F.col("_winner")).alias("wins_its_batch")
    )
    return join_on(late_changes, latest_in_batch, group_keys, "left").select(
        *columns(valid_changes.columns), "newest_earlier_ts", is_latest_in_batch
    )


def find_invalid_op_sequences(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    slice_rows: int | None = None,
) -> DataFrame:
    """Return inserts of existing keys and updates or deletes of missing keys, evaluated in source time order.

    Each indicates a lost or replayed change.
    """
    timestamped_changes = changes.filter(F.col(CHANGE_TIME).isNotNull())
    combined = _union_stored_and_changes(stored, timestamped_changes, keys).distinct()
    key_state = F.struct(
        (~is_delete()).alias("present"),
        F.when(F.col(_IS_CHANGE), F.col(CHANGE_ID)).alias(CHANGE_ID),
    )
    with_previous_state = scan_in_order(
        combined,
        keys,
        _CHANGES_LAST_RANKING,
        {"_before": last_non_null_before(key_state)},
        slice_rows,
    )
    key_exists = F.coalesce("_before.present", F.lit(False))
    op = F.col(OP)
    violation = (
        F.when((op == INSERT_OP) & key_exists, "insert_of_present")
        .when((op == UPDATE_OP) & ~key_exists, "update_of_absent")
        .when((op == DELETE_OP) & ~key_exists, "delete_of_absent")
    )
    return with_previous_state.select(
        CHANGE_ID,
        *columns(keys),
        violation.alias("problem"),
        F.col("_before")[CHANGE_ID].alias("previous_change_id"),
    ).filter(F.col("problem").isNotNull())


def find_orphan_rows(
    children: DataFrame, stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `children` whose foreign key `keys` references a 'deleted' or 'unknown' parent.

    `stored` and `changes` are the parent table and its change feed. Rows with a null foreign key are not orphans.
    """
    parents = (
        _union_stored_and_changes(stored, changes, keys)
        .groupBy(columns(keys))
        .agg(latest_value(is_delete(), _CHANGES_LAST_RANKING).alias("_deleted"))
    )
    reason = F.when(F.col("_deleted").isNull(), "unknown").when(
        F.col("_deleted"), "deleted"
    )
    joined = join_on(children.filter(has_key(keys)), parents, keys, "left")
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("_deleted")
    )

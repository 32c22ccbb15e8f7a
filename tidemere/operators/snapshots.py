"""Derive change rows by diffing, for sources that send snapshots instead of a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    SOURCE_TIME_ORDER,
    DELETE_OP,
    INSERT_OP,
    OP,
    UPDATE_OP,
)
from tidemere.functions.names import columns, has_column
from tidemere.operators.changes import Ranking, latest_value, row_struct
from tidemere.operators.joins import semi_join

CHANGED_COLUMNS = "changed_columns"

_IS_STORED = "_is_stored"


def changes_from_snapshot(
    stored_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
    *,
    complete: bool = False,
) -> DataFrame:
    """Return the minimal set of changes that syncs the stored rows with a snapshot of their source.

    A new key produces an insert. A key that differs in any of `compare_columns`, or has duplicate stored
    rows, produces an update, with the differing columns listed in `changed_columns`. A key missing from the
    snapshot produces a delete only if the snapshot is `complete`. Each side uses its latest row per key.
    Columns that exist only in the stored rows keep their values in an update, and are null in an insert.

    Both sides go through one aggregation, so neither is deduplicated beforehand and hot keys are reduced map-side.
    """
    snapshot_df = snapshot_df.drop(OP)
    value_columns = [name for name in snapshot_df.columns if name not in keys]
    stored_only_columns = [
        name
        for name in stored_df.drop(OP).columns
        if not has_column(snapshot_df.columns, name)
    ]
    if not complete:
        stored_df = semi_join(stored_df, snapshot_df, keys)
    combined_df = stored_df.withColumns(
        {_IS_STORED: F.lit(True), OP: F.lit(None).cast("string")}
    ).unionByName(
        snapshot_df.withColumn(_IS_STORED, F.lit(False)), allowMissingColumns=True
    )
    comparison_df = combined_df.groupBy(columns(keys)).agg(
        latest_value(
            row_struct([*compare_columns, *stored_only_columns]),
            ranking,
            among=F.col(_IS_STORED),
        ).alias("_old"),
        latest_value(
            row_struct(value_columns), ranking, among=~F.col(_IS_STORED)
        ).alias("_new"),
        F.count_if(_IS_STORED).alias("_n_stored"),
    )

    old, new = F.col("_old"), F.col("_new")
    column_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns
    ]
    changed_columns = F.when(
        old.isNotNull() & new.isNotNull(),
        F.array_compact(F.array(*column_diffs).cast("array<string>")),
    )
    op = (
        F.when(old.isNull(), INSERT_OP)
        .when(new.isNull(), DELETE_OP)
        .when((F.size(changed_columns) > 0) | (F.col("_n_stored") > 1), UPDATE_OP)
    )
    preserved_values = (old[name].alias(name) for name in stored_only_columns)
    return comparison_df.select(
        op.alias(OP),
        *columns(keys),
        "_new.*",
        *preserved_values,
        changed_columns.alias(CHANGED_COLUMNS),
    ).dropna(subset=OP)

"""Table history by source time, regardless of the order in which changes arrived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import CHANGE_ID, CHANGE_TIME, OP, has_key, is_delete
from tidemere.functions.names import column, columns
from tidemere.operators.changes import latest_per_key, row_struct
from tidemere.operators.ordered import (
    count_before,
    last_non_null_before,
    next_after,
    scan_in_order,
)


def build_timeline(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and source time, with the stored columns and `op`.

    On equal timestamps a change takes precedence over the stored row, and remaining ties go to the
    highest change id. Rows with a null key or timestamp are dropped.
    """
    output_columns = [*stored_df.columns, OP]
    combined_df = changes_df.select(
        *columns(output_columns), F.lit(True).alias("_is_change")
    ).unionByName(stored_df, allowMissingColumns=True)
    event_keys = [*keys, CHANGE_TIME]
    return latest_per_key(
        combined_df.filter(has_key(event_keys)),
        event_keys,
        ["_is_change", CHANGE_ID],
        output_columns,
    )


def validity_intervals(
    events_df: DataFrame, keys: Sequence[str], slice_rows: int | None = None
) -> DataFrame:
    """Convert `build_timeline` output into numbered SCD Type 2 versions, each valid until the key's next event.

    Adds `version_no`, `valid_from`, the exclusive `valid_to` and `ended_by_delete`. A delete closes
    the previous version without creating a new one.
    """
    scans = {
        "_next": next_after(
            F.struct(F.col(CHANGE_TIME).alias("time"), is_delete().alias("deletes"))
        ),
        "_earlier": count_before(~is_delete()),
    }
    versions_df = scan_in_order(
        events_df, keys, [CHANGE_TIME], scans, slice_rows
    ).filter(~is_delete())
    return versions_df.select(
        *columns(keys),
        (F.col("_earlier") + 1).alias("version_no"),
        F.col(CHANGE_TIME).alias("valid_from"),
        F.col("_next.time").alias("valid_to"),
        F.coalesce("_next.deletes", F.lit(False)).alias("ended_by_delete"),
        *columns(
            name for name in events_df.columns if name not in (*keys, CHANGE_TIME, OP)
        ),
    )


def as_of_join(
    facts_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    state: str = "state",
    slice_rows: int | None = None,
) -> DataFrame:
    """Join each fact to its key's latest `build_timeline` row at or before `fact_time`, as the struct `state`.

    The struct is null if there is no such row or it is a delete. Facts and events are unioned and
    sorted per key, so a fact never matches more than one event.
    """
    value_columns = [name for name in events_df.columns if name not in (*keys, OP)]
    event_rows_df = events_df.select(
        *columns(keys),
        F.col(CHANGE_TIME).alias("_time"),
        F.struct(F.when(~is_delete(), row_struct(value_columns)).alias("row")).alias(
            "_event"
        ),
    )
    # Events have a null `_spread`, so they sort before facts with the same timestamp.
    fact_rows_df = facts_df.select(
        *columns(keys),
        column(fact_time).alias("_time"),
        F.monotonically_increasing_id().alias("_spread"),
        row_struct(facts_df.columns).alias("_fact"),
    )
    combined_df = event_rows_df.unionByName(fact_rows_df, allowMissingColumns=True)
    scanned_df = scan_in_order(
        combined_df,
        keys,
        ["_time", "_spread"],
        {"_last": last_non_null_before(F.col("_event"))},
        slice_rows,
    )
    return scanned_df.filter(F.col("_spread").isNotNull()).select(
        "_fact.*", F.col("_last.row").alias(state)
    )

"""Preprocess a batch of change records: parse timestamps, filter by op and deduplicate by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    BATCH_NO,
    SOURCE_TIME_ORDER,
    CHANGE_TIME,
    OP,
    has_key,
    is_delete,
    is_upsert,
)
from tidemere.functions.names import columns, quoted_list
from tidemere.functions.times import parse_time
from tidemere.runtime import collect_metadata

Ranking = Sequence[str | Column]


def with_change_time(changes: DataFrame, time_col: str = CHANGE_TIME) -> DataFrame:
    """Parse the source time to a timestamp, or null if it is invalid. A non-string column is left unchanged."""
    if (time_col, "string") not in changes.dtypes:
        return changes
    return changes.withColumn(time_col, parse_time(time_col))


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Return the rows with a non-null op other than delete."""
    return changes.filter(is_upsert())


def filter_deletes(changes: DataFrame) -> DataFrame:
    """Return the rows whose op is exactly 'D'."""
    return changes.filter(is_delete())


def ranking_key(ranking: Ranking) -> Column:
    """Build a sortable struct from the ranking columns. Earlier columns take precedence, and nulls sort first."""
    return F.struct(*columns(ranking))


def row_struct(column_names: Sequence[str]) -> Column:
    """Pack columns into a struct so that an aggregate takes all their values from the same row."""
    return F.expr(f"struct({quoted_list(column_names)})")


def latest_value(
    value: Column, ranking: Ranking, among: Column | None = None
) -> Column:
    """Build an aggregate that returns `value` from the highest-ranked row matching the optional `among` filter."""
    rank = ranking_key(ranking)
    return F.max_by(value, rank if among is None else F.when(among, rank))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the highest-ranked row per key, with the key columns and those in `keep` (default: all).

    Uses an aggregate rather than a window to handle skew: partial aggregation runs before the
    shuffle, so even a hot key shuffles only one row per task.
    """
    value_columns = [
        name for name in dict.fromkeys(keep or df.columns) if name not in keys
    ]
    if not value_columns:
        return df.select(columns(keys)).distinct()
    latest_rows = df.groupBy(columns(keys)).agg(
        latest_value(row_struct(value_columns), ranking).alias("_latest")
    )
    return latest_rows.select(*columns(keys), "_latest.*")


def precombine(
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest change per key, including deletes. Rows with a null key column are dropped."""
    return latest_per_key(changes.filter(has_key(keys)), keys, ranking, keep)


def current_rows(
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build a snapshot from the change feed alone: the latest change per key, unless it is a delete.

    Keys are deduplicated separately for each value of the `within` columns, including null.
    """
    dedup_keys = list(dict.fromkeys([*keys, *within]))
    return latest_per_key(changes.filter(has_key(keys)), dedup_keys, ranking).filter(
        ~is_delete()
    )


def deleted_keys(
    changes: DataFrame, keys: Sequence[str], ranking: Ranking = SOURCE_TIME_ORDER
) -> DataFrame:
    """Return the keys whose latest change is a delete."""
    return (
        precombine(changes, keys, ranking, keep=[OP])
        .filter(is_delete())
        .select(columns(keys))
    )


def batch_numbers(changes: DataFrame, batch_col: str = BATCH_NO) -> list[int]:
    """Return the distinct batch numbers in a change feed, in ascending order."""
    return sorted(
        row[0]
        for row in collect_metadata(changes.select(batch_col).distinct(), "deliveries")
    )

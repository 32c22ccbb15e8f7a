"""Null-safe joins on record keys.

Unless Spark finds one side small enough to broadcast, both sides are shuffled for the join, even
a side that was just grouped by the same columns. This plan allows adaptive query execution to split
a skewed key across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemere.functions.names import columns, quoted, quoted_list
from tidemere.functions.partitions import BucketSpec

# Keys with more rows than this bypass range partitioning, which can't split a single key.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_joined_{index}" for index, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have a matching key in `right`."""
    return join_on(left, right.select(columns(keys)).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have no matching key in `right`."""
    return join_on(left, right.select(columns(keys)).distinct(), keys, "left_anti")


def split_by_broadcast_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `left` into (unmatched, matched) rows by the keys in `right`, without shuffling `left`.

    The keys of `right` are broadcast, so the caller must first check their size against `broadcast_limit`.
    """
    broadcast_keys = F.broadcast(right.select(columns(keys)).distinct())
    return join_on(left, broadcast_keys, keys, "left_anti"), join_on(
        left, broadcast_keys, keys, "left_semi"
    )


def range_partitioned_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `anti_join` in one shuffle that also clusters rows by the first key, ready for a partitioned write.

    Both sides are range partitioned, so each value of the first key gets tasks in proportion to its size.
    Hot keys are detected by a count over the key columns; their rows skip the shuffle and use a broadcast join.
    """
    hot_key_counts = (
        left.groupBy(columns(keys))
        .agg(F.count("*").alias("_n_rows"))
        .filter(F.col("_n_rows") > HOT_KEY_ROWS)
    )
    hot_keys_arrow = (
        hot_key_counts.orderBy(F.desc("_n_rows")).limit(MAX_HOT_KEYS).toArrow()
    )
    right_keys = right.select(columns(keys)).distinct()
    unmatched_hot_rows = left.limit(0)
    if hot_keys_arrow.num_rows:
        hot_keys = left.sparkSession.createDataFrame(
            hot_keys_arrow, hot_key_counts.schema
        )
        left, hot_rows = split_by_broadcast_keys(left, hot_keys, keys)
        unmatched_hot_rows = split_by_broadcast_keys(
            hot_rows, split_by_broadcast_keys(right_keys, hot_keys, keys)[1], keys
        )[0]
    combined = left.unionByName(
        right_keys.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    has_match = F.max("_known").over(Window.partitionBy(*columns(keys)))
    flagged = combined.repartitionByRange(*columns(keys)).withColumn(
        "_known", has_match
    )
    return (
        flagged.filter(F.col("_known").isNull())
        .drop("_known")
        .unionByName(unmatched_hot_rows)
    )


def split_by_bucket(
    bucketed: DataFrame, right: DataFrame, keys: Sequence[str], buckets: BucketSpec
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_broadcast_keys`, but for any number of keys: repartition them to match a catalog table's buckets."""
    stored = bucketed.alias("stored")
    right_keys = (
        right.select(columns(keys))
        .distinct()
        .repartition(buckets.number, *columns(buckets.columns))
    )
    right_keys = right_keys.alias("known")
    join_condition = F.expr(join_condition_sql("stored", "known", keys, buckets))
    return stored.join(right_keys, join_condition, "left_anti"), stored.join(
        right_keys, join_condition, "left_semi"
    )


def distinct_keys_sql(
    table: str, keys: Sequence[str], buckets: BucketSpec | None = None
) -> str:
    """Build a subquery for a table's distinct keys, repartitioned to match the other join side's `buckets` if given."""
    repartition_hint = (
        f"/*+ REPARTITION({buckets.number}, {quoted_list(buckets.columns)}) */"
        if buckets
        else ""
    )
    return f"(SELECT {repartition_hint} DISTINCT {quoted_list(keys)} FROM {table})"


def join_condition_sql(
    left: str, right: str, keys: Sequence[str], buckets: BucketSpec | None = None
) -> str:
    """Build the SQL condition for a null-safe join on `keys`.

    Spark uses a table's `buckets` only if the equi-join keys are exactly the bucket columns, which are
    never null. Any other key column is therefore compared with a predicate that Spark doesn't treat as an equality.
    """

    def build_key_predicate(key: str) -> str:
        left_col = f"{left}.{quoted(key)}"
        right_col = f"{right}.{quoted(key)}"
        if buckets is None:
            return f"{left_col} <=> {right_col}"
        if key in buckets.columns:
            return f"{left_col} = {right_col}"
        return f"array_contains(array(array({left_col})), array({right_col}))"

    return " AND ".join(map(build_key_predicate, keys))

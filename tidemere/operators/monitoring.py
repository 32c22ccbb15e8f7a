"""Raw zone metrics per source table: exact counts, and estimates from mergeable sketches.

Each sketch has a fixed size and is built map-side, so only sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    BATCH_NO,
    CHANGE_TIME,
    LANDED_AT,
    SOURCE_TABLE,
    has_key,
    is_delete,
    op_counts,
)
from tidemere.functions.names import column, columns
from tidemere.functions.times import epoch_hour, hour_start, micros_between
from tidemere.operators.schema import MAX_EXACT_IN_DOUBLE
from tidemere.runtime import materialize

HOURLY_KEYS = (*SOURCE_TABLE, "hour_start")

# 2^15 registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Tracking this many items keeps the sketch's count error below 0.1% of the total row count.
FREQUENT_ITEMS_TRACKED = 4000


def changed_tables(changes_df: DataFrame) -> DataFrame:
    """Return the source tables that have changes, with `n_rows`."""
    return changes_df.groupBy(*SOURCE_TABLE).agg(F.count("*").alias("n_rows"))


def changed_databases(changes_df: DataFrame) -> DataFrame:
    """Return the source databases that have changes, with `n_tables` and `n_rows`."""
    per_database = changed_tables(changes_df).groupBy("schema_name")
    return per_database.agg(
        F.count("*").alias("n_tables"), F.sum("n_rows").alias("n_rows")
    )


def change_summary(changes_df: DataFrame) -> DataFrame:
    """Count total rows, upserts, deletes and rows without an op per source table and batch."""
    return changes_df.groupBy(*SOURCE_TABLE, BATCH_NO).agg(
        F.count("*").alias("n_rows"), *op_counts()
    )


def column_completeness(
    changes_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Count non-null values per source table and column, and report which batches populate the column.

    Deletes are excluded, since they often contain only their key. All columns are counted in one pass.
    """
    counts = (
        F.struct(
            F.lit(name).alias("column_name"), F.count(column(name)).alias("n_filled")
        )
        for name in column_names
    )
    per_batch_df = (
        changes_df.filter(~is_delete())
        .groupBy(*SOURCE_TABLE, BATCH_NO)
        .agg(F.count("*").alias("n_rows"), F.array(*counts).alias("counts"))
        .select("*", F.inline("counts"))
    )
    populated_batch_no = F.when(F.col("n_filled") > 0, F.col(BATCH_NO))
    return per_batch_df.groupBy(*SOURCE_TABLE, "column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_filled").alias("n_filled"),
        F.min(populated_batch_no).alias("first_batch_no"),
        F.max(populated_batch_no).alias("last_batch_no"),
        F.count_if(populated_batch_no.isNull()).alias("n_batches_without"),
    )


def hourly_counts(changes_df: DataFrame, late_after: str = "1 HOUR") -> DataFrame:
    """Count changes per source table and hour of source time. Rows without a timestamp fall under a null hour."""
    is_late = F.col(LANDED_AT) - F.col(CHANGE_TIME) > F.expr(f"INTERVAL {late_after}")
    with_hour_df = changes_df.withColumn(
        "hour_start", hour_start(epoch_hour(F.col(CHANGE_TIME)))
    )
    return with_hour_df.groupBy(*HOURLY_KEYS).agg(
        *op_counts(), F.count_if(is_late).alias("n_late")
    )


def approx_distinct_keys(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the per-batch and cumulative distinct key counts of each source table.

    The cumulative count comes from the union of the per-batch sketches, which avoids a second scan.
    """
    sketches_df = (
        changes_df.filter(has_key(keys))
        .groupBy(*SOURCE_TABLE, BATCH_NO)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*columns(keys)), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*SOURCE_TABLE).orderBy(BATCH_NO)
    )
    return sketches_df.select(
        *SOURCE_TABLE,
        BATCH_NO,
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("batch_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def replication_lag(
    changes_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the maximum and approximate percentiles of replication lag per source table, in microseconds."""
    lags_df = changes_df.select(
        *SOURCE_TABLE, micros_between(F.col(CHANGE_TIME), F.col(LANDED_AT)).alias("lag")
    )
    percentile_columns = [f"p{percentile}_lag_us" for percentile in percentiles]
    quantiles = F.percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    per_table_df = lags_df.groupBy(*SOURCE_TABLE).agg(
        F.count("lag").alias("n_rows"),
        F.max("lag").alias("max_lag_us"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(percentile_columns)
        ),
    )
    return _snap_to_observed_lags(
        materialize(per_table_df.filter(F.col("n_rows") > 0), "lags"),
        lags_df,
        percentile_columns,
    )


def _snap_to_observed_lags(
    estimates_df: DataFrame, lags_df: DataFrame, percentile_columns: Sequence[str]
) -> DataFrame:
    """Replace estimates that lost precision with the matching observed lag.

    The sketch stores doubles, which can't exactly represent the centuries of lag caused by placeholder
    dates. The rows are rescanned only if an estimate is that large.
    """
    if estimates_df.filter(
        F.greatest(F.lit(0), *map(F.abs, percentile_columns)) >= MAX_EXACT_IN_DOUBLE
    ).isEmpty():
        return estimates_df
    lag = F.col("lag")
    large_lags_df = lags_df.filter(F.abs(lag) >= MAX_EXACT_IN_DOUBLE).distinct()
    exact_lags = [
        F.coalesce(
            F.min(F.when(lag.cast("double") == F.col(name).cast("double"), lag)),
            F.min(name),
        ).alias(name)
        for name in percentile_columns
    ]
    return (
        estimates_df.join(large_lags_df, list(SOURCE_TABLE), "left")
        .groupBy(estimates_df.drop(*percentile_columns).columns)
        .agg(*exact_lags)
    )


def find_hot_keys(
    changes_df: DataFrame, key: str, min_fraction: float = 0.01
) -> DataFrame:
    """Return every key with at least `min_fraction` of its source table's rows, and none with less than half that.

    The threshold is midway between the two bounds, so the margin on each side exceeds the sketch's error.
    """
    threshold = 0.75 * min_fraction
    top_k = int(2 / min_fraction)
    max_items_tracked = max(FREQUENT_ITEMS_TRACKED, 20 * top_k)
    per_table_df = (
        changes_df.select(*SOURCE_TABLE, column(key).alias("item"))
        .dropna(subset="item")
        .groupBy(*SOURCE_TABLE)
        .agg(
            F.count("*").alias("table_rows"),
            F.expr(f"approx_top_k(item, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    candidates_df = per_table_df.select(
        *SOURCE_TABLE, F.inline("top").alias(key, "estimated_rows"), "table_rows"
    )
    return candidates_df.filter(
        F.col("estimated_rows") >= threshold * F.col("table_rows")
    )

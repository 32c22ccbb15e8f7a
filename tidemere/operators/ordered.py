"""Skew-resistant window functions over each key's preceding and following rows.

A plain window sends all rows of a key to one task. This module samples the data to find hot keys
and splits each into slices of consecutive rows. The window runs per slice, and one summary
row per slice propagates values across slice boundaries. Sampling only affects load balancing:
results are exact for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemere.functions.names import columns
from tidemere.operators.changes import ranking_key
from tidemere.operators.joins import join_on
from tidemere.runtime import materialize

SLICES_PER_CORE = 4
MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 5_000_000
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20

_SLICE = "_slice"
_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class Scan:
    """A window computation over a key's rows that can be evaluated across slice boundaries.

    `over` evaluates it within a window, `summary` aggregates a slice to the input that `over` needs, and
    `combine` merges a row's result within its slice with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def last_non_null_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the key's preceding rows."""
    return Scan(
        value,
        over=lambda col, window: F.last(col, ignorenulls=True).over(_earlier(window)),
        summary=lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
    )


def next_after(value: Column) -> Scan:
    """Build a scan for the value in the key's next row. That value must not be null, so pass a struct."""
    return Scan(
        value, over=lambda col, window: F.lead(col).over(window), summary=F.min_by
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the key's preceding rows matching `condition`."""
    return Scan(
        condition.cast("bigint"),
        over=lambda col, window: F.zeroifnull(F.sum(col).over(_earlier(window))),
        summary=lambda col, _: F.sum(col),
        combine=lambda local_count, offset: local_count + F.zeroifnull(offset),
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
    slice_rows: int | None = None,
) -> DataFrame:
    """Add a column for each scan, partitioning by `keys` and sorting by `order_by`, nulls first.

    Rows with the same key and sort values stay in one slice, so deduplicate them beforehand.
    `slice_rows` is the target slice size; by default it is derived from the row count and cluster parallelism.
    """
    df = materialize(df, "ordered")
    boundaries_df, max_boundaries = _compute_slice_boundaries(
        df, keys, order_by, slice_rows
    )
    if not max_boundaries:
        key_window = Window.partitionBy(*columns(keys)).orderBy(*columns(order_by))
        return df.withColumns(
            {name: scan.over(scan.value, key_window) for name, scan in scans.items()}
        )

    sliced_df = _with_slice_id(
        join_on(df, F.broadcast(boundaries_df), keys, "left"), order_by, max_boundaries
    )
    slice_window = Window.partitionBy(*columns(keys), _SLICE).orderBy(
        *columns(order_by)
    )
    partial_df = sliced_df.drop(_BOUNDARIES).withColumns(
        {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
    )

    summaries_df = (
        sliced_df.filter(F.col(_BOUNDARIES).isNotNull())
        .groupBy(*columns(keys), _SLICE)
        .agg(
            *(
                scan.summary(scan.value, ranking_key(order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    cross_slice_window = Window.partitionBy(*columns(keys)).orderBy(_SLICE)
    cross_slice_df = summaries_df.select(
        *columns(keys),
        _SLICE,
        *(
            scan.over(F.col(name), cross_slice_window).alias(f"_from_{name}")
            for name, scan in scans.items()
        ),
    )
    joined_df = join_on(
        partial_df, materialize(cross_slice_df, "carried"), [*keys, _SLICE], "left"
    )
    results = [
        scan.combine(F.col(name), F.col(f"_from_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return joined_df.select(*columns(df.columns), *results)


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int | None
) -> tuple[DataFrame | None, int]:
    """Return each hot key's slice boundaries in ascending order, and the maximum boundary count per key.

    Slices are sized so that there are at most about `MAX_SLICES`, which bounds the sample and the broadcast.
    The boundaries are collected once, so that a retried task assigns every row to the same slice.
    """
    spark = df.sparkSession
    total_rows = df.count()
    if slice_rows is None:
        balanced_slice_rows = total_rows // (
            SLICES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        slice_rows = min(max(balanced_slice_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    slice_rows = max(slice_rows, total_rows // MAX_SLICES)
    if total_rows <= slice_rows:
        return None, 0

    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sample_df = df.select(
        *columns(keys), ranking_key(order_by).alias("_position")
    ).sample(samples_per_slice / slice_rows, seed=0)
    row_number = F.row_number().over(
        Window.partitionBy(*columns(keys)).orderBy("_position")
    )
    boundaries_df = (
        sample_df.withColumn(_SLICE, F.floor(row_number / samples_per_slice))
        .filter(F.col(_SLICE) > 0)
        .groupBy(*columns(keys), _SLICE)
        .agg(F.min("_position").alias("_position"))
        .groupBy(columns(keys))
        .agg(F.sort_array(F.collect_list("_position")).alias(_BOUNDARIES))
    )
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None, 0
    return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
        len(boundaries) for boundaries in arrow_table[_BOUNDARIES]
    )


def _with_slice_id(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Assign each row a slice id: the number of boundaries at or before it, found by binary search."""
    df = df.withColumn(_SLICE, F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col(_SLICE) + 2**power
        reaches_boundary = F.get(_BOUNDARIES, candidate_slice - 1) <= ranking_key(
            order_by
        )
        df = df.withColumn(
            _SLICE, F.when(reaches_boundary, candidate_slice).otherwise(F.col(_SLICE))
        )
    return df

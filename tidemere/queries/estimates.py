"""Metrics for sizing and monitoring loads, cheap enough to compute before every run."""

from pyspark.sql import DataFrame, SparkSession

from tidemere.operators.changes import with_change_time
from tidemere.operators.forecast import backtest_weekly_volume
from tidemere.operators.monitoring import (
    approx_distinct_keys,
    find_hot_keys,
    replication_lag,
)
from tidemere.queries.film_service import KEYED_FEEDS, FilmServiceDataset
from tidemere.runtime import union_all


def estimate_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct keys per batch, which determines the merge cost.

    Returns the exact row count and the approximate per-batch and cumulative distinct key counts for each
    keyed table and batch.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    return union_all(
        approx_distinct_keys(dataset.table(feed), keys)
        for feed, keys in KEYED_FEEDS.items()
    )


def estimate_replication_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate raw zone freshness from the lag between each change's source time and its arrival.

    Returns the maximum, median, 90th percentile and 99th percentile lag per source table, in
    microseconds.
    """
    return replication_lag(
        with_change_time(FilmServiceDataset(spark, sf_dir).shared_columns())
    )


def estimate_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts with at least 1% of a source table's changes, which would skew partitioning by account.

    Returns each hot key with its estimated row count and the table's exact row count.
    """
    return find_hot_keys(
        FilmServiceDataset(spark, sf_dir).shared_columns(), "account_id"
    )


def forecast_change_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast hourly row counts per source table, to size runs and detect stalled feeds or volume spikes.

    Excludes the full load. Returns the predicted and actual row counts for each hour of the last week,
    which is held out from training.
    """
    return backtest_weekly_volume(
        FilmServiceDataset(spark, sf_dir).shared_columns().filter("batch_no > 0")
    )

"""Tests for approximate statistics against exact values, and for the forecast against a holdout week."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.sql_comparison import connect
from tidemere.operators.forecast import backtest_weekly_volume
from tidemere.operators.monitoring import (
    approx_distinct_keys,
    find_hot_keys,
    replication_lag,
)
from tidemere.queries import estimates
from tidemere.queries.common_sql import ALL_FEEDS
from tidemere.queries.film_service import KEYED_FEEDS
from tidemere.runtime import create_small_df

HOUR = timedelta(hours=1)
MONDAY = datetime(2024, 2, 19)


def with_source_table(df):
    return df.withColumns({"schema_name": F.lit("shop"), "table_name": F.lit("item")})


def values_by_table(data_dir, expression, source=ALL_FEEDS, where="true"):
    """Return the values of a SQL expression, grouped by source table."""
    with connect(data_dir) as connection:
        rows = connection.sql(
            f"SELECT schema_name, table_name, list({expression}) FROM {source} WHERE {where} GROUP BY ALL"
        )
        return {
            (schema_name, table_name): values
            for schema_name, table_name, values in rows.fetchall()
        }


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles(row, lags):
    lags = sorted(lags)
    assert (row.n_rows, row.max_lag_us) == (len(lags), lags[-1])
    for quantile, estimate in (
        (0.5, row.p50_lag_us),
        (0.9, row.p90_lag_us),
        (0.99, row.p99_lag_us),
    ):
        low_rank = bisect_left(lags, estimate)
        high_rank = bisect_right(lags, estimate)
        assert (
            low_rank < high_rank
            and low_rank <= (quantile + 0.005) * len(lags)
            and high_rank >= (quantile - 0.005) * len(lags)
        )


def assert_hot_keys(reported, keys):
    counts, total = Counter(keys), len(keys)
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= reported.keys()
    assert all(
        counts[key] >= 0.005 * total and abs(estimate - counts[key]) <= 0.005 * total
        for key, estimate in reported.items()
    )


def test_distinct_key_estimates_are_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    results = {
        tuple(row[:3]): row
        for row in estimates.estimate_distinct_keys(spark, str(data_dir)).collect()
    }
    for feed, keys in KEYED_FEEDS.items():
        not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        for table, rows in values_by_table(
            data_dir, f"(batch_no, {', '.join(keys)})", feed, not_null_filter
        ).items():
            seen_keys = set()
            for batch in sorted({row[0] for row in rows}):
                batch_keys = [row[1:] for row in rows if row[0] == batch]
                seen_keys.update(batch_keys)
                estimate = results.pop((*table, batch))
                assert estimate.n_rows == len(batch_keys)
                assert_close_count(estimate.batch_keys, len(set(batch_keys)))
                assert_close_count(estimate.keys_so_far, len(seen_keys))
    assert not results


def test_distinct_keys_avoid_composite_key_collisions_and_skip_null_keys(spark):
    rows = [(1, "x" * split, "x" * (9 - split)) for split in range(10)] * 2 + [
        (2, "", "x" * 9),
        (3, None, "x"),
    ]
    result_df = approx_distinct_keys(
        with_source_table(
            create_small_df(spark, rows, "batch_no int, a string, b string")
        ),
        ["a", "b"],
    )
    assert sorted(tuple(row[2:]) for row in result_df.collect()) == [
        (1, 20, 10, 10),
        (2, 1, 1, 10),
    ]


def test_replication_lag_quantiles_are_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    lags = values_by_table(
        data_dir,
        "epoch_us(landed_at) - epoch_us(update_ts_dms)",
        where="update_ts_dms IS NOT NULL",
    )
    for row in estimates.estimate_replication_lag(spark, str(data_dir)).collect():
        assert_quantiles(row, lags.pop(row[:2]))
    assert not lags


def test_replication_lag_handles_negative_extreme_and_null_lags(spark):
    times = [MONDAY + HOUR, MONDAY, datetime(1, 1, 1, 0, 0, 0, 1), None]
    arrivals = [(time, MONDAY) for time in times]
    df = create_small_df(
        spark, arrivals, "update_ts_dms timestamp_ntz, landed_at timestamp_ntz"
    )
    lags = [(MONDAY - time) // timedelta(microseconds=1) for time in times[:3]]
    assert_quantiles(replication_lag(with_source_table(df)).first(), lags)
    assert replication_lag(
        with_source_table(df.filter("update_ts_dms IS NULL"))
    ).isEmpty()


def test_hot_key_estimates_are_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    hot_keys = estimates.estimate_hot_keys(spark, str(data_dir)).collect()
    for table, keys in values_by_table(
        data_dir, "account_id", where="account_id IS NOT NULL"
    ).items():
        assert {row.table_rows for row in hot_keys if row[:2] == table} <= {len(keys)}
        assert_hot_keys(
            {
                row.account_id: row.estimated_rows
                for row in hot_keys
                if row[:2] == table
            },
            keys,
        )


def test_detects_hot_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    keys = [-1] * 1000 + [-2] * 499 + [-3] * 33_000 + list(range(65_501))
    random.Random(1).shuffle(keys)
    df = create_small_df(
        spark, [(key,) for key in keys] + [(None,)] * 5000, "id bigint"
    )
    assert_hot_keys(
        {
            row.id: row.estimated_rows
            for row in find_hot_keys(with_source_table(df), "id").collect()
        },
        keys,
    )


def check_forecast_and_get_errors(forecast_df, arrivals):
    """Validate the forecast rows and return the total absolute error of the model and an hour-of-day mean baseline."""
    counts = {
        table: Counter(
            time.replace(minute=0, second=0, microsecond=0) for time in times
        )
        for table, times in arrivals.items()
    }
    first_hour = min(map(min, counts.values()))
    last_hour = max(map(max, counts.values()))
    hours = [
        first_hour + step * HOUR for step in range((last_hour - first_hour) // HOUR + 1)
    ]
    rows = {tuple(row[:3]): row for row in forecast_df.collect()}
    assert set(rows) == {(*table, hour) for table in counts for hour in hours[-168:]}

    train_counts = defaultdict(list)
    for table in counts:
        for hour in hours[:-168]:
            train_counts[table, hour.hour].append(counts[table][hour])
    assert all(
        row.actual_rows == counts[row[:2]][row.hour_start] and row.predicted_rows >= 0
        for row in rows.values()
    )
    model_error = sum(
        abs(row.actual_rows - row.predicted_rows) for row in rows.values()
    )
    return model_error, sum(
        abs(row.actual_rows - mean(train_counts[row[:2], row.hour_start.hour]))
        for row in rows.values()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, data_root, scale
):
    arrivals = values_by_table(data_root / scale, "landed_at", where="batch_no > 0")
    model_error, baseline_error = check_forecast_and_get_errors(
        estimates.forecast_change_volume(spark, str(data_root / scale)), arrivals
    )
    assert model_error <= 1.1 * baseline_error


def run_backtest(spark, times):
    return backtest_weekly_volume(
        with_source_table(
            create_small_df(
                spark, [(time,) for time in times], "landed_at timestamp_ntz"
            )
        )
    )


def test_forecast_learns_weekend_seasonality_without_holdout_leakage(spark):
    hours = [MONDAY + step * HOUR for step in range(3 * 168 + 5)]
    times = [
        hour
        for hour in hours
        for _ in range((2 + hour.hour) * (3 if hour.weekday() > 4 else 1))
    ]
    model_error, baseline_error = check_forecast_and_get_errors(
        run_backtest(spark, times), {("shop", "item"): times}
    )
    assert model_error < 0.2 * baseline_error

    spike_df = run_backtest(spark, times + [hours[-3]] * 5000)
    predictions = [
        sorted(df.select("hour_start", "predicted_rows").collect())
        for df in (spike_df, run_backtest(spark, times))
    ]
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize("incident", ["flood", "stall"])
def test_forecast_is_robust_to_single_spike_or_outage(spark, incident):
    hours = [MONDAY + step * HOUR for step in range(24 * 24)]
    volume = {hour: 10 + hour.hour for hour in hours}
    volume |= (
        {hours[200]: 7000} if incident == "flood" else dict.fromkeys(hours[192:216], 0)
    )
    forecast = run_backtest(spark, list(Counter(volume).elements())).collect()
    assert all(
        row.predicted_rows == pytest.approx(row.actual_rows, rel=0.2)
        for row in forecast
    )


@pytest.mark.parametrize(("span", "rows"), [(190, 0), (191, 168), (500_000, 168)])
def test_forecast_requires_one_day_of_training_data(spark, span, rows):
    assert (
        run_backtest(spark, [MONDAY - span * HOUR, MONDAY])
        .filter("predicted_rows >= 0")
        .count()
        == rows
    )


def test_forecast_does_not_overfit_recent_low_volume_weeks(spark):
    times = [
        MONDAY + step * HOUR
        for step in range(40 * 168)
        for _ in range(1 if 31 <= step // 168 < 39 else 6)
    ]
    model_error, baseline_error = check_forecast_and_get_errors(
        run_backtest(spark, times), {("shop", "item"): times}
    )
    assert model_error <= 1.1 * baseline_error

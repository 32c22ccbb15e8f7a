"""Seasonal forecast of each source table's hourly row volume.

A prediction is the table's mean for that hour of the day, multiplied by a day-of-week factor.
The forecast is meant to expose spikes and outages, so it must be robust to them: hourly counts are
capped at a multiple of the median, and a weekday effect must recur to get its full weight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemere.functions.envelope import LANDED_AT, SOURCE_TABLE
from tidemere.functions.times import epoch_hour, hour_start
from tidemere.runtime import create_empty_df, materialize

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY
MIN_TRAINING_HOURS = HOURS_PER_DAY

# An hourly count above this multiple of the median for that hour of the day is a spike.
SPIKE_FACTOR = 3

# Differences of up to this many rows are treated as noise, even for low-volume tables.
NOISE_MARGIN_ROWS = 10

_FORECAST_SCHEMA = "schema_name string, table_name string, hour_start timestamp_ntz, actual_rows bigint, predicted_rows double"


def backtest_weekly_volume(changes: DataFrame) -> DataFrame:
    """Hold out the last week of ingestion volume and predict it from all earlier hours.

    Returns `actual_rows` and `predicted_rows` per source table and holdout `hour_start`, or an empty
    DataFrame if less than a day of training data remains. All tables use the same time range, and
    hours with no rows count as 0.
    """
    grouped_by_hour = changes.groupBy(
        *SOURCE_TABLE, epoch_hour(F.col(LANDED_AT)).alias("hour")
    )
    counts = materialize(
        grouped_by_hour.agg(F.count("*").alias("actual_rows")), "hourly"
    )
    first_hour, last_hour = counts.agg(F.min("hour"), F.max("hour")).first()
    if (
        first_hour is None
        or last_hour - first_hour + 1 < HOURS_PER_WEEK + MIN_TRAINING_HOURS
    ):
        return create_empty_df(changes.sparkSession, _FORECAST_SCHEMA)

    holdout_start = last_hour - HOURS_PER_WEEK + 1
    hourly_counts = _fill_missing_hours(counts, first_hour, last_hour)
    model = _with_weekday_factor(
        _with_daily_profile(_with_training_rows(hourly_counts, holdout_start))
    )
    return model.filter(F.col("hour") >= holdout_start).select(
        *SOURCE_TABLE,
        hour_start(F.col("hour")).alias("hour_start"),
        "actual_rows",
        (F.col("profile") * F.col("weekday_factor")).alias("predicted_rows"),
    )


def _fill_missing_hours(
    counts: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Zero-fill each table's missing hours. Repartitions by table so that later windows need no further shuffle."""
    hour_range = F.sequence(
        F.lit(first_hour).cast("bigint"), F.lit(last_hour).cast("bigint")
    )
    hour_spine = (
        counts.select(*SOURCE_TABLE)
        .distinct()
        .withColumn("hour", F.explode(hour_range))
    )
    combined = counts.unionByName(hour_spine.withColumn("actual_rows", F.lit(0)))
    return (
        combined.repartition(*SOURCE_TABLE)
        .groupBy(*SOURCE_TABLE, "hour")
        .agg(F.sum("actual_rows").alias("actual_rows"))
    )


def _with_training_rows(hourly_counts: DataFrame, holdout_start: int) -> DataFrame:
    """Add `seen`: the row count for hours in the training period, otherwise null.

    Empty hours before a table's first row are uninformative and are excluded, except in the week before the holdout.
    """
    hour = F.col("hour")
    first_active_hour = F.min(F.when(F.col("actual_rows") > 0, hour)).over(
        Window.partitionBy(*SOURCE_TABLE)
    )
    training_start = F.least(first_active_hour, F.lit(holdout_start - HOURS_PER_WEEK))
    return hourly_counts.withColumn(
        "seen",
        F.when((hour >= training_start) & (hour < holdout_start), F.col("actual_rows")),
    )


def _with_daily_profile(hourly_counts: DataFrame) -> DataFrame:
    """Cap the spikes in `seen`, then add its mean for each hour of the day as `profile`."""
    hour_of_day_window = Window.partitionBy(
        *SOURCE_TABLE, F.pmod("hour", F.lit(HOURS_PER_DAY))
    )
    spike_threshold = (
        SPIKE_FACTOR * F.median("seen").over(hour_of_day_window) + NOISE_MARGIN_ROWS
    )
    capped = hourly_counts.withColumn(
        "seen",
        F.when(F.col("seen") > spike_threshold, spike_threshold).otherwise(
            F.col("seen")
        ),
    )
    return capped.withColumn("profile", F.avg("seen").over(hour_of_day_window))


def _with_weekday_factor(hourly_counts: DataFrame) -> DataFrame:
    """Add `weekday_factor`: the median ratio of observed to expected daily volume for each day of the week.

    An extra ratio of 1.0 acts as a prior, so a single outlier day can't determine the median.
    """
    day = F.floor(F.col("hour") / HOURS_PER_DAY)
    day_window = Window.partitionBy(*SOURCE_TABLE, day)
    expected = F.sum(F.when(F.col("seen").isNotNull(), F.col("profile"))).over(
        day_window
    )
    ratio = (F.sum("seen").over(day_window) + NOISE_MARGIN_ROWS) / (
        expected + NOISE_MARGIN_ROWS
    )
    with_daily_ratio = hourly_counts.withColumn(
        "ratio", F.when(F.col("hour") == F.min("hour").over(day_window), ratio)
    )

    weekday_window = Window.partitionBy(
        *SOURCE_TABLE, F.pmod(day, F.lit(DAYS_PER_WEEK))
    )
    with_weekday_ratios = with_daily_ratio.withColumn(
        "votes",
        F.sort_array(F.array_append(F.collect_list("ratio").over(weekday_window), 1.0)),
    )
    median = F.expr("(votes[(size(votes) - 1) DIV 2] + votes[size(votes) DIV 2]) / 2")
    return with_weekday_ratios.withColumn("weekday_factor", median)

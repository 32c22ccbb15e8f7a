"""TIMESTAMP_NTZ helpers that are independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemere.functions.names import quoted

MICROS_PER_SECOND = 1_000_000
MIN_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_time(column_name: str) -> Column:
    """Parse a string column as TIMESTAMP_NTZ, returning null for malformed or invalid timestamps.

    The length check prevents Spark from interpreting a bare number as a year.
    """
    text = quoted(column_name)
    return F.expr(
        f"CASE WHEN octet_length({text}) >= {MIN_TIMESTAMP_LENGTH} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`; negative if `end` is earlier."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_hour(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, rounded down; negative before 1970."""
    return F.datediff(timestamp.cast("date"), F.expr("DATE '1970-01-01'")).cast(
        "bigint"
    ) * 24 + F.hour(timestamp)


def hour_start(hours_since_epoch: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + hours_since_epoch * F.expr(
        "INTERVAL 1 HOUR"
    )

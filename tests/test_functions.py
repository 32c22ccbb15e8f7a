from datetime import datetime

from pyspark.sql import functions as F

from tidemere.functions.envelope import change_kind
from tidemere.functions.names import sql_text
from tidemere.functions.partitions import folder_name, partition_label
from tidemere.functions.times import epoch_hour, hour_start, micros_between, parse_time
from tidemere.runtime import create_small_df


def apply(spark, expression, values, schema="v string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_parse_time_accepts_optional_fractional_seconds(spark):
    values = [
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.5",
        "2024-03-10 02:30:00.000007",
    ]
    assert apply(spark, parse_time("v"), values) == [
        datetime(2024, 3, 10, 2, 30, 0, us) for us in (0, 500_000, 7)
    ]


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    values = [
        None,
        "",
        "n/a",
        "2024",
        "2024-02-30 10:15:00",
        "2024-03-01 24:00:00",
        "0000-00-00 00:00:00",
        "x" * 19,
    ]
    assert set(apply(spark, parse_time("v"), values)) == {None}


def test_hour_truncation_ignores_dst(spark):
    times = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    hour_starts = apply(
        spark, hour_start(epoch_hour(F.col("v"))), times, "v timestamp_ntz"
    )
    assert hour_starts == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_micros_between_returns_exact_signed_duration(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 4, 0, 0, 1)
    durations = apply(
        spark,
        micros_between(F.col("a"), F.col("b")),
        [(start, end), (end, start)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert durations == [10_800_000_001, -10_800_000_001]


def test_change_kind_requires_exact_op_code_for_delete(spark):
    rows = [("D", 1), ("d", 1), ("D ", 1), ("", 1), (None, 1), ("D", None)]
    kinds = apply(spark, change_kind(["id"]), rows, "Op string, id int")
    assert kinds == ["delete", "upsert", "upsert", "upsert", "full_load", "rejected"]


def test_folder_names_are_path_safe_and_unique(spark):
    values = [
        "north",
        "North",
        "north ",
        "",
        "a/b",
        "a=b",
        "a_b",
        "..",
        "霧野",
        "野霧",
        "x" * 500,
        "x" * 501,
        "a\n",
    ]
    names = apply(spark, folder_name("v"), values)
    assert names[0] == "north"
    assert len({name.lower() for name in names}) == len(values)
    assert all(
        name.isascii() and 0 < len(name) < 100 and not set(name) & set("/= %\n")
        for name in names
    )


def test_partition_label_is_unescaped_and_propagates_null(spark):
    assert apply(spark, partition_label("v"), ["a/b=c", "", None]) == [
        "v=a/b=c",
        "v=",
        None,
    ]


def test_sql_text_escapes_quotes_and_variable_references(spark):
    text = 'it\'s a \\ "path" ${env:HOME}'
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text

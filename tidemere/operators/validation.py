"""Find raw change rows that a load would reject, ignore or misplace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    BATCH_NO,
    CHANGE_ID,
    CHANGE_TIME,
    DELETE_OP,
    INSERT_OP,
    OP,
    SOURCE_TABLE,
    UPDATE_OP,
)
from tidemere.functions.times import parse_time


def find_validation_errors(
    feed_df: DataFrame, null_key: Column, null_partition: Column
) -> DataFrame:
    """Return one row per change id and failed check, with the number of times the change arrived in `n_copies`.

    `null_key` and `null_partition` are predicates derived from each table's settings. Rows are
    reduced to their validation flags before a single shuffle, which also detects duplicates.
    """
    checks = {
        "null_key": null_key,
        "null_partition": null_partition,
        "bad_time": parse_time(CHANGE_TIME).isNull(),
        "null_op": F.col(OP).isNull() & (F.col(BATCH_NO) > 0),
        "unknown_op": ~F.col(OP).isin(INSERT_OP, UPDATE_OP, DELETE_OP),
    }
    flags_df = feed_df.groupBy(*SOURCE_TABLE, CHANGE_ID).agg(
        *(
            F.bool_or(is_invalid).alias(check_name)
            for check_name, is_invalid in checks.items()
        ),
        (F.count("*") > 1).alias("repeated"),
        F.count("*").alias("n_copies"),
    )
    failed_checks = [
        F.when(F.col(check_name), check_name) for check_name in (*checks, "repeated")
    ]
    return (
        flags_df.filter(F.coalesce(*failed_checks).isNotNull())
        .select(
            *SOURCE_TABLE,
            CHANGE_ID,
            F.explode(F.array(*failed_checks)).alias("problem"),
            "n_copies",
        )
        .filter(F.col("problem").isNotNull())
    )

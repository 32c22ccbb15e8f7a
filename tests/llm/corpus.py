"""Helpers for testing operators on small synthetic corpora with edge-case rows and columns."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.names import columns
from tidemere.runtime import create_small_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key_id KEY_TEXT result spans repeated hits verdict n_rows size uniform document buckets anchor line group rank "
    "count list_no radius quality a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions and add all the conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, list(rows), schema).repartition(3)
    )


def check_and_collect(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect `cols` as tuples, asserting that the conflicting columns passed through unchanged."""
    rows = [
        tuple(row.values())
        for row in df.select(*cols, *columns(CONFLICTING_COLUMN_NAMES))
        .toArrow()
        .to_pylist()
    ]
    assert all(list(row[len(cols) :]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[: len(cols)] for row in rows]


def normalize_rows(rows) -> list[str]:
    return sorted(map(repr, rows))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_execution(df: DataFrame) -> None:
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )

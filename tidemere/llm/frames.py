"""DataFrame helpers shared by the operators: document keys, result columns and checkpointing.

A document is a row with an integer `doc_id` and a string `text`. Its other columns pass through an
operator unchanged, whatever their names, unless a result column of the same name replaces them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.names import has_column
from tidemere.runtime import materialize

KEY_COLUMNS = ("key_id", "key_text")

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_values() -> list[Column]:
    """Return the expressions that identify and order documents: the id (nulls last) and a hash of the text.

    The hash prevents positions found in one text from being applied to another when ids are duplicated or null.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)), F.hash("text")]


def key_columns() -> list[Column]:
    """Return `key_values` aliased to the names in `KEY_COLUMNS`."""
    return [value.alias(name) for name, value in zip(KEY_COLUMNS, key_values())]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it doesn't collide with an existing column."""
    while has_column(df.columns, name):
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    name = unique_column_name(df, "result")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def join_to_documents(
    docs: DataFrame, results: DataFrame, value: str, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join column `value` of `results` (unique on `KEY_COLUMNS`) to the documents. Also returns its new name.

    Results grow with the corpus, so they are never broadcast, and a trial run gets the same plan as a full run.
    """
    name = unique_column_name(docs, value)
    keys = [unique_column_name(docs, key) for key in KEY_COLUMNS]
    renamed = results.select(*KEY_COLUMNS, value).toDF(*keys, name)
    join_condition = [doc_key == F.col(key) for doc_key, key in zip(key_values(), keys)]
    return docs.join(renamed.hint("merge"), join_condition, how).drop(*keys), name


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def checkpoint_step(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise a step's output in shared scratch space, and clean up the shuffle files only that step needed."""
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, prefix)


def checkpoint_small_step(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint_step`, but write few files so that Spark has an accurate size estimate for join planning."""
    return checkpoint_step(df.hint("rebalance"), prefix)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)

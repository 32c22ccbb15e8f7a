"""Incremental appends to table stores partitioned by load number.

Each load is a set of new partitions, so a single catalog call publishes it atomically without
moving or rewriting any files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.names import columns
from tidemere.functions.partitions import parse_partition_name
from tidemere.operators.schema import merge_schemas, widen_losslessly
from tidemere.tables.store import Commit, Mark, TableStore

LOAD_NO = "_load_no"


def with_load_no(df: DataFrame, load_no: int) -> DataFrame:
    """Add the `LOAD_NO` column, set to the given load number."""
    return df.withColumn(LOAD_NO, F.lit(load_no))


def load_of(partition: str) -> int:
    """Parse the load number from a partition name."""
    return int(parse_partition_name(partition)[LOAD_NO])


def append_load(
    store: TableStore, df: DataFrame, mark: Mark | None, *, regroup: bool
) -> Commit | None:
    """Append rows to a store partitioned by `LOAD_NO`. Return None if `mark` was already committed.

    New columns extend the schema and are null in existing rows. If existing files can't be read as
    a new column type, they are rewritten once, provided the conversion is lossless.
    """
    if store.skips(mark):
        return None
    head = store.head()
    df = with_load_no(df, head.number + 1)
    schema = merge_schemas(head.schema, df.schema)
    df = widen_losslessly(df, schema).select(columns(schema.names))
    if head.reads_as(schema):
        return store.write(df, head, replacing=(), mark=mark, regroup=regroup)
    return store.write(
        df.unionByName(widen_losslessly(store.read(), schema)), head, mark=mark
    )

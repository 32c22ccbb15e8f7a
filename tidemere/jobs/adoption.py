"""Adopt a pre-existing plain Parquet table in place so the loader can manage it."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from tidemere.errors import WriteConflict
from tidemere.functions.names import input_file_path, parent_folder
from tidemere.functions.partitions import UNPARTITIONED, is_digest, parse_partition_name
from tidemere.runtime import collect_metadata
from tidemere.tables import TableSpec
from tidemere.tables.loads import LOAD_NO
from tidemere.tables.store import Commit, TableStore


def adopt_catalog_table(store: TableStore, spec: TableSpec) -> Commit | None:
    """Record an existing catalog table with no commits as the store's first commit, without rewriting files.

    Returns None if there is no such table. Raises `WriteConflict` before writing anything unless it is an
    external Parquet table located in the store's folder with the spec's key and partition columns.
    """
    entry, folder = store.entry, store.folder.path
    if store.head() or entry.is_free_for(folder):
        return None

    def require(condition: bool, reason: str) -> None:
        if not condition:
            raise WriteConflict(f"{entry} can't be taken over: {reason}")

    require(
        entry.is_plain_parquet_in(folder),
        f"it is no external Parquet table in {folder}",
    )
    require(
        entry.partition_columns() == spec.partitioning,
        f"it isn't partitioned by {spec.partitioning}",
    )
    constant_columns = {LOAD_NO: 0} if LOAD_NO in store.partition_by else {}
    df = entry.read().select(
        "*", *(F.lit(value).alias(name) for name, value in constant_columns.items())
    )
    require(set(spec.keys) <= set(df.columns), "it lacks a key column")
    supported_types = (
        (IntegralType, DateType)
        if entry.catalog.in_place
        else (IntegralType, DateType, StringType)
    )
    for name in spec.partitioning:
        require(
            isinstance(df.schema[name].dataType, supported_types),
            f"{name} can't be read from its folders",
        )
    if not store.partition_by:
        return store.take_over(df.schema, {UNPARTITIONED: folder}, constant_columns)

    files_df = df.select(
        store.partition_name(df.schema), input_file_path().alias("file_path")
    ).distinct()
    partitions = collect_metadata(
        files_df.withColumn("file_path", parent_folder()).distinct(), "partitions"
    )
    parents = {
        location.rpartition("/")[0] if spec.partitioning else location
        for _, location in partitions
    }
    require(
        parents <= {folder} and len(dict(partitions)) == len(partitions),
        "some partitions lie in unusual places",
    )
    partition_values = (
        value for name, _ in partitions for value in parse_partition_name(name).values()
    )
    require(not any(map(is_digest, partition_values)), "a partition value is too long")
    return store.take_over(df.schema, dict(partitions), constant_columns)

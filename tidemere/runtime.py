"""Spark session utilities shared by all jobs: scratch space, size limits, concurrency and small DataFrames."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemere.errors import LakeError, MetadataTooLarge
from tidemere.storage import Folder, OwnFolders, literal_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_METADATA_ROWS = 200_000
MAX_CONCURRENT_TABLES = 8

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

_scratch_scopes = [OwnFolders()]


def _get_scratch_root(spark: SparkSession) -> Folder:
    """Return `spark.checkpoint.dir`, which all executors must be able to access. It is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise LakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemere-"))
        root = sc.getCheckpointDir()
    return Folder.at(spark, root)


def create_scratch_folder(spark: SparkSession, stem: str) -> Folder:
    """Return a new folder in shared scratch space that is deleted when the enclosing `scratch_scope` exits."""
    return _scratch_scopes[-1].new(_get_scratch_root(spark), f"tidemere-{stem}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created by any thread in this scope. Consume their DataFrames before then."""
    _scratch_scopes.append(OwnFolders())
    try:
        yield
    finally:
        _scratch_scopes.pop().remove_all()


@contextmanager
def temporary_folder(spark: SparkSession, stem: str) -> Iterator[Folder]:
    """Yield a new folder in shared scratch space and delete it on exit."""
    temp_folders = OwnFolders()
    try:
        yield temp_folders.new(_get_scratch_root(spark), f"tidemere-{stem}")
    finally:
        temp_folders.remove_all()


def materialize(df: DataFrame, stem: str = "step") -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps column
    pruning and accurate size statistics for choosing a join strategy.
    """
    folder = create_scratch_folder(df.sparkSession, stem)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder.path))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_skew_threshold(spark: SparkSession, median_bytes: float) -> float:
    """Return the size in bytes above which AQE treats a join partition as skewed, given the median partition size."""
    skew_factor = float(
        spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    )
    min_threshold_bytes = _get_conf_bytes(
        spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    return max(skew_factor * median_bytes, min_threshold_bytes)


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * _BYTES_PER_UNIT[unit]


def collect_metadata(
    df: DataFrame, description: str, at_most: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect job metadata, such as partition names, to the driver. Raises above `at_most` rows instead of truncating."""
    rows = df.limit(at_most + 1).collect()
    if len(rows) > at_most:
        raise MetadataTooLarge(f"more than {at_most} {description}")
    return rows


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_TABLES,
) -> list[Result]:
    """Submit Spark jobs for independent items concurrently, so that small tables can share the cluster.

    Every item is attempted; the first error is raised after all have finished.
    """
    items = list(items)
    if len(items) == 1:
        return [work(items[0])]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run `work` in a background thread while the block executes. On exit, wait for it and re-raise any error."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
    future.result()


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins against it are eliminated."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(as_schema(schema)).alias("row"))
        .select("row.*")
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a small number of configuration rows."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)

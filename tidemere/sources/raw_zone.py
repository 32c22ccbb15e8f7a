"""The raw zone: change files as they were delivered, in one `schema/table` folder per source table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemere.errors import LakeError
from tidemere.functions.envelope import SOURCE_TABLE
from tidemere.runtime import (
    Result,
    collect_metadata,
    create_empty_df,
    run_in_parallel,
    temporary_folder,
)
from tidemere.sources.files import read_files
from tidemere.storage import Folder, unique_suffix

# Up to this many tables, one filtered scan of the feed per table is cheaper than a partitioned write.
MAX_FILTERED_TABLES = 4

# Spark's readers skip folders whose name starts with a dot.
_INCOMING = ".incoming"
_ROUTING_COLUMNS = ("to_schema", "to_table", "to_delivery")


class SourceTable(NamedTuple):
    """A source database table, as identified in the change rows."""

    schema_name: str
    table_name: str

    def __str__(self) -> str:
        return f"{self.schema_name}.{self.table_name}"

    def owns_row(self) -> Column:
        """Return a predicate matching this table's rows in a change feed."""
        return (F.col("schema_name") == self.schema_name) & (
            F.col("table_name") == self.table_name
        )


def list_source_tables(feed: DataFrame) -> list[SourceTable]:
    """Return the source tables that have rows in a change feed."""
    return sorted(
        SourceTable(*row)
        for row in collect_metadata(feed.select(*SOURCE_TABLE).distinct(), "tables")
    )


class StagedDelivery(NamedTuple):
    """The files of one delivery for one table, written but not yet visible to readers."""

    table: SourceTable
    delivery: str
    files: Folder


@dataclass(frozen=True)
class RawZone:
    """Reads and writes the raw zone under `root`. Each table's delivery is published atomically."""

    root: Folder

    def folder(self, table: SourceTable) -> Folder:
        """Return a table's folder. Names come from the data, so any that could allow path traversal are rejected."""
        if any(name.startswith(".") or "/" in name for name in table):
            raise LakeError(f"{table} can't be the name of a source table")
        return self.root / table.schema_name / table.table_name

    def tables(self) -> list[SourceTable]:
        """List the source tables that have a folder."""
        folders = self.root.find("[!.]*/[!.]*", folders_only=True)
        return [SourceTable(*name.split("/")) for name in folders]

    def read_table(
        self, table: SourceTable, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read all rows delivered for one table."""
        return read_files(self.root.spark, [self.folder(table)], schema)

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read the given columns from all tables in one scan, ignoring any other columns."""
        folders = [self.folder(table) for table in self.tables()]
        return (
            read_files(self.root.spark, folders, schema)
            if folders
            else create_empty_df(self.root.spark, schema)
        )

    def stage(
        self, feed: DataFrame, delivery: Column, table: SourceTable | None = None
    ) -> list[StagedDelivery]:
        """Stage a feed partitioned by source table and delivery name, in one pass and without a shuffle.

        Rows are routed unchanged to their source table, or all to `table` if it is given.
        """
        staging = self.root / _INCOMING / unique_suffix()
        destination = map(F.col, SOURCE_TABLE) if table is None else map(F.lit, table)
        feed.withColumns(
            dict(zip(_ROUTING_COLUMNS, [*destination, delivery]))
        ).write.partitionBy(*_ROUTING_COLUMNS).parquet(staging.path)
        deliveries = []
        for path in staging.find("*=*/*=*/*=*"):
            schema_name, table_name, name = (
                unquote(segment.split("=", 1)[1]) for segment in path.split("/")
            )
            deliveries.append(
                StagedDelivery(
                    SourceTable(schema_name, table_name), name, staging / path
                )
            )
        return deliveries

    def publish(self, deliveries: Iterable[StagedDelivery]) -> None:
        """Move staged deliveries into their tables' folders, each with a single rename."""
        for staged in deliveries:
            staged.files.move_to(self.folder(staged.table) / staged.delivery)

    def land(self, feed: DataFrame) -> list[SourceTable]:
        """Stage and publish a multi-table change feed. Returns the tables that received rows."""
        deliveries = self.stage(feed, F.lit(f"delivery-{unique_suffix()}"))
        self.publish(deliveries)
        return [staged.table for staged in deliveries]


def for_each_table(
    feed: DataFrame, func: Callable[[SourceTable, DataFrame], Result]
) -> list[Result]:
    """Run `func` in parallel on each source table's rows, which are valid only during the call.

    A feed with many tables is first partitioned into a temporary folder to avoid scanning it once per table.
    """
    spark = feed.sparkSession
    tables = list_source_tables(feed)
    if len(tables) <= MAX_FILTERED_TABLES:
        return run_in_parallel(
            spark, lambda table: func(table, feed.filter(table.owns_row())), tables
        )
    with temporary_folder(spark, "split") as folder:
        deliveries = RawZone(folder).stage(feed, F.lit("all"))
        return run_in_parallel(
            spark,
            lambda staged: func(
                staged.table, read_files(spark, [staged.files], feed.schema)
            ),
            deliveries,
        )

"""An isolated data lake for each query, with helpers for replaying recorded feeds into it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.envelope import BATCH_NO
from tidemere.queries.film_service import ACCOUNTS, FilmServiceDataset
from tidemere.runtime import (
    create_empty_df,
    run_in_parallel,
    create_scratch_folder,
    union_all,
)
from tidemere.sources.raw_zone import RawZone, SourceTable
from tidemere.storage import unique_suffix
from tidemere.tables import Catalog, KeyedTable, Lake, TableSpec
from tidemere.tables.catalog import CatalogEntry


class InjectedFailure(Exception):
    """Raised to simulate a crash after a write but before its progress is recorded."""


def stop_now(*_: object) -> None:
    """Abort the current run by raising `InjectedFailure`. Intended for use as a callback."""
    raise InjectedFailure("stopping on purpose, to be restarted")


class Workspace:
    """Isolates a query with its own folder in shared scratch space and a unique database name prefix."""

    def __init__(
        self, spark: SparkSession, data_dir: str, *, sync_in_place: bool = False
    ) -> None:
        self.spark = spark
        self.data = FilmServiceDataset(spark, data_dir)
        self.root = create_scratch_folder(spark, "lake")
        self.catalog = Catalog(
            spark, f"w{unique_suffix()}_", self.root / "databases", sync_in_place
        )
        self.raw = RawZone(self.root / "raw")
        self.lake = Lake(self.root / "curated", self.catalog)

    def raw_table(self, database: str, table_name: str) -> CatalogEntry:
        """Register a film service table in the catalog at its existing location."""
        entry = self.catalog.entry(database, table_name)
        entry.register_folder(
            self.data.location(table_name), self.data.table(table_name).schema
        )
        return entry

    def stored_accounts(self, spec: TableSpec = ACCOUNTS) -> KeyedTable:
        """Create a table seeded with the previously loaded accounts. Files are copied only if it is partitioned."""
        table = KeyedTable(self.lake, spec)
        stored_df = self.data.table("account_stored")
        if spec.partitioning:
            table.store.write(spec.stored_rows(stored_df))
        else:
            table.store.adopt(self.data.location("account_stored"), stored_df.schema)
        return table


def deliveries(
    raw_zone: RawZone,
    feed_dfs: Sequence[DataFrame],
    last_batches: Sequence[int],
    table: SourceTable | None = None,
) -> Iterator[int]:
    """Split the feeds after each batch in `last_batches` and publish one delivery to the raw zone per iteration.

    Yields the 1-based number of the delivery just published. Each feed is read only once.
    """
    delivery_no_col = sum(
        ((F.col(BATCH_NO) > last_batch).cast("int") for last_batch in last_batches),
        F.lit(1),
    )
    delivery_name_col = F.concat(F.lit("delivery-"), delivery_no_col.cast("string"))
    staged_feeds = run_in_parallel(
        raw_zone.root.spark,
        lambda df: raw_zone.stage(df, delivery_name_col, table),
        feed_dfs,
    )
    for delivery_no in range(1, len(last_batches) + 2):
        raw_zone.publish(
            part
            for staged_parts in staged_feeds
            for part in staged_parts
            if part.delivery == f"delivery-{delivery_no}"
        )
        yield delivery_no


def with_source_table_columns(table: SourceTable, df: DataFrame) -> DataFrame:
    """Add the source table's `schema_name` and `table_name` as literal columns."""
    return df.withColumns(
        {name: F.lit(value) for name, value in table._asdict().items()}
    )


def union_with_schema(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames, selecting only the columns in `schema`."""
    empty_df = create_empty_df(spark, schema)
    return union_all([empty_df, *(df.select(empty_df.columns) for df in dfs)])

"""Synchronize the Spark catalog with the tables in storage.

All entries are external tables or views, so no statement here deletes data files.

Spark cannot repoint multiple partitions in one statement, so a partitioned table is exposed as a view over
one of two backing tables, `<name>__a` and `<name>__b`. Partition changes are applied to the inactive table,
then the view is switched to it atomically, so readers never see a missing table or a partial commit.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tidemere.errors import WriteConflict
from tidemere.functions.names import quoted, quoted_list, sql_text
from tidemere.functions.partitions import (
    UNPARTITIONED,
    BucketSpec,
    parse_partition_name,
)
from tidemere.runtime import create_small_df
from tidemere.storage import Folder, unique_suffix

# Per-partition actions reported by a sync.
ADDED = "added"
REFRESHED = "refreshed"
DROPPED = "dropped"
UNTOUCHED = "untouched"

_ROOT_PROPERTY = "tidemere.root"
_PARTITIONING_PROPERTY = "tidemere.partitioning"
_SCHEMA_PROPERTY = "tidemere.schema"
_VERSION_PROPERTY = "tidemere.version"


class PartitionLocation(NamedTuple):
    """A partition's storage location and the table version at which that location was set."""

    location: str
    since: int = 0


@dataclass(frozen=True)
class TableLayout:
    """The desired catalog metadata for a table. `parts` is keyed by partition name, e.g. `day=2024-03-01`.

    Attributes:
        view: Builds the view query from the backing table's name. If unset, the table is registered
            directly and its partitions are updated sequentially.
        adopts: Whether a plain Parquet table at `root` has been adopted, so its catalog entry may be replaced.
    """

    root: str
    schema: StructType
    partition_columns: tuple[str, ...]
    parts: Mapping[str, PartitionLocation]
    version: int = 0
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    buckets: BucketSpec | None = None
    view: Callable[[str], str] | None = None
    adopts: bool = False

    def properties(self) -> dict[str, str]:
        """Return the table properties for this layout. Text values are hashed because Spark redacts some of them."""
        partitioning = repr((self.partition_columns, self.buckets))
        values = {
            _ROOT_PROPERTY: self.root,
            _PARTITIONING_PROPERTY: partitioning,
            _SCHEMA_PROPERTY: self.schema.json(),
        }
        digests = {name: _digest(value) for name, value in values.items()}
        return {**digests, _VERSION_PROPERTY: str(self.version)}


class _SyncPlan(NamedTuple):
    """The changes needed to match a layout. If `statements` is None, the table must be created or recreated."""

    actions: dict[str, str]
    statements: list[str] | None
    is_one_step: bool


@dataclass(frozen=True)
class Catalog:
    """A wrapper around the Spark session's catalog.

    Attributes:
        prefix: Prepended to every database name so that multiple environments can share one catalog.
        home: Parent directory for new databases. Defaults to the warehouse directory.
        in_place: Register new partitioned tables directly instead of behind a view, for engines that
            can't read Spark views. Partitions are then updated sequentially, and partition pruning on
            a string partition column requires a filter on its `_part` companion column.
    """

    spark: SparkSession
    prefix: str = ""
    home: Folder | None = None
    in_place: bool = False

    def database_name(self, database: str) -> str:
        """Return the prefixed, sanitized database name used in the catalog."""
        return sanitize_identifier(self.prefix + database)

    def ensure_database(self, database: str) -> None:
        """Create the database if it does not exist."""
        name = self.database_name(database)
        location = f" LOCATION {sql_text(self.home / name)}" if self.home else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location}")

    def database_folder(self, database: str) -> Folder:
        """Return the database's folder, creating the database if needed."""
        self.ensure_database(database)
        return Folder.at(
            self.spark,
            self.spark.catalog.getDatabase(
                quoted(self.database_name(database))
            ).locationUri,
        )

    def listing(self, databases: Iterable[str]) -> DataFrame:
        """Return the unprefixed `database_name` and the `table_name` of every entry in the given databases."""
        entries = [
            (database, table.tableName)
            for database in databases
            if self.spark.catalog.databaseExists(quoted(self.database_name(database)))
            for table in self.spark.sql(
                f"SHOW TABLES IN {quoted(self.database_name(database))}"
            ).collect()
            if not table.isTemporary
        ]
        return create_small_df(
            self.spark, entries, "database_name string, table_name string"
        )

    def entry(self, database: str, name: str) -> CatalogEntry:
        return CatalogEntry(self, database, sanitize_identifier(name))


@dataclass(frozen=True)
class CatalogEntry:
    """A reference to a catalog table or view, which may not exist yet."""

    catalog: Catalog
    database: str
    name: str

    def __str__(self) -> str:
        return (
            f"{quoted(self.catalog.database_name(self.database))}.{quoted(self.name)}"
        )

    def exists(self) -> bool:
        return self.catalog.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        return self.catalog.spark.table(str(self))

    def partitions(self) -> list[str]:
        """Return the registered partition names, e.g. `day=2024-03-01`."""
        return [
            row[0]
            for row in self._sql(
                f"SHOW PARTITIONS {self._shown_twin(self.describe()) or self}"
            ).collect()
        ]

    def describe(self) -> dict[str, Any]:
        """Return catalog metadata such as `type`, `location` or `view_text`; empty if the entry does not exist."""
        return (
            json.loads(self._sql(f"DESCRIBE EXTENDED {self} AS JSON").collect()[0][0])
            if self.exists()
            else {}
        )

    def is_free_for(self, root: str) -> bool:
        """Return whether the name is unused or was registered by a sync of the table at `root`."""
        metadata = self.describe()
        active_table = self._shown_twin(metadata)
        return not metadata or _was_synced_from(
            active_table.describe() if active_table else metadata, root
        )

    def is_plain_parquet_in(self, root: str) -> bool:
        """Return whether this is an unbucketed external Parquet table located at `root`."""
        metadata = self.describe()
        is_external_parquet = (
            metadata.get("type"),
            metadata.get("provider", "").lower(),
        ) == ("EXTERNAL", "parquet")
        location = metadata.get("location", "").rstrip("/")
        return (
            is_external_parquet
            and "num_buckets" not in metadata
            and root in (location, unquote(location))
        )

    def drop(self) -> None:
        """Drop the table or view created by `sync` or `define_view`, along with its backing tables."""
        for entry in (self, *self._twins()):
            if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
                entry.describe().get("type")
            ):
                self._sql(f"DROP {object_type} {entry}")

    def define_view(self, query: str) -> None:
        """Create the view, or atomically replace its query if it already exists."""
        if self.exists():
            self._sql(f"ALTER VIEW {self} AS {query}")
        else:
            self.catalog.ensure_database(self.database)
            self._sql(f"CREATE VIEW {self} AS {query}")

    def register_folder(
        self, folder: Folder, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Register all files under a folder, recursively, as one unpartitioned table."""
        partitions = {UNPARTITIONED: PartitionLocation(folder.path)}
        self.sync(
            TableLayout(
                folder.path,
                schema.toNullable(),
                (),
                partitions,
                0,
                file_format,
                {"recursiveFileLookup": "true"},
            )
        )

    def write_bucketed(
        self, writer: DataFrameWriter, buckets: BucketSpec, target: Folder
    ) -> None:
        """Write bucketed Parquet files through a staging table, since Spark only buckets writes to catalog tables."""
        self.catalog.ensure_database(self.database)
        staging_table = self._draft()
        writer.bucketBy(buckets.number, *buckets.columns).saveAsTable(
            str(staging_table), "parquet", path=target.path
        )
        self._sql(f"DROP TABLE {staging_table}")

    def sync(self, layout: TableLayout) -> dict[str, str]:
        """Update the entry to match `layout`, creating the database if needed. Return each partition's action.

        The version is recorded last, so an interrupted sync is completed by the next one.
        """
        metadata = self.describe()
        active_table = self._shown_twin(metadata)
        if metadata and not (active_table or _was_synced_from(metadata, layout.root)):
            if not (layout.adopts and self.is_plain_parquet_in(layout.root)):
                raise WriteConflict(
                    f"{self} is taken by something other than the table in {layout.root}"
                )
        if not (
            layout.view
            and (
                active_table or (layout.partition_columns and not self.catalog.in_place)
            )
        ):
            return self._apply(layout, self._plan(layout, metadata))

        backing_table = active_table or self._twins()[0]
        backing_metadata = backing_table.describe()
        if backing_metadata and not _was_synced_from(backing_metadata, layout.root):
            raise WriteConflict(
                f"{backing_table} is taken by something other than the table in {layout.root}"
            )
        plan = backing_table._plan(layout, backing_metadata)
        if active_table and not plan.is_one_step:
            backing_table = next(
                table for table in self._twins() if table != active_table
            )
            backing_table.sync(replace(layout, view=None, adopts=False))
        else:
            backing_table._apply(layout, plan)
        if (query := layout.view(str(backing_table))) != metadata.get("view_text"):
            if metadata and not active_table:
                self._sql(f"DROP TABLE {self}")
            self.define_view(query)
        return plan.actions

    def partition_columns(self) -> tuple[str, ...]:
        """Return the partition columns of the table registered under this name."""
        return tuple(self.describe().get("partition_columns", ()))

    def _twins(self) -> list[CatalogEntry]:
        return [replace(self, name=f"{self.name}__{suffix}") for suffix in "ab"]

    def _shown_twin(self, metadata: Mapping[str, Any]) -> CatalogEntry | None:
        return next(
            (
                table
                for table in self._twins()
                if str(table) in metadata.get("view_text", "")
            ),
            None,
        )

    def _plan(self, layout: TableLayout, metadata: Mapping[str, Any]) -> _SyncPlan:
        current_props = metadata.get("table_properties", {})
        desired_props = layout.properties()
        stale_props = {
            name
            for name in desired_props
            if current_props.get(name) != desired_props[name]
        }
        if stale_props & {_ROOT_PROPERTY, _PARTITIONING_PROPERTY}:
            return _SyncPlan(dict.fromkeys(layout.parts, ADDED), None, False)

        partitions = (
            self._sql(f"SHOW PARTITIONS {self}").collect()
            if layout.partition_columns
            else [[UNPARTITIONED]]
        )
        actions = _diff_partitions(
            (row[0] for row in partitions),
            int(current_props[_VERSION_PROPERTY]),
            layout.parts,
        )
        new_columns = (
            self._new_columns(layout.schema)
            if _SCHEMA_PROPERTY in stale_props
            else StructType()
        )
        if new_columns is None:
            return _SyncPlan(actions, None, False)
        partition_ddl = self._partition_statements(layout, actions)
        schema_ddl = (
            [f"ALTER TABLE {self} ADD COLUMNS ({new_columns.toDDL()})"]
            if new_columns.fields
            else []
        )
        props_ddl = (
            [
                f"ALTER TABLE {self} SET TBLPROPERTIES ({_format_properties(desired_props)})"
            ]
            if stale_props
            else []
        )
        return _SyncPlan(
            actions, [*schema_ddl, *partition_ddl, *props_ddl], len(partition_ddl) <= 1
        )

    def _apply(self, layout: TableLayout, plan: _SyncPlan) -> dict[str, str]:
        if plan.statements is None:
            self._build(layout)
        for statement in plan.statements or ():
            self._sql(statement)
        return plan.actions

    def _new_columns(self, schema: StructType) -> StructType | None:
        """Return the columns to add, or None if an existing column differs, since Spark can't alter it in place."""
        existing_fields = self.read().schema.toNullable().fields
        if any(old_field not in schema.fields for old_field in existing_fields):
            return None
        return StructType(
            [new_field for new_field in schema if new_field not in existing_fields]
        )

    def _build(self, layout: TableLayout) -> None:
        """Create or recreate the table. Multi-statement builds use a staging name to avoid exposing a partial table."""
        self.catalog.ensure_database(self.database)
        table_exists = self.exists()
        new_table = self._draft() if table_exists or layout.partition_columns else self
        clauses = [
            f"CREATE TABLE {new_table} ({layout.schema.toDDL()}) USING {layout.file_format}"
        ]
        if layout.options:
            clauses.append(f"OPTIONS ({_format_properties(layout.options)})")
        if layout.buckets:
            clauses.append(
                f"CLUSTERED BY ({quoted_list(layout.buckets.columns)}) INTO {layout.buckets.number} BUCKETS"
            )
        if layout.partition_columns:
            clauses.append(
                f"PARTITIONED BY ({quoted_list(layout.partition_columns)}) LOCATION {sql_text(layout.root)}"
            )
        else:
            clauses.append(f"LOCATION {sql_text(layout.parts[UNPARTITIONED].location)}")
        self._sql(
            " ".join(
                [*clauses, f"TBLPROPERTIES ({_format_properties(layout.properties())})"]
            )
        )
        if layout.partition_columns:
            for statement in new_table._partition_statements(
                layout, dict.fromkeys(layout.parts, ADDED)
            ):
                self._sql(statement)
        if table_exists:
            self._sql(f"DROP TABLE {self}")
        if new_table is not self:
            self._sql(f"ALTER TABLE {new_table} RENAME TO {self}")

    def _draft(self) -> CatalogEntry:
        return replace(self, name=f"draft_{unique_suffix()}")

    def _partition_statements(
        self, layout: TableLayout, actions: Mapping[str, str]
    ) -> list[str]:
        def get_partitions(target_action: str) -> list[str]:
            return [name for name, action in actions.items() if action == target_action]

        def format_location(name: str) -> str:
            return f"LOCATION {sql_text(layout.parts[name].location)}"

        clauses = [
            f"{_format_partition_clause(name)} SET {format_location(name)}"
            for name in get_partitions(REFRESHED)
        ]
        if added := get_partitions(ADDED):
            clauses.append(
                "ADD "
                + " ".join(
                    f"{_format_partition_clause(name)} {format_location(name)}"
                    for name in added
                )
            )
        if dropped := get_partitions(DROPPED):
            clauses.append("DROP " + ", ".join(map(_format_partition_clause, dropped)))
        return [f"ALTER TABLE {self} {clause}" for clause in clauses]

    def _sql(self, statement: str) -> DataFrame:
        return self.catalog.spark.sql(statement)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _was_synced_from(metadata: Mapping[str, Any], root: str) -> bool:
    return metadata.get("table_properties", {}).get(_ROOT_PROPERTY) == _digest(root)


def _diff_partitions(
    existing: Iterable[str],
    synced_version: int,
    desired: Mapping[str, PartitionLocation],
) -> dict[str, str]:
    """Return each partition's sync action. Partitions are matched by value, as the catalog may escape names differently."""
    unmatched = {_format_partition_clause(name): name for name in existing}
    actions = {}
    for name, partition in desired.items():
        if unmatched.pop(_format_partition_clause(name), None) is None:
            actions[name] = ADDED
        else:
            actions[name] = REFRESHED if partition.since > synced_version else UNTOUCHED
    return actions | dict.fromkeys(unmatched.values(), DROPPED)


def _format_partition_clause(name: str) -> str:
    values = ", ".join(
        f"{quoted(key)} = {sql_text(value)}"
        for key, value in parse_partition_name(name).items()
    )
    return f"PARTITION ({values})" if values else ""


def _format_properties(properties: Mapping[str, object]) -> str:
    return ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )


def sanitize_identifier(name: str) -> str:
    """Replace unsupported characters with underscores. The catalog allows only ASCII letters, digits and underscores."""
    return re.sub(r"\W", "_", name, flags=re.ASCII)

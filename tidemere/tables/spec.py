"""Table locations and per-table settings for processing change records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemere.errors import UnusableSetting
from tidemere.functions.envelope import CHANGE_ID, CHANGE_TIME, OP, TRANSPORT_COLUMNS
from tidemere.functions.names import columns, has_column
from tidemere.functions.partitions import BucketSpec
from tidemere.operators.changes import Ranking, row_struct, with_change_time
from tidemere.storage import Folder
from tidemere.tables.catalog import Catalog
from tidemere.tables.store import COMMITS_FOLDER, RETAINED_COMMITS, TableStore

# Table types, as recorded in commit metadata. The first two are the storage types of keyed tables.
COPY_ON_WRITE = "CoW"
MERGE_ON_READ = "MoR"
APPEND_ONLY = "append-only"
NEWEST_WINS = "newest-wins"
HISTORY = "history"


@dataclass(frozen=True)
class Lake:
    """A root folder with tables stored under `database/table`, and the catalog they are registered in."""

    root: Folder
    catalog: Catalog

    def folder(self, spec: TableSpec) -> Folder:
        return self.root / spec.database / spec.name

    def tables(self) -> list[tuple[str, str]]:
        """Return the database and name of every table that has at least one commit."""
        return [
            tuple(path.split("/")[:2])
            for path in self.root.find(f"*/*/{COMMITS_FOLDER}")
        ]

    def kind_of(self, database: str, name: str) -> str | None:
        """Return the table type recorded in the latest commit, or None if there is none."""
        definition = TableStore(self.root / database / name).head().definition
        return definition.kind if definition else None

    def plain_table(self, database: str, name: str) -> TableStore:
        """Return the store for an unpartitioned table that is always fully overwritten, such as a summary."""
        return TableStore(
            self.root / database / name, self.catalog.entry(database, name)
        )

    def save(self, database: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a plain table with `df` and return the rows read back from it."""
        store = self.plain_table(database, name)
        store.write(df)
        return store.entry.read()


@dataclass(frozen=True)
class TableSpec:
    """The definition of one target table.

    Attributes:
        keys: The primary key. A table without one is append-only.
        partition_by: The partition column, if any.
        global_key: Whether a key is unique across partitions. By default it is unique only within
            its partition, so changing a row's partition value leaves a stale copy in the old partition.
        key_buckets: Number of buckets to hash the primary key into. With bucketing, a merge never shuffles
            stored rows, regardless of batch size, and rewrites only the affected buckets. Each bucket
            is processed by one task, so choose a count that keeps buckets to a few gigabytes at most.
        ranking: The ordering column. For each key, the change with the greatest value is the latest.
        tie_break: Comma-separated columns that break ties in `ranking`. If any is missing, `op` and
            a row hash are used instead.
        parse_time: Whether to parse the source time into a timestamp when it arrives as a string.
        dropped: Columns that aren't stored. Names missing from the feed are ignored.
        commit_column: If set, a column of this name records the commit that wrote each row.
        parallelism: A fixed number of write tasks. By default Spark determines the number.
    """

    database: str
    name: str
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    global_key: bool = False
    key_buckets: int | None = None
    ranking: str = CHANGE_TIME
    tie_break: str = CHANGE_ID
    parse_time: bool = True
    dropped: tuple[str, ...] = TRANSPORT_COLUMNS
    commit_column: str | None = None
    parallelism: int | None = None
    retained_commits: int = RETAINED_COMMITS

    @property
    def buckets(self) -> BucketSpec | None:
        return (
            BucketSpec(self.keys, self.key_buckets)
            if self.keys and self.key_buckets
            else None
        )

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """`partition_by` as a tuple, empty if unset."""
        return () if self.partition_by is None else (self.partition_by,)

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        """The bucket ID column as a tuple, empty if the table isn't bucketed."""
        return (self.buckets.column_name,) if self.buckets else ()

    @property
    def partitioning(self) -> tuple[str, ...]:
        """The partition and bucket columns that define the table's directory layout."""
        return (*self.partition_columns, *self.bucket_columns)

    @property
    def identity(self) -> tuple[str, ...]:
        """The merge key columns used to match a change to its stored row."""
        if self.global_key or self.partition_by in (None, *self.keys):
            return self.keys
        return (*self.keys, self.partition_by)

    def prepare(self, changes_df: DataFrame) -> DataFrame:
        """Validate required columns, then parse the change time and add the bucket column if configured.

        Full-load files may have no `op` column, in which case it is added as null.
        """
        required_columns = (
            *self.keys,
            self.partition_by,
            self.ranking if self.keys else None,
        )
        if missing := [
            name
            for name in required_columns
            if name is not None and name not in changes_df.columns
        ]:
            raise UnusableSetting(
                f"{self.database}.{self.name} has no column {', '.join(map(repr, missing))}"
            )
        if not has_column(changes_df.columns, OP):
            changes_df = changes_df.withColumn(OP, F.lit(None).cast("string"))
        if self.parse_time:
            changes_df = with_change_time(changes_df)
        return self.with_bucket(changes_df)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add or recompute the bucket column if the table is bucketed."""
        return (
            df.withColumn(self.buckets.column_name, self.buckets.of_row())
            if self.buckets
            else df
        )

    def stored_schema(self, prepared_df: DataFrame) -> StructType:
        """Return the storage schema for prepared rows. Key, partition and bucket columns are never dropped."""
        required = {*self.keys, *self.partitioning}
        fields = (
            field
            for field in prepared_df.schema
            if field.name in required or not has_column(self.dropped, field.name)
        )
        return StructType(
            [StructField(field.name, field.dataType) for field in fields]
        ).toNullable()

    def stored_rows(self, changes_df: DataFrame) -> DataFrame:
        """Prepare all rows and select the columns of the storage schema."""
        prepared_df = self.prepare(changes_df)
        return prepared_df.select(columns(self.stored_schema(prepared_df).names))

    def ranking_of(self, prepared_df: DataFrame) -> Ranking:
        """Return a total ordering of each key's changes, so deduplication is deterministic across reruns and task retries."""
        if set(tie_breakers := self.tie_break.split(",")) <= set(prepared_df.columns):
            return [self.ranking, *tie_breakers]
        return [
            self.ranking,
            F.col(OP),
            F.xxhash64(
                F.to_json(row_struct(sorted(self.stored_schema(prepared_df).names)))
            ),
        ]

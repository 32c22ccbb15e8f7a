"""Safe writes to a Parquet table with concurrent readers.

Spark can't overwrite a folder it is reading from, and a failed overwrite leaves a partial table. Each
write is therefore staged in a new folder, a commit record then stores each partition's location, and the
catalog is updated last. A job that fails before committing leaves only unreferenced files.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from statistics import median_low
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tidemere.errors import CommitNotRetained, UnusableSetting, WriteConflict
from tidemere.functions.names import column, columns, quoted, sql_text
from tidemere.functions.partitions import (
    NULL_PARTITION,
    UNPARTITIONED,
    BucketSpec,
    folder_name,
    folder_name_sql,
    decode_folder_name_sql,
    is_digest,
    is_digest_sql,
    parse_partition_name,
)
from tidemere.operators.schema import can_read_without_rewrite
from tidemere.runtime import create_empty_df, get_skew_threshold, union_all
from tidemere.sources.files import list_files
from tidemere.storage import Folder, OwnFolders, literal_path
from tidemere.tables.catalog import CatalogEntry, TableLayout, PartitionLocation

# Number of recent commits per table that remain readable.
RETAINED_COMMITS = 10

COMMITS_FOLDER = "_commits"

# Write folders are named like Hive partitions so that Spark can read any combination as one table.
_WRITE_PREFIX = "_write=c"

# Tables migrated with `take_over` write under this folder, which readers of the original files ignore.
_HIDDEN_WRITES = "_writes"
_TAKEN_OVER = "taken_over"


class TableDefinition(NamedTuple):
    """A table's kind and key columns. Changing either requires converting the table."""

    kind: str
    keys: tuple[str, ...] = ()

    def __str__(self) -> str:
        return (
            f"{self.kind} with the key {', '.join(self.keys)}"
            if self.keys
            else self.kind
        )


class Mark(NamedTuple):
    """A per-source batch sequence number, used to skip batches that are already committed."""

    source: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Later commits inherit its `marks` and the caller-defined metadata in `notes`."""

    number: int = -1
    oldest_retained: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: tuple[str, ...] = ()
    buckets: BucketSpec | None = None
    parts: Mapping[str, PartitionLocation] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    definition: TableDefinition | None = None

    def __bool__(self) -> bool:
        """Return False for the empty state before the first commit."""
        return self.number >= 0

    def reads_as(self, widened_schema: StructType) -> bool:
        """Return whether the schema can be widened without rewriting or moving files.

        A type change alters a key's bucket, and the folder of a non-integer partition value.
        """
        non_integer_cols = [
            name
            for name in self.partition_by
            if not isinstance(widened_schema[name].dataType, IntegralType)
        ]
        layout_cols = (
            *non_integer_cols,
            *(self.buckets.columns if self.buckets else ()),
        )
        return can_read_without_rewrite(self.schema, widened_schema) and all(
            self.schema[name].dataType == widened_schema[name].dataType
            for name in layout_cols
        )

    def holds(self, mark: Mark | None) -> bool:
        """Return whether the batch identified by `mark` is already committed."""
        return mark is not None and self.marks.get(mark.source, -1) >= mark.number

    def locations(self, without: Collection[str] = ()) -> dict[str, str]:
        """Return the location of each partition, excluding those in `without`."""
        return {
            name: partition.location
            for name, partition in self.parts.items()
            if name not in without
        }

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> Commit:
        record = json.loads(text)
        record["schema"] = StructType.fromJson(record["schema"])
        record["partition_by"] = tuple(record["partition_by"])
        if buckets := record["buckets"]:
            record["buckets"] = BucketSpec(tuple(buckets[0]), buckets[1])
        if definition := record.get("definition"):
            record["definition"] = TableDefinition(definition[0], tuple(definition[1]))
        record["parts"] = {
            name: PartitionLocation(*partition)
            for name, partition in record["parts"].items()
        }
        return cls(**record)


class StagedWrite(NamedTuple):
    """Files that are written but not yet visible to readers, along with their base commit."""

    based_on: Commit
    schema: StructType
    locations: Mapping[str, str]


class TableStore:
    """Manages a table's data files, commit log and catalog entry. Assumes one writer per partition.

    Date and integer columns are used directly for partitioning. Any other partition column `c` stays in the
    files to preserve its exact values, and a derived column `c_part` names the folders (see `folder_name`).
    Readers get string columns decoded from the folder name, so plain filters on them prune partitions.

    `parallelism` sets the number of write tasks, which Spark otherwise chooses. `buckets` requires an `entry`.
    The `hidden` columns are not exposed to catalog readers.
    """

    def __init__(
        self,
        folder: Folder,
        entry: CatalogEntry | None = None,
        partition_by: Sequence[str] = (),
        *,
        buckets: BucketSpec | None = None,
        retained: int = RETAINED_COMMITS,
        parallelism: int | None = None,
        definition: TableDefinition | None = None,
        hidden: Collection[str] = (),
    ) -> None:
        self.folder = folder
        self.definition = definition
        self.entry = entry
        self.partition_by = tuple(partition_by)
        self.buckets = buckets
        self.last_sync: dict[str, str] = {}
        self._retained = retained
        self._parallelism = parallelism
        self._records = folder / COMMITS_FOLDER
        self._known: dict[int, Commit] = {}
        self._own = OwnFolders()
        self._hidden = hidden
        self._converting = False

    def head(self) -> Commit:
        """Return the latest commit, checking storage for new commits on every call."""
        if self._known:
            commit_number = max(self._known)
            while (self._records / _commit_file_name(commit_number + 1)).exists():
                commit_number += 1
        else:
            latest_file = self._records.find_last("[0-9]*.json")
            commit_number = (
                int(latest_file.removesuffix(".json")) if latest_file else -1
            )
        return self._record(commit_number) if commit_number >= 0 else Commit()

    def retained(self, commit_number: int) -> Commit:
        """Return a retained commit. Raises `CommitNotRetained` if it is unknown or expired."""
        head = self.head()
        if not head.oldest_retained <= commit_number <= head.number:
            retained_range = f"{head.oldest_retained} to {head.number}"
            raise CommitNotRetained(
                f"{self.folder} retains the commits {retained_range}, not {commit_number}"
            )
        return self._record(commit_number)

    def is_as_defined(self) -> bool:
        """Return whether the stored table matches the configured definition, partitioning and bucketing."""
        head = self.head()
        same_layout = (head.partition_by, head.buckets) == (
            self.partition_by,
            self.buckets,
        )
        return not head or (same_layout and head.definition in (None, self.definition))

    @contextmanager
    def converting(self) -> Iterator[None]:
        """Allow commits within this context to change the table definition."""
        self._converting = True
        try:
            yield
        finally:
            self._converting = False

    def skips(self, mark: Mark | None) -> bool:
        """Return whether the batch is already committed and, if so, finish any interrupted catalog sync.

        Every load calls this first, so it also fails fast on loads that could never be committed.
        """
        head = self.head()
        self._require_writable(head)
        if already_committed := head.holds(mark):
            self.sync()
        return already_committed

    def read(
        self, partitions: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the table as of a commit (the latest by default), scanning only `partitions` if given."""
        commit = self.head() if as_of is None else self.retained(as_of)
        paths = [
            path
            for name, path in commit.locations().items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_empty_df(self.folder.spark, commit.schema)
        root, dfs = self._write_root(commit), []
        legacy_paths = {
            path
            for path in paths
            if _TAKEN_OVER in commit.notes and not path.startswith(f"{root}/")
        }
        if store_paths := [
            literal_path(path) for path in paths if path not in legacy_paths
        ]:
            dfs.append(self._read_folders(commit, store_paths, root))
        if legacy_paths:
            partition_defaults = {
                name: F.lit(value) for name, value in commit.notes[_TAKEN_OVER].items()
            }
            dfs.append(
                self._read_folders(
                    commit, [*map(literal_path, legacy_paths)], self.folder
                ).withColumns(partition_defaults)
            )
        return union_all(dfs)

    def read_bucketed(self, partitions: Collection[str]) -> DataFrame:
        """Read partitions through the catalog so that joins can use its bucketing metadata to avoid a shuffle."""
        self._require_same_layout(self.head())
        self.sync()
        df = _filter_partitions(
            self.entry.read(), self.listed_partition_name(), partitions
        )
        return df.select(columns(self.head().schema.names))

    def crowded_buckets(self) -> set[int]:
        """The buckets that are too large to be one task of a join, as many stored copies of one key make them."""
        head, spark = self.head(), self.folder.spark
        if not (head.buckets and head.parts):
            return set()
        bucket_expr = F.regexp_extract(
            "file_path", rf".*/{head.buckets.column_name}=(\d+)/", 1
        ).cast("int")
        sizes = dict(
            list_files(spark, head.locations().values())
            .groupBy(bucket_expr)
            .sum("length")
            .collect()
        )
        skew_threshold = get_skew_threshold(
            spark,
            median_low(
                sizes.get(bucket_id, 0) for bucket_id in range(head.buckets.number)
            ),
        )
        return {bucket_id for bucket_id, size in sizes.items() if size > skew_threshold}

    def folder_sql(self, column_name: str) -> tuple[str, str]:
        """Return a partition column's quoted folder column name and the SQL expression that computes it."""
        folder_col = _get_folder_column(self.head().schema[column_name])
        return quoted(folder_col), (
            quoted(column_name)
            if folder_col == column_name
            else folder_name_sql(column_name)
        )

    def listed_partition_name(self) -> Column:
        """Return an expression for the partition name of a row read through the catalog."""
        return _partition_name_expr(
            {name: column(name) for name in self._folder_columns(self.head().schema)}
        )

    def partition_name(self, schema: StructType) -> Column:
        """Return an expression for the target partition name of a row with this schema."""
        return _partition_name_expr(self._folder_columns(schema))

    def bound_for(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter to rows whose target partition is in `partitions`."""
        return _filter_partitions(df, self.partition_name(df.schema), partitions)

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Large partitions are split across tasks."""
        return (
            df.hint("rebalance", *map(column, self.partition_by))
            if self.partition_by
            else df
        )

    def stage(
        self, df: DataFrame, base_commit: Commit | None = None, *, regroup: bool = True
    ) -> StagedWrite:
        """Write `df` to a new folder. Disable `regroup` if each task already writes to only a few partitions.

        If `df` is derived from this table, pass the latest commit from before the read as `base_commit`
        so that `commit` can detect concurrent writes.
        """
        head = self.head() if base_commit is None else base_commit
        self._require_writable(head)
        if self._parallelism:
            df = df.repartition(self._parallelism)
        elif regroup:
            df = self.regrouped(df)
        target = self._own.new(
            self._write_root(head), f"{_WRITE_PREFIX}{head.number + 1:06d}"
        )
        if not self.partition_by:
            df.write.parquet(target.path)
            return StagedWrite(head, df.schema, {UNPARTITIONED: target.path})
        folder_columns = self._folder_columns(df.schema)
        writer = df.withColumns(folder_columns).write.partitionBy(*folder_columns)
        if self.buckets:
            self.entry.write_bucketed(writer, self.buckets, target)
        else:
            writer.parquet(target.path)
        partition_names = self._own.split(
            target, "/".join(["*=*"] * len(folder_columns))
        )
        return StagedWrite(
            head, df.schema, {name: (target / name).path for name in partition_names}
        )

    def commit(
        self,
        staged: StagedWrite,
        *,
        replacing: Collection[str] | None = None,
        mark: Mark | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Commit staged files, overwriting the partitions in `replacing` (the whole table by default).

        Other partitions keep their files. A replaced partition with no new rows is dropped.
        """
        head = self.head()
        if head and replacing is not None:
            self._require_same_layout(head)
        replaced_partitions = set(head.parts if replacing is None else replacing)
        unchanged_locations = head.locations(without=replaced_partitions)
        has_conflict = any(
            head.parts.get(name) != staged.based_on.parts.get(name)
            for name in replaced_partitions
        )
        if (
            has_conflict
            or head.schema != staged.based_on.schema
            or unchanged_locations.keys() & staged.locations.keys()
        ):
            raise WriteConflict(
                f"another job changed the same partitions or the columns of {self.folder}"
            )
        return self._publish(
            head,
            staged.schema,
            {**unchanged_locations, **staged.locations},
            mark,
            notes,
        )

    def write(
        self,
        df: DataFrame,
        base_commit: Commit | None = None,
        *,
        replacing: Collection[str] | None = None,
        mark: Mark | None = None,
        notes: Mapping[str, Any] | None = None,
        regroup: bool = True,
    ) -> Commit:
        """Stage and commit `df` in a single call."""
        return self.commit(
            self.stage(df, base_commit, regroup=regroup),
            replacing=replacing,
            mark=mark,
            notes=notes,
        )

    def amend(
        self,
        *,
        dropping: Collection[str] = (),
        schema: StructType | None = None,
        mark: Mark | None = None,
        notes: Mapping[str, Any] | None = None,
        retained: int | None = None,
    ) -> Commit:
        """Create a metadata-only commit, e.g. to drop partitions or set a schema compatible with existing files."""
        if head := self.head():
            self._require_same_layout(head)
        return self._publish(
            head,
            schema or head.schema,
            head.locations(without=dropping),
            mark,
            notes,
            retained,
        )

    def adopt(self, parquet_folder: Folder, schema: StructType) -> Commit:
        """Register existing unpartitioned Parquet files as the table's data. The files are never modified."""
        if self.partition_by:
            raise UnusableSetting("files can only be adopted by an unpartitioned table")
        return self._publish(self.head(), schema, {UNPARTITIONED: parquet_folder.path})

    def take_over(
        self,
        schema: StructType,
        locations: Mapping[str, str],
        partition_defaults: Mapping[str, int],
    ) -> Commit:
        """Migrate a plain Parquet table in this store's folder by registering its locations as the first commit.

        The existing folders are never modified. `partition_defaults` supplies values for partition columns they lack.
        """
        return self._publish(
            Commit(), schema, locations, notes={_TAKEN_OVER: partition_defaults}
        )

    def restore(self, commit_number: int) -> Commit:
        """Restore a retained snapshot as a new commit. No data is copied, and marks are not rolled back."""
        target_commit = self.retained(commit_number)
        self._require_same_layout(target_commit)
        self._require_same_definition(target_commit)
        return self._publish(
            self.head(), target_commit.schema, target_commit.locations()
        )

    def rebucket(self) -> Commit | None:
        """Rewrite the table in one commit using the configured bucket spec, or unbucketed if there is none.

        Preserves columns, marks and the catalog name. Returns None if the table is missing or already uses this spec.
        """
        head = self.head()
        if not head or head.buckets == self.buckets:
            return None
        old_bucket_cols, new_bucket_cols = (
            {spec.column_name: spec.of_row()} if spec else {}
            for spec in (head.buckets, self.buckets)
        )
        if (
            set(head.partition_by) - old_bucket_cols.keys()
            != set(self.partition_by) - new_bucket_cols.keys()
        ):
            raise UnusableSetting(
                f"{self.entry} has another partition column, so it has to be rebuilt"
            )
        return self.write(
            self.read().drop(*old_bucket_cols).withColumns(new_bucket_cols), head
        )

    def sync(self) -> dict[str, str]:
        """Sync the catalog to the latest commit and return the action taken for each partition."""
        head = self.head()
        if self.entry is not None and head:
            self._require_same_definition(head)
            folder_columns = tuple(
                _get_folder_column(head.schema[name]) for name in head.partition_by
            )
            derived_fields = [
                StructField(name, StringType())
                for name in folder_columns
                if name not in head.partition_by
            ]
            layout = TableLayout(
                self.folder.path,
                StructType([*head.schema, *derived_fields]),
                folder_columns,
                head.parts,
                head.number,
                buckets=head.buckets,
                view=partial(_build_reader_query, head, self._hidden),
                adopts=_TAKEN_OVER in head.notes,
            )
            self.last_sync = self.entry.sync(layout)
        return self.last_sync

    def expired_folders(self) -> list[str]:
        """List paths in the table folder that no retained commit references, for manual cleanup.

        Includes writes from earlier runs, since each run cleans up only its own, and any pre-existing Parquet
        data replaced by the initial load. Excludes writes started within the retention window, which may
        still be in progress, and files registered by `take_over`.
        """
        head = self.head()
        if not head:
            return []
        root = self._write_root(head)
        referenced = self._needed_folders(head)
        expired = set()
        for name in root.find(f"{_WRITE_PREFIX}*"):
            if (
                int(name.removeprefix(_WRITE_PREFIX).split("-")[0])
                <= head.oldest_retained
            ):
                write_folder = root / name
                subpath = next(
                    (
                        path.removeprefix(write_folder.path)
                        for path in referenced
                        if path.startswith(f"{write_folder}/")
                    ),
                    "",
                )
                partitions = (
                    write_folder.find("/".join(["*=*"] * subpath.count("/")))
                    if subpath
                    else []
                )
                expired.update(
                    [(write_folder / partition).path for partition in partitions]
                    or [write_folder.path]
                )
        if _TAKEN_OVER not in head.notes and self.folder.path not in referenced:
            superseded = self.folder.find("[!_.]*.parquet") + self.folder.find(
                "[!_.]*=*"
            )
            expired.update((self.folder / name).path for name in superseded)
        return sorted(expired - referenced)

    def _write_root(self, commit: Commit) -> Folder:
        return (
            self.folder / _HIDDEN_WRITES if _TAKEN_OVER in commit.notes else self.folder
        )

    def _read_folders(
        self, commit: Commit, paths: Sequence[str], root: Folder
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(commit.schema)
        if not commit.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", root.path)
            .parquet(*paths)
            .select(columns(commit.schema.names))
        )

    def _require_writable(self, head: Commit) -> None:
        self._require_same_definition(head)
        if (
            not head
            and self.entry is not None
            and not self.entry.is_free_for(self.folder.path)
        ):
            raise WriteConflict(
                f"{self.entry} is taken by a table that no load into {self.folder} has made"
            )

    def _require_same_definition(self, commit: Commit) -> None:
        if (
            self.definition
            and commit.definition not in (None, self.definition)
            and not self._converting
        ):
            raise UnusableSetting(
                f"{self.folder} is stored as {commit.definition}, not as {self.definition}"
            )

    def _require_same_layout(self, commit: Commit) -> None:
        """Raise if the commit's partitioning or bucketing differs from this store's, as its files can't be reused."""
        stored_layout = (commit.partition_by, commit.buckets)
        expected_layout = (self.partition_by, self.buckets)
        if stored_layout != expected_layout:
            raise UnusableSetting(
                f"commit {commit.number} of {self.folder} is partitioned by {stored_layout}, not {expected_layout}"
            )

    def _folder_columns(self, schema: StructType) -> dict[str, Column]:
        source_cols = {
            _get_folder_column(schema[name]): name for name in self.partition_by
        }
        return {
            folder_col: column(name) if folder_col == name else folder_name(name)
            for folder_col, name in source_cols.items()
        }

    def _publish(
        self,
        head: Commit,
        schema: StructType,
        locations: Mapping[str, str],
        mark: Mark | None = None,
        notes: Mapping[str, Any] | None = None,
        retained: int | None = None,
    ) -> Commit:
        self._require_same_definition(head)
        commit_number = head.number + 1
        unchanged_partitions = {
            name: partition
            for name, partition in head.parts.items()
            if locations.get(name) == partition.location
        }
        commit = Commit(
            number=commit_number,
            oldest_retained=max(
                head.oldest_retained, commit_number + 1 - (retained or self._retained)
            ),
            schema=schema.toNullable(),
            partition_by=self.partition_by,
            buckets=self.buckets,
            parts={
                name: unchanged_partitions.get(
                    name, PartitionLocation(location, commit_number)
                )
                for name, location in locations.items()
            },
            marks={**head.marks, **({mark.source: mark.number} if mark else {})},
            notes={**head.notes, **(notes or {})},
            definition=self.definition or head.definition,
        )
        self._records.write_text(_commit_file_name(commit_number), commit.to_json())
        self._known = {
            n: cached
            for n, cached in self._known.items()
            if n >= commit.oldest_retained
        } | {commit_number: commit}
        self.sync()
        self._own.remove_all(keep=self._needed_folders(commit))
        return commit

    def _needed_folders(self, head: Commit) -> frozenset[str]:
        retained_commits = map(
            self._record, range(head.oldest_retained, head.number + 1)
        )
        return frozenset(
            partition.location
            for commit in retained_commits
            for partition in commit.parts.values()
        )

    def _record(self, commit_number: int) -> Commit:
        if commit_number not in self._known:
            self._known[commit_number] = Commit.from_json(
                self._records.read_text(_commit_file_name(commit_number))
            )
        return self._known[commit_number]


def _get_folder_column(partition_field: StructField) -> str:
    return (
        partition_field.name
        if isinstance(partition_field.dataType, (IntegralType, DateType))
        else f"{partition_field.name}_part"
    )


def _build_reader_query(commit: Commit, hidden: Collection[str], table: str) -> str:
    """Build the SQL for the reader-facing view over a commit's backing table."""
    folder_columns = {
        name: _get_folder_column(commit.schema[name]) for name in commit.partition_by
    }
    visible_cols = [
        name
        for name in dict.fromkeys([*commit.schema.names, *folder_columns.values()])
        if name not in hidden
    ]
    encoded_cols = {
        name: folder_col
        for name, folder_col in folder_columns.items()
        if commit.schema[name].dataType == StringType()
    }
    select_exprs = (
        (
            f"{decode_folder_name_sql(encoded_cols[name])} AS {quoted(name)}"
            if name in encoded_cols
            else quoted(name)
        )
        for name in visible_cols
    )
    query = f"SELECT {', '.join(select_exprs)} FROM {table}"
    if not any(
        is_digest(parse_partition_name(partition)[folder_col])
        for folder_col in encoded_cols.values()
        for partition in commit.parts
    ):
        return query
    digest_predicate = " OR ".join(map(is_digest_sql, encoded_cols.values()))
    stored_values_query = f"SELECT {', '.join(map(quoted, visible_cols))} FROM {table} WHERE {digest_predicate}"
    return f"{query} WHERE NOT ({digest_predicate}) UNION ALL {stored_values_query}"


def _partition_name_expr(folder_columns: Mapping[str, Column]) -> Column:
    segments = [
        F.concat(
            F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))
        )
        for name, value in folder_columns.items()
    ]
    return F.concat_ws("/", *segments) if segments else F.lit(UNPARTITIONED)


def _filter_partitions(
    df: DataFrame, partition_expr: Column, partitions: Collection[str]
) -> DataFrame:
    in_list = ", ".join(map(sql_text, partitions)) or "NULL"
    return (
        df.withColumn("_partition", partition_expr)
        .filter(f"_partition IN ({in_list})")
        .drop("_partition")
    )


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:09d}.json"

"""Merge-on-read tables: write cost depends only on batch size, and merging is deferred to reads or compaction."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StructField,
    StructType,
    TimestampType,
)

from tidemere.errors import LakeError, OutOfOrderDelivery
from tidemere.functions.envelope import DELETE_OP, OP, UPDATE_OP, ChangeKind, has_key
from tidemere.functions.names import column, columns, has_column
from tidemere.functions.partitions import parse_partition_name
from tidemere.operators.changelog import (
    COMMITS_PER_COMPACTION,
    DELIVERY_NO,
    LOG_COMMIT_NO,
    LOGGED_DELETE,
    BaseLayout,
    build_log_entries,
    realtime_query,
)
from tidemere.operators.profile import BatchProfile, profile_batch
from tidemere.operators.schema import merge_schemas, widen_losslessly
from tidemere.runtime import create_small_df
from tidemere.tables.keyed import KeyedTable
from tidemere.tables.spec import MERGE_ON_READ, Lake, TableSpec
from tidemere.tables.store import Commit, Mark, TableStore

LOG_FOLDER = "_log"

# Metadata columns that the log adds to the base schema. Their order must match `_NewCommit`'s fields.
_LOG_COLUMNS = StructType(
    [
        StructField(LOGGED_DELETE, BooleanType()),
        StructField(DELIVERY_NO, IntegerType()),
        StructField(LOG_COMMIT_NO, IntegerType()),
    ]
)

_LAST_COMMIT_KEY = "last_log_commit"
_LAST_DELIVERY_KEY = "last_delivery"
_COMPACTED_UP_TO_KEY = "compacted_up_to"


class LogCommit(NamedTuple):
    """A log commit pending compaction."""

    number: int
    delivery: int
    partition: str


class _NewCommit(NamedTuple):
    deletes: bool
    delivery: int
    number: int


class MergeOnReadTable:
    """A base table and a change log, exposed through three catalog entries.

    `<name>_ro` is the base table only: cheap to read, but only as fresh as the last compaction.
    `<name>_rt` merges base and log into the current state. `<name>_log` has one partition per commit.
    """

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self.spec = spec
        base_spec = replace(
            spec, commit_column=None, dropped=(*spec.dropped, *_LOG_COLUMNS.names)
        )
        self.base = KeyedTable(lake, base_spec, f"{spec.name}_ro", MERGE_ON_READ)
        self.log = TableStore(
            lake.folder(spec) / LOG_FOLDER,
            lake.catalog.entry(spec.database, f"{spec.name}_log"),
            (DELIVERY_NO, LOG_COMMIT_NO),
            retained=spec.retained_commits,
            parallelism=spec.parallelism,
        )
        self.realtime = lake.catalog.entry(spec.database, f"{spec.name}_rt")
        self.store, self.rejected = self.base.store, self.base.rejected

    def exists(self) -> bool:
        """Return whether `<name>_ro` exists in the catalog."""
        return self.base.exists()

    def read(self) -> DataFrame:
        """Read the current state from the real-time view."""
        return self.realtime.read()

    def read_optimized(self) -> DataFrame:
        """Read the state as of the last compaction from the read-optimized view."""
        return self.base.read()

    def bulk_load(
        self, changes_df: DataFrame, mark: Mark | None = None, *, clean: bool = False
    ) -> Commit | None:
        """Load the base table with `KeyedTable.bulk_load` and truncate the log."""
        commit = self.base.bulk_load(changes_df, mark, clean=clean)
        log_head = self.log.head()
        if (
            log_head.parts
            and not log_head.holds(mark)
            and (commit or self.base.store.head().holds(mark))
        ):
            self.log.amend(dropping=log_head.parts, mark=mark)
        self.register()
        return commit

    def register(self) -> None:
        """Align the log schema with the base schema and sync all three catalog entries."""
        base_head = self.base.store.head()
        if not base_head:
            return
        self.base.store.sync()
        schema = _build_log_schema(base_head.schema)
        log_head = self.log.head()
        if log_head.schema == schema:
            self.log.sync()
        elif not log_head.parts or replace(
            log_head, buckets=base_head.buckets
        ).reads_as(schema):
            self.log.amend(schema=schema)
        else:
            self.log.write(self._widened(self.log, schema), log_head)
        tables = str(self.base.entry), str(self.log.entry)
        self.realtime.define_view(
            realtime_query(
                *tables,
                self.spec.identity,
                base_head.schema.names,
                self._layout(base_head),
            )
        )

    def log_changes(
        self,
        changes_df: DataFrame,
        mark: Mark | None = None,
        delivery: str | None = None,
        *,
        continues: bool = False,
    ) -> Commit | None:
        """Append an upsert commit and then a delete commit to the log, skipping either if empty.

        If the batch spans multiple deliveries, `delivery` names the delivery number column. Each delivery
        gets its own commits, all in one write. With `continues`, the batch may contain the rest of the last logged
        delivery, whose commits are then rewritten as if it had arrived complete. Returns None if nothing was logged.
        """
        head, keys = self.log.head(), self.spec.keys
        if self.base.store.skips(mark) or head.holds(mark):
            self.register()
            return None
        df = self.spec.prepare(changes_df)
        schema = self._widen_base(df)
        df = widen_losslessly(df, schema)
        ranking = self.spec.ranking_of(df)
        delivery_no = (
            column(delivery).cast("int")
            if delivery
            else F.lit(head.notes.get(_LAST_DELIVERY_KEY, 0) + 1)
        )
        df = df.withColumn(DELIVERY_NO, delivery_no)
        profile = profile_batch(df, keys, [DELIVERY_NO], column(DELIVERY_NO))
        phases = _get_commit_phases(profile)
        reopened = [
            commit
            for commit in self.pending()
            if continues and phases and commit.delivery == min(phases)[0]
        ]
        if reopened and reopened[-1].number == head.notes[_LAST_COMMIT_KEY]:
            logged_df = self._as_changes(
                {commit.partition for commit in reopened}
            ).drop(LOGGED_DELETE, LOG_COMMIT_NO)
            phases |= _get_commit_phases(
                profile_batch(logged_df, keys, [DELIVERY_NO], column(DELIVERY_NO))
            )
            df, first_commit_no = (
                df.unionByName(logged_df, allowMissingColumns=True),
                reopened[0].number,
            )
        else:
            _validate_delivery_order(phases, head)
            first_commit_no = head.notes.get(_LAST_COMMIT_KEY, 0) + 1
        commits = [
            _NewCommit(is_delete, delivery_id, n)
            for n, (delivery_id, is_delete) in enumerate(
                sorted(phases), first_commit_no
            )
        ]

        with self.rejected.setting_aside(changes_df, keys, profile, mark):
            if not commits:
                return None
            entries_df = build_log_entries(
                df.filter(has_key(keys)),
                self.spec.identity,
                schema.names,
                DELIVERY_NO,
                ranking,
            )
            log_df = entries_df.join(
                create_small_df(df.sparkSession, commits, _LOG_COLUMNS),
                [DELIVERY_NO, LOGGED_DELETE],
            )
            has_multiple_deliveries = commits[0].delivery != commits[-1].delivery
            staged = self.log.stage(
                log_df.select(columns(_build_log_schema(schema).names)),
                regroup=has_multiple_deliveries,
            )
        progress = {
            _LAST_COMMIT_KEY: commits[-1].number,
            _LAST_DELIVERY_KEY: commits[-1].delivery,
        }
        return self.log.commit(
            staged,
            replacing={commit.partition for commit in reopened},
            mark=mark,
            notes=progress,
        )

    def pending(self) -> list[LogCommit]:
        """Return the log commits pending compaction, oldest first."""
        partitions = {
            name: parse_partition_name(name) for name in self.log.head().parts
        }
        return sorted(
            LogCommit(int(values[LOG_COMMIT_NO]), int(values[DELIVERY_NO]), name)
            for name, values in partitions.items()
        )

    def due_commit(
        self, threshold: int = COMMITS_PER_COMPACTION, *, last_is_whole: bool = True
    ) -> int | None:
        """Return the commit number to compact up to, if any, checking the threshold after each complete delivery."""
        pending = self.pending()
        last_commit_per_delivery = [
            *{commit.delivery: commit.number for commit in pending}.values()
        ]
        cutoff = None
        for commit_no in (
            last_commit_per_delivery if last_is_whole else last_commit_per_delivery[:-1]
        ):
            compacted_up_to = pending[0].number - 1 if cutoff is None else cutoff
            if commit_no - compacted_up_to >= threshold:
                cutoff = commit_no
        return cutoff

    def compact(self, up_to: int) -> None:
        """Compact log commits up to and including `up_to` into the base table. Later commits stay in the log.

        The base table is committed first. Until the compacted commits are dropped from the log, the real-time
        view reapplies them. This is idempotent, so compaction is safe to interrupt at any point.
        """
        self.fold_into_base(up_to)
        if partitions := self._partitions_up_to(up_to):
            self.log.amend(dropping=partitions)

    def fold_into_base(self, up_to: int) -> None:
        """Merge log entries into the base table, as the first step of `compact`. Later commits take precedence."""
        if partitions := self._partitions_up_to(up_to):
            self.base.merge(
                self._as_changes(partitions),
                mark=Mark(_COMPACTED_UP_TO_KEY, up_to),
                ranking=[LOG_COMMIT_NO],
            )

    def _layout(self, base_head: Commit) -> BaseLayout:
        """Return the base table layout, ignoring timestamp partitions as their paths depend on the writer's time zone."""
        if base_head.buckets:
            return BaseLayout(base_head.buckets, self.store.crowded_buckets())
        name = self.spec.partition_by
        if (
            name in base_head.partition_by
            and name in self.spec.identity
            and base_head.schema[name].dataType != TimestampType()
        ):
            return BaseLayout(folder=self.store.folder_sql(name))
        return BaseLayout()

    def _as_changes(self, partitions: set[str]) -> DataFrame:
        entries_df = self.log.read(partitions)
        upsert_op = (
            F.col(OP) if has_column(entries_df.columns, OP) else F.lit(UPDATE_OP)
        )
        return entries_df.withColumn(
            OP, F.when(F.col(LOGGED_DELETE), DELETE_OP).otherwise(upsert_op)
        )

    def _partitions_up_to(self, commit_no: int) -> set[str]:
        return {
            commit.partition for commit in self.pending() if commit.number <= commit_no
        }

    def _widen_base(self, df: DataFrame) -> StructType:
        """Evolve the base and log schemas to accommodate `df`.

        This is metadata-only unless the existing files can't be read with the new types. In that case, both
        tables are rewritten after validating that the casts are lossless.
        """
        base_head = self.base.store.head()
        if not base_head:
            raise LakeError(
                f"{self.base.entry} needs its first load before changes can be logged"
            )
        schema = merge_schemas(base_head.schema, self.spec.stored_schema(df))
        if not base_head.reads_as(schema):
            for df_to_validate in (df, self.log.read()):
                widen_losslessly(df_to_validate, schema)
            self.base.store.write(self._widened(self.base.store, schema), base_head)
        elif schema != base_head.schema:
            self.base.store.amend(schema=schema)
        if (
            self.log.head().schema != _build_log_schema(schema)
            or not self.realtime.exists()
        ):
            self.register()
        return schema

    def _widened(self, store: TableStore, schema: StructType) -> DataFrame:
        return self.spec.with_bucket(widen_losslessly(store.read(), schema)).select(
            columns(schema.names)
        )


def _build_log_schema(base_schema: StructType) -> StructType:
    return StructType([*base_schema, *_LOG_COLUMNS])


def _get_commit_phases(profile: BatchProfile) -> set[tuple[int, bool]]:
    """Return a (delivery, is_delete) pair for each commit a batch needs. Profile labels must be delivery numbers."""
    kinds = (ChangeKind.UPSERT, ChangeKind.DELETE)
    return {
        (delivery, kind is ChangeKind.DELETE)
        for kind in kinds
        for delivery in profile.labels_with([kind])
    }


def _validate_delivery_order(phases: set[tuple[int, bool]], log_head: Commit) -> None:
    last_delivery = log_head.notes.get(_LAST_DELIVERY_KEY)
    if phases and last_delivery is not None and min(phases)[0] <= last_delivery:
        raise OutOfOrderDelivery(
            f"delivery {min(phases)[0]} came after delivery {last_delivery} was logged"
        )

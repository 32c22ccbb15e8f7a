"""Tables that retain row versions to support time travel, change feeds and rollback."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.errors import CommitNotRetained, IncompatibleSchema, OutOfOrderDelivery
from tidemere.functions.envelope import BATCH_NO, OP, ChangeKind, has_key
from tidemere.functions.names import column, quoted_list
from tidemere.functions.partitions import parse_partition_name
from tidemere.operators.joins import split_by_bucket, split_by_broadcast_keys
from tidemere.operators.profile import BatchProfile, occupied_buckets, profile_batch
from tidemere.operators.schema import merge_schemas, widen_losslessly
from tidemere.operators.versions import (
    COMMIT_NO,
    ENDED_COMMIT_NO,
    net_changes,
    row_versions,
    visible_at,
)
from tidemere.tables.quarantine import Quarantine
from tidemere.tables.spec import HISTORY, Lake, TableSpec
from tidemere.tables.store import TableDefinition, Mark, TableStore

_COMMITS_KEY = "commits"


class HistoryTable:
    """An SCD Type 2 table holding every version of each key. A batch's `batch_no` is its commit number.

    Each version is stored once, regardless of how many commits it is visible in. Versions are partitioned
    by the commit that closed them, so the current state is a single partition, time travel queries prune
    versions that were already closed, and cleanup drops whole partitions without reading any rows.

    All versions are registered as `<name>_history` and the current state as the view `<name>`.
    New columns are null in earlier versions. Changes with a null key column are quarantined in `rejected`.

    With `key_buckets`, a batch rewrites current versions only in the affected buckets, and does not shuffle
    versions that remain current. If the stored bucketing differs from the spec, the table is rebucketed
    before its next write.
    """

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self.spec = replace(spec, dropped=(*spec.dropped, OP, BATCH_NO))
        self.entry = lake.catalog.entry(spec.database, spec.name)
        self.versions = lake.catalog.entry(spec.database, f"{spec.name}_history")
        # History is stored in the rows; the previous write's files are retained only for in-flight readers.
        self.store = TableStore(
            lake.folder(spec),
            self.versions,
            (*spec.bucket_columns, ENDED_COMMIT_NO),
            buckets=spec.buckets,
            retained=2,
            parallelism=spec.parallelism,
            definition=TableDefinition(HISTORY, spec.keys),
        )
        self.rejected = Quarantine.of(self.store)

    def create(self, snapshot_df: DataFrame, changes_df: DataFrame) -> None:
        """Initialize the table with `snapshot_df` (one row per key) as commit 0, and apply the first batches."""
        self._extend(changes_df, first=snapshot_df.withColumn(COMMIT_NO, F.lit(0)))
        self._register()

    def apply(self, changes_df: DataFrame, mark: Mark | None = None) -> None:
        """Commit new batches, once per `mark`. Only current versions are read; closed versions are left untouched."""
        if not self.store.skips(mark):
            self.store.rebucket()
            self._extend(changes_df, mark)
        self._register()

    def retained_commits(self) -> list[int]:
        """Return the commits available for time travel or rollback, in ascending order."""
        return self._commits()[-self.spec.retained_commits :]

    def read(self) -> DataFrame:
        """Return the current state, including the `commit_no` that wrote each row."""
        return self.entry.read()

    def read_as_of(self, commit: int) -> DataFrame:
        """Return the snapshot just after `commit`. Raise `CommitNotRetained` if that commit is not retained."""
        self._require_retained(commit)
        return self._seen_since(commit).filter(visible_at(commit)).drop(ENDED_COMMIT_NO)

    def changes_between(self, from_commit: int, to_commit: int) -> DataFrame:
        """Return the net inserts, updates and deletes between two retained commits; see `net_changes`."""
        self._require_retained(from_commit)
        self._require_retained(to_commit)
        return net_changes(
            self._seen_since(min(from_commit, to_commit)),
            self.spec.keys,
            from_commit,
            to_commit,
        )

    def roll_back_to(self, commit: int) -> None:
        """Undo all later commits, removing the versions they wrote and reopening the versions they closed.

        Buckets unaffected by those commits are not rewritten.
        """
        self._require_retained(commit)
        head = self.store.rebucket() or self.store.head()
        affected_partitions = self._partitions_ended_after(commit)
        if buckets := self.spec.buckets:
            changed_df = self.store.read(affected_partitions).filter(
                F.greatest(COMMIT_NO, ENDED_COMMIT_NO) > commit
            )
            affected_partitions = buckets.partitions_in(
                occupied_buckets(changed_df, buckets), affected_partitions
            )
        restored_df = _mark_as_current(
            self.store.read(affected_partitions).filter(visible_at(commit))
        )
        remaining_commits = [
            commit_no for commit_no in self._commits() if commit_no <= commit
        ]
        self.store.write(
            restored_df,
            head,
            replacing=affected_partitions,
            notes={_COMMITS_KEY: remaining_commits},
            regroup=False,
        )

    def clean(self) -> list[str]:
        """Remove versions that are not visible in any retained commit, and return the dropped partitions.

        Files written by an earlier run are also removed from the table and listed in `store.expired_folders()`.
        """
        retained_commits = self.retained_commits()
        expired_partitions = (
            self.store.head().parts.keys()
            - self._partitions_ended_after(retained_commits[0])
        )
        if expired_partitions:
            self.store.amend(
                dropping=expired_partitions,
                notes={_COMMITS_KEY: retained_commits},
                retained=1,
            )
        return sorted(expired_partitions)

    def _extend(
        self,
        changes_df: DataFrame,
        mark: Mark | None = None,
        first: DataFrame | None = None,
    ) -> None:
        """Apply changes to the current versions, or to the initial snapshot `first` for a new table, and commit."""
        head = self.store.head()
        keys = self.spec.keys
        is_new = first is not None
        commits = [0] if is_new else head.notes[_COMMITS_KEY]
        batch_df = self.spec.prepare(changes_df)
        profile = profile_batch(batch_df, keys, [BATCH_NO], column(BATCH_NO))
        batch_numbers = sorted(profile.labels_with(ChangeKind))
        if batch_numbers and batch_numbers[0] <= commits[-1]:
            raise OutOfOrderDelivery(
                f"delivery {batch_numbers[0]} came after commit {commits[-1]}"
            )
        if not (batch_numbers or is_new):
            return
        schema = merge_schemas(
            first.schema if is_new else head.schema, self.spec.stored_schema(batch_df)
        )
        if not (is_new or head.reads_as(schema)):
            raise IncompatibleSchema(
                f"the delivered column types would need {self.versions} rewritten"
            )

        batch_df = self.spec.with_bucket(widen_losslessly(batch_df, schema)).filter(
            has_key(keys)
        )
        if is_new:
            affected_partitions = None
            current_df = self.spec.with_bucket(widen_losslessly(first, schema))
        elif buckets := self.spec.buckets:
            affected_partitions = buckets.partitions_in(
                occupied_buckets(batch_df, buckets), self._partitions_ended_after(None)
            )
            current_df = widen_losslessly(
                self.store.read_bucketed(affected_partitions), schema
            )
        else:
            affected_partitions = self._partitions_ended_after(None)
            current_df = widen_losslessly(self.store.read(affected_partitions), schema)
        with self.rejected.setting_aside(changes_df, keys, profile, mark):
            staged = self.store.stage(
                self._versions(current_df, batch_df, profile, is_new),
                head,
                regroup=False,
            )
        self.store.commit(
            staged,
            replacing=affected_partitions,
            mark=mark,
            notes={_COMMITS_KEY: commits + batch_numbers},
        )

    def _versions(
        self,
        current_df: DataFrame,
        batch_df: DataFrame,
        profile: BatchProfile,
        is_new: bool,
    ) -> DataFrame:
        """Compute `row_versions` ready for writing, avoiding a shuffle of unmatched versions where possible."""
        keys = self.spec.keys
        buckets = self.spec.buckets
        ranking = self.spec.ranking_of(batch_df)
        if buckets and is_new:
            return self.store.regrouped(
                row_versions(current_df, batch_df, keys, ranking)
            )
        if profile.is_small:
            unmatched_df, matched_df = split_by_broadcast_keys(
                current_df, batch_df, keys
            )
        elif buckets:
            unmatched_df, matched_df = split_by_bucket(
                current_df, batch_df, keys, buckets
            )
        else:
            versions_df = row_versions(current_df, batch_df, keys, ranking)
            return (
                self.store.regrouped(versions_df)
                if len(profile.labels_with(ChangeKind)) > 1
                else versions_df
            )
        return _mark_as_current(unmatched_df).unionByName(
            self.store.regrouped(row_versions(matched_df, batch_df, keys, ranking))
        )

    def _register(self) -> None:
        head = self.store.head()
        select_list = quoted_list(
            name for name in head.schema.names if name not in head.partition_by
        )
        self.entry.define_view(
            f"SELECT {select_list} FROM {self.versions} WHERE {ENDED_COMMIT_NO} IS NULL"
        )

    def _commits(self) -> list[int]:
        return self.store.head().notes[_COMMITS_KEY]

    def _require_retained(self, commit: int) -> None:
        if commit not in self.retained_commits():
            raise CommitNotRetained(
                f"{self.entry} retains the commits {self.retained_commits()}, not {commit}"
            )

    def _seen_since(self, commit: int | None) -> DataFrame:
        bucket_columns = set(self.store.head().partition_by) - {ENDED_COMMIT_NO}
        return self.store.read(self._partitions_ended_after(commit)).drop(
            *bucket_columns
        )

    def _partitions_ended_after(self, commit: int | None) -> set[str]:
        """Return the partitions holding current versions or versions closed after `commit`."""
        end_commits = {
            name: parse_partition_name(name)[ENDED_COMMIT_NO]
            for name in self.store.head().parts
        }
        return {
            name
            for name, end in end_commits.items()
            if end is None or (commit is not None and int(end) > commit)
        }


def _mark_as_current(df: DataFrame) -> DataFrame:
    return df.withColumn(ENDED_COMMIT_NO, F.lit(None).cast("int"))

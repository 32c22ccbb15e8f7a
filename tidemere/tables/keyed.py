"""Copy-on-write tables with a primary key, where a merge rewrites the affected partitions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemere.functions.envelope import ACCEPTED_KINDS, OP, has_key, is_delete
from tidemere.functions.names import columns
from tidemere.operators.changes import Ranking, current_rows, latest_per_key
from tidemere.operators.joins import (
    split_by_bucket,
    split_by_broadcast_keys,
    semi_join,
    range_partitioned_anti_join,
    anti_join,
)
from tidemere.operators.merge import OP_AWARE, MergePolicy
from tidemere.operators.profile import BatchProfile, profile_batch
from tidemere.operators.schema import conform_to_schema, merge_schemas, widen_losslessly
from tidemere.runtime import collect_metadata
from tidemere.sources.files import count_small_files
from tidemere.tables.quarantine import Quarantine
from tidemere.tables.spec import COPY_ON_WRITE, Lake, TableSpec
from tidemere.tables.store import Commit, TableDefinition, Mark, TableStore

# Compact a partition once it has this many files below this size and they make up most of its files.
MAX_SMALL_FILES = 20
SMALL_FILE_BYTES = 4 * 2**20


class _MatchSplit(NamedTuple):
    """Target rows split by whether they match a change. Unmatched rows (`unmet`) can be written as is."""

    unmet: DataFrame
    met: DataFrame


class KeyedTable:
    """The current state of one source table.

    The load methods take raw change rows, quarantine those with a null key column in `rejected`,
    and return the new commit, or None if there was nothing to write. Passing a `Mark` makes a load
    idempotent: replaying the batch has no further effect.
    """

    def __init__(
        self,
        lake: Lake,
        spec: TableSpec,
        entry_name: str | None = None,
        kind: str = COPY_ON_WRITE,
    ) -> None:
        self.spec = spec
        self.entry = lake.catalog.entry(spec.database, entry_name or spec.name)
        self.store = TableStore(
            lake.folder(spec),
            self.entry,
            spec.partitioning,
            buckets=spec.buckets,
            retained=spec.retained_commits,
            parallelism=spec.parallelism,
            definition=TableDefinition(kind, spec.keys),
        )
        self.rejected = Quarantine.of(self.store)

    def exists(self) -> bool:
        """Return whether the table exists, registering it first if it was committed but is missing from the catalog."""
        if self.entry.exists():
            return True
        self.register()
        return bool(self.store.head())

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.entry.read()

    def register(self) -> None:
        """Sync the catalog entry with the latest commit."""
        self.store.sync()

    def bulk_load(
        self, changes_df: DataFrame, mark: Mark | None = None, *, clean: bool = False
    ) -> Commit | None:
        """Overwrite the table with the input rows, including deletes and duplicate keys.

        With `clean`, keep only the latest row per key and drop deleted keys. No table is created if
        no row has a non-null key.
        """
        if self.store.skips(mark):
            return None
        keys = self.spec.keys
        batch_df = self._prepare(changes_df)
        profile = profile_batch(batch_df, keys)
        with self.rejected.setting_aside(changes_df, keys, profile, mark):
            if not profile.labels_with(ACCEPTED_KINDS):
                return None
            stored_columns = self.spec.stored_schema(batch_df).names
            batch_df = batch_df.filter(has_key(keys))
            if clean:
                batch_df = current_rows(
                    batch_df,
                    keys,
                    self.spec.ranking_of(batch_df),
                    within=self.spec.identity,
                )
            staged = self.store.stage(batch_df.select(columns(stored_columns)))
        return self.store.commit(staged, mark=mark)

    def merge(
        self,
        changes_df: DataFrame,
        policy: MergePolicy = OP_AWARE,
        mark: Mark | None = None,
        *,
        ranking: Ranking | None = None,
    ) -> Commit | None:
        """Merge a batch in one commit, creating the table if needed. `ranking` overrides the spec's ranking.

        The batch is profiled first to skip unnecessary phases and unaffected partitions. Where possible,
        unmatched target rows are copied to the new files without a shuffle.
        The schema evolves with the batch, forcing a full rewrite only if existing files can't be read as a new type.
        """
        if self.store.skips(mark):
            return None
        head = self.store.head()
        keys = self.spec.keys
        join_keys = self.spec.identity
        batch_df = self._prepare(changes_df)
        schema = merge_schemas(head.schema, self.spec.stored_schema(batch_df))
        batch_df = self.spec.with_bucket(widen_losslessly(batch_df, schema))
        ranking = ranking or self.spec.ranking_of(batch_df)
        profile = profile_batch(
            batch_df, keys, self.spec.partitioning, self.store.partition_name(schema)
        )
        policy = policy.narrowed_to(profile.kinds)

        with self.rejected.setting_aside(changes_df, keys, profile, mark):
            if (
                head
                and policy.fits(head.schema.names)
                and not profile.labels_with(policy.acts_on)
            ):
                return None
            batch_df = batch_df.filter(has_key(keys))
            affected_partitions = self._partitions_to_rewrite(
                batch_df, ranking, schema, profile, policy
            )
            if split := self._split(
                policy.acting(batch_df), schema, affected_partitions, profile, policy
            ):
                merged_df = policy.apply_to_met(split.met, batch_df, join_keys, ranking)
                staged = self.store.stage(
                    split.unmet.unionByName(self.store.regrouped(merged_df)),
                    head,
                    regroup=False,
                )
            else:
                target_df = self.spec.with_bucket(
                    widen_losslessly(self.store.read(affected_partitions), schema)
                )
                staged = self.store.stage(
                    policy.apply(target_df, batch_df, join_keys, ranking), head
                )
        return self.store.commit(staged, replacing=affected_partitions, mark=mark)

    def rebucket(self) -> Commit | None:
        """Rebucket the table to the spec's bucket count; see `TableStore.rebucket`."""
        return self.store.rebucket()

    def consolidate(self, max_small_files: int = MAX_SMALL_FILES) -> list[str]:
        """Compact partitions that have accumulated small files from merges, and return their names. Data is unchanged."""
        head = self.store.head()
        locations = head.locations()
        file_counts_df = count_small_files(
            self.store.folder.spark, locations.values(), SMALL_FILE_BYTES
        )
        n_small = F.col("n_small")
        fragmented_df = file_counts_df.filter(
            (n_small >= max_small_files) & (2 * n_small > F.col("n_files"))
        )
        folders = {row.folder for row in collect_metadata(fragmented_df, "partitions")}
        partitions = {
            name for name, location in locations.items() if location in folders
        }
        if partitions:
            df = self.store.read(partitions)
            self.store.write(
                df if self.spec.partitioning else df.hint("rebalance"),
                head,
                replacing=partitions,
            )
        return sorted(partitions)

    @property
    def _rows_move(self) -> bool:
        """Whether a change can match a target row in a different partition."""
        return self.spec.global_key and self.spec.partition_by is not None

    def _prepare(self, changes_df: DataFrame) -> DataFrame:
        batch_df = self.spec.prepare(changes_df)
        if self.spec.commit_column:
            batch_df = batch_df.withColumn(
                self.spec.commit_column, F.lit(self.store.head().number + 1)
            )
        return batch_df

    def _partitions_to_rewrite(
        self,
        batch_df: DataFrame,
        ranking: Ranking,
        schema: StructType,
        profile: BatchProfile,
        policy: MergePolicy,
    ) -> set[str] | None:
        """Return the partitions that may receive inserts, updates or deletes, or None if a full rewrite is required."""
        head = self.store.head()
        if not head.reads_as(schema) or not policy.fits(head.schema.names):
            return None
        batch_partitions = profile.labels_with(policy.acts_on)
        if not (head and self._rows_move):
            return batch_partitions

        # With a global key, the existing row can be in any partition and moves to that of its latest change.
        target_df = widen_losslessly(self.store.read(), schema)
        keys = self.spec.keys
        partition_col = self.store.partition_name(schema)
        matched_df = (
            split_by_broadcast_keys(target_df, batch_df, keys)[1]
            if profile.is_small
            else semi_join(target_df, batch_df, keys)
        )
        partitions_df = matched_df.select(partition_col)
        if policy is OP_AWARE:
            latest_df = latest_per_key(
                batch_df, keys, ranking, [*self.spec.partitioning, OP]
            )
            partitions_df, batch_partitions = (
                partitions_df.union(
                    latest_df.filter(~is_delete()).select(partition_col)
                ),
                set(),
            )
        return batch_partitions | {
            row[0]
            for row in collect_metadata(
                partitions_df.distinct(), "partitions in one batch"
            )
        }

    def _split(
        self,
        batch_df: DataFrame,
        schema: StructType,
        partitions: set[str] | None,
        profile: BatchProfile,
        policy: MergePolicy,
    ) -> _MatchSplit | None:
        """Split target rows by whether they match the batch's keys, shuffling them at most once.

        Keys within the broadcast threshold are broadcast. Larger batches use a bucketed join if the
        table is bucketed. Otherwise the broadcast budget goes to the partitions with the fewest changes,
        so one heavily updated partition doesn't force a shuffle of all the lightly updated ones.
        Returns None if a regular join would perform just as well.
        """
        if not (partitions and self.store.head()):
            return None
        join_keys = self.spec.identity
        broadcast_partitions = profile.light_labels(policy.acts_on)
        if broadcast_partitions == profile.labels_with(policy.acts_on):
            return _MatchSplit(
                *split_by_broadcast_keys(
                    conform_to_schema(self.store.read(partitions), schema),
                    batch_df,
                    join_keys,
                )
            )
        if self.spec.buckets:
            return self._split_by_bucket(batch_df, schema, partitions)
        if self._rows_move or not self.spec.partition_by:
            return None
        shuffle_target_df = conform_to_schema(
            self.store.read(partitions - broadcast_partitions), schema
        )
        range_keys = list(dict.fromkeys([self.spec.partition_by, *join_keys]))
        unmatched_df = range_partitioned_anti_join(
            shuffle_target_df, batch_df, range_keys
        )
        matched_df = semi_join(shuffle_target_df, batch_df, join_keys)
        if broadcast_partitions:
            target_df = conform_to_schema(self.store.read(broadcast_partitions), schema)
            broadcast_unmatched_df, broadcast_matched_df = split_by_broadcast_keys(
                target_df,
                self.store.bound_for(batch_df, broadcast_partitions),
                join_keys,
            )
            unmatched_df = unmatched_df.unionByName(broadcast_unmatched_df)
            matched_df = matched_df.unionByName(broadcast_matched_df)
        return _MatchSplit(unmatched_df, matched_df)

    def _split_by_bucket(
        self, batch_df: DataFrame, schema: StructType, partitions: set[str]
    ) -> _MatchSplit:
        """Split target rows with one task per bucket. Skewed buckets use a regular join so Spark can split hot keys."""
        join_keys = self.spec.identity
        buckets = self.spec.buckets
        skewed_buckets = self.store.crowded_buckets()
        skewed_partitions = buckets.partitions_in(skewed_buckets, partitions)
        target_df = conform_to_schema(
            self.store.read_bucketed(partitions - skewed_partitions), schema
        )
        unmatched_df, matched_df = split_by_bucket(
            target_df, batch_df, join_keys, buckets
        )
        if skewed_partitions:
            target_df = conform_to_schema(self.store.read(skewed_partitions), schema)
            skewed_batch_df = batch_df.filter(buckets.of_row().isin(skewed_buckets))
            unmatched_df = unmatched_df.unionByName(
                anti_join(target_df, skewed_batch_df, join_keys)
            )
            matched_df = matched_df.unionByName(
                semi_join(target_df, skewed_batch_df, join_keys)
            )
        return _MatchSplit(unmatched_df, matched_df)

"""Keyed tables that keep the latest record per key despite late, replayed or out-of-order deliveries."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemere.functions.envelope import ACCEPTED_KINDS, has_key
from tidemere.functions.names import columns
from tidemere.operators.changelog import COMMITS_PER_COMPACTION
from tidemere.operators.joins import join_on, split_by_bucket
from tidemere.operators.newest_wins import (
    RANK,
    TOMBSTONE,
    to_merge_candidates,
    latest_candidates,
    live_rows_query,
)
from tidemere.operators.profile import occupied_buckets, profile_batch
from tidemere.operators.schema import conform_to_schema, merge_schemas, widen_losslessly
from tidemere.runtime import materialize
from tidemere.tables.loads import LOAD_NO, with_load_no, load_of
from tidemere.tables.quarantine import Quarantine
from tidemere.tables.spec import NEWEST_WINS, Lake, TableSpec
from tidemere.tables.store import Commit, TableDefinition, Mark, TableStore

_SETTLED = 0


class NewestWinsTable:
    """The current state of a source table whose changes may arrive out of order, such as from a stream.

    A merge appends only the batch's latest change per key as a new load, so its cost depends only on
    batch size. Once `max_loads` loads accumulate, the next merge compacts them into one. Loads are stored
    in `<name>_state`; readers use the view `<name>`, which selects the latest row per key and filters out tombstones.

    Rows are identified by primary key only, and the spec's partition column isn't used. With `key_buckets`, each
    bucket accumulates and compacts loads independently, and neither compaction nor reads shuffle rows without
    competing versions. If the stored bucketing differs from the spec, the table is rebucketed before its next merge.

    Args:
        max_loads: Maximum number of loads to merge at read time. With 1, every merge rewrites the affected buckets.
        first_rows_compete: Whether an initial row from `start_with` takes precedence over older changes.
            Otherwise any change supersedes it.
    """

    def __init__(
        self,
        lake: Lake,
        spec: TableSpec,
        *,
        max_loads: int = COMMITS_PER_COMPACTION,
        first_rows_compete: bool = True,
    ) -> None:
        self.spec = spec
        self.entry = lake.catalog.entry(spec.database, spec.name)
        self.store = TableStore(
            lake.folder(spec),
            lake.catalog.entry(spec.database, f"{spec.name}_state"),
            (*spec.bucket_columns, LOAD_NO),
            buckets=spec.buckets,
            retained=spec.retained_commits,
            parallelism=spec.parallelism,
            definition=TableDefinition(NEWEST_WINS, spec.keys),
        )
        self.rejected = Quarantine.of(self.store)
        self._max_loads = max_loads
        self._first_rows_compete = first_rows_compete

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self.entry.read()

    def register(self) -> None:
        """Sync both catalog entries with the latest commit."""
        self.store.sync()
        self._define_view()

    def start_with(self, snapshot_df: DataFrame) -> Commit:
        """Overwrite the table with an initial snapshot, which must have one row per key."""
        candidates_df = self._contenders(
            self.spec.prepare(snapshot_df), are_changes=False
        )
        commit = self.store.write(self._as_load(candidates_df, _SETTLED), regroup=False)
        self._define_view()
        return commit

    def merge(self, changes_df: DataFrame, mark: Mark | None = None) -> Commit | None:
        """Merge a batch in a single commit, creating the table if it doesn't exist.

        Rows with a null key column are quarantined in `rejected`. Returns None if there was nothing to write.
        """
        commit = None if self.store.skips(mark) else self._merge(changes_df, mark)
        self._define_view()
        return commit

    def _merge(self, changes_df: DataFrame, mark: Mark | None) -> Commit | None:
        self.store.rebucket()
        head, keys = self.store.head(), self.spec.keys
        prepared_df = self.spec.prepare(changes_df)
        profile = profile_batch(prepared_df, keys)
        with self.rejected.setting_aside(changes_df, keys, profile, mark):
            if head and not profile.labels_with(ACCEPTED_KINDS):
                return None
            candidates_df = self._contenders(
                prepared_df.filter(has_key(keys)), are_changes=True
            )
            schema = merge_schemas(head.schema, candidates_df.schema)
            load_df, replaced = self._next_load(
                head,
                widen_losslessly(candidates_df, schema).select(columns(schema.names)),
                schema,
            )
            staged = self.store.stage(load_df, head, regroup=False)
        return self.store.commit(staged, replacing=replaced, mark=mark)

    def _next_load(
        self, head: Commit, candidates_df: DataFrame, schema: StructType
    ) -> tuple[DataFrame, set[str]]:
        """Return the rows to write for a merge and the partitions they replace."""
        buckets = self.spec.buckets
        load_no = head.number + 1
        partitions = set(head.parts)
        if not head.reads_as(schema):
            return (
                self._winners(
                    candidates_df.unionByName(
                        widen_losslessly(self.store.read(), schema)
                    ),
                    _SETTLED,
                ),
                partitions,
            )
        if buckets is None:
            if len(partitions) >= self._max_loads:
                return self._fold(candidates_df, partitions), partitions
        elif due_buckets := self._due_buckets(head, candidates_df):
            due_partitions = buckets.partitions_in(due_buckets, partitions)
            needs_compaction = buckets.of_row().isin(due_buckets)
            append_df = self._winners(candidates_df.filter(~needs_compaction), load_no)
            return (
                self._fold(
                    candidates_df.filter(needs_compaction), due_partitions
                ).unionByName(append_df),
                due_partitions,
            )
        return self._winners(candidates_df, load_no), set()

    def _due_buckets(self, head: Commit, candidates_df: DataFrame) -> set[int]:
        """Return the buckets in `candidates_df` that have reached `max_loads` and need compaction."""
        load_counts = Counter(map(self.spec.buckets.of_partition, head.parts))
        full_buckets = {
            bucket for bucket, count in load_counts.items() if count >= self._max_loads
        }
        return (
            full_buckets & occupied_buckets(candidates_df, self.spec.buckets)
            if full_buckets
            else full_buckets
        )

    def _fold(self, candidates_df: DataFrame, partitions: set[str]) -> DataFrame:
        """Compact the given partitions and candidates to the latest row per key.

        Previously compacted rows are ranked only if their key has recent changes. Without buckets, the changed
        keys are materialized first so that Spark can broadcast them if their actual size allows it.
        """
        keys = self.spec.keys
        schema = candidates_df.schema
        recent_partitions = {name for name in partitions if load_of(name) != _SETTLED}
        recent_df = candidates_df.unionByName(
            conform_to_schema(self.store.read(recent_partitions), schema)
        )
        if self.spec.buckets:
            compacted_df = conform_to_schema(
                self.store.read_bucketed(partitions - recent_partitions), schema
            )
            unmatched_df, matched_df = split_by_bucket(
                compacted_df, recent_df, keys, self.spec.buckets
            )
        else:
            compacted_df = conform_to_schema(
                self.store.read(partitions - recent_partitions), schema
            )
            changed_keys_df = materialize(
                recent_df.select(columns(keys)).distinct(), "contested"
            )
            unmatched_df, matched_df = (
                join_on(compacted_df, changed_keys_df, keys, how)
                for how in ("left_anti", "left_semi")
            )
        return unmatched_df.unionByName(
            self._winners(recent_df.unionByName(matched_df), _SETTLED)
        )

    def _winners(self, candidates_df: DataFrame, load_no: int) -> DataFrame:
        return self._as_load(latest_candidates(candidates_df, self.spec.keys), load_no)

    def _as_load(self, candidates_df: DataFrame, load_no: int) -> DataFrame:
        load_df = with_load_no(self.spec.with_bucket(candidates_df), load_no)
        return self.store.regrouped(load_df) if self.spec.buckets else load_df

    def _contenders(self, df: DataFrame, *, are_changes: bool) -> DataFrame:
        time_col, *tie_breakers = self.spec.ranking_of(df)
        is_change = F.lit(are_changes)
        ranking = (
            [time_col, is_change, *tie_breakers]
            if self._first_rows_compete
            else [is_change, time_col, *tie_breakers]
        )
        return to_merge_candidates(
            df, self.spec.keys, self.spec.stored_schema(df).names, ranking
        )

    def _define_view(self) -> None:
        head = self.store.head()
        view_columns = [
            name
            for name in head.schema.names
            if name not in (RANK, TOMBSTONE, *head.partition_by)
        ]
        compacted_sql = (
            f"(SELECT * FROM {self.store.entry} WHERE {LOAD_NO} = {_SETTLED})"
        )
        recent_sql = f"(SELECT * FROM {self.store.entry} WHERE {LOAD_NO} > {_SETTLED})"
        self.entry.define_view(
            live_rows_query(
                compacted_sql, recent_sql, self.spec.keys, view_columns, head.buckets
            )
        )

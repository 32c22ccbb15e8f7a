"""Sinks for `run_stream`.

None of them uses a watermark, since late-arriving changes must never be dropped. Their state is
stored in their tables and committed together with the micro-batch's mark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import BATCH_NO, CHANGE_ID, CHANGE_TIME
from tidemere.functions.partitions import parse_partition_name
from tidemere.functions.times import parse_time
from tidemere.operators.changelog import COMMITS_PER_COMPACTION
from tidemere.operators.changes import latest_per_key, with_change_time
from tidemere.operators.joins import split_by_broadcast_keys
from tidemere.operators.monitoring import HOURLY_KEYS, hourly_counts
from tidemere.operators.replays import FINGERPRINT_BYTES, change_fingerprint
from tidemere.plans.settings import TableSettings
from tidemere.runtime import broadcast_limit, collect_metadata
from tidemere.sources.raw_zone import SourceTable, for_each_table
from tidemere.streaming.increments import Sink
from tidemere.tables import (
    AppendTable,
    Lake,
    Mark,
    MergeOnReadTable,
    NewestWinsTable,
    TableSpec,
)


class TableRouter:
    """Routes each source table's rows to its own sink, created when the table is first seen.

    `sink_factory` takes the table and the feed's columns, and returns None to skip the table. Tables
    with no rows in a micro-batch are left untouched.
    """

    def __init__(
        self, sink_factory: Callable[[SourceTable, Sequence[str]], Sink | None]
    ) -> None:
        self._open_sink = sink_factory
        self._sinks: dict[SourceTable, Sink | None] = {}

    def __call__(self, batch_df: DataFrame, mark: Mark) -> None:
        def route_to_sink(table: SourceTable, rows: DataFrame) -> None:
            if table not in self._sinks:
                self._sinks[table] = self._open_sink(table, rows.columns)
            if sink := self._sinks[table]:
                sink(rows, mark)

        for_each_table(batch_df, route_to_sink)

    def tables(self) -> list[SourceTable]:
        """Return the tables routed to a sink so far."""
        return sorted(table for table, sink in self._sinks.items() if sink)


def append_by_table(lake: Lake, partition_by: str | None = None) -> TableRouter:
    """Append every row to the append-only table named after its source table."""
    return TableRouter(
        lambda table, _: AppendTable(
            lake, TableSpec(*table, partition_by=partition_by)
        ).append
    )


def merge_by_table(lake: Lake, settings: TableSettings) -> TableRouter:
    """Merge changes into a current-state table for each source table with valid settings and a primary key."""

    def create_sink(table: SourceTable, columns: Sequence[str]) -> Sink | None:
        spec = settings.usable_spec(table, columns)
        return NewestWinsTable(lake, spec).merge if spec.keys else None

    return TableRouter(create_sink)


def log_and_compact(
    table: MergeOnReadTable, threshold: int = COMMITS_PER_COMPACTION
) -> Sink:
    """Append each delivery to the change log, then run any due compaction in a separate commit.

    Deliveries must arrive in order, but may be split across micro-batches in any way. The latest delivery
    may be incomplete, so it is compacted only once a later one has started.
    """

    def sink(batch_df: DataFrame, mark: Mark) -> None:
        table.log_changes(batch_df, mark, delivery=BATCH_NO, continues=True)
        if (due_commit := table.due_commit(threshold, last_is_whole=False)) is not None:
            table.compact(due_commit)

    return sink


class HourlyCountsSink:
    """Maintains running `hourly_counts` in a table by adding each micro-batch's counts to the stored totals."""

    def __init__(self, lake: Lake, database: str, name: str) -> None:
        self.store = lake.plain_table(database, name)

    def __call__(self, batch_df: DataFrame, mark: Mark) -> None:
        if self.store.skips(mark):
            return
        counts = hourly_counts(with_change_time(batch_df))
        if head := self.store.head():
            sums = [
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in HOURLY_KEYS
            ]
            counts = (
                counts.unionByName(self.store.read()).groupBy(*HOURLY_KEYS).agg(*sums)
            )
        self.store.write(counts, head, mark=mark)


class DeduplicatingSink:
    """Appends only the first occurrence of each change, however late its duplicates arrive.

    The output table holds the deduplication state as one fingerprint per row. Duplicates share a source
    timestamp, so the output is partitioned by source date and a micro-batch is checked against its own dates only.
    """

    FINGERPRINT = "_fingerprint"
    DAY = "_source_day"

    def __init__(self, lake: Lake, database: str, name: str) -> None:
        self.table = AppendTable(
            lake,
            TableSpec(
                database, name, partition_by=self.DAY, parse_time=False, dropped=()
            ),
        )

    def __call__(self, batch_df: DataFrame, mark: Mark) -> None:
        if self.table.store.skips(mark):
            return
        day = parse_time(CHANGE_TIME).cast("date")
        rows = batch_df.withColumns(
            {self.FINGERPRINT: change_fingerprint(batch_df), self.DAY: day}
        )
        smallest_id_first = [F.bitwise_not(CHANGE_ID)]
        deduplicated = latest_per_key(rows, [self.FINGERPRINT], smallest_id_first)
        if self.table.store.head():
            deduplicated = deduplicated.join(
                self._seen_before(rows), self.FINGERPRINT, "left_anti"
            )
        self.table.append(deduplicated.select(rows.columns), mark)

    def _seen_before(self, rows: DataFrame) -> DataFrame:
        """Return stored fingerprints that could match these rows. Small batches filter the scan by broadcast keys."""
        daily_counts = dict(
            collect_metadata(
                rows.groupBy(F.col(self.DAY).cast("string")).count(),
                "days in one increment",
            )
        )
        store = self.table.store
        existing = store.read(
            {
                name
                for name in store.head().parts
                if parse_partition_name(name)[self.DAY] in daily_counts
            }
        )
        if sum(daily_counts.values()) * FINGERPRINT_BYTES <= broadcast_limit(
            rows.sparkSession
        ):
            _, existing = split_by_broadcast_keys(existing, rows, [self.FINGERPRINT])
        return existing.select(self.FINGERPRINT)

"""Maintenance jobs for a curated lake. The loaders do not run these; they are scheduled separately."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemere.errors import UnusableSetting
from tidemere.jobs.lake_load import open_target
from tidemere.jobs.reconciliation import reconcile
from tidemere.operators.changelog import COMMITS_PER_COMPACTION
from tidemere.plans.settings import TableSettings
from tidemere.runtime import Result, run_in_parallel
from tidemere.sources.raw_zone import SourceTable
from tidemere.tables import (
    AppendTable,
    KeyedTable,
    Lake,
    MergeOnReadTable,
    NewestWinsTable,
    TableSpec,
)
from tidemere.tables.keyed import MAX_SMALL_FILES
from tidemere.tables.merge_on_read import LOG_FOLDER
from tidemere.tables.quarantine import QUARANTINE_FOLDER
from tidemere.tables.spec import NEWEST_WINS
from tidemere.tables.store import Commit, TableStore

LoadedTable = AppendTable | KeyedTable | MergeOnReadTable | NewestWinsTable


def open_table(lake: Lake, spec: TableSpec) -> LoadedTable:
    """Open a table written by the lake loader or a stream, using the table type recorded in its commits."""
    table_type = lake.kind_of(spec.database, spec.name)
    return (
        NewestWinsTable(lake, spec)
        if table_type == NEWEST_WINS
        else open_target(lake, spec, table_type)
    )


def sync_catalog(lake: Lake, settings: TableSettings) -> list[SourceTable]:
    """Register all stored tables and their views in the catalog, and return the tables. Reads only metadata.

    A load registers only the tables it modifies. Use this to populate a new catalog, such as another team's,
    or to restore missing entries.
    """

    def register_table(table: LoadedTable) -> bool:
        table.register()
        return True

    return list(_for_all_tables(lake, settings, register_table))


def compact_lake(
    lake: Lake, settings: TableSettings, threshold: int = COMMITS_PER_COMPACTION
) -> dict[SourceTable, int]:
    """Compact all merge-on-read and append-only tables with at least `threshold` pending commits.

    Returns the number of commits compacted per table. Safe to run concurrently with ingestion.
    """

    def compact_table(table: LoadedTable) -> int:
        pending = (
            table.pending()
            if isinstance(table, (AppendTable, MergeOnReadTable))
            else []
        )
        if len(pending) < max(threshold, 1):
            return 0
        if isinstance(table, AppendTable):
            return len(pending) if table.consolidate() else 0
        table.register()
        table.compact(pending[-1].number)
        return len(pending)

    return _for_all_tables(lake, settings, compact_table)


def rewrite_small_files(
    lake: Lake, settings: TableSettings, threshold: int = MAX_SMALL_FILES
) -> dict[SourceTable, list[str]]:
    """Rewrite partitions of keyed tables with at least `threshold` small files, and return those partitions.

    A merge that avoids shuffling existing rows adds a file to each affected partition. These files
    accumulate over many runs and degrade read performance.
    """

    def rewrite_partitions(table: LoadedTable) -> list[str]:
        base_table = table.base if isinstance(table, MergeOnReadTable) else table
        return (
            base_table.consolidate(threshold)
            if isinstance(base_table, KeyedTable)
            else []
        )

    return _for_all_tables(lake, settings, rewrite_partitions)


def restore_table(
    lake: Lake, settings: TableSettings, table: SourceTable, commit: int
) -> Commit:
    """Roll back a bad load by restoring the table to a retained commit.

    The loader's bookmark is not reset, so rolled-back files are not reloaded unless they are redelivered.
    """
    target = open_table(lake, settings.spec(table))
    if isinstance(target, MergeOnReadTable):
        raise UnusableSetting(
            f"{table} is a merge-on-read table, whose base can't be restored without its log"
        )
    restored = target.store.restore(commit)
    target.register()
    return restored


def reconcile_table(
    lake: Lake,
    settings: TableSettings,
    table: SourceTable,
    snapshot: DataFrame,
    *,
    complete: bool = False,
) -> DataFrame:
    """Reconcile a copy-on-write table with a snapshot of its source; see `reconcile`."""
    target = open_table(lake, settings.spec(table, snapshot.columns))
    if not isinstance(target, KeyedTable):
        raise UnusableSetting(f"{table} is no copy-on-write table with a primary key")
    return reconcile(target, snapshot, complete=complete)


def expired_folders(lake: Lake) -> list[str]:
    """List the table, log and quarantine folders not referenced by any retained commit. Nothing is deleted."""
    tables = [lake.root / database / name for database, name in lake.tables()]
    store_folders = (
        folder
        for table in tables
        for folder in (table, table / LOG_FOLDER, table / QUARANTINE_FOLDER)
    )
    return [
        path
        for folder in store_folders
        for path in TableStore(folder).expired_folders()
    ]


def _for_all_tables(
    lake: Lake, settings: TableSettings, func: Callable[[LoadedTable], Result]
) -> dict[SourceTable, Result]:
    """Apply `func` to all tables in parallel and return the results by table, omitting falsy (no-op) results."""
    tables = [SourceTable(*names) for names in lake.tables()]
    results = run_in_parallel(
        lake.root.spark,
        lambda table: func(open_table(lake, settings.spec(table))),
        tables,
    )
    return {table: result for table, result in zip(tables, results) if result}

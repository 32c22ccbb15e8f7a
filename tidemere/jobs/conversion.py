"""Migrate existing tables after their settings change. Run these jobs between loads.

Each table is migrated in a single commit, and an interrupted job can be safely rerun.
"""

from __future__ import annotations

from tidemere.errors import UnusableSetting
from tidemere.jobs.lake_load import get_bookmark_folder, open_target
from tidemere.plans.settings import TableSettings
from tidemere.runtime import run_in_parallel
from tidemere.sources.files import reading_listed
from tidemere.sources.raw_zone import SourceTable
from tidemere.streaming.increments import list_ingested_files
from tidemere.tables import AppendTable, KeyedTable, Lake, MergeOnReadTable
from tidemere.tables.spec import APPEND_ONLY, COPY_ON_WRITE, MERGE_ON_READ


def convert_lake(lake: Lake, settings: TableSettings) -> list[SourceTable]:
    """Convert every keyed table to the configured storage type and return the tables that changed.

    Current rows are unchanged and no raw files are read. The only rewrite is the compaction of pending log
    commits into the base table. New catalog entries are registered before the old ones are dropped.
    """

    def convert(table: SourceTable) -> bool:
        current_type = lake.kind_of(*table)
        if current_type not in (COPY_ON_WRITE, MERGE_ON_READ):
            return False
        spec = settings.spec(table)
        cow_table = KeyedTable(lake, spec)
        mor_table = MergeOnReadTable(lake, spec)
        source, target = (
            (cow_table, mor_table)
            if settings.storage_type == MERGE_ON_READ
            else (mor_table, cow_table)
        )
        if current_type != settings.storage_type:
            if not source.store.is_as_defined():
                raise UnusableSetting(
                    f"{table} isn't stored with the key, partition column and buckets of its setting"
                )
            if pending_commits := mor_table.pending():
                mor_table.compact(pending_commits[-1].number)
            with target.store.converting():
                target.store.amend()
        target.register()
        if source is mor_table:
            mor_table.realtime.drop()
        for store in (
            (mor_table.log, mor_table.store)
            if source is mor_table
            else (cow_table.store,)
        ):
            if store.entry.is_free_for(store.folder.path):
                store.entry.drop()
        return current_type != settings.storage_type

    tables = [SourceTable(*names) for names in lake.tables()]
    return [
        table
        for table, changed in zip(
            tables, run_in_parallel(lake.root.spark, convert, tables)
        )
        if changed
    ]


def rebuild_lake(lake: Lake, settings: TableSettings) -> list[SourceTable]:
    """Rebuild tables whose key, partitioning or bucketing settings changed, and return them.

    Append-only tables don't store the op column, so adding a key or changing the partition column reloads
    exactly the raw files already ingested, which must still exist. With a key, the latest change per key
    takes precedence. The next load resumes with the remaining files.
    A copy-on-write table is rewritten from its stored rows if only its bucketing changed.
    """

    def rebuild(table: SourceTable) -> bool:
        current_type = lake.kind_of(*table)
        target = open_target(lake, settings.spec(table), COPY_ON_WRITE)
        if (
            current_type not in (APPEND_ONLY, COPY_ON_WRITE)
            or target.store.is_as_defined()
        ):
            return False
        if current_type == APPEND_ONLY:
            _reload(lake, table, target)
        elif not (isinstance(target, KeyedTable) and target.rebucket()):
            raise UnusableSetting(
                f"{table} has a key; to change it or the partition column, load into a new folder"
            )
        return True

    tables = [SourceTable(*names) for names in lake.tables()]
    rebuilt = [
        table
        for table, changed in zip(
            tables, run_in_parallel(lake.root.spark, rebuild, tables)
        )
        if changed
    ]
    if settings.storage_type == MERGE_ON_READ:
        convert_lake(lake, settings)
    return rebuilt


def _reload(lake: Lake, table: SourceTable, target: AppendTable | KeyedTable) -> None:
    store = target.store
    files = list_ingested_files(get_bookmark_folder(lake, table), store.head().marks)
    with reading_listed(lake.root.spark, files) as changes_df, store.converting():
        if changes_df is None or changes_df.count() != store.read().count():
            raise UnusableSetting(
                f"{table} doesn't hold just the rows of the raw files that it has taken in"
            )
        if isinstance(target, AppendTable):
            target.overwrite(changes_df)
            return
        with target.rejected.renewing():
            if not target.bulk_load(changes_df, clean=True):
                store.write(target.spec.stored_rows(changes_df).limit(0))

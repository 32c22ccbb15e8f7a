"""Lake loader: load each changed source table from the raw zone into its curated table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemere.errors import UnusableSetting
from tidemere.jobs.adoption import adopt_catalog_table
from tidemere.operators.merge import UPSERT_THEN_DELETE
from tidemere.plans.load_plan import APPEND, INCREMENTAL, INITIAL
from tidemere.plans.settings import TableSettings, parse_storage_type
from tidemere.runtime import run_in_parallel
from tidemere.sources.raw_zone import RawZone, SourceTable
from tidemere.storage import Folder
from tidemere.streaming.increments import process_new_files
from tidemere.tables import (
    AppendTable,
    Catalog,
    KeyedTable,
    Lake,
    Mark,
    MergeOnReadTable,
    TableSpec,
)
from tidemere.tables.spec import COPY_ON_WRITE, MERGE_ON_READ
from tidemere.tables.store import Commit

log = logging.getLogger(__name__)

_BOOKMARKS_FOLDER = ".bookmarks"


class TableLoadResult(NamedTuple):
    """Result of loading one batch of new files into a table. `commit` is None if there was nothing to write."""

    table: SourceTable
    mode: str
    commit: int | None


def load_lake(
    raw: Folder,
    curated: Folder,
    settings: TableSettings,
    storage_type: str | None = None,
    *,
    catalog: Catalog | None = None,
    only: Iterable[SourceTable] | None = None,
    on_loaded: Callable[[TableLoadResult], None] | None = None,
) -> list[TableLoadResult]:
    """Load raw files not yet processed by a completed run into `curated/<schema>/<table>`.

    Tables without a primary key are append-only. A keyed table that is not in the catalog is bulk
    loaded. Otherwise, the batch's upserts are applied before its deletes, using copy-on-write or,
    for storage type 'MoR', the table's change log. A plain Parquet table already registered at the
    target location is adopted along with its data.

    Tables load in parallel with separate bookmarks, so a failure affects only that table and is
    raised at the end. A run can be safely interrupted at any point and restarted.

    Args:
        storage_type: Overrides the storage type in the settings. If an existing table uses the other type,
            the whole run fails before reading any raw file; see `convert_lake`.
        only: Restrict the load to these tables.
        on_loaded: Called after a table is written, before its bookmark advances.
    """
    zone = RawZone(raw)
    lake = Lake(curated, catalog or Catalog(raw.spark))
    storage_type = parse_storage_type(storage_type or settings.storage_type)
    tables = list(zone.tables() if only is None else only)
    _require_storage_type(lake, tables, storage_type)

    def load_table(table: SourceTable) -> list[TableLoadResult]:
        results = []

        def load_batch(changes: DataFrame, mark: Mark) -> None:
            mode, commit = _write(
                lake, settings.spec(table, changes.columns), storage_type, changes, mark
            )
            results.append(
                TableLoadResult(table, mode, commit.number if commit else None)
            )
            log.info("%s: %s load, commit %s", *results[-1])
            if on_loaded:
                on_loaded(results[-1])

        process_new_files(
            zone.folder(table), get_bookmark_folder(lake, table), load_batch
        )
        return results

    results_per_table = run_in_parallel(raw.spark, load_table, tables)
    return [result for results in results_per_table for result in results]


def get_bookmark_folder(lake: Lake, table: SourceTable) -> Folder:
    """Return the checkpoint folder that tracks which of a table's raw files have been processed."""
    return lake.root / _BOOKMARKS_FOLDER / table.schema_name / table.table_name


def open_target(
    lake: Lake, spec: TableSpec, storage_type: str
) -> AppendTable | KeyedTable | MergeOnReadTable:
    """Open the target table, choosing the table type from the spec and storage type."""
    if not spec.keys:
        return AppendTable(lake, spec)
    return (
        MergeOnReadTable(lake, spec)
        if storage_type == MERGE_ON_READ
        else KeyedTable(lake, spec)
    )


def _require_storage_type(
    lake: Lake, tables: list[SourceTable], storage_type: str
) -> None:
    other_type = COPY_ON_WRITE if storage_type == MERGE_ON_READ else MERGE_ON_READ
    table_types = run_in_parallel(
        lake.root.spark, lambda table: lake.kind_of(*table), tables
    )
    if mismatched := [
        str(table)
        for table, table_type in zip(tables, table_types)
        if table_type == other_type
    ]:
        raise UnusableSetting(
            f"the storage type is {storage_type}, but {', '.join(mismatched)} must first be converted"
        )


def _write(
    lake: Lake, spec: TableSpec, storage_type: str, changes: DataFrame, mark: Mark
) -> tuple[str, Commit | None]:
    target = open_target(lake, spec, storage_type)
    adopt_catalog_table(target.store, spec)
    if isinstance(target, AppendTable):
        return APPEND, target.append(changes, mark)
    if not target.exists():
        return INITIAL, target.bulk_load(changes, mark)
    if isinstance(target, MergeOnReadTable):
        return INCREMENTAL, target.log_changes(changes, mark)
    return INCREMENTAL, target.merge(changes, UPSERT_THEN_DELETE, mark)

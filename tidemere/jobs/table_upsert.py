"""Single-table upsert job: maintain the current state of a raw catalog table in the processed layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemere.errors import UnusableSetting
from tidemere.jobs.crawler import get_lines_table_entry
from tidemere.plans.job_specs import JobSpec, disambiguate_targets
from tidemere.runtime import run_in_parallel, materialize
from tidemere.sources.files import KEEP_OLD_FILES
from tidemere.storage import Folder
from tidemere.streaming.increments import with_cached_batch, run_stream
from tidemere.tables import Catalog, KeyedTable, Lake, Mark
from tidemere.tables.catalog import CatalogEntry

log = logging.getLogger(__name__)


class JobOutcome(NamedTuple):
    """Result of a job: the target table on success, or the error message on failure."""

    job: JobSpec
    target: KeyedTable | None
    error: str | None


def upsert_table(
    job: JobSpec,
    target_folder: Folder,
    *,
    catalog: Catalog | None = None,
    bookmark: bool = False,
    on_merged: Callable[[KeyedTable], None] | None = None,
) -> KeyedTable:
    """Merge a raw table into `target_folder/<datasource>/<database>/<table>`, including deletes.

    If the job sets `key_buckets` (0 disables bucketing), an existing target is rebucketed first.

    Args:
        bookmark: Merge only files not yet processed by a completed run. By default the entire raw table
            is merged, which is idempotent.
        on_merged: Called after the target is written, before the bookmark advances.
    """
    catalog = catalog or Catalog(target_folder.spark)
    spec = job.table_spec()
    source = catalog.entry(job.source_database, job.source_table)
    if not source.exists():
        raise UnusableSetting(
            f"job {job.name} reads {source}, which the catalog doesn't list"
        )
    target = KeyedTable(
        Lake(target_folder / job.datasource, catalog), spec, job.target_entry
    )

    def merge_batch(changes: DataFrame, mark: Mark | None = None) -> None:
        target.merge(changes, mark=mark)
        if on_merged:
            on_merged(target)

    if job.key_buckets is not None:
        target.rebucket()
    if bookmark:
        backing_table, parse = _resolve_stream_source(source)
        stream_df = catalog.spark.readStream.options(**KEEP_OLD_FILES).table(
            str(backing_table)
        )
        run_stream(
            parse(stream_df),
            target.store.folder / "_bookmark",
            with_cached_batch(merge_batch),
        )
    else:
        catalog.spark.catalog.refreshTable(str(_resolve_stream_source(source)[0]))
        with target.rejected.renewing():
            merge_batch(
                materialize(source.read(), "parsed")
                if job.parse_once
                else source.read()
            )
    return target


def _resolve_stream_source(
    source: CatalogEntry,
) -> tuple[CatalogEntry, Callable[[DataFrame], DataFrame]]:
    """Return the file-based table backing `source` and a function that parses its rows into the source schema.

    A crawled JSON table is a view over a text table, and Spark cannot stream or refresh through a view.
    """
    lines_table = get_lines_table_entry(source)
    query = source.describe().get("view_text", "")
    if str(lines_table) not in query:
        return source, lambda df: df
    template = (
        query.replace("{", "{{").replace("}", "}}").replace(str(lines_table), "{lines}")
    )
    return lines_table, lambda df: df.sparkSession.sql(
        template, lines=df.select("*", "_metadata")
    )


def upsert_tables(
    jobs: Iterable[JobSpec],
    target_folder: Folder,
    *,
    catalog: Catalog | None = None,
    bookmark: bool = False,
) -> list[JobOutcome]:
    """Run upsert jobs in parallel. A failed job is reported without stopping the others.

    A table supports only one key and one writer, so jobs with the same target are assigned separate targets.
    """

    def run_job(job: JobSpec) -> JobOutcome:
        try:
            target = upsert_table(
                job, target_folder, catalog=catalog, bookmark=bookmark
            )
        except Exception as error:
            log.exception("job %s failed", job.name)
            return JobOutcome(job, None, f"{type(error).__name__}: {error}")
        log.info("job %s wrote %s", job.name, job.target_path)
        return JobOutcome(job, target, None)

    return run_in_parallel(target_folder.spark, run_job, disambiguate_targets(jobs))

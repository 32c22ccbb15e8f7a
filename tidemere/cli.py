"""Start the jobs from a shell or a scheduler. Cluster and catalog come from the Spark configuration."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemere.errors import LakeError, UnusableSetting
from tidemere.functions import json
from tidemere.functions.envelope import CHANGE_ID, OP, SOURCE_TABLE
from tidemere.jobs import upkeep
from tidemere.jobs.conversion import convert_lake, rebuild_lake
from tidemere.jobs.crawler import JsonCrawler
from tidemere.jobs.lake_load import load_lake
from tidemere.jobs.source_crawler import crawl_source
from tidemere.jobs.table_upsert import upsert_table, upsert_tables
from tidemere.jobs.validation import validate_zone
from tidemere.operators.changelog import COMMITS_PER_COMPACTION
from tidemere.operators.discovery import FILES_PER_FOLDER
from tidemere.plans.job_specs import JobSpec, load_job_specs
from tidemere.plans.load_plan import plan_loads
from tidemere.plans.settings import TableSettings
from tidemere.runtime import collect_metadata, scratch_scope
from tidemere.sources.files import read_files, stream_files
from tidemere.sources.json_lines import JsonSchema
from tidemere.sources.raw_zone import RawZone, SourceTable
from tidemere.storage import Folder
from tidemere.streaming.increments import with_cached_batch, run_stream
from tidemere.streaming.sinks import merge_by_table
from tidemere.tables import Catalog, Lake

# An increment is kept on the executors while it is merged, so a backlog is taken in parts of this size.
_INCREMENT_BYTES = 256 * 2**30

_REQUIRED_ARGUMENTS = {
    "raw": "folder with the raw Parquet files, as schema/table/...",
    "curated": "folder that holds the tables, as database/table",
    "settings": "Parquet or JSON lines with setting_name and setting_value",
    "jobs": "Parquet or JSON lines with one row per job",
    "target": "folder of the processed layer",
    "datasource": "first level below the target folder",
    "database": "name of the database",
    "table": "name of the table",
    "primary-key": "key columns, separated by commas",
    "ranking": "column whose greatest value marks a key's latest row",
    "folder": "folder to read",
    "state": "folder in which the job remembers its progress",
    "schema": "columns of the feed, such as 'op string, id bigint'",
    "report": "folder for the problems found and the rows without a key",
}


class Commands:
    """One method per command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.catalog = Catalog(spark, args.database_prefix, in_place=args.sync_in_place)

    def plan_load(self) -> None:
        """Show how load-lake would treat each source table in the raw zone."""
        zone = RawZone(self._existing("raw"))
        listed = self.catalog.listing({table.schema_name for table in zone.tables()})
        changes = zone.read_all(", ".join(f"{name} string" for name in SOURCE_TABLE))
        storage_type = self.args.storage_type or self._settings().storage_type
        plan = plan_loads(
            changes, self._configuration("settings"), listed, [storage_type]
        )
        for row in sorted(collect_metadata(plan, "tables")):
            print(
                f"{row.schema_name}.{row.table_name}: {row.load_mode}, {row.n_rows} raw rows"
            )

    def validate(self) -> None:
        """Report the raw rows that a load would reject, ignore or misplace."""
        counts = validate_zone(
            RawZone(self._existing("raw")), self._settings(), self._folder("report")
        )
        for (table, problem), n_changes in sorted(counts.items()):
            print(f"{table}: {n_changes} x {problem}")

    def load_lake(self) -> None:
        """Load the new files of every source table in the raw zone."""
        raw = self._existing("raw")
        curated = self._folder("curated")
        for load in load_lake(
            raw, curated, self._settings(), self.args.storage_type, catalog=self.catalog
        ):
            outcome = "no change" if load.commit is None else f"commit {load.commit}"
            print(f"{load.table}: {load.mode} load, {outcome}")

    def convert(self) -> None:
        """Give the keyed tables the storage type that the settings now name."""
        settings = self._settings()
        for table in convert_lake(self._lake(), settings):
            print(f"{table}: converted to {settings.storage_type}")

    def rebuild(self) -> None:
        """Rebuild the tables whose setting has gained a key, a partition column or other buckets."""
        for table in rebuild_lake(self._lake(), self._settings()):
            print(f"{table}: rebuilt")

    def stream_merge(self) -> None:
        """Keep the keyed tables of one feed current, whatever the order in which its files arrive."""
        feed = stream_files(
            self._existing("folder"), self.args.schema, max_bytes=self.args.max_bytes
        )
        sink = with_cached_batch(
            merge_by_table(
                Lake(self._folder("curated"), self.catalog), self._settings()
            )
        )
        print(
            f"{run_stream(feed, self._folder('state'), sink, self.args.every)} increments"
        )

    def compact(self) -> None:
        """Fold the logs, consolidate the append-only tables and rewrite the small files that are due."""
        lake, settings = self._lake(), self._settings()
        for table, folded in upkeep.compact_lake(
            lake, settings, self.args.threshold
        ).items():
            print(f"{table}: folded {folded} commits")
        for table, partitions in upkeep.rewrite_small_files(lake, settings).items():
            print(f"{table}: rewrote {len(partitions)} partitions")

    def reconcile(self) -> None:
        """Correct a table where it disagrees with a reload of its source."""
        table = SourceTable(self.args.database, self.args.table)
        reload = read_files(self.spark, [self._existing("folder")])
        corrections = upkeep.reconcile_table(
            self._lake(), self._settings(), table, reload, complete=self.args.complete
        )
        for op, n_rows in sorted(
            collect_metadata(corrections.groupBy(OP).count(), "ops")
        ):
            print(f"{table}: {n_rows} x {op}")

    def restore(self) -> None:
        """Give a table the content of one of its retained commits again."""
        table = SourceTable(self.args.database, self.args.table)
        commit = upkeep.restore_table(
            self._lake(), self._settings(), table, self.args.commit
        )
        print(f"{table}: commit {commit.number}")

    def sync_catalog(self) -> None:
        """List every stored table in the catalog, whether or not it has changed."""
        for table in upkeep.sync_catalog(self._lake(), self._settings()):
            print(f"{table}: listed")

    def expired(self) -> None:
        """List the folders that no retained commit needs. Nothing is removed."""
        for path in upkeep.expired_folders(self._lake()):
            print(path)

    def upsert_table(self) -> None:
        """Keep the current state of one raw catalog table."""
        args = self.args
        job = JobSpec(
            name=args.table,
            source_database=args.database,
            source_table=args.table,
            datasource=args.datasource,
            primary_key=args.primary_key,
            ranking=args.ranking,
            tie_break=args.tie_break,
            key_buckets=args.key_buckets,
            parallelism=args.parallelism,
        )
        target = upsert_table(
            job, self._folder("target"), catalog=self.catalog, bookmark=args.bookmark
        )
        print(f"{target.entry}: {target.store.folder}")

    def upsert_tables(self) -> None:
        """Run upsert-table for every entry of the job metadata."""
        jobs = load_job_specs(self._configuration("jobs"))
        outcomes = upsert_tables(
            jobs,
            self._folder("target"),
            catalog=self.catalog,
            bookmark=self.args.bookmark,
        )
        for job, _, error in outcomes:
            print(f"{job.name}: {error or job.target_path}")
        if failed := [job.name for job, _, error in outcomes if error]:
            raise LakeError(f"these jobs failed: {', '.join(failed)}")

    def crawl_table(self) -> None:
        """Discover the columns of one JSON table and register it."""
        entry = self.catalog.entry(self.args.database, self.args.table)
        declared = JsonSchema.declare(dict(self.args.member))
        crawler = JsonCrawler(
            entry, self._existing("folder"), self._folder("state"), declared
        )
        crawler.crawl(
            self.args.files_per_folder or None,
            new_folders_only=self.args.new_folders_only,
        )
        entry.read().printSchema()

    def crawl_source(self) -> None:
        """Find and register all Parquet and JSON tables below a folder."""
        options = {
            "per_folder": self.args.files_per_folder,
            "table_depth": self.args.depth,
        }
        found = crawl_source(
            self._existing("folder"),
            self.args.database,
            catalog=self.catalog,
            **options,
        )
        for row in collect_metadata(found, "tables"):
            print(
                f"{row.table_name}: {row.file_format}, {row.n_columns} columns, {row.n_partitions} partitions"
            )

    def _folder(self, argument: str) -> Folder:
        return Folder.at(self.spark, getattr(self.args, argument))

    def _existing(self, argument: str) -> Folder:
        """A folder to read. A mistyped one must not pass for one with nothing to do."""
        folder = self._folder(argument)
        if not folder.exists():
            raise UnusableSetting(f"--{argument} names {folder}, which doesn't exist")
        return folder

    def _lake(self) -> Lake:
        return Lake(self._existing("curated"), self.catalog)

    def _settings(self) -> TableSettings:
        return TableSettings.load(self._configuration("settings"))

    def _configuration(self, argument: str) -> DataFrame:
        path = getattr(self.args, argument)
        reader = self.spark.read
        return (
            reader.json(path, mode="FAILFAST")
            if path.endswith((".json", ".jsonl"))
            else reader.parquet(path)
        )


def _member(argument: str) -> tuple[str, str]:
    path, _, kind = argument.rpartition("=")
    if not path or kind not in json.COLUMN_KINDS:
        raise argparse.ArgumentTypeError(
            f"expected member=kind, with one of {', '.join(json.COLUMN_KINDS)}"
        )
    return path, kind


def build_parser() -> argparse.ArgumentParser:
    """One sub-command for each public method of `Commands`."""
    parser = argparse.ArgumentParser(prog="tidemere", description=__doc__)
    parser.add_argument(
        "--database-prefix", default="", help="put this before every database name"
    )
    parser.add_argument(
        "--sync-in-place",
        action="store_true",
        help="alter catalog partitions one by one",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable[[Commands], None], *required: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for argument in required:
            command.add_argument(
                f"--{argument}", required=True, help=_REQUIRED_ARGUMENTS[argument]
            )
        return command

    add(Commands.validate, "raw", "settings", "report")
    for load in (
        add(Commands.plan_load, "raw", "settings"),
        add(Commands.load_lake, "raw", "curated", "settings"),
    ):
        load.add_argument(
            "--storage-type",
            help="overrides the settings: MoR logs changes, anything else rewrites",
        )

    stream = add(
        Commands.stream_merge, "folder", "schema", "curated", "settings", "state"
    )
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--max-bytes",
        type=int,
        default=_INCREMENT_BYTES,
        help="limit on the files of one increment",
    )

    compact = add(Commands.compact, "curated", "settings")
    compact.add_argument(
        "--threshold",
        type=int,
        default=COMMITS_PER_COMPACTION,
        help="commits that make it due",
    )
    restore = add(Commands.restore, "curated", "settings", "database", "table")
    restore.add_argument(
        "--commit", type=int, required=True, help="as printed by load-lake"
    )
    reconcile = add(
        Commands.reconcile, "curated", "settings", "database", "table", "folder"
    )
    reconcile.add_argument(
        "--complete",
        action="store_true",
        help="delete the stored keys that the reload lacks",
    )
    for upkeep_job in (Commands.convert, Commands.rebuild, Commands.sync_catalog):
        add(upkeep_job, "curated", "settings")
    add(Commands.expired, "curated")

    one = add(
        Commands.upsert_table,
        "target",
        "datasource",
        "database",
        "table",
        "primary-key",
        "ranking",
    )
    one.add_argument(
        "--tie-break",
        default=CHANGE_ID,
        help="columns that decide between equal ranks, with commas",
    )
    one.add_argument(
        "--key-buckets",
        type=int,
        help="spread the table over buckets and rewrite only touched ones",
    )
    one.add_argument("--parallelism", type=int, help="fixed number of writing tasks")
    for upsert in (one, add(Commands.upsert_tables, "target", "jobs")):
        upsert.add_argument(
            "--bookmark",
            action="store_true",
            help="read only files that no finished run has read",
        )

    table = add(Commands.crawl_table, "folder", "state", "database", "table")
    table.add_argument(
        "--new-folders-only",
        action="store_true",
        help="skip folders that an earlier crawl saw",
    )
    table.add_argument(
        "--member",
        type=_member,
        action="append",
        default=[],
        help="fix a kind, as in ts=bigint",
    )
    source = add(Commands.crawl_source, "folder", "database")
    source.add_argument(
        "--depth", type=int, help="how many levels below the folder all tables lie"
    )
    for crawl in (table, source):
        crawl.add_argument(
            "--files-per-folder",
            type=int,
            default=FILES_PER_FOLDER,
            help="size of the sample",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if it was refused for a reason that `LakeError` describes."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"tidemere {args.command}").getOrCreate()
    try:
        with scratch_scope():
            args.run(Commands(spark, args))
    except LakeError as error:
        print(f"tidemere: {error}", file=sys.stderr)
        return 1
    return 0

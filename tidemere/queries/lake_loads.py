"""Queries that run the lake loader end to end and exercise each of its load strategies."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.errors import LakeError
from tidemere.functions.envelope import SOURCE_TABLE
from tidemere.functions.partitions import partition_label
from tidemere.jobs.conversion import rebuild_lake
from tidemere.jobs.lake_load import TableLoadResult, load_lake
from tidemere.operators.merge import UPSERT_THEN_DELETE
from tidemere.plans.settings import TableSettings
from tidemere.queries.film_service import (
    ACCOUNT_COLUMNS,
    ACCOUNTS_BY_MARKET,
    RATING_KEY,
    SCHEMAS,
)
from tidemere.queries.workspace import (
    InjectedFailure,
    Workspace,
    deliveries,
    with_source_table_columns,
    union_with_schema,
    stop_now,
)
from tidemere.runtime import (
    collect_metadata,
    run_in_parallel,
    meanwhile,
    create_small_df,
)
from tidemere.sources.files import read_files
from tidemere.sources.raw_zone import SourceTable
from tidemere.streaming.sinks import append_by_table
from tidemere.tables import AppendTable, KeyedTable, Mark, TableSpec
from tidemere.tables.catalog import UNTOUCHED
from tidemere.tables.loads import LOAD_NO
from tidemere.tables.spec import COPY_ON_WRITE, MERGE_ON_READ

_ACCOUNT_TABLE = SourceTable("members", "account")
_CHANGE_SCHEMA = "change_id bigint, update_ts_dms timestamp_ntz"
_PLAY_PARTITION_SCHEMA = "schema_name string, table_name string, play_date date"
_RATING_SCHEMA = (
    "schema_name string, rating_id bigint, change_id bigint, update_ts_dms timestamp_ntz, "
    "account_id bigint, film_id bigint, stars double, review string"
)


class LoaderWorkspace(Workspace):
    """A workspace configured to run the lake loader."""

    def __init__(
        self, spark: SparkSession, data_dir: str, storage_type: str = COPY_ON_WRITE
    ) -> None:
        super().__init__(spark, data_dir)
        self.settings = replace(self.data.settings(), storage_type=storage_type)

    def store_accounts(self) -> None:
        """Seed the lake with the existing accounts, using the table's configured layout."""
        spec = self.settings.spec(_ACCOUNT_TABLE)
        if spec.keys:
            self.stored_accounts(spec)
        else:
            AppendTable(self.lake, spec).append(self.data.table("account_stored"))
        self.raw.folder(_ACCOUNT_TABLE).create()

    def run(self, **options) -> list[TableLoadResult]:
        return load_lake(
            self.raw.root,
            self.lake.root,
            self.settings,
            catalog=self.catalog,
            **options,
        )

    def read_targets(self, suffix: str = "") -> dict[SourceTable, DataFrame]:
        """Read the catalog table `<table_name><suffix>` for each source table, if it exists."""
        tables = self.raw.tables()
        entries = {
            table: self.catalog.entry(table.schema_name, table.table_name + suffix)
            for table in tables
        }
        return {
            table: with_source_table_columns(table, entry.read())
            for table, entry in entries.items()
            if entry.exists()
        }


def lake_load_copy_on_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the lake loader in copy-on-write mode three times: after batch 1, batch 12 and the final batch.

    The lake is seeded with only the existing accounts. Depending on its settings and the catalog, each source
    table is appended to, bulk loaded, or rewritten with its upserts and deletes applied. Returns every
    stored row across all tables, with its partition label.
    """
    loader = LoaderWorkspace(spark, sf_dir)
    arrivals = deliveries(loader.raw, loader.data.feeds(), last_batches=[1, 12])
    with meanwhile(spark, loader.store_accounts):
        next(arrivals)
    loader.run()
    for _ in arrivals:
        loader.run()

    labelled_dfs = (
        df.withColumn(
            "partition_path", partition_label(loader.settings.spec(table).partition_by)
        )
        for table, df in loader.read_targets().items()
    )
    return union_with_schema(
        spark,
        labelled_dfs,
        f"schema_name string, table_name string, {_CHANGE_SCHEMA}, partition_path string",
    )


def lake_load_merge_on_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the lake loader three times on an empty lake, writing delta logs instead of rewriting tables.

    Merge-on-read suits batches that arrive too often to rewrite a table for each. Returns the rows of every
    catalog entry: a keyed table's initial load as `<table>_ro` and its current state as `<table>_rt`, and an
    append-only table under its own name.
    """
    loader = LoaderWorkspace(spark, sf_dir, MERGE_ON_READ)
    for _ in deliveries(loader.raw, loader.data.feeds(), last_batches=[1, 12]):
        loader.run()

    view_dfs = (
        df.withColumn("view_name", F.lit(table.table_name + suffix))
        for suffix in ("", "_ro", "_rt")
        for table, df in loader.read_targets(suffix).items()
        if bool(suffix) == bool(loader.settings.spec(table).keys)
    )
    return union_with_schema(
        spark, view_dfs, f"schema_name string, view_name string, {_CHANGE_SCHEMA}"
    )


def lake_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject a failure into the loader's second run and restart it, to show that no rows are lost or duplicated.

    At the point of failure, one keyed and one append-only table are written but not yet bookmarked, and the
    other tables are untouched. Returns the final number of stored copies of each change.
    """
    loader = LoaderWorkspace(spark, sf_dir)
    arrivals = deliveries(loader.raw, loader.data.feeds(), last_batches=[0])
    next(arrivals)
    loader.run()

    next(arrivals)
    tables_to_interrupt = {
        bool(loader.settings.spec(table).keys): table for table in loader.raw.tables()
    }
    with suppress(InjectedFailure):
        loader.run(only=tables_to_interrupt.values(), on_loaded=stop_now)
    loader.run()
    if unexpected_loads := loader.run():
        raise LakeError(f"a run without new files loaded {unexpected_loads}")

    stored_df = union_with_schema(
        spark,
        loader.read_targets().values(),
        "schema_name string, table_name string, change_id bigint",
    )
    return stored_df.groupBy(stored_df.columns).agg(F.count("*").alias("n_copies"))


def lake_rebuild_changed_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load batches up to 12 without table settings, rebuild the newly configured tables, then load the rest.

    Unconfigured tables are append-only, so they retain delete records and superseded rows. Returns every stored
    row across all tables, with its partition label and whether its table was rebuilt.
    """
    loader = LoaderWorkspace(spark, sf_dir)
    settings, loader.settings = loader.settings, TableSettings({})
    arrivals = deliveries(loader.raw, loader.data.feeds(), last_batches=[12])
    next(arrivals)
    loader.run()

    loader.settings = settings
    rebuilt_tables = rebuild_lake(loader.lake, settings)
    if unexpected_rebuilds := rebuild_lake(loader.lake, settings):
        raise LakeError(f"a second rebuild rewrote {unexpected_rebuilds}")
    next(arrivals)
    loader.run()

    labelled_dfs = (
        df.withColumns(
            {
                "partition_path": partition_label(settings.spec(table).partition_by),
                "rebuilt": F.lit(table in rebuilt_tables),
            }
        )
        for table, df in loader.read_targets().items()
    )
    output_schema = "schema_name string, table_name string, change_id bigint, partition_path string, rebuilt boolean"
    return union_with_schema(spark, labelled_dfs, output_schema)


def _load_ratings(spark: SparkSession, data_dir: str, *, clean: bool) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    sources = workspace.raw.land(workspace.data.table("rating_changes"))

    def load_database(database: str) -> KeyedTable:
        target = KeyedTable(workspace.lake, TableSpec(database, "rating", RATING_KEY))
        folders = [
            workspace.raw.folder(source)
            for source in sources
            if source.schema_name == database
        ]
        target.bulk_load(
            read_files(spark, folders, SCHEMAS["rating_changes"]), clean=clean
        )
        return target

    targets = run_in_parallel(
        spark, load_database, {source.schema_name for source in sources}
    )
    return union_with_schema(
        spark, (target.read() for target in targets if target.exists()), _RATING_SCHEMA
    )


def initial_load_unpartitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial bulk load of each source database's ratings, without a shuffle.

    The input is assumed to be clean, so delete records and duplicates are stored as is; only rows with a null
    key are rejected. Returns the stored rows.
    """
    return _load_ratings(spark, sf_dir, clean=False)


def initial_load_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial load of each source database's ratings, keeping the latest row per non-deleted rating.

    Use this when changes accumulated after the full load but before the table was created. Rating IDs are
    unique only within a database. Returns the stored rows.
    """
    return _load_ratings(spark, sf_dir, clean=True)


def initial_load_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk load the account feed into one partition per market, regardless of skew or special characters.

    Nulls, empty strings, values that differ only by case and values with slashes all get distinct partitions.
    Returns every stored row with its partition label.
    """
    workspace = Workspace(spark, sf_dir)
    changes_df = workspace.data.table("account_changes")
    workspace.raw.land(changes_df)
    target = KeyedTable(workspace.lake, ACCOUNTS_BY_MARKET)
    loaded = target.bulk_load(workspace.raw.read_all(changes_df.schema))
    stored_df = (
        target.read() if loaded else workspace.data.timed("account_changes").limit(0)
    )
    return stored_df.select(
        *ACCOUNT_COLUMNS, partition_label("market").alias("partition_path")
    )


def incremental_load_unpartitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the account feed to the stored accounts as the lake loader does: all upserts, then all deletes.

    Rows with a null op are ignored, and an account that is deleted and then reinserted stays deleted.
    Returns the remaining accounts.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = workspace.stored_accounts()
    accounts.merge(workspace.data.table("account_changes"), UPSERT_THEN_DELETE)
    return accounts.read().select(*ACCOUNT_COLUMNS, "email")


def incremental_load_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all upserts and then all deletes within each market, rewriting only the affected partitions.

    Keys are unique only within a partition, so an account that changes market also keeps its row in the old
    one. Returns the remaining rows with their partition labels.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = workspace.stored_accounts(ACCOUNTS_BY_MARKET)
    accounts.merge(workspace.data.table("account_changes"), UPSERT_THEN_DELETE)
    return accounts.read().select(
        *ACCOUNT_COLUMNS, partition_label("market").alias("partition_path")
    )


def catalog_sync_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the account feed partitioned by market, and report the catalog sync action for each partition.

    Readers locate files through the catalog, so it must list exactly the non-empty partitions. Returns each
    market's account count before and after, and whether its partition was added, refreshed, dropped or
    untouched.
    """
    workspace = Workspace(spark, sf_dir, sync_in_place=True)
    accounts = workspace.stored_accounts(ACCOUNTS_BY_MARKET)
    before_df = accounts.store.read()
    if not accounts.merge(workspace.data.table("account_changes"), UPSERT_THEN_DELETE):
        accounts.store.sync()
    sync_actions_df = create_small_df(
        spark,
        list(accounts.store.last_sync.items()),
        "partition string, sync_action string",
    )
    if set(accounts.store.sync().values()) - {UNTOUCHED}:
        raise LakeError("a second sync changed the catalog")

    combined_df = before_df.select("market", F.lit(False).alias("after")).union(
        accounts.read().select("market", F.lit(True))
    )
    return (
        combined_df.groupBy("market")
        .agg(
            F.count_if(~F.col("after")).alias("n_before"),
            F.count_if("after").alias("n_after"),
        )
        .withColumn("partition", accounts.store.partition_name(before_df.schema))
        .join(sync_actions_df, "partition", "left")
        .drop("partition")
    )


def catalog_read_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the account feed partitioned by market, then filter the catalog table by market to show partition pruning.

    Returns each market's account count, total balance, latest change ID and number of partitions scanned.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = workspace.stored_accounts(ACCOUNTS_BY_MARKET)
    accounts.merge(workspace.data.table("account_changes"), UPSERT_THEN_DELETE)

    def get_market_stats(market: str | None) -> tuple:
        market_df = accounts.read().filter(F.col("market").eqNullSafe(market))
        totals = market_df.agg(
            F.count("*"), F.zeroifnull(F.sum("balance_cents")), F.max("change_id")
        ).first()
        return (
            market,
            *totals,
            len({file.rpartition("/")[0] for file in market_df.inputFiles()}),
        )

    all_markets_df = (
        workspace.data.table("account_stored")
        .select("market")
        .union(workspace.data.table("account_changes")[["market"]])
    )
    markets = [
        row.market for row in collect_metadata(all_markets_df.distinct(), "partitions")
    ]
    output_schema = "market string, n_rows bigint, balance_cents bigint, last_change_id bigint, n_partitions_opened int"
    return create_small_df(
        spark, run_in_parallel(spark, get_market_stats, markets), output_schema
    )


def _append_plays_in_two_runs(workspace: Workspace) -> dict[SourceTable, AppendTable]:
    plays_df = workspace.data.table("play_changes")
    append_sink = append_by_table(workspace.lake, partition_by="play_date")
    for run_no, batch_df in enumerate(
        [plays_df.filter("batch_no <= 12"), plays_df.filter("batch_no > 12")]
    ):
        append_sink(batch_df, Mark("plays", run_no))
    return {
        table: AppendTable(workspace.lake, TableSpec(*table, partition_by="play_date"))
        for table in append_sink.tables()
    }


def append_load_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the plays, which have no primary key, in two runs to tables partitioned by play date.

    Every row is kept, and late-arriving rows are added to their date partition without a rewrite. Returns the
    row count, distinct change count, seconds played and latest source timestamp per table and date.
    """
    targets = _append_plays_in_two_runs(Workspace(spark, sf_dir))
    stored_df = union_with_schema(
        spark,
        (
            with_source_table_columns(table, target.read())
            for table, target in targets.items()
        ),
        f"{_PLAY_PARTITION_SCHEMA}, change_id bigint, seconds_played int, update_ts_dms timestamp_ntz",
    )
    return stored_df.groupBy(*SOURCE_TABLE, "play_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("change_id").alias("n_changes"),
        F.zeroifnull(F.sum("seconds_played")).alias("seconds_played"),
        F.max("update_ts_dms").alias("last_update"),
    )


def append_table_consolidation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the plays in two runs, then consolidate each table's loads into one.

    Returns the row count and catalog partition count per table and date, before and after consolidation.
    """
    targets = _append_plays_in_two_runs(Workspace(spark, sf_dir))

    def consolidate(table: SourceTable) -> DataFrame:
        before_df = targets[table].store.read().withColumn("after", F.lit(False))
        targets[table].consolidate()
        return with_source_table_columns(
            table,
            before_df.unionByName(
                targets[table].store.read().withColumn("after", F.lit(True))
            ),
        )

    combined_df = union_with_schema(
        spark,
        run_in_parallel(spark, consolidate, targets),
        f"{_PLAY_PARTITION_SCHEMA}, {LOAD_NO} int, after boolean",
    )
    is_after, n_rows = F.col("after"), F.col("count")
    return (
        combined_df.groupBy(combined_df.columns)
        .count()
        .groupBy(*SOURCE_TABLE, "play_date")
        .agg(
            F.sum(F.when(~is_after, n_rows)).alias("rows_before"),
            F.sum(F.when(is_after, n_rows)).alias("rows_after"),
            F.count_if(~is_after).alias("partitions_before"),
            F.count_if(is_after).alias("partitions_after"),
        )
    )

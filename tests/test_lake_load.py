"""Tests for the raw zone, table settings and lake loader."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.rows import Change, row_multiset, change_ids, feed
from tests.settings import NO_BROADCASTS, configured
from tidemere.errors import (
    CommitNotRetained,
    IncompatibleSchema,
    LakeError,
    UnusableSetting,
    WriteConflict,
)
from tidemere.jobs.conversion import convert_lake, rebuild_lake
from tidemere.jobs.lake_load import load_lake
from tidemere.jobs.upkeep import (
    compact_lake,
    expired_folders,
    restore_table,
    sync_catalog,
)
from tidemere.jobs.validation import validate_feed
from tidemere.operators.monitoring import change_summary
from tidemere.plans.load_plan import plan_loads
from tidemere.plans.settings import SETTING_PREFIX, TableSettings
from tidemere.queries.film_service import ENVELOPE_SCHEMA
from tidemere.queries.workspace import InjectedFailure, stop_now
from tidemere.runtime import create_small_df, union_all
from tidemere.sources.raw_zone import (
    MAX_FILTERED_TABLES,
    RawZone,
    SourceTable,
    for_each_table,
)
from tidemere.streaming import increments
from tidemere.tables import KeyedTable, NewestWinsTable, Quarantine, TableSpec

ITEM = SourceTable("shop", "item")
SALE = SourceTable("shop", "sale")
KEYED_SETTING = '{"primaryKey": "id", "partitionKey": "area"}'
FIRST_BATCH = [Change(1, None, 1), Change(2, None, 2), Change(3, "D", 3)]
SECOND_BATCH = [
    Change(4, "U", 1),
    Change(5, "D", 2),
    Change(6, None, 4),
    Change(7, "I", None),
]


def make_settings_df(spark, **settings_by_table):
    rows = [
        (f"{SETTING_PREFIX}shop.{table}", value)
        for table, value in settings_by_table.items()
    ]
    return create_small_df(spark, rows, "setting_name string, setting_value string")


class Shop:
    """Test harness for loading a raw zone with a keyed table `item` and an append-only table `sale`."""

    def __init__(self, spark, folder, lake):
        self.spark = spark
        self.lake = lake
        self.zone = RawZone(folder / "raw zone")
        self.settings = TableSettings.load(make_settings_df(spark, item=KEYED_SETTING))

    def deliver(self, changes, tables=("item", "sale")):
        self.zone.land(union_all(feed(self.spark, changes, table) for table in tables))

    def load(self, storage_type=None, **options):
        loads = load_lake(
            self.zone.root,
            self.lake.root,
            self.settings,
            storage_type,
            catalog=self.lake.catalog,
            **options,
        )
        return [(load.table.table_name, load.mode) for load in loads]

    def ids(self, table_name):
        return change_ids(self.lake.catalog.entry("shop", table_name).read())


@pytest.fixture
def shop(spark, folder, lake):
    return Shop(spark, folder, lake)


def test_empty_raw_zone_produces_no_rows_or_loads(shop):
    assert change_summary(shop.zone.read_all(ENVELOPE_SCHEMA)).isEmpty()
    assert shop.load() == []


def test_each_run_loads_only_new_files_of_changed_tables(shop):
    shop.deliver(FIRST_BATCH)
    assert shop.load("mor") == [("item", "initial"), ("sale", "append")]
    shop.deliver(SECOND_BATCH, ["item"])
    assert shop.load("mor") == [("item", "incremental")]
    assert shop.load("mor") == []
    assert (shop.ids("item"), shop.ids("sale")) == ([3, 4], [1, 2, 3])


@pytest.mark.parametrize(
    ("storage_type", "view"), [("CoW", "item"), ("MoR", "item_rt")]
)
def test_retry_is_idempotent_when_run_fails_before_bookmark_commit(
    shop, storage_type, view
):
    for changes in (FIRST_BATCH, SECOND_BATCH):
        shop.deliver(changes)
        with pytest.raises(InjectedFailure):
            shop.load(storage_type, on_loaded=stop_now)
        shop.load(storage_type)
    assert (shop.ids(view), shop.ids("sale")) == ([3, 4], [1, 2, 3, 4, 5, 6, 7])
    assert change_ids(KeyedTable(shop.lake, TableSpec(*ITEM)).rejected.read()) == [7]


def test_table_missing_from_catalog_is_not_overwritten(shop):
    shop.deliver(FIRST_BATCH, ["item"])
    shop.load()
    shop.lake = replace(
        shop.lake,
        catalog=replace(shop.lake.catalog, prefix=f"new_{shop.lake.catalog.prefix}"),
    )
    shop.deliver(SECOND_BATCH, ["item"])
    assert shop.load() == [("item", "incremental")]
    assert shop.ids("item") == [3, 4]


@pytest.mark.parametrize("setting", ['{"primaryKey": "id"', '{"primaryKey": "ID"}'])
def test_invalid_setting_fails_run_without_blocking_other_tables(spark, shop, setting):
    valid_settings, shop.settings = shop.settings, TableSettings.load(
        make_settings_df(spark, item=setting)
    )
    shop.deliver(FIRST_BATCH)
    with pytest.raises(UnusableSetting):
        shop.load()
    shop.settings = valid_settings
    assert shop.load() == [("item", "initial")]
    assert shop.ids("item") == shop.ids("sale") == [1, 2, 3]


@pytest.mark.parametrize(
    ("storage_type", "current"), [("CoW", "item"), ("MoR", "item_rt")]
)
def test_bucketing_changes_layout_but_not_results(spark, shop, storage_type, current):
    shop.settings = TableSettings.load(
        make_settings_df(spark, item=KEYED_SETTING.replace("}", ', "keyBuckets": 2}'))
    )
    with configured(spark, NO_BROADCASTS):
        for changes in (FIRST_BATCH, SECOND_BATCH):
            shop.deliver(changes, ["item"])
            shop.load(storage_type)
        assert shop.ids(current) == [3, 4]
        compact_lake(shop.lake, shop.settings, threshold=1)
        assert shop.ids(current) == [3, 4]
    assert "_bucket_of_2" in shop.lake.catalog.entry("shop", current).read().columns


def test_sync_catalog_registers_all_table_types_in_new_catalog(spark, shop):
    for changes in (FIRST_BATCH, SECOND_BATCH):
        shop.deliver(changes)
        shop.load("MoR")
    settings = TableSettings.load(
        make_settings_df(
            spark, item=KEYED_SETTING, plain=KEYED_SETTING, streamed=KEYED_SETTING
        )
    )
    KeyedTable(shop.lake, settings.spec(SourceTable("shop", "plain"))).merge(
        feed(spark, FIRST_BATCH)
    )
    NewestWinsTable(shop.lake, settings.spec(SourceTable("shop", "streamed"))).merge(
        feed(spark, FIRST_BATCH)
    )

    new_catalog = replace(shop.lake.catalog, prefix=f"{shop.lake.catalog.prefix}other_")
    assert len(sync_catalog(replace(shop.lake, catalog=new_catalog), settings)) == 4
    for name in ("item_ro", "item_rt", "sale", "plain", "streamed"):
        assert change_ids(new_catalog.entry("shop", name).read()) == shop.ids(name)


def test_compaction_job_skips_tables_below_threshold(shop):
    for changes in (FIRST_BATCH, SECOND_BATCH):
        shop.deliver(changes)
        shop.load("MoR")
    assert compact_lake(shop.lake, shop.settings) == {}
    assert shop.ids("item_ro") == [1, 2, 3]
    assert compact_lake(shop.lake, shop.settings, threshold=2) == {ITEM: 2, SALE: 2}
    assert shop.ids("item_ro") == shop.ids("item_rt") == [3, 4]
    assert shop.ids("sale") == [1, 2, 3, 4, 5, 6, 7]
    assert compact_lake(shop.lake, shop.settings, threshold=1) == {}
    with pytest.raises(UnusableSetting):
        restore_table(shop.lake, shop.settings, ITEM, 0)


def test_last_ten_loads_are_restorable_and_older_folders_are_listed_as_expired(shop):
    for change_id in range(12):
        shop.deliver([Change(change_id, "U", 1)], ["item"])
        shop.load()
    assert [path.split("_write=c")[1][:6] for path in expired_folders(shop.lake)] == [
        "000000",
        "000001",
    ]
    with pytest.raises(CommitNotRetained):
        restore_table(shop.lake, shop.settings, ITEM, 1)
    restore_table(shop.lake, shop.settings, ITEM, 2)
    assert shop.load() == [] and shop.ids("item") == [2]


@pytest.mark.parametrize("n_tables", [MAX_FILTERED_TABLES, MAX_FILTERED_TABLES + 1])
def test_rows_are_routed_by_table_regardless_of_table_count(spark, n_tables):
    feeds = {
        f"_t{i}": feed(spark, SECOND_BATCH * (i + 1), f"_t{i}") for i in range(n_tables)
    }
    routed = for_each_table(
        union_all(feeds.values()),
        lambda table, df: (table.table_name, row_multiset(df)),
    )
    assert dict(routed) == {name: row_multiset(df) for name, df in feeds.items()}


@pytest.mark.parametrize("name", ["..", "../../elsewhere", "a/b"])
def test_rejects_path_traversal_in_table_name(shop, name):
    with pytest.raises(LakeError, match="name of a source table"):
        shop.deliver(FIRST_BATCH, [name])


def test_new_column_is_detected_from_file_schemas(spark, shop):
    shop.deliver(FIRST_BATCH, ["sale"])
    shop.load()
    shop.deliver(SECOND_BATCH[:1], ["sale"])
    shop.zone.land(
        feed(spark, SECOND_BATCH[1:2], "sale").withColumn("colour", F.lit("red"))
    )
    shop.load()
    assert row_multiset(shop.lake.catalog.entry(*SALE).read(), "colour") == {
        (None,): 4,
        ("red",): 1,
    }


def test_widens_column_type_within_one_run(spark, shop):
    for i, price in enumerate(["int(1)", "int(2)", "bigint(5000000000)"]):
        shop.zone.land(
            feed(spark, [Change(i, "I", i)], "sale").withColumn("price", F.expr(price))
        )
    shop.load()
    assert row_multiset(shop.lake.catalog.entry(*SALE).read(), "price") == {
        (1,): 1,
        (2,): 1,
        (5_000_000_000,): 1,
    }


def test_rejects_incompatible_types_within_one_run(spark, shop):
    for i, price in enumerate(["1", "true"]):
        shop.zone.land(
            feed(spark, [Change(i, "I", i)], "sale").withColumn("price", F.expr(price))
        )
    with pytest.raises(IncompatibleSchema):
        shop.load()
    assert shop.lake.tables() == []


def test_load_plan_parses_settings_strictly(spark):
    # Synthetic settings with mistakes typical of handwritten JSON.
    settings = {
        "a": KEYED_SETTING,
        "b": '{"primarykey": "id"}',
        "c": '{"primaryKey": 7}',
        "d": "[]",
        "e": '{"primaryKey": "id"} x',
    }
    changes_df = union_all(feed(spark, FIRST_BATCH, table) for table in "abcdef")
    catalog_df = create_small_df(
        spark,
        [("shop", "a_ro"), ("Shop", "a")],
        "database_name string, table_name string",
    )
    plan = row_multiset(
        plan_loads(changes_df, make_settings_df(spark, **settings), catalog_df),
        "table_name",
        "storage_type",
        "load_mode",
    )
    mode_by_table = {
        "b": "append",
        "c": "append",
        "d": "invalid",
        "e": "invalid",
        "f": "append",
    }
    expected = {
        (table, storage, mode)
        for table, mode in mode_by_table.items()
        for storage in ("CoW", "MoR")
    }
    assert set(plan) == expected | {
        ("a", "CoW", "initial"),
        ("a", "MoR", "incremental"),
    }


def test_validation_reports_all_problems_and_quarantines_null_keys(spark, folder):
    valid = Change(1, None, 1, area="", batch_no=0)
    invalid = Change(2, "d", None, None, None)
    changes_df = feed(spark, [valid, invalid, invalid, Change(3, None, 1)]).union(
        feed(spark, [Change(4, "I", None)], "sale")
    )
    settings = TableSettings.load(
        make_settings_df(
            spark,
            item=KEYED_SETTING,
            sale='{"primaryKey": "id", "partitionKey": "day"}',
        )
    )
    quarantine = Quarantine(folder)
    problems = row_multiset(
        validate_feed(changes_df, settings, quarantine),
        "change_id",
        "problem",
        "n_copies",
    )
    invalid_row_problems = (
        "null_key",
        "null_partition",
        "bad_time",
        "unknown_op",
        "repeated",
    )
    assert set(problems) == {
        (3, "null_op", 1),
        *((2, problem, 2) for problem in invalid_row_problems),
    }
    assert row_multiset(quarantine.read()) == row_multiset(
        feed(spark, [invalid, invalid])
    )


def test_storage_type_mismatch_is_rejected_until_lake_is_converted(shop):
    shop.settings = replace(shop.settings, storage_type="MoR")
    for changes in (FIRST_BATCH, SECOND_BATCH):
        shop.deliver(changes, ["item"])
        shop.load()
    shop.deliver([Change(8, "I", 8)])
    shop.settings = replace(shop.settings, storage_type="CoW")
    paths_before = shop.lake.root.find("*/*/*/*"), shop.lake.root.find(
        ".bookmarks/*/*/*/*"
    )
    with pytest.raises(UnusableSetting, match="converted"):
        shop.load()
    with pytest.raises(UnusableSetting, match="stored as MoR"):
        KeyedTable(shop.lake, shop.settings.spec(ITEM)).merge(
            feed(shop.spark, SECOND_BATCH)
        )
    assert paths_before == (
        shop.lake.root.find("*/*/*/*"),
        shop.lake.root.find(".bookmarks/*/*/*/*"),
    )

    assert [convert_lake(shop.lake, shop.settings) for _ in range(2)] == [[ITEM], []]
    shop.load()
    assert (
        shop.ids("item") == [3, 4, 8]
        and not shop.lake.catalog.entry("shop", "item_rt").exists()
    )


def register_parquet_table(shop, table, changes, *partition_by):
    shop.lake.catalog.ensure_database("shop")
    spec = TableSpec(*table)
    writer = spec.stored_rows(feed(shop.spark, changes)).write.partitionBy(
        *partition_by
    )
    writer.saveAsTable(
        str(shop.lake.catalog.entry(*table)),
        "parquet",
        path=shop.lake.folder(spec).path,
    )


def test_existing_catalog_tables_are_migrated_in_place(shop):
    existing = [
        *FIRST_BATCH,
        Change(20, None, 1, area="South/East"),
        Change(21, None, None, area=None),
    ]
    register_parquet_table(shop, ITEM, existing, "area")
    register_parquet_table(shop, SALE, existing)
    files_before = (
        shop.lake.catalog.entry(*ITEM).read().filter("area = 'South/East'").inputFiles()
    )
    shop.deliver(SECOND_BATCH)
    assert shop.load() == [("item", "incremental"), ("sale", "append")]
    assert (shop.ids("item"), shop.ids("sale")) == (
        [3, 4, 20, 21],
        [1, 2, 3, 4, 5, 6, 7, 20, 21],
    )
    assert (
        shop.lake.catalog.entry(*ITEM).read().filter("area = 'South/East'").inputFiles()
        == files_before
    )
    compact_lake(shop.lake, shop.settings, threshold=1)
    assert (
        shop.ids("sale") == [1, 2, 3, 4, 5, 6, 7, 20, 21]
        and expired_folders(shop.lake) == []
    )


def test_catalog_table_with_mismatched_partitioning_fails_without_committing(shop):
    register_parquet_table(shop, ITEM, FIRST_BATCH, "price")
    shop.deliver(SECOND_BATCH, ["item"])
    with pytest.raises(WriteConflict, match="partitioned"):
        shop.load()
    assert shop.lake.tables() == [] and shop.ids("item") == [1, 2, 3]


def test_adding_primary_key_requires_rebuild_from_processed_files(shop):
    settings, shop.settings = shop.settings, TableSettings({})
    shop.deliver(FIRST_BATCH)
    shop.load()
    shop.deliver(SECOND_BATCH)
    shop.settings = settings
    with pytest.raises(UnusableSetting, match="append-only"):
        shop.load()
    assert [rebuild_lake(shop.lake, settings) for _ in range(2)] == [[ITEM], []]
    assert shop.ids("item") == [1, 2]
    assert shop.load() == [("item", "incremental")] and shop.ids("item") == [4]


def test_file_groups_form_one_batch_and_unchanged_folder_starts_no_stream(
    shop, folder, monkeypatch
):
    for change in FIRST_BATCH + SECOND_BATCH:
        shop.deliver([change], ["item"])
    batches = []
    args = (
        shop.zone.folder(ITEM),
        folder / "bookmark",
        lambda df, _: batches.append(row_multiset(df)),
    )
    increments.process_new_files(*args, files_per_group=3)
    assert batches == [row_multiset(feed(shop.spark, FIRST_BATCH + SECOND_BATCH))]
    monkeypatch.setattr(increments, "run_stream", stop_now)
    assert increments.process_new_files(*args) == 0

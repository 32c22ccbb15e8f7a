"""TableStore commits, retention and catalog sync."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.rows import row_multiset
from tidemere.errors import (
    CommitNotRetained,
    MetadataTooLarge,
    UnusableSetting,
    WriteConflict,
)
from tidemere.runtime import (
    collect_metadata,
    materialize,
    scratch_scope,
    create_small_df,
)
from tidemere.storage import Folder
from tidemere.tables.catalog import CatalogEntry
from tidemere.tables.store import TableStore


def open_store(lake, partition_by=(), **options):
    return TableStore(
        lake.root / "shop" / "item",
        lake.catalog.entry("shop", "item"),
        partition_by,
        **options,
    )


def items(spark, *rows):
    return create_small_df(spark, rows, "area string, price int")


def test_edge_case_partition_values_round_trip(spark, lake):
    areas = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "a/b",
        "a=b",
        "%2F",
        "霧野",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 400,
    ]
    df = items(spark, *((area, 1) for area in areas))
    store = open_store(lake, ["area"])
    store.write(df)
    assert (
        row_multiset(store.read())
        == row_multiset(store.entry.read(), "area", "price")
        == row_multiset(df)
    )
    assert len(store.entry.partitions()) == len(areas)


def test_failed_write_leaves_table_unchanged(spark, lake):
    store = open_store(lake)
    store.write(items(spark, ("a", 1)))
    failing_df = spark.range(100, numPartitions=4).select(
        F.lit("b").alias("area"), (1 / (F.col("id") - 99)).cast("int").alias("price")
    )
    with pytest.raises(PySparkException):
        store.write(failing_df)
    assert (
        row_multiset(store.entry.read())
        == row_multiset(open_store(lake).read())
        == {("a", 1): 1}
    )


def test_retention_expires_old_commits_and_deletes_their_files(spark, lake):
    store = open_store(lake, retained=2)
    commits = [store.write(items(spark, ("a", price))) for price in range(3)]
    assert row_multiset(store.read(as_of=1)) == {("a", 1): 1}
    with pytest.raises(CommitNotRetained):
        store.read(as_of=0)
    assert [
        Folder(spark, commit.parts[""].location).exists() for commit in commits
    ] == [False, True, True]


def test_expired_files_from_previous_run_are_listed_but_not_deleted(spark, lake):
    previous_commit = open_store(lake, ["area"], retained=1).write(
        items(spark, ("a", 1), ("b", 1))
    )
    store = open_store(lake, ["area"], retained=1)
    store.write(items(spark, ("a", 2)), replacing={"area_part=a"})
    assert store.expired_folders() == [previous_commit.parts["area_part=a"].location]
    assert Folder(spark, previous_commit.parts["area_part=a"].location).exists()


def test_adopted_external_files_are_never_deleted(spark, lake, folder):
    df = items(spark, ("a", 1))
    df.write.parquet((folder / "given").path)
    store = open_store(lake, retained=1)
    store.adopt(folder / "given", df.schema)
    assert row_multiset(store.entry.read()) == row_multiset(df)
    store.write(items(spark, ("a", 2)))
    assert (folder / "given").exists() and store.expired_folders() == []


def test_restore_rolls_back_catalog_entry(spark, lake):
    store = open_store(lake, ["area"])
    store.write(items(spark, ("a", 1), ("b", 1)))
    store.write(items(spark, ("a", 2), ("c", 2)))
    store.restore(0)
    assert row_multiset(store.entry.read(), "area", "price") == {
        ("a", 1): 1,
        ("b", 1): 1,
    }


@pytest.mark.parametrize("in_place", [False, True])
def test_sync_adds_refreshes_and_drops_partitions_idempotently(spark, lake, in_place):
    store = open_store(
        replace(lake, catalog=replace(lake.catalog, in_place=in_place)), ["area"]
    )
    store.write(items(spark, ("kept", 1), (None, 1), ("gone", 1)))
    null_partition = "area_part=__HIVE_DEFAULT_PARTITION__"
    store.write(
        items(spark, (None, 2), ("new", 2)),
        replacing={null_partition, "area_part=gone"},
    )
    assert store.last_sync == {
        "area_part=kept": "untouched",
        null_partition: "refreshed",
        "area_part=gone": "dropped",
        "area_part=new": "added",
    }
    assert row_multiset(store.entry.read(), "area", "price") == {
        ("kept", 1): 1,
        (None, 2): 1,
        ("new", 2): 1,
    }
    assert set(store.sync().values()) == {"untouched"}


def test_sync_applies_commit_missing_from_catalog(spark, lake):
    store = open_store(lake, ["area"])
    store.write(items(spark, ("a", 1), ("b", 1)))
    TableStore(store.folder, None, ["area"]).write(
        items(spark, ("a", 2)), replacing={"area_part=a"}
    )
    assert row_multiset(store.entry.read(), "price") == {(1,): 2}
    assert store.sync() == {"area_part=a": "refreshed", "area_part=b": "untouched"}
    assert row_multiset(store.entry.read(), "price") == {(1,): 1, (2,): 1}


def test_rejects_catalog_name_owned_by_another_table(spark, lake, folder):
    store = open_store(lake)
    store.write(items(spark, ("a", 1)))
    with pytest.raises(WriteConflict):
        TableStore(folder / "elsewhere", store.entry).write(items(spark, ("b", 2)))
    assert row_multiset(store.entry.read()) == {("a", 1): 1}


def test_rejects_partition_column_change(spark, lake):
    open_store(lake, ["area"]).write(items(spark, ("a", 1)))
    with pytest.raises(UnusableSetting):
        open_store(lake, ["price"]).write(items(spark, ("a", 2)), replacing={"price=2"})


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        inner_path = Folder.at(spark, materialize(spark.range(2)).inputFiles()[0])
    assert outer_df.count() == 2 and not inner_path.exists()


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "things", at_most=3)) == 3
    with pytest.raises(MetadataTooLarge):
        collect_metadata(spark.range(4), "things", at_most=3)


def test_filter_on_string_partition_column_prunes_to_one_partition(spark, lake):
    areas = [None, "", "DE", "de", "a/b=c ", "~61", "霧野"]
    store = open_store(lake, ["area"])
    store.write(items(spark, *((area, price) for price, area in enumerate(areas))))
    for price, area in enumerate(areas):
        filtered_df = store.entry.read().filter(
            F.col("area").isNull() if area is None else F.col("area") == area
        )
        assert (
            row_multiset(filtered_df, "price") == {(price,): 1}
            and len(filtered_df.inputFiles()) == 1
        )


def test_catalog_sync_is_atomic_and_updates_only_changed_partitions(
    spark, lake, monkeypatch
):
    store = open_store(lake, ["area"])
    store.write(items(spark, *((f"p{i}", 0) for i in range(12))))

    def overwrite_two_partitions(price):
        store.write(
            items(spark, ("p0", price), ("p1", price)),
            replacing={"area_part=p0", "area_part=p1"},
        )

    def execute_and_record_total(entry, statement):
        result = spark.sql(statement)
        if not statement.startswith(("DESCRIBE", "SHOW")):
            observations.append(
                (statement, store.entry.read().agg(F.sum("price")).first()[0])
            )
        return result

    overwrite_two_partitions(1)
    observations = []
    monkeypatch.setattr(CatalogEntry, "_sql", execute_and_record_total)
    overwrite_two_partitions(10)
    assert {total for _, total in observations} == {2, 20}
    assert sum(statement.count("LOCATION") for statement, _ in observations) == 2


def test_parquet_files_superseded_by_first_write_are_listed_as_expired(spark, lake):
    store = open_store(lake)
    items(spark, ("a", 1)).coalesce(1).write.parquet(store.folder.path)
    store.write(items(spark, ("b", 2)))
    assert [path.rpartition("/")[0] for path in store.expired_folders()] == [
        store.folder.path
    ]

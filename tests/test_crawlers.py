"""Crawler tests that run against synthetic files on disk."""

import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset
from tests.sql_comparison import connect
from tidemere.errors import IncompatibleSchema, WriteConflict
from tidemere.jobs.crawler import JsonCrawler, get_lines_table_entry, infer_partitions
from tidemere.jobs.source_crawler import crawl_source
from tidemere.operators.folders import group_folders
from tidemere.queries.common_sql import ALL_FEEDS
from tidemere.queries.json_tables import crawl_group_folders_into_tables
from tidemere.runtime import create_small_df
from tidemere.sources.files import list_files
from tidemere.sources.json_lines import (
    read_json_lines,
    reading_json_files,
    write_json_folders,
)


def test_incremental_crawl_adds_columns_to_old_partitions_without_rescanning(
    lake, folder
):
    root = folder / "dev ices"
    (root / "day=1").write_text("a.json", '{"id":1,"old":"x","app":{"v":1}}\n{"id":')
    (root / "day=1").write_text("b.json", '{"id":2,"late":true,"unsampled":1}')
    entry = lake.catalog.entry("raw", "device")
    JsonCrawler(entry, root, folder / "state").crawl(per_folder=1)
    assert entry.read().columns == [
        "body",
        "day",
        "_folder",
        "is_malformed",
        "app",
        "id",
        "old",
    ]

    (root / "day=2").write_text("a.json", '{"id":3,"late":false,"app":{"w":2}}')
    crawler = JsonCrawler(entry, root, folder / "state")
    crawler.crawl(per_folder=None, new_folders_only=True)
    crawler.crawl(new_folders_only=True)
    assert (
        get_lines_table_entry(entry).partitions() == ["day=1", "day=2"]
        and "unsampled" not in entry.read().columns
    )
    assert row_multiset(
        entry.read(),
        "day",
        "id",
        "old",
        "late",
        "app.w",
        F.when(F.col("is_malformed"), F.col("body")),
    ) == {
        ("1", 1, "x", None, None, None): 1,
        ("1", None, None, None, None, '{"id":'): 1,
        ("1", 2, None, True, None, None): 1,
        ("2", 3, None, False, 2, None): 1,
    }


def test_infers_partition_columns_from_folder_names():
    assert infer_partitions(["t/day=1"]) == (("day",), {"t/day=1": "day=1"})
    assert infer_partitions(["t/only"]) == ((), {"t/only": ""})
    assert infer_partitions(["t/id=1"], taken=["ID"]) == (
        ("partition_0",),
        {"t/id=1": "partition_0=id%3D1"},
    )
    assert infer_partitions(["t/2024/h=1", "t/2025"])[1] == {
        "t/2024/h=1": "partition_0=2024/h=1",
        "t/2025": "partition_0=2025/h=",
    }


def test_json_lines_round_trip_without_escaping_root(spark, folder):
    paths = [
        "t/day=1/a.json",
        "t/day=1/b.json",
        "t/c.json",
        "../up.json",
        "top.json",
        "/abs/é +.json",
    ]
    lines = create_small_df(
        spark,
        [(path, f"line {path}") for path in paths],
        "file_path string, body string",
    )
    output_folders = write_json_folders(lines, folder)
    assert output_folders["t/day=1"] == folder / "t/day=1" and len(output_folders) == 5
    assert row_multiset(read_json_lines(spark, [folder]), "body") == row_multiset(
        lines, "body"
    )


def test_grouping_folders_requires_partition_style_names_and_similar_schemas(spark):
    base_columns = ["a", "b", "c", "d"]
    expected = {
        ("/shop/sale/day=1", "parquet", tuple(base_columns)): "/shop/sale",
        (
            "/shop/sale/day=2",
            "parquet",
            (*base_columns, "e", "f", "g", "h", "i"),
        ): "/shop/sale",
        ("/shop/sale/day=3", "parquet", ("a", "b")): "/shop/sale",
        ("/shop/sale/day=4", "parquet", ("x", "y")): "/shop/sale/day=4",
        ("/shop/sale/day=5", "json", tuple(base_columns)): "/shop/sale/day=5",
        ("/shop/refund/2024/03", "parquet", tuple(base_columns)): "/shop/refund",
        ("/shop/offer", "parquet", tuple(base_columns)): "/shop/offer",
    }
    folders = create_small_df(
        spark,
        list(expected),
        "folder string, file_format string, columns array<string>",
    )
    assert set(row_multiset(group_folders(folders), "folder", "table_folder")) == {
        (key[0], table_folder) for key, table_folder in expected.items()
    }
    assert (
        row_multiset(group_folders(folders, table_depth=1), "table_folder")["/shop",]
        == 5
    )


def test_crawled_tables_are_readable_by_catalog_name(spark, lake, folder):
    root = folder / "source"
    df = spark.range(3).coalesce(1)
    df.write.parquet((root / "shop/sale/day=1").path)
    df.withColumn("extra", F.lit(1)).write.parquet((root / "shop/sale/day=2").path)
    df.write.parquet((root / "shop/offer").path)
    (root / "logs/2024/03").write_text("a.json", '{"level":{"name":"info"}}')
    (root / "logs/2024/04").write_text("a.json", "cut off")
    root.write_text("README.md", "not data")

    tables_df = crawl_source(root, "raw", catalog=lake.catalog)
    assert set(
        row_multiset(
            tables_df,
            "table_name",
            "file_format",
            "partition_keys",
            "n_partitions",
            "n_files",
        )
    ) == {
        ("shop_sale", "parquet", "day", 2, 2),
        ("shop_offer", "parquet", "", 0, 1),
        ("logs", "json", "partition_0", 2, 2),
    }
    assert row_multiset(lake.catalog.entry("raw", "logs").read(), "level.name") == {
        ("info",): 1,
        (None,): 1,
    }

    df.write.parquet((root / "shop/sale/day=3").path)
    crawl_source(root, "raw", catalog=lake.catalog)
    assert row_multiset(
        lake.catalog.entry("raw", "shop_sale").read(), "day", "extra"
    ) == {("1", None): 3, ("2", 1): 3, ("3", None): 3}


def test_crawl_source_parses_json_strictly_and_preserves_existing_columns(lake, folder):
    root = folder / "source"
    (root / "device/day=1").write_text(
        "b.json", '{"battery":49,"old":"x"}\n{"battery":1} junk\n[{},{}]'
    )
    crawl_source(root, "raw", catalog=lake.catalog)
    (root / "device/day=1").write_text("a.json", '{"battery":49.5}')
    crawl_source(root, "raw", catalog=lake.catalog, per_folder=1)
    assert row_multiset(
        lake.catalog.entry("raw", "device").read(), "battery", "old", "is_malformed"
    ) == {(49.0, "x", False): 1, (49.5, None, False): 1, (None, None, True): 2}


def test_crawl_does_not_overwrite_unrelated_view(lake, folder):
    entry = lake.catalog.entry("raw", "device")
    entry.define_view("SELECT 1 AS theirs")
    (folder / "device").write_text("a.json", '{"id":1}')
    with pytest.raises(WriteConflict):
        JsonCrawler(entry, folder / "device", folder / "state").crawl()
    assert entry.read().columns == ["theirs"]


def test_reading_files_in_multiple_groups_matches_single_read(spark, folder):
    for number in range(5):
        folder.write_text(f"{number}.json", f'{{"id":{number}}}\n\n{{}}')
    with reading_json_files(list_files(spark, [folder]), files_per_group=2) as lines:
        assert row_multiset(lines) == row_multiset(read_json_lines(spark, [folder]))


def test_raw_zone_crawl_discovers_source_tables_and_daily_partitions(spark, data_root):
    data_dir = data_root / "sf0.001"
    with connect(data_dir) as connection:
        expected = connection.sql(f"""
            SELECT schema_name || '/' || table_name, 'landed_on', count(DISTINCT landed_at::DATE)
            FROM {ALL_FEEDS} GROUP BY 1
            UNION ALL SELECT 'telemetry/device', 'landed_on', count(DISTINCT parse_dirpath(file_path)) FROM device_lines
        """).fetchall()
    tables_df = crawl_group_folders_into_tables(spark, str(data_dir))
    assert sorted(
        row_multiset(tables_df, "table_folder", "partition_keys", "n_partitions")
    ) == sorted(expected)


def test_table_with_incompatible_file_schemas_raises_and_is_not_registered(
    spark, lake, folder
):
    for day, price in enumerate(["1L", "0.5D"]):
        spark.range(1).selectExpr(f"{price} AS price").write.parquet(
            (folder / f"source/sale/day={day}").path
        )
    with pytest.raises(IncompatibleSchema, match="day=0"):
        crawl_source(folder / "source", "raw", catalog=lake.catalog)
    assert not lake.catalog.entry("raw", "sale").exists()

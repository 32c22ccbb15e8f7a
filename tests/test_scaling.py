"""Query plans and task sizes under data skew, where one key or partition holds at least a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset
from tests.settings import configured
from tidemere.functions.envelope import ACCEPTED_KINDS, ChangeKind
from tidemere.operators.audits import find_orphan_rows
from tidemere.operators.changes import precombine
from tidemere.operators.joins import (
    split_by_bucket,
    range_partitioned_anti_join,
    anti_join,
)
from tidemere.operators.merge import merge_op_aware
from tidemere.operators.ordered import last_non_null_before, scan_in_order
from tidemere.operators.profile import profile_batch
from tidemere.runtime import materialize
from tidemere.tables import KeyedTable, MergeOnReadTable, NewestWinsTable, TableSpec

N_ROWS = 120_000

# Lower the thresholds so that these small test tables are planned as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def skewed(spark):
    df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id AS change_id",
        "if(id % 3 = 0, 0, id) AS id",
        "if(id % 3 = 0, 'hot', string(id % 11)) AS area",
        "if(id % 50 = 1, 'D', 'U') AS op",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS update_ts_dms",
        "sha1(string(id)) AS payload",
    )
    return materialize(df)


def final_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_precombine_partially_aggregates_before_single_shuffle(skewed, capsys):
    plan = final_plan(precombine(skewed, ["id"], keep=["op"]), capsys)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert "payload" not in plan and "Python" not in plan


def test_small_batch_merge_uses_broadcast_join(skewed, capsys):
    plan = final_plan(
        merge_op_aware(skewed.drop("op"), skewed.filter("change_id < 100"), ["id"]),
        capsys,
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "join",
    [
        lambda df: merge_op_aware(df.drop("op"), df, ["id"]),
        lambda df: find_orphan_rows(df, df.limit(0), df, ["id"]),
    ],
    ids=["stored copies of one key", "children of one parent"],
)
def test_large_join_with_hot_key_uses_aqe_skew_join(spark, skewed, capsys, join):
    with configured(spark, LARGE_DATA_CONF):
        assert "SortMergeJoin(skew=true)" in final_plan(join(skewed), capsys)


def test_ordered_scan_splits_hot_key_across_tasks(spark, skewed):
    with configured(spark, LARGE_DATA_CONF):
        scanned_df = scan_in_order(
            skewed,
            ["id"],
            ["change_id"],
            {"before": last_non_null_before(F.col("change_id"))},
            slice_rows=1000,
        )
        task_counts = (
            scanned_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("before"))
            .collect()
        )
    assert sum(row[2] for row in task_counts) == N_ROWS // 3 - 1
    assert max(row[1] for row in task_counts) < N_ROWS / 8


def test_hot_partition_is_written_by_multiple_tasks_and_reads_are_pruned(
    spark, lake, skewed
):
    table = KeyedTable(lake, TableSpec("shop", "item", ("id",), partition_by="area"))
    with configured(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "700k"},
    ):
        table.bulk_load(skewed)
    files = table.store.read({"area_part=hot"}).inputFiles()
    assert len(files) > 1 and all("area_part=hot" in file for file in files)


@pytest.mark.parametrize("partition_by", [None, "area"])
def test_large_batch_does_not_shuffle_bucketed_table(
    spark, lake, skewed, capsys, partition_by
):
    spec = TableSpec("shop", "item", ("id",), partition_by, key_buckets=4)
    table = KeyedTable(lake, spec)
    parts = table.bulk_load(skewed, clean=True).parts
    with configured(spark, LARGE_DATA_CONF):
        unmatched_df, _ = split_by_bucket(
            table.store.read_bucketed(parts),
            skewed.filter("id > 9"),
            spec.identity,
            spec.buckets,
        )
        plan = final_plan(unmatched_df, capsys)
    assert "SortMergeJoin" in plan
    assert plan.index("FileScan parquet spark_catalog") < plan.index("Exchange")


@pytest.mark.parametrize(
    "changed", ["id % 2 = 1", "id % 2 = 0"], ids=["hot key kept", "hot key replaced"]
)
def test_range_partitioned_anti_join_shuffles_stored_rows_once_without_skew(
    spark, skewed, capsys, changed
):
    join_args = skewed, skewed.filter(changed), ["area", "id"]
    with configured(spark, LARGE_DATA_CONF):
        unmatched_df = range_partitioned_anti_join(*join_args)
        plan = final_plan(unmatched_df, capsys)
        task_counts = (
            unmatched_df.groupBy(F.spark_partition_id())
            .agg(F.count("payload"), F.count_distinct("area"))
            .collect()
        )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
    assert sum(row[1] for row in task_counts) == anti_join(*join_args).count()
    assert (
        max(row[1] for row in task_counts) < N_ROWS / 8
        and max(row[2] for row in task_counts) <= 2
    )


def test_large_change_log_does_not_shuffle_bucketed_base_table(
    spark, lake, skewed, capsys
):
    table = MergeOnReadTable(lake, TableSpec("shop", "item", ("id",), key_buckets=4))
    table.bulk_load(skewed, clean=True)
    table.log_changes(skewed.filter("id > 9"))
    with configured(spark, LARGE_DATA_CONF):
        plan = final_plan(table.read(), capsys)
    assert "SortMergeJoin" in plan
    assert plan.index("shop.item_ro") < plan.index("Exchange")


def test_bucketed_read_with_many_uncompacted_keys_does_not_shuffle(
    spark, lake, skewed, capsys
):
    table = NewestWinsTable(lake, TableSpec("shop", "item", ("id",), key_buckets=4))
    for batch_df in (skewed, skewed.filter("id > 9")):
        table.merge(batch_df)
    with configured(spark, LARGE_DATA_CONF):
        plan = final_plan(table.read(), capsys)
        actual_ids = sorted(table.read().toArrow()["id"].to_pylist())
    assert "SortMergeJoin" in plan and "Window" in plan and "Exchange" not in plan
    assert actual_ids == [
        0,
        *(key for key in range(N_ROWS) if key % 3 and key % 50 != 1),
    ]


def test_heavily_duplicated_key_does_not_skew_bucket_tasks_or_files(
    spark, lake, skewed
):
    table = MergeOnReadTable(lake, TableSpec("shop", "item", ("id",), key_buckets=16))
    with configured(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"},
    ):
        table.bulk_load(skewed)
        table.log_changes(skewed.filter("id > 9"))
        task_counts = (
            table.read()
            .groupBy(F.spark_partition_id())
            .agg(F.count("payload"))
            .collect()
        )
        table.compact(table.pending()[-1].number)
    file_counts = table.store.read().groupBy(F.input_file_name()).count().collect()
    for counts in (task_counts, file_counts):
        assert (
            sum(row[1] for row in counts)
            == skewed.filter("id <= 9 OR op != 'D'").count()
        )
        assert max(row[1] for row in counts) < N_ROWS / 6


def test_partitions_without_log_entries_bypass_the_join(spark, lake, skewed, capsys):
    df = skewed.withColumn("area", F.nullif("area", F.lit("3")))
    table = MergeOnReadTable(lake, TableSpec("shop", "item", ("id",), "area"))
    table.bulk_load(df)
    table.log_changes(df.filter("area IS NULL OR area = '4'"))
    with configured(spark, LARGE_DATA_CONF):
        snapshot_df = table.read()
        snapshot_df.toArrow()
        snapshot_df.explain("formatted")
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"rowCount=([0-9.E+]+)", capsys.readouterr().out)
    ]
    assert 0 < max(shuffle_row_counts) < N_ROWS / 4
    expected_df = df.filter("op != 'D' OR area != '4'")
    assert row_multiset(snapshot_df.groupBy("area").count()) == row_multiset(
        expected_df.groupBy("area").count()
    )


def test_broadcast_budget_prioritizes_smallest_partitions_and_change_sets(
    spark, skewed
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1500k"}):
        profile = profile_batch(skewed, ["change_id"], ["area"], F.col("area"))
        assert profile_batch(
            skewed, ["id"], ["area"], F.col("area")
        ).is_small, "a hot key counts once"
    assert not profile.is_small
    assert profile.labels_with(ACCEPTED_KINDS) - profile.light_labels(
        ACCEPTED_KINDS
    ) == {"hot"}
    assert profile.light_labels([ChangeKind.DELETE]) == profile.labels_with(
        ACCEPTED_KINDS
    )

"""Tests for copy-on-write and append-only tables."""

from dataclasses import replace
from operator import attrgetter

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    Change,
    row_multiset,
    change_ids,
    feed,
    filter_by_batch,
    random_changes,
    replay,
)
from tests.settings import NO_BROADCASTS, configured
from tidemere.errors import IncompatibleSchema, UnusableSetting, WriteConflict
from tidemere.operators.merge import (
    DELETE,
    OP_AWARE,
    PARTIAL_UPDATE,
    SOFT_DELETE,
    UPSERT_THEN_DELETE,
)
from tidemere.tables import AppendTable, KeyedTable, Mark, TableSpec

ITEMS_SPEC = TableSpec("shop", "item", ("id",))
PARTITIONED_SPEC = replace(ITEMS_SPEC, partition_by="area")
THREE_AREA_INSERTS = [
    Change(1, "I", 1, area="north"),
    Change(2, "I", 2, area="south"),
    Change(3, "I", 3, area="west"),
]


def test_bulk_load_keeps_deletes_and_duplicates_and_drops_transport_columns(
    spark, lake
):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.bulk_load(feed(spark, THREE_AREA_INSERTS))
    table.bulk_load(
        feed(
            spark,
            [
                Change(4, "D", 1),
                Change(5, None, 1),
                Change(5, None, 1),
                Change(6, "I", None, None),
            ],
        )
    )
    assert change_ids(table.read()) == [4, 5, 5]
    assert table.read().columns == [
        "change_id",
        "batch_no",
        "update_ts_dms",
        "id",
        "area",
        "price",
        "schema_name",
    ]
    assert row_multiset(table.rejected.read(), "change_id", "op", "update_ts_dms") == {
        (6, "I", "n/a"): 1
    }


def test_bulk_load_with_only_null_keys_does_not_create_table(spark, lake):
    table = KeyedTable(lake, ITEMS_SPEC)
    assert table.bulk_load(feed(spark, [Change(1, "I", None)])) is None
    assert not table.exists() and change_ids(table.rejected.read()) == [1]


def test_merge_rewrites_affected_partitions_and_drops_empty_ones(spark, lake):
    table = KeyedTable(lake, PARTITIONED_SPEC)
    before = table.bulk_load(feed(spark, THREE_AREA_INSERTS))
    changes = [
        Change(4, "U", 1, area="north"),
        Change(5, "D", 2, area="south"),
        Change(6, None, 3, area="west"),
    ]
    after = table.merge(feed(spark, changes), UPSERT_THEN_DELETE)
    assert change_ids(table.read()) == [3, 4]
    assert after.parts["area_part=west"] == before.parts["area_part=west"]
    assert table.entry.partitions() == ["area_part=north", "area_part=west"]


@pytest.mark.parametrize(
    ("global_key", "expected"), [(False, [1, 2, 3, 4, 5]), (True, [3, 5])]
)
def test_only_global_key_matches_rows_across_partitions(
    spark, lake, global_key, expected
):
    table = KeyedTable(lake, replace(PARTITIONED_SPEC, global_key=global_key))
    before = table.bulk_load(feed(spark, THREE_AREA_INSERTS))
    changes = [
        Change(4, "U", 1, 1, "west"),
        Change(5, "U", 1, 2, None),
        Change(6, "D", 2, area="east"),
    ]
    after = table.merge(feed(spark, changes))
    assert change_ids(table.read()) == expected
    assert (
        after.parts["area_part=west"] == before.parts["area_part=west"]
    ) == global_key


def test_noop_batch_does_not_commit(spark, lake):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.bulk_load(feed(spark, THREE_AREA_INSERTS))
    assert (
        table.merge(feed(spark, [Change(4, "d", 1), Change(5, "D", None)]), DELETE)
        is None
    )
    assert table.merge(feed(spark, [])) is None
    assert table.store.head().number == 0


def test_merge_with_mark_is_idempotent(spark, lake):
    first_df = feed(spark, [Change(1, "I", 1), Change(2, "I", None)])
    second_df = feed(spark, [Change(3, "D", 1)])
    for changes_df, batch_no in [(first_df, 0), (second_df, 1), (first_df, 0)]:
        KeyedTable(lake, ITEMS_SPEC).merge(changes_df, mark=Mark("feed", batch_no))
    table = KeyedTable(lake, ITEMS_SPEC)
    assert change_ids(table.read()) == [] and change_ids(table.rejected.read()) == [2]


def test_new_nested_columns_evolve_catalog_schema_without_rewrite(spark, lake):
    table = KeyedTable(lake, PARTITIONED_SPEC)
    before = table.merge(
        feed(spark, THREE_AREA_INSERTS).withColumn(
            "box", F.struct(F.lit(1).alias("width"))
        )
    )
    evolved_df = (
        feed(spark, [Change(4, "U", 1)])
        .drop("price")
        .withColumn("box", F.struct(F.lit(2).alias("height")))
    )
    after = table.merge(evolved_df.withColumn("colour", F.lit("red")))
    assert after.parts["area_part=south"] == before.parts["area_part=south"]
    assert row_multiset(table.read(), "price", "box.width", "box.height", "colour") == {
        (None, None, 2, "red"): 1,
        (1, 1, None, None): 2,
    }


def test_type_widening_rewrites_incompatible_partitions(spark, lake):
    table = KeyedTable(lake, PARTITIONED_SPEC)
    table.merge(feed(spark, [*THREE_AREA_INSERTS, Change(9, "I", None)]))
    table.merge(
        feed(spark, [Change(4, "U", 1), Change(10, "I", None)]).withColumn(
            "price", F.lit(1.5)
        )
    )
    assert row_multiset(table.read(), "price") == {(1.5,): 1, (1.0,): 2}
    assert row_multiset(table.rejected.read(), "price") == {(1.5,): 1, (1.0,): 1}


@pytest.mark.parametrize("price", [1.5, True])
def test_merge_rejects_lossy_type_change(spark, lake, price):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.merge(feed(spark, [Change(1, "I", 1, price=2**53 + 1)]))
    with pytest.raises(IncompatibleSchema):
        table.merge(feed(spark, [Change(2, "I", 2)]).withColumn("price", F.lit(price)))
    assert row_multiset(table.read(), "price") == {(2**53 + 1,): 1}


def test_numeric_key_matches_its_string_representation(spark, lake):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.merge(feed(spark, [Change(1, "I", 17)]))
    string_key = F.when(F.col("change_id") == 2, "17").otherwise("017")
    table.merge(
        feed(spark, [Change(2, "U", 0), Change(3, "I", 0)]).withColumn("id", string_key)
    )
    assert row_multiset(table.read(), "id", "change_id") == {
        ("17", 2): 1,
        ("017", 3): 1,
    }


def test_tie_break_without_change_id_is_independent_of_input_order(spark, lake):
    tied_changes = [
        Change(0, op, 1, price=price) for op in ("U", "D") for price in range(5)
    ]
    results = []
    for name, changes in (
        ("forwards", tied_changes),
        ("backwards", tied_changes[::-1]),
    ):
        table = KeyedTable(lake, replace(ITEMS_SPEC, name=name))
        table.merge(feed(spark, changes).drop("change_id"))
        results.append(row_multiset(table.read()))
    assert results[0] == results[1] and results[0].total() == 1


def test_merge_requires_key_column_but_not_op_column(spark, lake):
    table = KeyedTable(lake, ITEMS_SPEC)
    with pytest.raises(UnusableSetting):
        table.merge(feed(spark, THREE_AREA_INSERTS).drop("id"))
    table.merge(feed(spark, THREE_AREA_INSERTS).drop("op"))
    assert change_ids(table.read()) == [1, 2, 3]


def test_parallelism_sets_output_file_count(spark, lake):
    table = KeyedTable(lake, replace(ITEMS_SPEC, parallelism=3))
    table.bulk_load(feed(spark, [Change(key, "I", key) for key in range(200)]))
    assert len(table.store.read().inputFiles()) == 3


def test_merge_rewrites_only_affected_key_buckets(spark, lake):
    table = KeyedTable(lake, replace(ITEMS_SPEC, key_buckets=8))
    before = table.bulk_load(feed(spark, [Change(key, "I", key) for key in range(100)]))
    after = table.merge(feed(spark, [Change(100, "U", 5), Change(101, "I", None)]))
    assert (
        len(before.parts) == 8
        and sum(after.parts[name] != part for name, part in before.parts.items()) == 1
    )

    table.merge(feed(spark, [Change(102, "D", 6)]).withColumn("id", F.lit("6")))
    assert change_ids(table.read()) == sorted({*range(101)} - {5, 6})
    with pytest.raises(UnusableSetting):
        KeyedTable(lake, replace(ITEMS_SPEC, key_buckets=9)).merge(
            feed(spark, THREE_AREA_INSERTS)
        )


def test_first_soft_delete_backfills_flag_in_unaffected_partitions(spark, lake):
    table = KeyedTable(lake, PARTITIONED_SPEC)
    table.bulk_load(feed(spark, THREE_AREA_INSERTS))
    for change in (Change(4, "D", 1, area="north"), Change(5, "D", 2, area="south")):
        table.merge(feed(spark, [change]), SOFT_DELETE)
    assert row_multiset(table.read(), "change_id", "is_deleted") == {
        (1, True): 1,
        (2, True): 1,
        (3, False): 1,
    }


@pytest.mark.parametrize(
    "spec",
    [
        ITEMS_SPEC,
        PARTITIONED_SPEC,
        replace(PARTITIONED_SPEC, key_buckets=3),
        replace(PARTITIONED_SPEC, global_key=True, key_buckets=2),
    ],
)
def test_merges_match_replay_with_and_without_broadcast(spark, lake, broadcasts, spec):
    table = KeyedTable(lake, spec)
    expected = []
    changes = random_changes(6)
    for batch_no in (1, 2, 3):
        table.merge(feed(spark, filter_by_batch(changes, batch_no)))
        expected = replay(
            expected, filter_by_batch(changes, batch_no), attrgetter(*spec.identity)
        )
    assert change_ids(table.read()) == change_ids(expected)
    assert change_ids(table.rejected.read()) == change_ids(
        [change for change in changes if change.id is None]
    )


def test_append_preserves_all_rows_and_existing_files(spark, lake):
    table = AppendTable(lake, TableSpec("shop", "sale", partition_by="area"))
    table.append(
        feed(spark, [Change(1, "I", None), Change(1, "I", None)]), Mark("feed", 0)
    )
    existing_files = set(table.store.read().inputFiles())
    evolved_df = feed(
        spark, [Change(2, "D", 1), Change(3, "I", 1, area=None)]
    ).withColumn("colour", F.lit("red"))
    table.append(evolved_df, Mark("feed", 1))
    assert table.append(evolved_df, Mark("feed", 1)) is None
    assert existing_files < set(table.store.read().inputFiles())
    assert row_multiset(table.read(), "change_id", "area", "colour") == {
        (1, "north", None): 2,
        (2, "north", "red"): 1,
        (3, None, "red"): 1,
    }


def test_append_rewrites_files_for_type_widening_unless_lossy(spark, lake):
    double_price_df = feed(spark, THREE_AREA_INSERTS).withColumn("price", F.lit(0.5))
    table, large_value_table = (
        AppendTable(lake, TableSpec("shop", name)) for name in ("sale", "large")
    )
    table.append(feed(spark, THREE_AREA_INSERTS))
    table.append(double_price_df)
    assert row_multiset(table.read(), "price") == {(1.0,): 3, (0.5,): 3}
    large_value_table.append(feed(spark, [Change(1, "I", 1, price=2**53 + 1)]))
    with pytest.raises(IncompatibleSchema):
        large_value_table.append(double_price_df)


def test_consolidate_preserves_rows_and_skips_already_compacted_data(spark, lake):
    table = AppendTable(lake, TableSpec("shop", "sale", partition_by="area"))
    changes = [*THREE_AREA_INSERTS, Change(4, "D", None, area=None)]
    for _ in range(3):
        table.append(feed(spark, changes))
    first_commit = table.consolidate()
    assert len(table.entry.partitions()) == 4 and table.consolidate() is None

    for _ in range(2):
        table.append(feed(spark, changes[:1]))
    second_commit = table.consolidate()
    assert (
        first_commit.parts.items() < second_commit.parts.items()
        and len(table.entry.partitions()) == 5
    )
    assert change_ids(table.read()) == change_ids(changes * 3 + changes[:1] * 2)


@pytest.mark.parametrize("policy", [OP_AWARE, UPSERT_THEN_DELETE, PARTIAL_UPDATE])
@pytest.mark.parametrize(
    ("spec", "settings"),
    [
        (PARTITIONED_SPEC, {"spark.sql.autoBroadcastJoinThreshold": "600"}),
        (replace(PARTITIONED_SPEC, key_buckets=3), NO_BROADCASTS),
    ],
    ids=["some partitions broadcast", "buckets"],
)
def test_avoiding_target_shuffle_does_not_change_merge_result(
    spark, lake, policy, spec, settings
):
    table = KeyedTable(lake, spec)
    table.bulk_load(
        feed(
            spark,
            [
                change._replace(change_id=-1 - change.change_id)
                for change in random_changes(3)
            ],
        )
    )
    changes_df = spec.prepare(feed(spark, random_changes(4))).filter("id IS NOT NULL")
    expected_df = policy.apply(
        table.store.read(), changes_df, spec.identity, spec.ranking_of(changes_df)
    )
    with configured(spark, settings):
        table.merge(changes_df, policy)
    assert row_multiset(table.read(), *expected_df.columns) == row_multiset(expected_df)


def test_key_type_widening_rebuckets_all_rows(spark, lake, broadcasts):
    table = KeyedTable(lake, replace(ITEMS_SPEC, key_buckets=4))
    table.bulk_load(
        feed(spark, [Change(key, "I", key) for key in range(20)]).withColumn(
            "id", F.col("id").cast("int")
        )
    )
    table.merge(feed(spark, [Change(20, "U", 0)]))
    table.merge(feed(spark, [Change(20 + key, "D", key) for key in range(1, 19)]))
    assert change_ids(table.read()) == [19, 20]
    assert change_ids(table.read().filter("id = 19")) == [19]


@pytest.mark.parametrize("spec", [ITEMS_SPEC, PARTITIONED_SPEC])
def test_only_partitions_with_many_small_files_are_consolidated(spark, lake, spec):
    rows = [
        *(Change(key, "I", key) for key in range(40)),
        Change(40, "I", 40, area="south"),
    ]
    KeyedTable(lake, replace(spec, parallelism=6)).bulk_load(feed(spark, rows))
    table = KeyedTable(lake, spec)
    assert table.consolidate() == []
    assert table.consolidate(max_small_files=4) == [
        "area_part=north" if spec.partition_by else ""
    ]
    assert table.consolidate(max_small_files=4) == []
    assert len(table.store.read().inputFiles()) == len(table.store.head().parts)
    assert change_ids(table.read()) == change_ids(rows)


def test_partition_column_widened_to_double_still_matches_existing_rows(spark, lake):
    table = KeyedTable(lake, replace(ITEMS_SPEC, partition_by="size"))
    table.merge(
        feed(spark, THREE_AREA_INSERTS).withColumn("size", F.col("id").cast("int"))
    )
    table.merge(feed(spark, [Change(4, "U", 1)]).withColumn("size", F.lit(1.0)))
    assert row_multiset(table.read(), "change_id", "size") == {
        (4, 1.0): 1,
        (2, 2.0): 1,
        (3, 3.0): 1,
    }


def test_merge_raises_write_conflict_on_concurrent_commit(spark, lake):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.merge(feed(spark, THREE_AREA_INSERTS))

    def apply_with_concurrent_commit(*args):
        KeyedTable(lake, ITEMS_SPEC).merge(feed(spark, [Change(4, "I", 4)]))
        return OP_AWARE.apply(*args)

    with pytest.raises(WriteConflict):
        table.merge(
            feed(spark, [Change(5, "I", 5)]),
            replace(OP_AWARE, apply=apply_with_concurrent_commit),
        )
    assert change_ids(table.read()) == [1, 2, 3, 4]

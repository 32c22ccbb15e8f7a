"""NewestWinsTable keeps the latest record per key, regardless of batch boundaries and arrival order."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    Change,
    row_multiset,
    change_ids,
    feed,
    filter_by_batch,
    random_changes,
    random_stored_rows,
    replay,
    make_stored_df,
)
from tidemere.tables import Mark, NewestWinsTable, TableSpec

ITEMS_SPEC = TableSpec("shop", "item", ("id",), partition_by="area")


@pytest.mark.parametrize(
    ("order", "max_loads", "buckets"),
    [
        ((1, 2, 3), 20, None),
        ((3, 1, 2), 20, None),
        ((3, 1, 2), 2, None),
        ((2, 3, 1), 1, None),
        ((3, 1, 2), 2, 8),
    ],
)
def test_keeps_latest_record_regardless_of_batch_order_and_compaction(
    spark, lake, order, max_loads, buckets
):
    stored_rows = random_stored_rows(5)
    changes = random_changes(5, count=40)
    table = NewestWinsTable(
        lake, replace(ITEMS_SPEC, key_buckets=buckets), max_loads=max_loads
    )
    table.start_with(make_stored_df(spark, stored_rows))
    for batch_no in order:
        table.merge(feed(spark, filter_by_batch(changes, batch_no)))
        assert len(table.store.head().parts) <= max_loads * (buckets or 1)

    sorted_rows = sorted(
        [*stored_rows, *changes],
        key=lambda row: (*row.rank[:2], row.batch_no > 0, row.change_id),
    )
    latest_by_key = {row.id: row for row in sorted_rows if row.id is not None}
    assert change_ids(table.read()) == change_ids(
        [row for row in latest_by_key.values() if row.op != "D"]
    )


def test_initially_empty_table_hides_tombstones_and_internal_columns(
    spark, lake, broadcasts
):
    changes = random_changes(6)
    table = NewestWinsTable(lake, ITEMS_SPEC)
    for batch_no in (3, 1, 2):
        table.merge(feed(spark, filter_by_batch(changes, batch_no)))
    assert change_ids(table.read()) == change_ids(replay([], changes))
    assert change_ids(table.rejected.read()) == change_ids(
        [change for change in changes if change.id is None]
    )
    assert not [name for name in table.read().columns if name.startswith("_")]


@pytest.mark.parametrize(
    ("first_rows_compete", "left"), [(True, (7, 10, False)), (False, (7, None, True))]
)
def test_tombstone_drops_payload_and_initial_row_precedence_is_configurable(
    spark, lake, first_rows_compete, left
):
    table = NewestWinsTable(
        lake, ITEMS_SPEC, max_loads=1, first_rows_compete=first_rows_compete
    )
    table.start_with(make_stored_df(spark, [Change(1, None, 7, minute=90, price=10)]))
    table.merge(feed(spark, [Change(2, "D", 7, minute=None, price=55)]))
    assert row_multiset(table.store.read(), "id", "price", "_tombstone") == {left: 1}


def test_merge_writes_only_its_batch_and_is_idempotent(spark, lake):
    table = NewestWinsTable(lake, ITEMS_SPEC)
    before = table.start_with(make_stored_df(spark, random_stored_rows(5)))
    batch_df = feed(
        spark, [Change(1, "U", 0, minute=900), Change(2, "U", 0, minute=901)]
    )
    after = table.merge(batch_df, Mark("feed", 0))
    assert before.parts.items() < after.parts.items()
    assert change_ids(table.store.read(after.parts.keys() - before.parts.keys())) == [2]
    assert (
        table.merge(batch_df, Mark("feed", 0)) is None
        and table.merge(feed(spark, [])) is None
    )


def test_compaction_rewrites_only_affected_buckets(spark, lake, broadcasts):
    table = NewestWinsTable(lake, replace(ITEMS_SPEC, key_buckets=4), max_loads=1)
    before = table.start_with(
        make_stored_df(spark, [Change(key, None, key) for key in range(30)])
    )
    after = table.merge(
        feed(spark, [Change(99, "D", 7, minute=5)]).withColumn(
            "id", F.col("id").cast("int")
        )
    )
    assert (
        len(before.parts) == len(after.parts) == 4
        and len(before.parts.items() & after.parts.items()) == 3
    )
    assert change_ids(table.read()) == [key for key in range(30) if key != 7]
    assert not [name for name in table.read().columns if name.startswith("_")]


def test_rebucketing_preserves_tombstones(spark, lake):
    NewestWinsTable(lake, ITEMS_SPEC).merge(
        feed(spark, [Change(1, "I", 1), Change(2, "D", 2, minute=9)])
    )
    table = NewestWinsTable(lake, replace(ITEMS_SPEC, key_buckets=4))
    assert (
        table.merge(feed(spark, [Change(3, "I", 2), Change(4, "I", 4)])).buckets.number
        == 4
    )
    assert change_ids(table.read()) == [1, 4]


@pytest.mark.parametrize("buckets", [None, 2])
def test_view_reflects_added_columns_and_widened_types(spark, lake, buckets):
    table = NewestWinsTable(lake, replace(ITEMS_SPEC, key_buckets=buckets))
    table.merge(feed(spark, [Change(1, "I", 1)]))
    table.merge(feed(spark, [Change(2, "I", 2)]).withColumn("colour", F.lit("red")))
    table.merge(feed(spark, [Change(3, "I", 3)]).withColumn("price", F.lit(0.5)))
    assert row_multiset(table.read(), "price", "colour") == {
        (1.0, None): 1,
        (1.0, "red"): 1,
        (0.5, None): 1,
    }

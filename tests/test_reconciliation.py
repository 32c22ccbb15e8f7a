"""Reconciliation of a table with a reload, checked against a plain Python reference."""

from collections import Counter

import pytest

from tests.rows import Change, row_multiset, change_ids, feed, random_changes, replay
from tidemere.jobs.reconciliation import reconcile
from tidemere.tables import KeyedTable, TableSpec

ITEMS_SPEC = TableSpec("shop", "item", ("id",))


def full_load(seed):
    return [
        change._replace(op=None) for change in random_changes(seed, count=25, keys=20)
    ]


def values(rows):
    return {row.id: (row.area, row.price) for row in replay([], rows)}


@pytest.mark.parametrize("complete", [False, True])
def test_reconcile_applies_reload_and_is_idempotent(spark, lake, complete):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.merge(feed(spark, full_load(1)))
    old_values = values(full_load(1))
    new_values = values(full_load(2))
    expected = new_values if complete else old_values | new_values

    corrections_df = reconcile(table, feed(spark, full_load(2)), complete=complete)
    assert row_multiset(corrections_df, "id", "op") == Counter(
        (key, "I" if key not in old_values else "D" if key not in expected else "U")
        for key in old_values | expected
        if old_values.get(key) != expected.get(key)
    )
    assert row_multiset(table.read(), "id", "area", "price") == Counter(
        (key, *row) for key, row in expected.items()
    )

    commit_no = table.store.head().number
    assert reconcile(table, feed(spark, full_load(2)), complete=complete).isEmpty()
    assert table.store.head().number == commit_no


def test_reconcile_compares_only_payload_and_deduplicates_stored_rows(spark, lake):
    table = KeyedTable(lake, ITEMS_SPEC)
    table.bulk_load(
        feed(
            spark,
            [
                Change(1, "I", 1),
                Change(2, "I", 2),
                Change(3, "I", 3),
                Change(3, "I", 3),
            ],
        )
    )
    reload = [
        Change(11, None, 1, minute=9, batch_no=7),
        Change(12, None, 2, area="", price=None),
        Change(13, None, 3),
    ]
    corrections_df = reconcile(table, feed(spark, reload))
    assert {row.id: row.changed_columns for row in corrections_df.collect()} == {
        2: ["area", "price"],
        3: [],
    }
    assert change_ids(table.read()) == [1, 12, 13]


def test_complete_reload_deletes_stale_row_from_previous_partition(spark, lake):
    table = KeyedTable(lake, TableSpec("shop", "item", ("id",), partition_by="area"))
    table.merge(
        feed(spark, [Change(1, "I", 1, area=None), Change(2, "U", 1, area="south")])
    )
    corrections_df = reconcile(
        table, feed(spark, [Change(3, None, 1, area="south")]), complete=True
    )
    assert row_multiset(corrections_df, "op", "area") == {("D", None): 1}
    assert change_ids(table.read()) == [2]


def test_reconcile_preserves_columns_missing_from_reload(spark, lake):
    table = KeyedTable(lake, TableSpec("shop", "item", ("id",), ranking="change_id"))
    reload_schema = "change_id long, id long, price long"
    table.merge(
        spark.createDataFrame(
            [(1, 1, 5, "red"), (2, 2, 6, "blue")], f"{reload_schema}, colour string"
        )
    )
    reconcile(
        table,
        spark.createDataFrame([(3, 1, 50), (4, 3, 7)], reload_schema),
        complete=True,
    )
    assert row_multiset(table.read(), "id", "price", "colour") == {
        (1, 50, "red"): 1,
        (3, 7, None): 1,
    }

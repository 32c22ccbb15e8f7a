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
    replay_in_two_phases,
)
from tidemere.errors import OutOfOrderDelivery
from tidemere.operators.changelog import compaction_schedule
from tidemere.streaming.sinks import log_and_compact
from tidemere.tables import Mark, MergeOnReadTable, TableSpec

ITEMS_SPEC = TableSpec("shop", "item", ("id",))
STORED = random_stored_rows(7)
CHANGES = random_changes(7, batches=(1, 2, 5))


def make_merge_on_read_table(spark, lake, spec=ITEMS_SPEC, changes=CHANGES):
    table = MergeOnReadTable(lake, spec)
    table.bulk_load(feed(spark, STORED))
    table.log_changes(feed(spark, changes), delivery="batch_no")
    return table


def rewritten(*batches, identity=lambda row: row.id):
    rows = STORED
    for batch_no in batches:
        rows = replay_in_two_phases(rows, filter_by_batch(CHANGES, batch_no), identity)
    return change_ids(rows)


def test_realtime_view_matches_copy_on_write_replay(spark, lake):
    table = make_merge_on_read_table(spark, lake)
    assert change_ids(table.read()) == rewritten(1, 2, 5)
    assert change_ids(table.read_optimized()) == rewritten()


def test_compaction_updates_base_and_preserves_realtime_view(spark, lake):
    def get_merge_key(row):
        return row.id, row.area

    table = make_merge_on_read_table(
        spark, lake, replace(ITEMS_SPEC, partition_by="area")
    )
    table.compact(up_to=4)
    assert change_ids(table.read_optimized()) == rewritten(1, 2, identity=get_merge_key)
    assert change_ids(table.read()) == rewritten(1, 2, 5, identity=get_merge_key)
    assert [(commit.number, commit.delivery) for commit in table.pending()] == [
        (5, 5),
        (6, 5),
    ]


def test_interrupted_compaction_preserves_data_and_can_be_retried(spark, lake):
    make_merge_on_read_table(spark, lake).fold_into_base(up_to=4)
    table = MergeOnReadTable(lake, ITEMS_SPEC)
    assert change_ids(table.read()) == rewritten(1, 2, 5)
    base_head = table.base.store.head()
    table.compact(up_to=4)
    assert table.base.store.head() == base_head and len(table.pending()) == 2
    assert change_ids(table.read()) == rewritten(1, 2, 5)


def test_empty_commits_are_skipped_and_numbering_continues_after_compaction(
    spark, lake
):
    changes = [
        Change(1, "D", 0, batch_no=1),
        Change(2, None, 2, batch_no=2),
        Change(3, "U", None, batch_no=3),
    ]
    table = make_merge_on_read_table(spark, lake, changes=changes)
    assert row_multiset(
        table.log.entry.read(), "_commit_no", "_is_delete", "id", "change_id"
    ) == {(1, True, 0, None): 1}
    table.compact(up_to=1)
    table.log_changes(feed(spark, [Change(4, "I", 0)]))
    assert row_multiset(table.read().filter("id = 0"), "_commit_no", "change_id") == {
        (2, 4): 1
    }


def test_rejects_already_logged_batch(spark, lake):
    table = make_merge_on_read_table(spark, lake)
    with pytest.raises(OutOfOrderDelivery):
        table.log_changes(
            feed(spark, [Change(1, "U", 1, batch_no=5)]), delivery="batch_no"
        )


def test_new_column_appears_in_both_views_without_rewriting_base(spark, lake):
    table = make_merge_on_read_table(spark, lake, changes=[])
    base_files = table.read_optimized().inputFiles()
    table.log_changes(
        feed(spark, [Change(1, "U", 0)]).withColumn("colour", F.lit("red"))
    )
    assert row_multiset(table.read(), "colour") == {
        ("red",): 1,
        (None,): len(STORED) - 1,
    }
    assert row_multiset(table.read_optimized(), "colour") == {(None,): len(STORED)}
    assert sorted(table.read_optimized().inputFiles()) == sorted(base_files)


def test_table_and_schedule_agree_on_when_compaction_is_due(spark, lake):
    ops_by_batch = {1: "U", 2: "UD", 3: "U", 4: "D", 6: "UD", 7: "U"}
    changes = [
        Change(batch, op, 1, batch_no=batch)
        for batch, ops in ops_by_batch.items()
        for op in ops
    ]
    schedule_df = compaction_schedule(
        feed(spark, [Change(0, "D", 1, batch_no=0), *changes]), threshold=3
    )
    assert row_multiset(schedule_df) == {("shop", "item", 8, 2, 1, 2, 6): 1}
    table = make_merge_on_read_table(spark, lake, changes=changes)
    assert (table.due_commit(threshold=3), table.due_commit(threshold=9)) == (7, None)


def test_type_change_incompatible_with_existing_files_rewrites_base_and_log(
    spark, lake
):
    table = make_merge_on_read_table(spark, lake)
    rows_before = row_multiset(table.read(), "change_id", "price")
    table.log_changes(
        feed(spark, [Change(5000, "I", 5000)]).withColumn("price", F.lit(0.5))
    )
    assert row_multiset(table.read(), "change_id", "price") == {
        **rows_before,
        (5000, 0.5): 1,
    }
    assert change_ids(table.read_optimized()) == rewritten()


def test_splitting_source_batches_across_micro_batches_produces_same_views(spark, lake):
    table = make_merge_on_read_table(spark, lake, changes=[])
    sorted_changes = sorted(CHANGES, key=lambda change: change.batch_no)
    for batch_id, offset in enumerate(range(0, len(sorted_changes), 25)):
        log_and_compact(table, threshold=2)(
            feed(spark, sorted_changes[offset : offset + 25]), Mark("feed", batch_id)
        )
    assert change_ids(table.read()) == rewritten(1, 2, 5)
    assert change_ids(table.read_optimized()) == rewritten(1, 2)
    assert [(commit.number, commit.delivery) for commit in table.pending()] == [
        (5, 5),
        (6, 5),
    ]

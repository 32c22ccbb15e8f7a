"""Tests for table history, using a commit-by-commit replay as the reference."""

from collections import Counter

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
    make_timestamped_feed,
)
from tidemere.errors import CommitNotRetained, IncompatibleSchema, OutOfOrderDelivery
from tidemere.operators.versions import rollup_by_commit, row_versions, write_statistics
from tidemere.storage import Folder
from tidemere.tables import HistoryTable, Mark, TableSpec

COMMITS = [0, 1, 2, 4, 5, 7, 9]
STORED = random_stored_rows(8)
CHANGES = [
    *random_changes(8, batches=(1, 2, 4, 7, 9)),
    Change(5000, "I", None, batch_no=5),
]


def expected_snapshot(commit, without=None):
    rows = STORED
    for batch_no in range(1, commit + 1):
        rows = (
            rows
            if batch_no == without
            else replay(rows, filter_by_batch(CHANGES, batch_no))
        )
    return rows


@pytest.fixture
def history(spark, lake):
    table = HistoryTable(lake, TableSpec("shop", "item", ("id",), retained_commits=4))
    table.create(
        make_stored_df(spark, STORED), feed(spark, filter_by_batch(CHANGES, 1, 2))
    )
    table.apply(feed(spark, filter_by_batch(CHANGES, 4, 5, 7, 9)))
    return table


def test_clean_removes_expired_files_and_preserves_retained_snapshots(spark, history):
    parts_before = history.store.head().parts
    removed = history.clean()
    assert removed == ["ended_commit_no=1", "ended_commit_no=2", "ended_commit_no=4"]
    assert not any(
        Folder(spark, parts_before[name].location).exists() for name in removed
    )
    assert history.clean() == []
    assert history.retained_commits() == [4, 5, 7, 9]
    for commit in history.retained_commits():
        assert change_ids(history.read_as_of(commit)) == change_ids(
            expected_snapshot(commit)
        )


def test_rejects_expired_unknown_and_out_of_order_commits(spark, history):
    for commit in (2, 6, 10):
        with pytest.raises(CommitNotRetained):
            history.read_as_of(commit)
    with pytest.raises(OutOfOrderDelivery):
        history.apply(feed(spark, filter_by_batch(CHANGES, 9)))


def test_rollback_and_resume_matches_history_without_bad_batch(spark, history):
    history.roll_back_to(5)
    assert change_ids(history.read()) == change_ids(expected_snapshot(5))
    history.apply(feed(spark, filter_by_batch(CHANGES, 9)))
    assert change_ids(history.read()) == change_ids(expected_snapshot(9, without=7))
    assert (
        history.versions.read().filter("commit_no = 7 OR ended_commit_no = 7").isEmpty()
    )
    with pytest.raises(CommitNotRetained):
        history.read_as_of(7)


def test_apply_rewrites_only_affected_buckets(spark, lake, broadcasts):
    table = HistoryTable(lake, TableSpec("shop", "item", ("id",), key_buckets=4))
    table.create(
        make_stored_df(spark, [Change(key, None, key) for key in range(30)]),
        feed(spark, []),
    )
    parts_before = table.store.head().parts
    table.apply(
        feed(spark, [Change(99, "U", 7)]).withColumn("id", F.col("id").cast("int"))
    )
    assert (
        len(parts_before) == 4
        and len(parts_before.items() & table.store.head().parts.items()) == 3
    )
    assert change_ids(table.read()) == [*range(7), *range(8, 30), 99]
    assert change_ids(table.read_as_of(0)) == [*range(30)]
    assert not [
        name
        for name in (*table.read().columns, *table.read_as_of(0).columns)
        if name.startswith("_")
    ]


@pytest.mark.parametrize(
    ("op", "key", "n_kept"), [("U", 7, 3), ("D", 7, 3), ("I", 77, 3), ("D", 77, 4)]
)
def test_rollback_rewrites_only_buckets_changed_by_reverted_commits(
    spark, lake, op, key, n_kept
):
    table = HistoryTable(lake, TableSpec("shop", "item", ("id",), key_buckets=4))
    table.create(
        make_stored_df(spark, [Change(i, None, i) for i in range(30)]),
        feed(spark, [Change(99, op, key)]),
    )
    parts_before = table.store.head().parts
    table.roll_back_to(0)
    parts_after = table.store.head().parts
    assert (
        len(parts_after) == 4
        and len(parts_before.items() & parts_after.items()) == n_kept
    )
    assert change_ids(table.read()) == [*range(30)] and table.retained_commits() == [0]


def test_bucketing_existing_history_preserves_versions(spark, lake, history):
    table = HistoryTable(
        lake, TableSpec("shop", "item", ("id",), key_buckets=3, retained_commits=4)
    )
    table.roll_back_to(5)
    table.apply(feed(spark, filter_by_batch(CHANGES, 9)))
    assert table.store.head().buckets.number == 3
    assert change_ids(table.read()) == change_ids(expected_snapshot(9, without=7))
    assert change_ids(table.read_as_of(4)) == change_ids(expected_snapshot(4))


def test_null_keys_are_quarantined_and_marked_batch_is_applied_once(spark, history):
    new_changes = [
        Change(6000, "I", 99, batch_no=10),
        Change(6001, "I", None, batch_no=10),
    ]
    for _ in range(2):
        history.apply(feed(spark, new_changes), Mark("inbox", 0))
    assert change_ids(history.read()) == change_ids(
        replay(expected_snapshot(9), new_changes)
    )
    assert change_ids(history.rejected.read()) == change_ids(
        [c for c in CHANGES + new_changes if c.id is None]
    )


def test_new_column_is_null_in_earlier_versions_and_incompatible_type_is_rejected(
    spark, history
):
    changes_df = feed(spark, [Change(6000, "I", 99, batch_no=10)])
    with pytest.raises(IncompatibleSchema):
        history.apply(changes_df.withColumn("price", F.lit("free")))
    history.apply(changes_df.withColumn("colour", F.lit("red")))
    assert row_multiset(history.read(), "colour") == {
        ("red",): 1,
        (None,): len(expected_snapshot(9)),
    }
    assert row_multiset(history.read_as_of(7), "colour") == {
        (None,): len(expected_snapshot(7))
    }


def test_changes_between_matches_snapshot_diff(history):
    old, new = (
        {row.id: row.change_id for row in expected_snapshot(commit)}
        for commit in (4, 7)
    )
    expected = Counter(
        (
            key,
            "insert" if key not in old else "delete" if key not in new else "update",
            old.get(key),
            new.get(key),
        )
        for key in {*old, *new}
        if old.get(key) != new.get(key)
    )
    assert (
        row_multiset(
            history.changes_between(4, 7),
            "id",
            "change_kind",
            "old.change_id",
            "new.change_id",
        )
        == expected
    )


def test_write_statistics_account_for_every_commit(spark):
    stats = sorted(
        write_statistics(
            make_stored_df(spark, STORED), make_timestamped_feed(spark, CHANGES), ["id"]
        ).collect()
    )
    expected_counts = [
        (commit, len(expected_snapshot(commit))) for commit in COMMITS[1:]
    ]
    assert [(row.commit_no, row.n_live) for row in stats] == expected_counts
    for row in stats:
        batch_keys = {
            change.id for change in filter_by_batch(CHANGES, row.commit_no)
        } - {None}
        assert (
            row.n_inserted + row.n_updated + row.n_deleted + row.n_missed_deletes
            == len(batch_keys)
        )


def test_rollup_matches_full_recompute_at_every_commit(spark):
    prices = {}
    for commit in COMMITS:
        for row in expected_snapshot(commit):
            prices.setdefault((commit, row.area), []).append(row.price or 0)
    versions_df = row_versions(
        make_stored_df(spark, STORED), make_timestamped_feed(spark, CHANGES), ["id"]
    )
    rollup_df = rollup_by_commit(versions_df, ["area"], ["price"], COMMITS)
    assert row_multiset(rollup_df) == Counter(
        (*group, len(values), sum(values)) for group, values in prices.items()
    )

"""Tests for merge policies, using sequential replays in plain Python as the reference."""

from collections import Counter

import pytest

from tests.rows import (
    Change,
    row_multiset,
    change_ids,
    filter_by_batch,
    random_changes,
    random_stored_rows,
    replay,
    replay_in_two_phases,
    make_stored_df,
    make_timestamped_feed,
)
from tidemere.functions.envelope import SOURCE_TIME_ORDER, ChangeKind
from tidemere.operators import merge
from tidemere.operators.changes import deleted_keys, precombine
from tidemere.operators.joins import split_by_broadcast_keys
from tidemere.runtime import materialize, create_small_df

SEEDS = [1, 2, 3]


def run(spark, policy, stored, *batches, keys=("id",), **options):
    df = make_stored_df(spark, stored)
    for changes in batches:
        df = policy(
            df,
            make_timestamped_feed(spark, changes).filter("id IS NOT NULL"),
            keys,
            **options
        )
    return df


@pytest.mark.parametrize("seed", SEEDS)
def test_op_aware_merge_matches_replay(spark, seed):
    stored = random_stored_rows(seed)
    changes = random_changes(seed, count=40)
    assert change_ids(run(spark, merge.merge_op_aware, stored, changes)) == change_ids(
        replay(stored, changes)
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_upsert_then_delete_matches_two_phase_replay_within_partitions(spark, seed):
    stored = random_stored_rows(seed)
    changes = random_changes(seed)
    expected = replay_in_two_phases(stored, changes, lambda row: (row.id, row.area))
    merged_df = run(
        spark, merge.upsert_then_delete, stored, changes, keys=["id", "area"]
    )
    assert change_ids(merged_df) == change_ids(expected)


def test_reinserted_key_is_kept_by_op_aware_merge_but_not_upsert_then_delete(spark):
    changes = [Change(1, "D", 7, minute=1), Change(2, "I", 7, minute=2)]
    assert change_ids(run(spark, merge.merge_op_aware, [], changes)) == [2]
    assert change_ids(run(spark, merge.upsert_then_delete, [], changes)) == []


def test_upsert_replaces_all_matching_rows_even_if_newer(spark):
    stored = [
        Change(1, None, 7, minute=90),
        Change(2, None, 7, minute=91),
        Change(3, None, 8),
        Change(3, None, 8),
    ]
    assert change_ids(
        run(
            spark,
            merge.upsert,
            stored,
            [Change(4, "U", 7, minute=1), Change(5, "D", 8)],
        )
    ) == [3, 3, 4]


@pytest.mark.parametrize(
    "policy", [merge.merge_op_aware, merge.upsert_then_delete, merge.merge_soft_delete]
)
def test_merge_is_idempotent(spark, policy):
    stored = random_stored_rows(4)
    changes = random_changes(4)
    assert row_multiset(
        run(spark, policy, stored, changes, changes[::-1])
    ) == row_multiset(run(spark, policy, stored, changes))


@pytest.mark.parametrize(
    "name",
    [
        "UPSERT",
        "DELETE",
        "UPSERT_THEN_DELETE",
        "OP_AWARE",
        "SOFT_DELETE",
        "PARTIAL_UPDATE",
    ],
)
def test_small_batch_broadcast_merge_matches_full_merge(spark, name):
    policy = getattr(merge, name)
    keys = ["id", "area"]
    first_batch = random_changes(5, count=30)
    second_batch = random_changes(6, count=30)
    stored_df = materialize(
        run(spark, policy.apply, random_stored_rows(5), first_batch, keys=keys)
    )
    changes_df = make_timestamped_feed(spark, second_batch).filter("id IS NOT NULL")
    unmatched_df, matched_df = split_by_broadcast_keys(
        stored_df, policy.acting(changes_df), keys
    )
    merged_df = policy.apply_to_met(matched_df, changes_df, keys, SOURCE_TIME_ORDER)
    assert row_multiset(unmatched_df.unionByName(merged_df)) == row_multiset(
        policy.apply(stored_df, changes_df, keys, SOURCE_TIME_ORDER)
    )


def test_soft_delete_keeps_last_values_across_commits(spark):
    stored = [Change(1, None, 1, price=10), Change(2, None, 2, price=20)]
    first_batch = [
        Change(3, "D", 1, minute=5, price=99),
        Change(4, "D", 2),
        Change(5, "D", 3, minute=None),
    ]
    second_batch = [Change(6, "I", 2, price=21)]
    merged_df = run(spark, merge.merge_soft_delete, stored, first_batch, second_batch)
    assert row_multiset(merged_df, "id", "is_deleted", "deleted_at", "price") == {
        (1, True, first_batch[0].time, 10): 1,
        (2, False, None, 21): 1,
        (3, True, None, None): 1,
    }


@pytest.mark.parametrize("seed", SEEDS)
def test_partial_update_matches_replay(spark, seed):
    stored = random_stored_rows(seed)
    changes = random_changes(seed, count=50, batches=(1, 2))
    expected = {
        row.id: (row.change_id, row.time, row.area, row.price) for row in stored
    }
    for change in sorted(
        (c for c in changes if c.id is not None), key=lambda c: (c.batch_no, c.rank)
    ):
        old_values = expected.pop(change.id, (None,) * 4)
        if change.op != "D":
            new_values = (change.change_id, change.time, change.area, change.price)
            expected[change.id] = tuple(
                old if new is None else new for old, new in zip(old_values, new_values)
            )
    merged_df = run(
        spark,
        merge.merge_partial_update,
        stored,
        filter_by_batch(changes, 1),
        filter_by_batch(changes, 2),
    )
    assert row_multiset(
        merged_df, "change_id", "update_ts_dms", "area", "price"
    ) == Counter(expected.values())


def test_similar_composite_keys_do_not_collide(spark):
    keys = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("", "a,b,c"),
        ("null", "x"),
        ("é", "x"),
        ("é", "x"),
        (None, "x"),
    ]
    changes_df = create_small_df(
        spark, [(*key, i) for i, key in enumerate(keys)], "a string, b string, n int"
    )
    assert sorted(
        row.n for row in precombine(changes_df, ["a", "b"], ["n"]).collect()
    ) == [0, 1, 2, 3, 4, 5]


def test_key_is_deleted_only_if_latest_change_is_delete(spark):
    changes = [
        Change(1, "D", 1, 1),
        Change(2, "I", 1, 2),
        Change(3, "D", 2, 1),
        Change(4, "I", 2, None),
        Change(5, "D", None),
    ]
    assert row_multiset(
        deleted_keys(make_timestamped_feed(spark, changes), ["id"])
    ) == {(2,): 1}


def test_empty_merge_phase_is_skipped():
    assert (
        merge.UPSERT_THEN_DELETE.narrowed_to({ChangeKind.DELETE, ChangeKind.FULL_LOAD})
        is merge.DELETE
    )
    assert (
        merge.UPSERT_THEN_DELETE.narrowed_to({ChangeKind.UPSERT, ChangeKind.REJECTED})
        is merge.UPSERT
    )
    assert (
        merge.UPSERT_THEN_DELETE.narrowed_to(set(ChangeKind))
        is merge.UPSERT_THEN_DELETE
    )

from collections import Counter

import pytest

from tests.rows import (
    Change,
    row_multiset,
    random_changes,
    random_stored_rows,
    replay,
    replay_in_two_phases,
    make_stored_df,
    make_timestamped_feed,
)
from tidemere.operators.audits import (
    find_late_changes,
    find_loader_mismatches,
    find_orphan_rows,
    find_stale_partition_copies,
)
from tidemere.runtime import create_small_df


@pytest.fixture(params=[10, 11])
def case(request):
    return random_stored_rows(request.param), random_changes(request.param, count=60)


def test_loader_mismatches_list_keys_where_replays_differ(spark, case):
    stored, changes = case
    op_aware, two_phase = (
        {row.id: row.change_id for row in replay_fn(stored, changes)}
        for replay_fn in (replay, replay_in_two_phases)
    )
    mismatches_df = find_loader_mismatches(
        make_stored_df(spark, stored), make_timestamped_feed(spark, changes), ["id"]
    )
    assert row_multiset(
        mismatches_df, "id", "op_aware_change_id", "two_phase_change_id"
    ) == Counter(
        (key, op_aware.get(key), two_phase.get(key))
        for key in {*op_aware, *two_phase}
        if op_aware.get(key) != two_phase.get(key)
    )


def test_stale_partition_copies_are_rows_a_global_key_would_drop(spark, case):
    stored, changes = case
    expected_stale = set(replay(stored, changes, lambda row: (row.id, row.area))) - set(
        replay(stored, changes)
    )
    stale_df = find_stale_partition_copies(
        make_stored_df(spark, stored),
        make_timestamped_feed(spark, changes),
        ["id"],
        "area",
    )
    assert row_multiset(stale_df, "id", "area", "change_id") == Counter(
        (row.id, row.area, row.change_id) for row in expected_stale
    )


def test_late_changes_match_pairwise_comparison(spark, case):
    changes = {change for change in case[1] if change.id is not None and change.time}
    expected = Counter()
    for change in changes:
        key_changes = [other for other in changes if other.id == change.id]
        newest_earlier_ts = max(
            (other.time for other in key_changes if other.batch_no < change.batch_no),
            default=change.time,
        )
        latest_in_batch = max(
            (other for other in key_changes if other.batch_no == change.batch_no),
            key=lambda other: other.rank,
        )
        if newest_earlier_ts > change.time:
            expected[
                change.change_id, newest_earlier_ts, latest_in_batch == change
            ] += 1
    late_df = find_late_changes(make_timestamped_feed(spark, case[1]), ["id"])
    assert (
        row_multiset(late_df, "change_id", "newest_earlier_ts", "wins_its_batch")
        == expected
    )


def test_orphan_rows_reference_deleted_or_unknown_parents(spark):
    stored = make_stored_df(spark, [Change(1, None, 1, minute=99), Change(2, None, 2)])
    changes = make_timestamped_feed(
        spark,
        [
            Change(3, "D", 1),
            Change(4, "D", 3, 1),
            Change(5, "I", 3, 2),
            Change(6, "D", None),
        ],
    )
    children = create_small_df(
        spark, [(key,) for key in (1, 1, 2, 3, 4, None)], "id bigint"
    )
    assert row_multiset(find_orphan_rows(children, stored, changes, ["id"])) == {
        (1, "deleted"): 2,
        (4, "unknown"): 1,
    }

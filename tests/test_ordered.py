"""Ordered per-key scans return the same result regardless of how a hot key is sliced."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    Change,
    row_multiset,
    random_changes,
    random_stored_rows,
    make_stored_df,
    make_timestamped_feed,
)
from tidemere.operators.audits import find_invalid_op_sequences
from tidemere.operators.ordered import (
    count_before,
    last_non_null_before,
    next_after,
    scan_in_order,
)
from tidemere.operators.timeline import as_of_join, build_timeline, validity_intervals
from tidemere.runtime import create_small_df

SLICE_SIZES = pytest.mark.parametrize("slice_rows", [None, 1, 3])
STORED = random_stored_rows(9)
CHANGES = random_changes(9, count=120)


def expected_events(key):
    rows = [
        row
        for row in [*STORED, *CHANGES]
        if row.id == key and key is not None and row.time
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row.time, row.batch_no > 0, row.change_id)
    )
    return list({row.time: row for row in sorted_rows}.values())


def events(spark):
    return build_timeline(
        make_stored_df(spark, STORED), make_timestamped_feed(spark, CHANGES), ["id"]
    )


@pytest.mark.parametrize("slice_rows", [None, 1, 7, 60])
def test_ordered_scans_match_python_reference(spark, slice_rows):
    choice = random.Random(1).choice
    rows = [
        (choice([0, 0, 0, 1, 2, None]), pos, choice([pos, *[None] * 20]))
        for pos in range(400)
    ]
    expected = Counter()
    for key, pos, _ in rows:
        prior_values = [
            value
            for row_key, row_pos, value in rows
            if row_key == key and row_pos < pos and value is not None
        ]
        later_positions = [
            row_pos for row_key, row_pos, _ in rows if row_key == key and row_pos > pos
        ]
        expected[
            pos,
            prior_values[-1] if prior_values else None,
            min(later_positions, default=None),
            len(prior_values),
        ] += 1
    value = F.col("value")
    scans = {
        "last": last_non_null_before(value),
        "next": next_after(F.col("place")),
        "count": count_before(value.isNotNull()),
    }
    scanned_df = scan_in_order(
        create_small_df(spark, rows, "key int, place int, value int"),
        ["key"],
        ["place"],
        scans,
        slice_rows,
    )
    assert row_multiset(scanned_df, "place", "last", "next", "count") == expected


@SLICE_SIZES
def test_validity_intervals_match_timeline(spark, slice_rows):
    expected = Counter()
    for key in range(14):
        timeline = expected_events(key)
        versions = [
            (row, next_row)
            for row, next_row in zip(timeline, [*timeline[1:], None])
            if row.op != "D"
        ]
        for version_no, (row, next_row) in enumerate(versions, 1):
            expected[
                key,
                version_no,
                row.time,
                next_row and next_row.time,
                bool(next_row and next_row.op == "D"),
                row.change_id,
            ] += 1
    intervals_df = validity_intervals(events(spark), ["id"], slice_rows)
    assert (
        row_multiset(
            intervals_df,
            "id",
            "version_no",
            "valid_from",
            "valid_to",
            "ended_by_delete",
            "change_id",
        )
        == expected
    )


@SLICE_SIZES
def test_as_of_join_selects_latest_event_at_or_before_each_fact(spark, slice_rows):
    facts = [
        Change(0, None, key, minute)
        for key in (0, 0, 1, 2, 99, None)
        for minute in (None, -1, 0, 45, 150, 999)
    ]
    expected = Counter()
    for fact in facts:
        history = [
            row
            for row in expected_events(fact.id)
            if fact.time and row.time <= fact.time
        ]
        expected[
            fact.id,
            fact.time,
            history[-1].change_id if history and history[-1].op != "D" else None,
        ] += 1
    joined_df = as_of_join(
        make_stored_df(spark, facts),
        events(spark),
        ["id"],
        "update_ts_dms",
        slice_rows=slice_rows,
    )
    assert row_multiset(joined_df, "id", "update_ts_dms", "state.change_id") == expected


@SLICE_SIZES
def test_invalid_op_sequences_match_python_reference(spark, slice_rows):
    violations = {
        ("I", True): "insert_of_present",
        ("U", False): "update_of_absent",
        ("D", False): "delete_of_absent",
    }
    state = {row.id: (True, None) for row in STORED}
    expected = Counter()
    for change in sorted(
        {c for c in CHANGES if c.id is not None and c.time}, key=lambda c: c.rank
    ):
        key_exists, previous_change_id = state.get(change.id, (False, None))
        if violation := violations.get((change.op, key_exists)):
            expected[change.change_id, change.id, violation, previous_change_id] += 1
        state[change.id] = change.op != "D", change.change_id
    assert (
        row_multiset(
            find_invalid_op_sequences(
                make_stored_df(spark, STORED),
                make_timestamped_feed(spark, CHANGES),
                ["id"],
                slice_rows,
            )
        )
        == expected
    )

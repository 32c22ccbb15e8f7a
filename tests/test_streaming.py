"""Streaming sinks are idempotent and produce the same result regardless of micro-batch boundaries."""

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    FEED_SCHEMA,
    Change,
    row_multiset,
    change_ids,
    feed,
    filter_by_batch,
    random_changes,
    random_stored_rows,
    replay_in_two_phases,
)
from tidemere.operators.changes import with_change_time
from tidemere.operators.monitoring import hourly_counts
from tidemere.plans.settings import SETTING_PREFIX, TableSettings
from tidemere.queries.workspace import InjectedFailure, stop_now
from tidemere.runtime import create_small_df
from tidemere.sources.files import stream_files
from tidemere.streaming.increments import with_cached_batch, run_stream
from tidemere.streaming.sinks import (
    DeduplicatingSink,
    HourlyCountsSink,
    append_by_table,
    log_and_compact,
    merge_by_table,
)
from tidemere.tables import Mark, MergeOnReadTable, TableSpec
from tidemere.tables.store import TableStore


def deliver_each_batch_twice(sink, *batches):
    for batch_id, batch_df in enumerate(batches):
        sink(batch_df, Mark("stream", batch_id))
        sink(batch_df, Mark("stream", batch_id))


def test_files_are_processed_exactly_once_across_restarts_and_again_with_new_checkpoint(
    spark, lake, folder
):
    for file_no in (1, 2, 3):
        feed(spark, [Change(file_no, "I", 1)] * 2).coalesce(1).write.parquet(
            (folder / "raw" / str(file_no)).path
        )
    rate_limited_stream = stream_files(folder / "raw", FEED_SCHEMA, max_bytes=1)
    sink = with_cached_batch(append_by_table(lake))

    with pytest.raises(InjectedFailure):
        run_stream(
            rate_limited_stream,
            folder / "checkpoint",
            lambda batch_df, mark: stop_now(sink(batch_df, mark)),
        )
    assert run_stream(rate_limited_stream, folder / "checkpoint", sink) == 3
    assert run_stream(rate_limited_stream, folder / "checkpoint", sink) == 0
    assert change_ids(lake.catalog.entry("shop", "item").read()) == [1, 1, 2, 2, 3, 3]

    run_stream(
        stream_files(folder / "raw", FEED_SCHEMA), folder / "other checkpoint", sink
    )
    assert lake.catalog.entry("shop", "item").read().count() == 12


def test_merge_sink_skips_tables_without_valid_key_or_changes(spark, lake):
    json_by_table = {
        "item": '{"primaryKey": "id"}',
        "part": '{"primaryKey": "id"}',
        "bad": '{"primaryKey": "nope"}',
        "sale": "{}",
    }
    setting_rows = [
        (f"{SETTING_PREFIX}shop.{table}", config_json)
        for table, config_json in json_by_table.items()
    ]
    settings_df = create_small_df(
        spark, setting_rows, "setting_name string, setting_value string"
    )
    sink = merge_by_table(lake, TableSettings.load(settings_df))
    first_df = feed(spark, [Change(1, "D", 1, 9)]).union(
        feed(spark, [Change(2, "I", 1)], "part")
    )
    skipped_df = feed(spark, [Change(3, "I", 1)], "bad").union(
        feed(spark, [Change(4, "I", 1)], "sale")
    )
    deliver_each_batch_twice(
        sink,
        first_df,
        skipped_df.union(feed(spark, [Change(5, "I", 1, 1), Change(6, "I", 2)])),
    )
    assert [table.table_name for table in sink.tables()] == ["item", "part"]
    assert change_ids(lake.catalog.entry("shop", "item").read()) == [6]
    assert TableStore(lake.root / "shop" / "part").head().number == 0


@pytest.mark.parametrize("cuts", [[(1, 2, 3, 4, 5)], [(1,), (2, 3), (4, 5)]])
def test_compaction_schedule_is_independent_of_micro_batch_boundaries(
    spark, lake, cuts
):
    states = [random_stored_rows(12)]
    changes = random_changes(12, count=150, batches=(1, 2, 3, 4, 5))
    for batch_no in range(1, 6):
        states.append(
            replay_in_two_phases(states[-1], filter_by_batch(changes, batch_no))
        )
    table = MergeOnReadTable(lake, TableSpec("shop", "item", ("id",)))
    table.bulk_load(feed(spark, states[0]))
    deliver_each_batch_twice(
        log_and_compact(table, threshold=3),
        *(feed(spark, filter_by_batch(changes, *batch_nos)) for batch_nos in cuts),
    )
    assert change_ids(table.read_optimized()) == change_ids(states[4])
    assert change_ids(table.read()) == change_ids(states[5])


def test_hourly_counts_accumulate_across_micro_batches(spark, lake):
    changes_df = feed(spark, random_changes(13)).withColumn(
        "landed_at", F.expr("TIMESTAMP_NTZ '2024-03-10 03:00:00'")
    )
    sink = HourlyCountsSink(lake, "watch", "hours")
    deliver_each_batch_twice(
        sink, changes_df.filter("batch_no = 2"), changes_df.filter("batch_no <> 2")
    )
    assert row_multiset(sink.store.entry.read()) == row_multiset(
        hourly_counts(with_change_time(changes_df))
    )


def test_deduplicating_sink_appends_only_first_occurrence(spark, lake):
    changes = [
        Change(5, "I", 1),
        Change(6, "I", None, None),
        Change(7, "I", 1, minute=-90_000),
    ]
    replays = [
        change._replace(change_id=change.change_id - 4, batch_no=9)
        for change in changes
    ]
    sink = DeduplicatingSink(lake, "shop", "once")
    later_df = feed(spark, [*replays, Change(8, "D", 1), Change(9, "D", 1)])
    deliver_each_batch_twice(sink, feed(spark, changes * 2), feed(spark, []), later_df)
    assert change_ids(sink.table.read()) == [5, 6, 7, 8]

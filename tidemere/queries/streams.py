"""Process the feeds as file streams. Each stream fails once between a write and its checkpoint, then restarts."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.errors import LakeError
from tidemere.queries.film_service import (
    ACCOUNT_COLUMNS,
    BUCKETED_ACCOUNTS,
    KEYED_FEEDS,
    SCHEMAS,
)
from tidemere.queries.merge_on_read import create_accounts_with_empty_log
from tidemere.queries.workspace import (
    InjectedFailure,
    Workspace,
    deliveries,
    with_source_table_columns,
    union_with_schema,
    stop_now,
)
from tidemere.runtime import run_in_parallel
from tidemere.sources.files import stream_files
from tidemere.sources.raw_zone import SourceTable
from tidemere.streaming.increments import Sink, with_cached_batch, run_stream
from tidemere.streaming.sinks import (
    DeduplicatingSink,
    HourlyCountsSink,
    append_by_table,
    log_and_compact,
    merge_by_table,
)
from tidemere.tables import Mark, MergeOnReadTable, NewestWinsTable


def _fail_on_second_batch(sink: Sink) -> Sink:
    """Wrap a sink to fail after the second micro-batch is written but before it is checkpointed, forcing a replay."""

    def write_then_fail(batch_df: DataFrame, batch_marker: Mark) -> None:
        sink(batch_df, batch_marker)
        if batch_marker.number == 1:
            stop_now()

    return write_then_fail


def _run_stream_with_restart(
    workspace: Workspace,
    feed_name: str,
    sink_factory: Callable[[], Sink],
    *,
    idle_start: bool = False,
) -> None:
    """Publish a feed in three deliveries and run its stream after each, injecting a failure into the second run.

    Each run creates a new sink, so only persisted state carries over. With `idle_start`, a
    fourth run verifies that nothing is processed when there are no new files.
    """
    source_table = SourceTable("feeds", feed_name)
    delivery_iter = deliveries(
        workspace.raw,
        [workspace.data.table(feed_name)],
        last_batches=[8, 16],
        table=source_table,
    )
    stream_df = stream_files(
        workspace.raw.folder(source_table).create(), SCHEMAS[feed_name]
    )

    def run_once(sink: Sink) -> int:
        return run_stream(
            stream_df,
            workspace.root / "checkpoints" / feed_name,
            with_cached_batch(sink),
        )

    next(delivery_iter)
    run_once(sink_factory())
    next(delivery_iter)
    with suppress(InjectedFailure):
        run_once(_fail_on_second_batch(sink_factory()))
    next(delivery_iter)
    run_once(sink_factory())
    if idle_start and run_once(sink_factory()):
        raise LakeError("a start without new files handled an increment")


def _read_all_targets(
    workspace: Workspace, schema: str, *, named: bool = True
) -> DataFrame:
    """Return the union of all target tables created by the streams."""
    targets = {
        SourceTable(*table_id): workspace.catalog.entry(*table_id).read()
        for table_id in workspace.lake.tables()
    }
    return union_with_schema(
        workspace.spark,
        (
            with_source_table_columns(table, df) if named else df
            for table, df in targets.items()
        ),
        schema,
    )


def stream_merge_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the account change stream into the stored accounts and return their final state.

    The latest change per account takes precedence regardless of when it arrives, so the result does not depend
    on micro-batch boundaries or ordering.
    """
    workspace = Workspace(spark, sf_dir)

    def open_accounts_table() -> NewestWinsTable:
        return NewestWinsTable(
            workspace.lake, BUCKETED_ACCOUNTS, first_rows_compete=False
        )

    open_accounts_table().start_with(workspace.data.table("account_stored"))
    _run_stream_with_restart(
        workspace, "account_changes", lambda: open_accounts_table().merge
    )
    return open_accounts_table().read().select(*ACCOUNT_COLUMNS)


def stream_append_exactly_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the play stream to one target per source table and return the rows of all targets.

    Without a primary key, rows from a reprocessed file are indistinguishable from legitimate duplicates, so each
    file must be ingested exactly once.
    """
    workspace = Workspace(spark, sf_dir)
    _run_stream_with_restart(
        workspace,
        "play_changes",
        lambda: append_by_table(workspace.lake),
        idle_start=True,
    )
    return _read_all_targets(
        workspace,
        "schema_name string, table_name string, change_id bigint, update_ts_dms timestamp_ntz, "
        "account_id bigint, film_id bigint, play_date date, seconds_played int",
    )


def stream_multi_table_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge three streams into one target per keyed source table, creating each target on first use.

    Tables without a usable primary key are skipped. Returns the current rows of all targets.
    """
    workspace = Workspace(spark, sf_dir)
    settings = workspace.data.settings()

    def merge_feed(feed_name: str) -> None:
        _run_stream_with_restart(
            workspace, feed_name, lambda: merge_by_table(workspace.lake, settings)
        )

    run_in_parallel(spark, merge_feed, KEYED_FEEDS)
    return _read_all_targets(
        workspace,
        "schema_name string, table_name string, change_id bigint, update_ts_dms timestamp_ntz",
    )


def stream_mor_with_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream changes into the accounts table's delta log, running compaction whenever it is due.

    Returns the real-time view, with each account's change ID in the base files as `base_change_id`.
    """
    workspace = Workspace(spark, sf_dir)
    accounts_table = create_accounts_with_empty_log(workspace, BUCKETED_ACCOUNTS)
    _run_stream_with_restart(
        workspace,
        "account_changes",
        lambda: log_and_compact(MergeOnReadTable(workspace.lake, accounts_table.spec)),
    )
    if (
        compaction_commit := accounts_table.due_commit()
    ) is not None:  # The stream has ended, so its last source batch is complete.
        accounts_table.compact(compaction_commit)
    base_df = accounts_table.read_optimized().select(
        "account_id", F.col("change_id").alias("base_change_id")
    )
    return (
        accounts_table.read()
        .select(*ACCOUNT_COLUMNS)
        .join(base_df, "account_id", "left")
    )


def stream_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor ongoing replication by adding each micro-batch's counts to a metrics table.

    Returns the counts of upserts, deletes, rows with a null op, and rows that landed over an hour late, per
    source table and event-time hour.
    """
    workspace = Workspace(spark, sf_dir)
    envelopes_df = workspace.data.stream_envelopes(increments=3)
    checkpoint_dir = workspace.root / "checkpoint"

    def create_sink() -> HourlyCountsSink:
        return HourlyCountsSink(workspace.lake, "monitoring", "hourly_changes")

    with suppress(InjectedFailure):
        run_stream(envelopes_df, checkpoint_dir, _fail_on_second_batch(create_sink()))
    run_stream(envelopes_df, checkpoint_dir, create_sink())
    return create_sink().store.entry.read()


def stream_drop_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the rating stream into a table for consumers that cannot tolerate duplicates.

    Rows are duplicates if they differ only in ingestion metadata, however far apart they arrive. Returns
    the deduplicated table.
    """
    workspace = Workspace(spark, sf_dir)
    _run_stream_with_restart(
        workspace,
        "rating_changes",
        lambda: DeduplicatingSink(workspace.lake, "reviews", "distinct_changes"),
    )
    result_schema = (
        "change_id bigint, schema_name string, rating_id bigint, op string, update_ts_dms string, "
        "account_id bigint, film_id bigint, stars double"
    )
    return _read_all_targets(workspace, result_schema, named=False)

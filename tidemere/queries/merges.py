"""Queries that exercise the merge policies and key scopes of copy-on-write tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.envelope import has_key
from tidemere.operators.changes import precombine
from tidemere.operators.merge import (
    DELETE,
    OP_AWARE,
    PARTIAL_UPDATE,
    SOFT_DELETE,
    UPSERT,
    MergePolicy,
)
from tidemere.queries.film_service import (
    ACCOUNT_COLUMNS,
    ACCOUNT_KEY,
    ACCOUNTS,
    ACCOUNTS_BY_MARKET,
    BUCKETED_ACCOUNTS,
    WATCHLIST_KEY,
    FilmServiceDataset,
)
from tidemere.queries.table_jobs import PROFILE_JOB
from tidemere.queries.workspace import Workspace
from tidemere.tables import KeyedTable, NewestWinsTable, TableSpec
from tidemere.tables.store import Commit

ACCOUNT_BUCKETS = 16


def _merge_account_feed(
    workspace: Workspace, spec: TableSpec = ACCOUNTS, policy: MergePolicy = OP_AWARE
) -> DataFrame:
    """Merge the whole account feed into the stored accounts as one batch and return the result."""
    accounts = workspace.stored_accounts(spec)
    accounts.merge(workspace.data.table("account_changes"), policy)
    return accounts.read()


def precombine_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the account feed to the latest change per account, including deletes, as a merge's first step.

    Returns that change with the account's row count and distinct change count before deduplication.
    """
    changes_df = FilmServiceDataset(spark, sf_dir).timed("account_changes")
    latest_df = precombine(
        changes_df, ACCOUNT_KEY, keep=[*ACCOUNT_COLUMNS, "op", "remark"]
    )
    counts_df = (
        changes_df.filter(has_key(ACCOUNT_KEY))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("change_id").alias("n_changes"),
        )
    )
    return latest_df.join(counts_df, "account_id")


def upsert_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply only the feed's inserts and updates, for a table whose keys must never be deleted.

    Returns every account after the upsert, and whether it was inserted, updated or kept.
    """
    workspace = Workspace(spark, sf_dir)
    after_df = _merge_account_feed(
        workspace, replace(ACCOUNTS, commit_column="commit_no"), UPSERT
    )
    before_df = workspace.data.table("account_stored").select(
        "account_id", F.lit(True).alias("was_stored")
    )
    was_upserted = (
        F.col("commit_no").isNotNull()
        if "commit_no" in after_df.columns
        else F.lit(False)
    )
    outcome = (
        F.when(F.col("was_stored").isNull(), "inserted")
        .when(was_upserted, "updated")
        .otherwise("kept")
    )
    return after_df.join(before_df, "account_id", "left").select(
        *ACCOUNT_COLUMNS, outcome.alias("outcome")
    )


def upsert_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply only the feed's inserts and updates, within each market partition. Returns the resulting rows.

    Partitions with no upserts are not rewritten.
    """
    return _merge_account_feed(
        Workspace(spark, sf_dir), ACCOUNTS_BY_MARKET, UPSERT
    ).select(*ACCOUNT_COLUMNS)


def delete_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every account that has a delete in the feed, regardless of later changes. Returns the remaining accounts.

    Only the keys of the deletes are read, and nothing is written if there are none.
    """
    return _merge_account_feed(Workspace(spark, sf_dir), ACCOUNTS, DELETE).select(
        *ACCOUNT_COLUMNS
    )


def delete_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply only the feed's deletes, within each market partition. Returns the remaining accounts.

    A delete does not match a row stored under a different market. Partitions left empty are dropped.
    """
    return _merge_account_feed(
        Workspace(spark, sf_dir), ACCOUNTS_BY_MARKET, DELETE
    ).select(*ACCOUNT_COLUMNS)


def merge_op_aware(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the whole account feed in one commit, applying only the latest change per account.

    A delete removes the account and any other op upserts it, so an account that is deleted and then
    reinserted is retained. Returns the current accounts.
    """
    return _merge_account_feed(Workspace(spark, sf_dir)).selectExpr(
        *ACCOUNT_COLUMNS,
        "parent_id",
        "email",
        "address.city",
        "array_size(interests) AS n_interests",
        "remark",
    )


def merge_newest_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the later batches before the earlier ones, into a table that tolerates out-of-order changes.

    Stored rows and changes are compared by source timestamp, and deletes leave tombstones, so a stale change
    never overwrites a newer row or restores a deleted one. Returns the current accounts.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = NewestWinsTable(workspace.lake, BUCKETED_ACCOUNTS)
    accounts.start_with(workspace.data.table("account_stored"))
    changes_df = workspace.data.table("account_changes")
    accounts.merge(changes_df.filter("batch_no > 12"))
    accounts.merge(changes_df.filter("batch_no <= 12"))
    return accounts.read().select(*ACCOUNT_COLUMNS)


def merge_global_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge with keys unique across all partitions, so that a change of market moves the row to its new partition.

    Returns the current accounts, with the previous market for those that moved.
    """
    workspace = Workspace(spark, sf_dir)
    after_df = _merge_account_feed(
        workspace, replace(ACCOUNTS_BY_MARKET, global_key=True)
    )
    before_df = workspace.data.table("account_stored").select(
        "account_id", F.struct("market").alias("before")
    )
    market_changed = F.col("before").isNotNull() & ~F.col("market").eqNullSafe(
        F.col("before.market")
    )
    return after_df.join(before_df, "account_id", "left").select(
        *ACCOUNT_COLUMNS,
        market_changed.alias("moved"),
        F.when(market_changed, F.col("before.market")).alias("old_market"),
    )


def merge_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full load of the watchlists and then their changes. Returns the current entries.

    The three key columns are compared individually, because distinct keys can collide when concatenated.
    """
    workspace = Workspace(spark, sf_dir)
    watchlists = KeyedTable(
        workspace.lake, TableSpec("members", "watchlist", WATCHLIST_KEY)
    )
    changes_df = workspace.data.table("watchlist_changes")
    watchlists.merge(changes_df.filter("batch_no = 0"))
    watchlists.merge(changes_df.filter("batch_no > 0"))
    return watchlists.read().select(
        *WATCHLIST_KEY, "change_id", "update_ts_dms", "slot"
    )


def _split_backlog_and_latest(
    workspace: Workspace, arrival_column: str
) -> tuple[DataFrame, DataFrame]:
    changes_df = workspace.data.table("account_changes")
    latest_arrival = changes_df.agg(F.max(arrival_column).cast("string")).first()[0]
    is_latest = F.col(arrival_column) == F.lit(latest_arrival).cast(
        changes_df.schema[arrival_column].dataType
    )
    return changes_df.filter(~is_latest), changes_df.filter(is_latest)


def _was_rewritten(table: KeyedTable, commit: Commit | None) -> Column:
    rewritten_partitions = (
        [
            name
            for name, partition in commit.parts.items()
            if partition.since == commit.number
        ]
        if commit
        else []
    )
    return table.store.listed_partition_name().isin(rewritten_partitions)


def merge_daily_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the backlog, then the latest daily batch, which rewrites only the affected market partitions.

    Returns every stored row, whether the daily batch wrote it, and whether that batch rewrote its partition.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = workspace.stored_accounts(
        replace(ACCOUNTS_BY_MARKET, commit_column="commit_no")
    )
    backlog_df, daily_df = _split_backlog_and_latest(workspace, "batch_no")
    accounts.merge(backlog_df)
    commit = accounts.merge(daily_df)
    return accounts.read().select(
        *ACCOUNT_COLUMNS,
        (
            F.col("commit_no").eqNullSafe(commit.number) if commit else F.lit(False)
        ).alias("from_daily_batch"),
        _was_rewritten(accounts, commit).alias("market_touched"),
    )


def merge_key_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the backlog, then the most recently landed changes, into an accounts table hash-bucketed by key.

    Changes are routed to their buckets, so stored rows are never shuffled regardless of batch size, and
    buckets without changes are not rewritten. Returns the current accounts, each with its bucket and whether
    the second merge left that bucket untouched.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = workspace.stored_accounts(replace(ACCOUNTS, key_buckets=ACCOUNT_BUCKETS))
    backlog_df, latest_df = _split_backlog_and_latest(workspace, "landed_at")
    accounts.merge(backlog_df)
    bucket_untouched = ~_was_rewritten(accounts, accounts.merge(latest_df))
    bucket = F.col(accounts.spec.buckets.column_name)
    return accounts.read().select(
        *ACCOUNT_COLUMNS, bucket.alias("bucket"), bucket_untouched.alias("bucket_kept")
    )


def merge_soft_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the account feed with soft deletes, so that reports can still reference deleted accounts.

    Returns every account ever seen with its last known values, deletion flag and deletion timestamp.
    """
    return _merge_account_feed(Workspace(spark, sf_dir), ACCOUNTS, SOFT_DELETE).select(
        "account_id",
        "is_deleted",
        "deleted_at",
        "change_id",
        "market",
        "tier",
        "balance_cents",
    )


def merge_partial_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge partial updates to the viewer profiles, whose source sends null for unchanged columns.

    Returns each non-deleted profile with the last non-null value of every column. Values from before a delete
    are never carried forward.
    """
    workspace = Workspace(spark, sf_dir)
    profiles = KeyedTable(workspace.lake, PROFILE_JOB.table_spec())
    profiles.merge(workspace.data.table("profile_changes"), PARTIAL_UPDATE)
    return profiles.read().select(
        "userid", "change_id", "ts", "cohort", "curiosity", "patience", "self_portrait"
    )

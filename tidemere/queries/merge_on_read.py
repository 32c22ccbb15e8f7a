"""Queries on the merge-on-read accounts table: delta log, read-optimised and real-time views, and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.envelope import BATCH_NO
from tidemere.operators.changelog import (
    COMMITS_PER_COMPACTION,
    DELIVERY_NO,
    LOG_COMMIT_NO,
    LOGGED_DELETE,
    compaction_schedule,
    view_staleness,
)
from tidemere.queries.film_service import (
    ACCOUNT_COLUMNS,
    ACCOUNT_KEY,
    ACCOUNTS,
    KEYED_FEEDS,
    FilmServiceDataset,
)
from tidemere.queries.workspace import Workspace
from tidemere.tables import MergeOnReadTable, TableSpec


def create_accounts_with_empty_log(
    workspace: Workspace, spec: TableSpec = ACCOUNTS
) -> MergeOnReadTable:
    """Create a merge-on-read table whose base is seeded with the existing accounts."""
    accounts = MergeOnReadTable(workspace.lake, spec)
    accounts.base.store.write(spec.with_bucket(workspace.data.table("account_stored")))
    accounts.register()
    return accounts


def _create_accounts_with_full_log(
    spark: SparkSession, data_dir: str
) -> MergeOnReadTable:
    workspace = Workspace(spark, data_dir)
    accounts = create_accounts_with_empty_log(workspace)
    accounts.log_changes(workspace.data.table("account_changes"), delivery=BATCH_NO)
    return accounts


def mor_delta_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every batch of the account feed to the delta log, leaving the base unchanged. Returns the log.

    Each batch adds one commit with the latest upsert per account, then one with its deletes, which contain
    only the key. Commits are numbered from 1, and empty ones are skipped.
    """
    return (
        _create_accounts_with_full_log(spark, sf_dir)
        .log.entry.read()
        .selectExpr(
            f"{LOG_COMMIT_NO} AS commit_no",
            f"{DELIVERY_NO} AS batch_no",
            f"{LOGGED_DELETE} AS is_delete",
            *ACCOUNT_COLUMNS,
        )
    )


def mor_realtime_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the current accounts through the real-time view, over an uncompacted log.

    An account's latest log entry, if any, overrides its base row; `from_log` marks rows read from the log.
    """
    current_df = _create_accounts_with_full_log(spark, sf_dir).read()
    return current_df.select(
        *ACCOUNT_COLUMNS, F.col(LOG_COMMIT_NO).isNotNull().alias("from_log")
    )


def mor_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a compaction after batch 12, and run it once the later batches have also been logged.

    Compaction is a separate job so that it never blocks loads. If enough commits are planned, it merges them
    into a new base and leaves the later ones in the log. Returns the accounts in both views,
    'ro' and 'rt'.
    """
    workspace = Workspace(spark, sf_dir)
    accounts = create_accounts_with_empty_log(workspace)
    changes_df = workspace.data.table("account_changes")
    accounts.log_changes(changes_df.filter("batch_no <= 12"), delivery=BATCH_NO)
    planned_commits = accounts.pending()
    accounts.log_changes(changes_df.filter("batch_no > 12"), delivery=BATCH_NO)
    if len(planned_commits) >= COMMITS_PER_COMPACTION:
        accounts.compact(planned_commits[-1].number)

    read_optimized_df = accounts.read_optimized().select(
        F.lit("ro").alias("view_name"), *ACCOUNT_COLUMNS
    )
    return read_optimized_df.union(
        accounts.read().select(F.lit("rt"), *ACCOUNT_COLUMNS)
    )


def mor_compaction_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute from the feeds when each keyed table's log reaches the compaction threshold.

    Returns the number of commits, compactions and pending commits per table, and the batches after which
    the first and last compactions run.
    """
    return compaction_schedule(
        FilmServiceDataset(spark, sf_dir).shared_columns(tuple(KEYED_FEEDS))
    )


def mor_view_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far the read-optimised view lags the real-time view, to assess whether it is fresh enough.

    Returns, per market, the account count in each view, the number of base rows with log entries, and the
    difference in total balance.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    staleness_df = view_staleness(
        dataset.table("account_stored"),
        dataset.timed("account_changes"),
        ACCOUNT_KEY,
        "market",
        "balance_cents",
    )
    return staleness_df.withColumnRenamed("gap", "balance_gap_cents")

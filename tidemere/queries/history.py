"""Account history queries, by commit (one per batch) and by source time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.operators.changes import batch_numbers
from tidemere.operators.timeline import as_of_join, build_timeline, validity_intervals
from tidemere.operators.versions import (
    net_changes,
    rollup_by_commit,
    row_versions,
    write_amplification,
    write_statistics,
)
from tidemere.queries.film_service import (
    ACCOUNT_COLUMNS,
    ACCOUNT_KEY,
    ACCOUNTS,
    ACCOUNTS_BY_MARKET,
    BUCKETED_ACCOUNTS,
    FilmServiceDataset,
)
from tidemere.queries.workspace import Workspace
from tidemere.tables import HistoryTable

LAST_CONSUMED_COMMIT = 15
FAULTY_BATCH = 18
FAULT_DETECTED_AFTER_BATCH = 20


def _build_account_history(spark: SparkSession, data_dir: str) -> HistoryTable:
    workspace = Workspace(spark, data_dir)
    history = HistoryTable(workspace.lake, ACCOUNTS)
    history.create(
        workspace.data.table("account_stored"), workspace.data.table("account_changes")
    )
    return history


def _account_versions(dataset: FilmServiceDataset, *value_columns: str) -> DataFrame:
    stored_accounts = dataset.table("account_stored").select(
        "account_id", *value_columns
    )
    return row_versions(stored_accounts, dataset.timed("account_changes"), ACCOUNT_KEY)


def retention_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all commits, then remove row versions that are not visible in any of the last ten.

    This prevents unbounded history growth. Returns the remaining versions, each with the commit that
    wrote it and the commit that superseded or deleted it.
    """
    history = _build_account_history(spark, sf_dir)
    history.clean()
    return history.versions.read().select(
        "account_id", "commit_no", "ended_commit_no", "change_id", "balance_cents"
    )


def read_as_of_commit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all commits, then read the accounts as of the oldest retained commit.

    Time travel makes earlier reports reproducible. Returns each account with the commit that wrote it.
    """
    history = _build_account_history(spark, sf_dir)
    oldest_commit = history.retained_commits()[0]
    return history.read_as_of(oldest_commit).select(
        *ACCOUNT_COLUMNS, "commit_no", F.lit(oldest_commit).alias("as_of_commit")
    )


def rollback_and_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back a faulty batch detected two commits later, then replay the subsequent batches.

    The earlier state is restored from the stored history, not the raw files. Returns the accounts as if
    the faulty batch had never been loaded, each with the commit that wrote it.
    """
    workspace = Workspace(spark, sf_dir)
    changes = workspace.data.table("account_changes")
    history = HistoryTable(workspace.lake, BUCKETED_ACCOUNTS)
    history.create(
        workspace.data.table("account_stored"),
        changes.filter(F.col("batch_no") <= FAULT_DETECTED_AFTER_BATCH),
    )
    history.roll_back_to(
        max(commit for commit in history.retained_commits() if commit < FAULTY_BATCH)
    )
    history.apply(changes.filter(F.col("batch_no") > FAULTY_BATCH))
    return history.read().select(*ACCOUNT_COLUMNS, "commit_no")


def restore_and_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revert a faulty merge into the market-partitioned account table, then merge the subsequent batches.

    A copy-on-write table retains the files of recent commits, so the restore is metadata-only: it points the
    catalog back at the earlier files, including those of emptied partitions. Returns the final table contents.
    """
    workspace = Workspace(spark, sf_dir)
    changes = workspace.data.table("account_changes")
    batch_no = F.col("batch_no")
    accounts = workspace.stored_accounts(ACCOUNTS_BY_MARKET)
    accounts.merge(changes.filter(batch_no < FAULTY_BATCH))
    last_good_commit = accounts.store.head()
    accounts.merge(changes.filter(batch_no == FAULTY_BATCH))
    accounts.store.restore(last_good_commit.number)
    accounts.merge(changes.filter(batch_no > FAULTY_BATCH))
    return accounts.read().select(*ACCOUNT_COLUMNS)


def changes_between_commits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the net changes since commit 15, so an incremental consumer can avoid rereading the table.

    Returns one insert, update or delete per changed account, with its before and after values.
    """
    value_columns = ("change_id", "market", "balance_cents")
    changes = net_changes(
        _account_versions(FilmServiceDataset(spark, sf_dir), *value_columns),
        ACCOUNT_KEY,
        LAST_CONSUMED_COMMIT,
    )
    before_after_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in value_columns
        for side in ("old", "new")
    )
    return changes.select("account_id", "change_kind", *before_after_columns)


def commit_write_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute write statistics per commit to help detect anomalous batches.

    Returns the number of accounts inserted, updated and deleted, the number of unmatched deletes, and the
    table's row count after each commit.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    return write_statistics(
        dataset.table("account_stored"), dataset.timed("account_changes"), ACCOUNT_KEY
    )


def commit_write_amplification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each batch's write amplification for a table partitioned by market, without writing the table.

    Returns the rows changed, partitions affected, rows rewritten and table size per commit. If far more rows are
    rewritten than changed, consider merge-on-read; if nearly all are rewritten, consider another partition column.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    return write_amplification(
        dataset.table("account_stored"),
        dataset.timed("account_changes"),
        ACCOUNT_KEY,
        "market",
    )


def rollup_from_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the account count and total balance per market as of each commit.

    The rollup is computed incrementally from updates, market moves and deletes, avoiding a table scan per commit.
    """
    workspace = Workspace(spark, sf_dir)
    commits = [0, *batch_numbers(workspace.data.table("account_changes"))]
    versions = _account_versions(workspace.data, "market", "balance_cents")
    summary = rollup_by_commit(
        versions, ["market"], ["balance_cents"], commits, count_as="n_accounts"
    )
    return workspace.lake.save("members", "market_summary", summary)


def version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every account version with its validity interval in source time (SCD Type 2).

    This supports point-in-time queries regardless of when changes arrived. Returns the numbered versions,
    whose intervals never overlap within an account.
    """
    workspace = Workspace(spark, sf_dir)
    stored_accounts = workspace.data.table("account_stored").select(*ACCOUNT_COLUMNS)
    versions = validity_intervals(
        build_timeline(
            stored_accounts, workspace.data.timed("account_changes"), ACCOUNT_KEY
        ),
        ACCOUNT_KEY,
    )
    return workspace.lake.save("members", "account_versions", versions)


def as_of_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each play with its account's market, tier and balance as of the play timestamp.

    Joining to the current state would alter historical results whenever an account changes. Returns one row
    per play, with null account columns if the account didn't exist at that time or the play has no timestamp.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    plays = (
        dataset.timed("play_changes")
        .selectExpr("change_id", "account_id", "update_ts_dms AS played_at")
        .distinct()
    )
    stored_accounts = dataset.table("account_stored").select(*ACCOUNT_COLUMNS)
    account_timeline = build_timeline(
        stored_accounts, dataset.timed("account_changes"), ACCOUNT_KEY
    )
    return as_of_join(
        plays, account_timeline, ACCOUNT_KEY, "played_at", state="account"
    ).selectExpr(
        *plays.columns,
        "account.change_id AS account_change_id",
        "account.market",
        "account.tier",
        "account.balance_cents",
    )

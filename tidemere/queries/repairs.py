"""Post-load maintenance: propagate deletes, deduplicate replayed changes, reconcile and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.functions.envelope import SOURCE_TIME_ORDER, OP, has_key
from tidemere.jobs.erasure import erase_keys
from tidemere.jobs.reconciliation import reconcile
from tidemere.operators.cascade import find_descendants_of_deleted
from tidemere.operators.changes import current_rows, deleted_keys, precombine
from tidemere.operators.merge import UPSERT_THEN_DELETE, merge_op_aware
from tidemere.operators.replays import first_copies
from tidemere.operators.snapshots import CHANGED_COLUMNS
from tidemere.queries.film_service import (
    ACCOUNT_KEY,
    FEEDS,
    RATING_KEY,
    FilmServiceDataset,
)
from tidemere.queries.workspace import Workspace, union_with_schema
from tidemere.sources.raw_zone import SourceTable, for_each_table


def cascade_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the account feed, then remove all descendants of deleted accounts, at any depth.

    The source database cascades these deletes without logging them. Returns the removed accounts, each with
    its nearest deleted ancestor and its depth below that ancestor.
    """
    workspace = Workspace(spark, sf_dir)
    accounts_table = workspace.stored_accounts()
    accounts_table.merge(workspace.data.table("account_changes"))
    head = accounts_table.store.head()
    merged_df = accounts_table.store.read(as_of=head.number)
    deleted_keys_df = deleted_keys(workspace.data.timed("account_changes"), ACCOUNT_KEY)
    descendants_df = find_descendants_of_deleted(
        merged_df, deleted_keys_df, "account_id", "parent_id"
    )
    accounts_table.store.write(
        merged_df.join(descendants_df, "account_id", "left_anti"), head
    )
    return descendants_df


def erase_deleted_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write copies of the stored accounts and all feeds with deleted accounts erased, and verify the output.

    A merge deletes an account from one table only; its history remains in the others. Returns the counts of
    erased rows, retained rows and erased accounts per table.
    """
    workspace = Workspace(spark, sf_dir)
    datasets = {name: workspace.data.table(name) for name in ("account_stored", *FEEDS)}
    deleted_keys_df = deleted_keys(workspace.data.timed("account_changes"), ACCOUNT_KEY)
    return erase_keys(
        datasets, deleted_keys_df, "account_id", workspace.root / "cleaned"
    ).withColumnRenamed("n_keys", "n_accounts")


def append_table_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the append-only play tables, which have no primary key to guard against retries or replays.

    Returns the first occurrence of each change, with its occurrence count and the last batch that contained it.
    """
    workspace = Workspace(spark, sf_dir)

    def deduplicate_table(table: SourceTable, plays_df: DataFrame) -> DataFrame:
        return workspace.lake.save(*table, first_copies(plays_df))

    return union_with_schema(
        spark,
        for_each_table(workspace.data.table("play_changes"), deduplicate_table),
        "change_id bigint, schema_name string, table_name string, batch_no int, account_id bigint, film_id bigint, "
        "play_date date, seconds_played int, n_copies bigint, last_batch_no int",
    )


def reconcile_ignored_reloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the account feed as the lake loader does, then reconcile the reload rows it ignored.

    Reload rows have a null op, so an incremental load drops them, leaving an account stale if its latest
    change is a reload. Returns one row per corrected account: 'I' if it was missing, or 'U' with the
    changed columns. Accounts that already match their reload row are not written.
    """
    workspace = Workspace(spark, sf_dir)
    changes_df = workspace.data.timed("account_changes")
    accounts_table = workspace.stored_accounts()
    accounts_table.merge(changes_df, UPSERT_THEN_DELETE)
    latest_reloads_df = precombine(
        changes_df, ACCOUNT_KEY, keep=["change_id", OP]
    ).filter(F.col(OP).isNull())
    return _format_corrections(
        reconcile(
            accounts_table,
            changes_df.filter(F.col(OP).isNull()).join(
                latest_reloads_df, "change_id", "left_semi"
            ),
        )
    )


def reconcile_complete_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the account feed, then reconcile the table against a second full load of the source.

    This detects inserts, updates and deletes that the source never logged. Values are compared exactly, so case,
    whitespace, array order and null versus empty all matter. If an account was extracted twice, the later
    record is used. Returns one row per corrected account: 'I', 'D', or 'U' with the changed columns.
    """
    workspace = Workspace(spark, sf_dir)
    accounts_table = workspace.stored_accounts()
    accounts_table.merge(workspace.data.table("account_changes"))
    return _format_corrections(
        reconcile(accounts_table, workspace.data.table("account_reload"), complete=True)
    )


def _format_corrections(corrections_df: DataFrame) -> DataFrame:
    return corrections_df.select(
        "account_id",
        OP,
        "change_id",
        F.array_join(CHANGED_COLUMNS, ",").alias(CHANGED_COLUMNS),
    )


def current_ratings_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current state of accounts and ratings, and aggregate the ratings by market and tier.

    Returns the counts of ratings, distinct raters and distinct films, and the mean star rating. Ratings from
    accounts that no longer exist are excluded.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    stored_df = dataset.table("account_stored").select("account_id", "market", "tier")
    accounts_df = merge_op_aware(
        stored_df,
        dataset.timed("account_changes").filter(has_key(ACCOUNT_KEY)),
        ACCOUNT_KEY,
    )
    rating_key = ("schema_name", *RATING_KEY)
    rating_changes_df = dataset.timed("rating_changes").select(
        *rating_key, *SOURCE_TIME_ORDER, OP, "account_id", "film_id", "stars"
    )
    finite_stars = F.when(F.abs("stars") < float("inf"), F.col("stars"))
    return (
        current_rows(rating_changes_df, rating_key)
        .join(accounts_df, "account_id")
        .groupBy("market", "tier")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("account_id").alias("n_raters"),
            F.count_distinct("film_id").alias("n_films"),
            F.avg(finite_stars).alias("mean_stars"),
        )
    )

"""Data quality audits for inconsistencies caused by the account feed or the load strategy."""

from pyspark.sql import DataFrame, SparkSession

from tidemere.functions.envelope import SOURCE_TIME_ORDER, OP, SOURCE_TABLE
from tidemere.operators.audits import (
    find_invalid_op_sequences,
    find_late_changes,
    find_loader_mismatches,
    find_orphan_rows,
    find_stale_partition_copies,
)
from tidemere.operators.changes import current_rows
from tidemere.queries.film_service import (
    ACCOUNT_KEY,
    RATING_KEY,
    WATCHLIST_KEY,
    FilmServiceDataset,
)


def _read_accounts_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = FilmServiceDataset(spark, data_dir)
    return dataset.table("account_stored"), dataset.timed("account_changes")


def audit_loader_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts for which the two loaders produce different results.

    Returns each account with the change retained by the op-aware merge and the change retained by the
    two-phase (upsert-then-delete) merge.
    """
    return find_loader_mismatches(
        *_read_accounts_and_changes(spark, sf_dir), ACCOUNT_KEY
    )


def audit_stale_partition_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stale rows left in a table partitioned by market, which cause double counting in reports.

    Returns each stale row with the account's latest change, which moved or deleted it in another partition.
    """
    return find_stale_partition_copies(
        *_read_accounts_and_changes(spark, sf_dir), ACCOUNT_KEY, "market"
    )


def audit_late_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving changes, where an earlier batch contained a newer change for the same account.

    `wins_its_batch` flags those that would overwrite newer data when batches are merged sequentially.
    """
    return find_late_changes(
        FilmServiceDataset(spark, sf_dir).timed("account_changes"), ACCOUNT_KEY
    )


def audit_op_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect lost or replayed changes by checking for invalid op sequences.

    Returns every insert of an existing account and every update or delete of a nonexistent account, along
    with the previous change.
    """
    return find_invalid_op_sequences(
        *_read_accounts_and_changes(spark, sf_dir), ACCOUNT_KEY
    )


def audit_orphan_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check referential integrity, which is not enforced when tables are loaded independently.

    Returns the current ratings and watchlist entries whose account was deleted or never ingested.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    output_columns = [*SOURCE_TABLE, "change_id", "account_id"]

    def read_current_rows(feed: str, keys: tuple[str, ...]) -> DataFrame:
        required_columns = dict.fromkeys(
            [*output_columns, *keys, *SOURCE_TIME_ORDER, OP]
        )
        return current_rows(dataset.timed(feed).select(*required_columns), keys).select(
            output_columns
        )

    ratings = read_current_rows("rating_changes", ("schema_name", *RATING_KEY))
    watchlists = read_current_rows("watchlist_changes", WATCHLIST_KEY)
    return find_orphan_rows(
        ratings.union(watchlists),
        *_read_accounts_and_changes(spark, sf_dir),
        ACCOUNT_KEY
    )

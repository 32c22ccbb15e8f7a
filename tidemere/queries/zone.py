"""Pre-load steps: populate the raw zone, summarize and validate changes, and plan the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.jobs.validation import validate_feed
from tidemere.operators.monitoring import (
    change_summary,
    changed_databases,
    column_completeness,
)
from tidemere.plans.load_plan import plan_loads
from tidemere.queries.film_service import ENVELOPE_SCHEMA, FEEDS, FilmServiceDataset
from tidemere.queries.workspace import Workspace, union_with_schema
from tidemere.runtime import as_schema, run_in_parallel, union_all
from tidemere.sources.raw_zone import RawZone
from tidemere.tables import Quarantine


def _populate_raw_zone(spark: SparkSession, data_dir: str) -> RawZone:
    workspace = Workspace(spark, data_dir)
    run_in_parallel(spark, workspace.raw.land, workspace.data.feeds())
    return workspace.raw


def zone_route_by_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route multi-table feeds into the `schema/table` folders that the loader reads.

    Reads each folder back and returns its row count, distinct change count, and first and last arrival times.
    """
    raw_zone = _populate_raw_zone(spark, sf_dir)
    table_dfs = (
        raw_zone.read_table(table, ENVELOPE_SCHEMA).withColumn(
            "folder", F.lit("/".join(table))
        )
        for table in raw_zone.tables()
    )
    return (
        union_with_schema(
            spark, table_dfs, "folder string, change_id bigint, landed_at timestamp_ntz"
        )
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("change_id").alias("n_changes"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def zone_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the tables with changes to load in a single scan of the raw zone, reading only the envelope columns.

    Returns row counts per source table and batch, broken down into upserts, deletes and rows with a null op.
    """
    return change_summary(_populate_raw_zone(spark, sf_dir).read_all(ENVELOPE_SCHEMA))


def zone_changed_databases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog databases required by the next load, with their counts of changed tables and rows."""
    return changed_databases(FilmServiceDataset(spark, sf_dir).shared_columns())


def zone_column_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when each source table started or stopped populating a column, since loads propagate this silently.

    Returns, per table and payload column, the total and non-null row counts, the first and last batch that
    populated the column, and the number of batches that did not.
    """
    envelope_columns = as_schema(ENVELOPE_SCHEMA).names
    return union_all(
        column_completeness(df, df.drop(*envelope_columns).columns)
        for df in FilmServiceDataset(spark, sf_dir).feeds()
    )


def zone_load_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a dry-run load plan for each changed table under both storage types.

    Returns the table's primary key and partition column, whether its target exists, and the load mode: append,
    initial, incremental, or invalid for a malformed setting.
    """
    dataset = FilmServiceDataset(spark, sf_dir)
    return plan_loads(
        dataset.shared_columns(),
        dataset.table("table_settings"),
        dataset.table("catalog_entries"),
    )


def zone_validate_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the changes that a load would reject, ignore or misplace, and quarantine those with a null key.

    Returns one row per change and issue: a null key or partition value, an invalid timestamp, a missing or unknown
    op, or a duplicate. Invalid values never abort validation.
    """
    workspace = Workspace(spark, sf_dir)
    settings = workspace.data.settings()

    def validate(feed_name: str) -> DataFrame:
        return validate_feed(
            workspace.data.table(feed_name),
            settings,
            Quarantine(workspace.root / "quarantine" / feed_name),
        )

    return union_all(run_in_parallel(spark, validate, FEEDS))

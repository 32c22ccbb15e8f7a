"""Merge multiple source tables whose `reading` column changes type between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemere.errors import IncompatibleSchema
from tidemere.functions.envelope import BATCH_NO, SOURCE_TABLE
from tidemere.operators.schema import conform_to_schema, union_widened
from tidemere.queries.film_service import ENVELOPE_SCHEMA
from tidemere.queries.workspace import (
    Workspace,
    with_source_table_columns,
    union_with_schema,
)
from tidemere.runtime import as_schema, collect_metadata
from tidemere.sources.raw_zone import SourceTable, for_each_table
from tidemere.tables import KeyedTable, TableSpec
from tidemere.tables.quarantine import Quarantine

LAST_BATCH_OF_FIRST_RUN = 12

_RESULT_SCHEMA = (
    "schema_name string, table_name string, stored_as string, n_refused_runs int, meter_id bigint, change_id bigint, "
    "reading_int int, reading_bigint bigint, reading_double double, reading_string string"
)


def merge_retyped_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the meter feed into one target per source table in two runs, widening `reading` as its type changes.

    Each table uses the narrowest type that holds all stored and incoming values losslessly: integers widen to larger
    integers, doubles or strings. Doubles have no lossless common type with strings or with integers beyond 2^53. In
    that case the run is rejected for that table only: the table is left unchanged and the rows are quarantined as is.

    Returns each non-deleted meter with its reading in the column matching the `stored_as` type, and the number of
    rejected runs for its table. A table with no such meters returns a single row with a null `meter_id`.
    """
    workspace = Workspace(spark, sf_dir)
    feed_df = workspace.data.table("meter_changes")
    is_second_run = F.col(BATCH_NO) > LAST_BATCH_OF_FIRST_RUN
    runs_df = feed_df.groupBy(*SOURCE_TABLE, is_second_run).agg(
        F.collect_set("reading_type")
    )
    types_by_run = {
        tuple(run_key): reading_types
        for *run_key, reading_types in collect_metadata(runs_df, "runs of tables")
    }

    def load_table(table: SourceTable, changes_df: DataFrame) -> DataFrame:
        meters_table = KeyedTable(workspace.lake, TableSpec(*table, keys=("meter_id",)))
        quarantine = Quarantine(
            workspace.root / "refused" / table.schema_name / table.table_name
        )
        for second_run in (False, True):
            if reading_types := types_by_run.get((*table, second_run)):
                run_changes_df = changes_df.filter(is_second_run == second_run)
                try:
                    meters_table.merge(
                        union_widened(
                            [
                                _filter_by_reading_type(dtype, run_changes_df)
                                for dtype in reading_types
                            ]
                        )
                    )
                except IncompatibleSchema:
                    quarantine.add(run_changes_df)
        return with_source_table_columns(
            table,
            _build_report(
                meters_table.store.read(), len(quarantine.store.head().parts)
            ),
        )

    return union_with_schema(spark, for_each_table(feed_df, load_table), _RESULT_SCHEMA)


def _filter_by_reading_type(reading_type: str, changes_df: DataFrame) -> DataFrame:
    """Return the changes whose `reading` has the given type. The feed stores each type in a separate column."""
    reading = F.col(f"reading_{reading_type}").alias("reading")
    return changes_df.filter(F.col("reading_type") == reading_type).select(
        *as_schema(ENVELOPE_SCHEMA).names, "meter_id", reading
    )


def _build_report(stored_df: DataFrame, n_rejected_runs: int) -> DataFrame:
    spark = stored_df.sparkSession
    reading_type = dict(stored_df.dtypes).get("reading")
    report_df = (
        spark.range(1)
        if stored_df.isEmpty()
        else stored_df.withColumnRenamed("reading", f"reading_{reading_type}")
    )
    status_columns = {
        "stored_as": F.lit(reading_type).cast("string"),
        "n_refused_runs": F.lit(n_rejected_runs),
    }
    return conform_to_schema(
        report_df.withColumns(status_columns), as_schema(_RESULT_SCHEMA)
    )

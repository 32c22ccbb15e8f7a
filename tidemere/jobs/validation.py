"""Validate raw change records against the table settings before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import SOURCE_TABLE, has_key
from tidemere.operators.validation import find_validation_errors
from tidemere.plans.settings import TableSettings
from tidemere.runtime import collect_metadata, run_in_parallel
from tidemere.sources.raw_zone import RawZone, SourceTable, list_source_tables
from tidemere.storage import Folder
from tidemere.tables import Quarantine
from tidemere.tables.store import TableStore


def validate_feed(
    feed: DataFrame, settings: TableSettings, quarantine: Quarantine
) -> DataFrame:
    """Return all row-level validation errors (see `find_validation_errors`) and quarantine rows with a null key.

    Invalid table settings are treated as unset, so a bad value cannot fail the job.
    """
    specs = {
        table: settings.usable_spec(table, feed.columns)
        for table in list_source_tables(feed)
    }
    has_null_key = _any_column_null({table: spec.keys for table, spec in specs.items()})
    has_null_partition = _any_column_null(
        {table: spec.partition_columns for table, spec in specs.items()}
    )
    if any(spec.keys for spec in specs.values()):
        quarantine.add(feed.filter(has_null_key))
    return find_validation_errors(feed, has_null_key, has_null_partition)


def validate_zone(
    zone: RawZone, settings: TableSettings, report: Folder
) -> dict[tuple[SourceTable, str], int]:
    """Validate every table in a raw zone, writing errors and quarantined rows to `report/<schema>/<table>`.

    Returns the number of change records per table and error type.
    """

    def validate_table(table: SourceTable) -> dict[tuple[SourceTable, str], int]:
        error_store = TableStore(report / table.schema_name / table.table_name)
        quarantine = Quarantine.of(error_store)
        quarantine.clear()
        error_store.write(validate_feed(zone.read_table(table), settings, quarantine))
        counts = collect_metadata(
            error_store.read().groupBy("problem").count(), "kinds of problem"
        )
        return {(table, error_type): n_changes for error_type, n_changes in counts}

    counts_per_table = run_in_parallel(zone.root.spark, validate_table, zone.tables())
    return {
        key: n_changes
        for counts in counts_per_table
        for key, n_changes in counts.items()
    }


def _any_column_null(columns_by_table: dict[SourceTable, tuple[str, ...]]) -> Column:
    """Test whether any column listed for a row's table is null. Tables with the same columns share a condition."""
    table_name = F.concat_ws(".", *SOURCE_TABLE)
    conditions = [
        table_name.isin(
            [
                str(table)
                for table in columns_by_table
                if columns_by_table[table] == cols
            ]
        )
        & ~has_key(cols)
        for cols in sorted(set(columns_by_table.values()))
    ]
    return F.array_contains(F.array(F.lit(False), *conditions), True)

"""Reconciliation: correct drift between a table and a reload of its source."""

from pyspark.sql import DataFrame

from tidemere.functions.envelope import CHANGE_TIME, DELIVERY_COLUMNS, OP, has_key
from tidemere.functions.names import has_column
from tidemere.operators.schema import merge_schemas, widen_losslessly
from tidemere.operators.snapshots import CHANGED_COLUMNS, changes_from_snapshot
from tidemere.runtime import materialize
from tidemere.tables import KeyedTable


def reconcile(
    table: KeyedTable, snapshot: DataFrame, *, complete: bool = False
) -> DataFrame:
    """Diff a source snapshot against the table, then merge and return the corrections.

    A snapshot consists of full-load rows without an op, which the lake loader ignores once a table exists.
    This function compares them with the table on all columns except CDC and ingestion metadata.
    Matching rows and partitions without corrections are left unchanged. Stored columns that are
    missing from the snapshot keep their values.

    Args:
        complete: Whether the snapshot covers the entire source. If True, stored keys missing from it are deleted.
    """
    spec = table.spec
    source = spec.prepare(snapshot).filter(has_key(spec.keys))
    source_schema = spec.stored_schema(source)
    schema = merge_schemas(table.store.head().schema, source_schema)
    ignored_cols = (*spec.identity, *DELIVERY_COLUMNS, CHANGE_TIME, OP)
    compare_cols = [
        name for name in source_schema.names if not has_column(ignored_cols, name)
    ]

    missing_cols = [
        name for name in schema.names if not has_column(source.columns, name)
    ]
    target, source = widen_losslessly(table.store.read(), schema), widen_losslessly(
        source, schema
    ).drop(*missing_cols)
    corrections = changes_from_snapshot(
        target,
        source,
        spec.identity,
        compare_cols,
        spec.ranking_of(source),
        complete=complete,
    )
    corrections = materialize(corrections, "corrections")
    table.merge(corrections.drop(CHANGED_COLUMNS))
    return corrections

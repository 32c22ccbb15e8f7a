"""Compare a query's result with that of a DuckDB statement over the same tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemere.queries.film_service import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_result(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that `actual` matches the DuckDB result in column names, order and types, and in rows as a multiset."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with connect(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    assert _columns(actual_table) == _columns(
        expected_table
    ), f"{_columns(actual_table)} != {_columns(expected_table)}"
    actual_rows = _row_multiset(actual_table)
    expected_rows = _row_multiset(expected_table)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (extra or missing), (
        f"{extra.total()} surplus rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _row_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        return f"{value + 0.0:.9g}" if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )

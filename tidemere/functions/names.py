"""Helpers for quoting and handling data-derived names, such as file paths and inferred JSON columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def sql_text(value: object) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    if value is None:
        return "NULL"
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.expr(quoted(name)) if isinstance(name, str) else name


def columns(names: Iterable[str | Column]) -> list[str | Column]:
    """Quote column names for use in `select`, `groupBy` and similar methods."""
    return [quoted(name) if isinstance(name, str) else name for name in names]


def has_column(names: Iterable[str], column_name: str) -> bool:
    """Return whether `column_name` is in `names`, ignoring case as Spark does."""
    return column_name.lower() in {name.lower() for name in names}


def parent_folder(file_path: str | Column = "file_path") -> Column:
    """Extract the parent directory of a file path, or an empty string if the path has no slash."""
    return F.regexp_extract(file_path, r"(?s)\A(.*)/", 1)


def percent_decode_sql(text: str) -> str:
    """Return SQL that percent-decodes a URI or folder name, preserving plus signs."""
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"


def input_file_path() -> Column:
    """Return the decoded path of each row's source file."""
    return F.expr(percent_decode_sql("_metadata.file_path"))

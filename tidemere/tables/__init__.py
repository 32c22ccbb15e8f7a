"""Stored tables: immutable Parquet folders and the catalog entries that point to them."""

from tidemere.tables.append import AppendTable
from tidemere.tables.catalog import Catalog
from tidemere.tables.history import HistoryTable
from tidemere.tables.keyed import KeyedTable
from tidemere.tables.merge_on_read import MergeOnReadTable
from tidemere.tables.newest_wins import NewestWinsTable
from tidemere.tables.quarantine import Quarantine
from tidemere.tables.spec import Lake, TableSpec
from tidemere.tables.store import Mark

__all__ = [
    "AppendTable",
    "Catalog",
    "HistoryTable",
    "KeyedTable",
    "Lake",
    "Mark",
    "MergeOnReadTable",
    "NewestWinsTable",
    "Quarantine",
    "TableSpec",
]

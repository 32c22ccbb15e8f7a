"""Append-only tables without a primary key: every change row is kept, including deletes and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemere.tables.loads import LOAD_NO, append_load, with_load_no, load_of
from tidemere.tables.spec import APPEND_ONLY, Lake, TableSpec
from tidemere.tables.store import Commit, TableDefinition, Mark, TableStore

_CONSOLIDATED_UP_TO_KEY = "consolidated_up_to"


class AppendTable:
    """An append-only table, partitioned by the spec's partition column, if any, and then by load number."""

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self.spec = spec
        self.entry = lake.catalog.entry(spec.database, spec.name)
        self.store = TableStore(
            lake.folder(spec),
            self.entry,
            (*spec.partitioning, LOAD_NO),
            retained=spec.retained_commits,
            parallelism=spec.parallelism,
            definition=TableDefinition(APPEND_ONLY),
            hidden=[LOAD_NO],
        )

    def read(self) -> DataFrame:
        """Read all rows through the catalog."""
        return self.entry.read()

    def register(self) -> None:
        """Sync the catalog entry with the latest commit."""
        self.store.sync()

    def append(self, changes: DataFrame, mark: Mark | None = None) -> Commit | None:
        """Append all rows. Returns None if the delivery with this mark was already committed."""
        return append_load(
            self.store,
            self.spec.stored_rows(changes),
            mark,
            regroup=bool(self.spec.partitioning),
        )

    def overwrite(self, changes: DataFrame) -> Commit:
        """Replace the table's content with these rows."""
        head = self.store.head()
        return self.store.write(
            with_load_no(self.spec.stored_rows(changes), head.number + 1), head
        )

    def pending(self) -> list[int]:
        """Return the load numbers appended since the last `consolidate`, in ascending order."""
        head = self.store.head()
        loads = set(map(load_of, head.parts)) if LOAD_NO in head.partition_by else ()
        return sorted(
            load
            for load in loads
            if not head.holds(Mark(_CONSOLIDATED_UP_TO_KEY, load))
        )

    def consolidate(self) -> Commit | None:
        """Compact the pending loads into one, so that frequent appends don't accumulate partitions and small files.

        Rows are unchanged and are rewritten at most once. Concurrent appends are safe.
        """
        head, loads = self.store.head(), self.pending()
        if len(loads) < 2:
            return None
        partitions = {
            name for name in head.parts if loads[0] <= load_of(name) <= loads[-1]
        }
        rows = with_load_no(self.store.read(partitions), loads[-1])
        return self.store.write(
            rows,
            head,
            replacing=partitions,
            mark=Mark(_CONSOLIDATED_UP_TO_KEY, loads[-1]),
        )

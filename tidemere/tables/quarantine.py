"""Quarantine for rejected rows, stored unmodified so that they can be fixed and reprocessed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame

from tidemere.errors import IncompatibleSchema
from tidemere.functions.envelope import ChangeKind, has_key
from tidemere.operators.profile import BatchProfile
from tidemere.runtime import meanwhile
from tidemere.storage import Folder
from tidemere.tables.loads import LOAD_NO, append_load
from tidemere.tables.store import Mark, TableStore

QUARANTINE_FOLDER = "_rejected"


class Quarantine:
    """A store for rejected rows. It tracks its own marks, so a replayed delivery isn't quarantined twice."""

    def __init__(self, folder: Folder) -> None:
        self.store = TableStore(folder, partition_by=[LOAD_NO])

    @classmethod
    def of(cls, table: TableStore) -> Quarantine:
        """Return the quarantine located in the table's folder."""
        return cls(table.folder / QUARANTINE_FOLDER)

    def add(
        self, df: DataFrame, mark: Mark | None = None, *, regroup: bool = True
    ) -> None:
        """Append rows to the quarantine. Without `regroup`, every non-empty task writes its own file.

        Previously rejected rows must not block a load. If the stored and incoming schemas are incompatible, each
        column whose type has changed is stored with a type suffix, such as `price_as_double`.
        """
        try:
            append_load(self.store, df, mark, regroup=regroup)
        except IncompatibleSchema:
            stored_types = {
                field.name.lower(): field.dataType for field in self.store.head().schema
            }
            incoming_schema = df.schema.toNullable()
            conflicts = (
                field
                for field in incoming_schema
                if stored_types.get(field.name.lower()) not in (None, field.dataType)
            )
            renamed_df = df.withColumnsRenamed(
                {
                    field.name: f"{field.name}_as_{field.dataType.typeName()}"
                    for field in conflicts
                }
            )
            append_load(self.store, renamed_df, mark, regroup=regroup)

    def setting_aside(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        profile: BatchProfile,
        mark: Mark | None,
    ) -> AbstractContextManager[None]:
        """Quarantine any rows with a null key column while the `with` block writes the valid rows.

        Commit the valid rows only after the block exits, because a restart skips deliveries already in the target table.
        """
        if ChangeKind.REJECTED not in profile.kinds:
            return nullcontext()
        write_rejected = partial(
            self.add,
            changes_df.filter(~has_key(keys)),
            mark,
            regroup=not profile.is_small,
        )
        return meanwhile(changes_df.sparkSession, write_rejected)

    def clear(self) -> None:
        """Drop all quarantined rows before a full reload of the source."""
        if partitions := self.store.head().parts:
            self.store.amend(dropping=partitions)

    @contextmanager
    def renewing(self) -> Iterator[None]:
        """Drop previously quarantined rows only after the `with` block has successfully reprocessed the full source."""
        previous_partitions = self.store.head().parts
        yield
        if previous_partitions:
            self.store.amend(dropping=previous_partitions)

    def read(self) -> DataFrame:
        """Return all quarantined rows."""
        return self.store.read().drop(LOAD_NO)

"""Merge strategies for applying a batch of changes to a stored table.

Every merge function takes the stored rows, the changes, the key columns and the ranking that orders
each key's changes, and returns the new table contents. The changes must have `op` and all stored
columns. Key comparison is null-safe, because `keys` can include a partition column; the caller
filters out rows with a null primary key. Duplicate stored rows for a key, such as those from a
bulk load, are preserved until a change matches that key.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.functions.envelope import (
    ACCEPTED_KINDS,
    SOURCE_TIME_ORDER,
    OP,
    ChangeKind,
    is_delete,
    has_change_kind,
)
from tidemere.functions.names import column, columns, has_column
from tidemere.operators.changes import (
    Ranking,
    filter_deletes,
    latest_value,
    latest_per_key,
    ranking_key,
    row_struct,
    filter_upserts,
)
from tidemere.operators.joins import semi_join, anti_join

IS_DELETED = "is_deleted"
DELETED_AT = "deleted_at"

_IS_CHANGE = "_is_change"


def merge_op_aware(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Apply the latest change per key: a delete removes the row, and anything else is upserted.

    Stored rows aren't ranked against the changes, so they are overwritten even if they are newer,
    and they only need to be joined with the batch's distinct keys.
    """
    required_columns = (
        stored.columns if has_column(stored.columns, OP) else [*stored.columns, OP]
    )
    latest_changes = latest_per_key(changes, keys, ranking, required_columns)
    upserts = latest_changes.filter(~is_delete()).select(columns(stored.columns))
    return anti_join(stored, changes, keys).unionByName(upserts)


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Apply the latest upsert per key. Deletes and rows with a null op are ignored."""
    return merge_op_aware(stored, filter_upserts(changes), keys, ranking)


def delete(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], ranking: Ranking = ()
) -> DataFrame:
    """Remove every key that has a delete anywhere in the batch, regardless of ranking."""
    return anti_join(stored, filter_deletes(changes), keys)


def upsert_then_delete(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Apply `upsert` followed by `delete` in a single pass, by ranking deletes above upserts.

    A key that is deleted and reinserted within the batch therefore stays deleted.
    """
    return merge_op_aware(
        stored, changes.filter(F.col(OP).isNotNull()), keys, [is_delete(), *ranking]
    )


def merge_soft_delete(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Merge changes, keeping deleted rows with their last known values and setting `is_deleted` and `deleted_at`.

    The payload of a delete record is ignored, since many sources send only the key.
    """
    value_columns = [
        name for name in stored.columns if name not in (*keys, IS_DELETED, DELETED_AT)
    ]
    if IS_DELETED not in stored.columns:
        stored = stored.withColumn(IS_DELETED, F.lit(False))
    flagged_changes = changes.withColumns(
        {IS_DELETED: is_delete(), DELETED_AT: F.when(is_delete(), column(ranking[0]))}
    )
    merge_ranking = [_IS_CHANGE, *ranking]
    aggregated = (
        _union_matched_and_changes(stored, flagged_changes, keys)
        .groupBy(columns(keys))
        .agg(
            latest_value(
                row_struct(value_columns),
                merge_ranking,
                among=~(F.col(_IS_CHANGE) & F.col(IS_DELETED)),
            ).alias("_values"),
            latest_value(row_struct([IS_DELETED, DELETED_AT]), merge_ranking).alias(
                "_status"
            ),
        )
    )
    merged_rows = aggregated.select(*columns(keys), "_values.*", "_status.*")
    return anti_join(stored, changes, keys).unionByName(
        merged_rows, allowMissingColumns=True
    )


def merge_partial_update(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    ranking: Ranking = SOURCE_TIME_ORDER,
) -> DataFrame:
    """Merge partial updates from sources that send only changed columns. A null keeps the previous value.

    A delete discards all earlier values. A single aggregation finds each column's latest non-null value
    and its rank; the value is kept only if it ranks above the key's latest delete.
    """
    ranked_rows = _union_matched_and_changes(stored, changes, keys).withColumn(
        "_rank", ranking_key([_IS_CHANGE, *ranking])
    )
    aliases = {
        name: f"_last_{index}"
        for index, name in enumerate(stored.columns)
        if name not in keys
    }
    rank = F.col("_rank")
    aggregated = ranked_rows.groupBy(columns(keys)).agg(
        F.max(rank).alias("_last_row"),
        F.max(F.when(is_delete(), rank)).alias("_last_delete"),
        *(
            F.max_by(
                F.struct(rank, column(name).alias("value")),
                F.when(column(name).isNotNull(), rank),
            ).alias(alias)
            for name, alias in aliases.items()
        ),
    )

    def is_after_last_delete(rank_col: str) -> Column:
        return F.coalesce(F.col(rank_col) > F.col("_last_delete"), F.lit(True))

    merged_values = [
        F.when(is_after_last_delete(f"{alias}._rank"), F.col(f"{alias}.value")).alias(
            name
        )
        for name, alias in aliases.items()
    ]
    merged_rows = aggregated.filter(is_after_last_delete("_last_row")).select(
        *columns(keys), *merged_values
    )
    return anti_join(stored, changes, keys).unionByName(merged_rows)


def _union_matched_and_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the changes with their matching stored rows, using `_IS_CHANGE` to distinguish them."""
    matched = semi_join(stored, changes, keys).withColumn(_IS_CHANGE, F.lit(False))
    return matched.unionByName(
        changes.withColumn(_IS_CHANGE, F.lit(True)), allowMissingColumns=True
    )


@dataclass(frozen=True)
class MergePolicy:
    """A merge function and the metadata that lets a table skip unnecessary work when applying it.

    Attributes:
        acts_on: The change kinds that the policy applies. Partitions with no such changes are skipped.
        phases: Simpler policies that give the same result when a batch has only their change kinds.
        reads_stored: Whether a merged row can depend on the stored row for its key.
        added_columns: Columns that the policy adds to every row of the table.
    """

    apply: Callable[[DataFrame, DataFrame, Sequence[str], Ranking], DataFrame]
    acts_on: frozenset[ChangeKind] = ACCEPTED_KINDS
    phases: tuple[MergePolicy, ...] = ()
    reads_stored: bool = False
    added_columns: frozenset[str] = frozenset()

    def fits(self, stored_columns: Collection[str]) -> bool:
        """Return whether a table already has the columns that this policy adds."""
        return self.added_columns.issubset(stored_columns)

    def narrowed_to(self, kinds: Collection[ChangeKind]) -> MergePolicy:
        """Return the first phase that covers all applicable `kinds`, or this policy if none does."""
        return next(
            (
                phase
                for phase in self.phases
                if self.acts_on.intersection(kinds) <= phase.acts_on
            ),
            self,
        )

    def acting(self, changes: DataFrame) -> DataFrame:
        """Filter `changes` to the kinds that this policy applies."""
        return changes.filter(has_change_kind(self.acts_on))

    def apply_to_met(
        self,
        matched: DataFrame,
        changes: DataFrame,
        keys: Sequence[str],
        ranking: Ranking,
    ) -> DataFrame:
        """Call `apply` on stored rows that all match an applicable change.

        Most policies overwrite or delete matched rows entirely, and so skip reading them.
        """
        return self.apply(
            matched if self.reads_stored else matched.limit(0), changes, keys, ranking
        )


UPSERT = MergePolicy(upsert, frozenset({ChangeKind.UPSERT}))
DELETE = MergePolicy(delete, frozenset({ChangeKind.DELETE}))
UPSERT_THEN_DELETE = MergePolicy(
    upsert_then_delete, UPSERT.acts_on | DELETE.acts_on, phases=(UPSERT, DELETE)
)
OP_AWARE = MergePolicy(merge_op_aware)
SOFT_DELETE = MergePolicy(
    merge_soft_delete,
    reads_stored=True,
    added_columns=frozenset({IS_DELETED, DELETED_AT}),
)
PARTIAL_UPDATE = MergePolicy(merge_partial_update, reads_stored=True)

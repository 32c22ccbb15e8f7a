"""CDC envelope columns: the metadata that a replication service adds to each change record."""

from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemere.functions.names import quoted

OP = "op"
CHANGE_TIME = "update_ts_dms"
CHANGE_ID = "change_id"
BATCH_NO = "batch_no"
LANDED_AT = "landed_at"
SOURCE_TABLE = ("schema_name", "table_name")

# Values of `op` are matched exactly: 'd' and 'D ' are not deletes. Full-load rows have a null op.
INSERT_OP, UPDATE_OP, DELETE_OP = "I", "U", "D"

# Transport metadata that isn't persisted in the target table. Note that `schema_name` is persisted.
TRANSPORT_COLUMNS = ("db", "table_name", OP)

# Ingestion metadata that differs when the same change is redelivered.
DELIVERY_COLUMNS = (CHANGE_ID, BATCH_NO, LANDED_AT)

# Default ordering of changes per key: source timestamp, then the change ID assigned on delivery.
SOURCE_TIME_ORDER = (CHANGE_TIME, CHANGE_ID)


class ChangeKind(Enum):
    """Classification of a change record for a keyed table."""

    UPSERT = "upsert"
    DELETE = "delete"
    FULL_LOAD = "full_load"
    REJECTED = "rejected"


ACCEPTED_KINDS = frozenset(ChangeKind) - {ChangeKind.REJECTED}

# These predicates never evaluate to null, so they can be negated safely.
_OP_PREDICATES = {
    ChangeKind.UPSERT: f"{OP} IS NOT NULL AND {OP} != '{DELETE_OP}'",
    ChangeKind.DELETE: f"{OP} <=> '{DELETE_OP}'",
    ChangeKind.FULL_LOAD: f"{OP} IS NULL",
}


def has_change_kind(kinds: Collection[ChangeKind]) -> Column:
    """Return a predicate for rows whose op matches any of the given change kinds."""
    return F.expr(
        " OR ".join(
            f"({predicate})"
            for kind, predicate in _OP_PREDICATES.items()
            if kind in kinds
        )
    )


def is_delete() -> Column:
    """Return a null-safe predicate for rows whose op is exactly 'D'."""
    return has_change_kind([ChangeKind.DELETE])


def is_upsert() -> Column:
    """Return a predicate for rows with a non-null op other than 'D'. Full-load rows don't match."""
    return has_change_kind([ChangeKind.UPSERT])


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate for rows with no null key columns. Null-key rows could never be updated or deleted."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys) or "true")


def change_kind(keys: Sequence[str]) -> Column:
    """Return a column with each row's `ChangeKind` value."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{kind.value}'"
        for kind, predicate in _OP_PREDICATES.items()
    )
    return F.when(has_key(keys), F.expr(f"CASE {when_clauses} END")).otherwise(
        ChangeKind.REJECTED.value
    )


def op_counts() -> list[Column]:
    """Return the aggregates `n_upserts`, `n_deletes` and `n_null_op`, which sum to the row count."""
    return [
        F.count_if(is_upsert()).alias("n_upserts"),
        F.count_if(is_delete()).alias("n_deletes"),
        F.count_if(F.col(OP).isNull()).alias("n_null_op"),
    ]

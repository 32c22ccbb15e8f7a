"""Profile a batch with a column-pruned scan, so a load can find the affected data and choose a strategy."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tidemere.functions.envelope import ChangeKind, change_kind
from tidemere.functions.names import columns, quoted
from tidemere.functions.partitions import BucketSpec
from tidemere.runtime import broadcast_limit, collect_metadata

# The fixed size of a field in a Spark row, excluding variable-length data.
_SLOT_BYTES = 8


@dataclass(frozen=True)
class BatchProfile:
    """The change kinds and key sizes in a batch.

    Attributes:
        key_bytes: An upper bound on the size of the distinct keys, for each combination of change kind
            and label in the batch. A label identifies a partition or a source batch.
        broadcast_limit: The session's broadcast threshold, in bytes.
    """

    key_bytes: Mapping[tuple[ChangeKind, Hashable], int]
    broadcast_limit: int

    @property
    def kinds(self) -> set[ChangeKind]:
        return {kind for kind, _ in self.key_bytes}

    @property
    def is_small(self) -> bool:
        """Whether all keys in the batch fit within the broadcast limit."""
        return sum(self.key_bytes.values()) <= self.broadcast_limit

    def labels_with(self, kinds: Collection[ChangeKind]) -> set:
        """Return the labels that have a change of any of the given kinds."""
        return {label for kind, label in self.key_bytes if kind in kinds}

    def light_labels(self, kinds: Collection[ChangeKind]) -> set:
        """Return the largest subset of `labels_with` whose combined keys fit within the broadcast limit."""
        sizes: Counter = Counter()
        for (kind, label), size in self.key_bytes.items():
            if kind in kinds:
                sizes[label] += size
        sorted_labels = sorted(sizes, key=sizes.get)
        cumulative_sizes = accumulate(sizes[label] for label in sorted_labels)
        return {
            label
            for label, total in zip(sorted_labels, cumulative_sizes)
            if total <= self.broadcast_limit
        }


def profile_batch(
    changes_df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str] = (),
    label: Column | None = None,
) -> BatchProfile:
    """Profile a batch by the `group_by` columns, labelling each group with the `label` expression.

    Only the key, op and `group_by` columns are read, and one row per group is collected. The first pass counts
    duplicate keys, which avoids shuffling keys. They are deduplicated only if they might be why the broadcast
    limit is exceeded.
    """
    column_names = list(dict.fromkeys([*keys, *group_by]))
    limit = broadcast_limit(changes_df.sparkSession)
    key_bytes = F.expr(
        " + ".join(_size_sql(changes_df.schema[name]) for name in column_names)
    )
    bytes_by_kind = [
        F.sum(F.when(F.col("_kind") == kind.value, key_bytes)) for kind in ChangeKind
    ]

    def compute_profile(df: DataFrame) -> BatchProfile:
        group_sizes_df = df.groupBy(columns(group_by)).agg(
            F.array(*bytes_by_kind).alias("_bytes")
        )
        sizes: Counter = Counter()
        for group_label, kind_sizes in collect_metadata(
            group_sizes_df.select(F.lit(label), "_bytes"), "groups in one batch"
        ):
            sizes.update(
                {
                    (kind, group_label): size
                    for kind, size in zip(ChangeKind, kind_sizes)
                    if size is not None
                }
            )
        return BatchProfile(sizes, limit)

    projected_df = changes_df.select(
        change_kind(keys).alias("_kind"), *columns(column_names)
    )
    profile = compute_profile(projected_df)
    return (
        profile
        if profile.is_small or limit < 0
        else compute_profile(projected_df.distinct())
    )


def occupied_buckets(df: DataFrame, buckets: BucketSpec) -> set[int]:
    """Return the distinct bucket ids of the rows. The key column types must match the table's."""
    return {row[0] for row in df.select(buckets.of_row()).distinct().collect()}


def _size_sql(field: StructField) -> str:
    if isinstance(
        field.dataType,
        (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType),
    ):
        return str(_SLOT_BYTES)
    return f"{_SLOT_BYTES} + zeroifnull(octet_length(CAST({quoted(field.name)} AS STRING)))"

"""Adaptive dimension sampling (ADSampling, Gao and Long 2023) for one block of queries and one block of vectors.

After a random rotation, the first `d` of `D` coordinates of a difference vector account for about `d / D` of its
squared norm. A candidate is pruned as soon as its partial distance makes it unlikely that its full distance is
within the query's radius, which is the distance to its current k-th nearest neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemere.llm.arrays import concat_ranges

COLUMNS_PER_BLOCK = 16
BLOCK_SCHEMA = "list_no int, size int, ids binary, originals binary, columns array<binary>, radii binary"

_ROUNDING_TOLERANCE = 1e-12
_DENSITY_THRESHOLD = 0.05
_MAX_VALUES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class VectorBlock:
    """Vectors of one inverted list: the originals, plus rotated copies in column blocks. Queries also have `radii`."""

    ids: np.ndarray
    originals: np.ndarray
    columns: list[np.ndarray]
    radii: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        originals: np.ndarray,
        rotation: np.ndarray,
        radii: np.ndarray,
    ) -> VectorBlock:
        split_points = range(COLUMNS_PER_BLOCK, len(rotation), COLUMNS_PER_BLOCK)
        return cls(ids, originals, np.hsplit(originals @ rotation, split_points), radii)

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> VectorBlock:
        def decode_matrix(value: pa.BinaryScalar) -> np.ndarray:
            return np.frombuffer(value.as_py()).reshape(row["size"].as_py(), -1)

        ids = np.frombuffer(row["ids"].as_py(), np.int64)
        radii = np.frombuffer(row["radii"].as_py())
        return cls(
            ids,
            decode_matrix(row["originals"]),
            [decode_matrix(value) for value in row["columns"]],
            radii,
        )

    def first_copies(self, count: int) -> VectorBlock:
        """Keep the first `count` of each run of duplicate stored vectors, since later copies lose the tie on id."""
        differs = (self.originals[1:] != self.originals[:-1]).any(axis=1) | (
            self.ids[1:] < self.ids[:-1]
        )
        keep = (
            concat_ranges(0, np.diff(np.flatnonzero(np.r_[True, differs, True])))
            < count
        )
        if keep.all():
            return self
        return VectorBlock(
            self.ids[keep],
            self.originals[keep],
            [block[keep] for block in self.columns],
            self.radii,
        )

    def to_row(self, list_no: int) -> pa.RecordBatch:
        """Serialise the block as a single row of `BLOCK_SCHEMA`."""
        return pa.RecordBatch.from_pydict(
            {
                "list_no": pa.array([list_no], pa.int32()),
                "size": pa.array([len(self.ids)], pa.int32()),
                "ids": [self.ids.tobytes()],
                "originals": [self.originals.tobytes()],
                "columns": [[block.tobytes() for block in self.columns]],
                "radii": [self.radii.tobytes()],
            }
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows, biased slightly low so that rounding never drops a tie."""
    squared_norms = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return (1 - _ROUNDING_TOLERANCE) * squared_norms - 2 * left @ right.T


def nearest_in_block(
    queries: VectorBlock, stored: VectorBlock, k: int, significance: float
) -> tuple[np.ndarray, ...]:
    """Return query ids, stored ids and exact distances of each query's top `k` within its radius, ties broken by id."""
    radii = queries.radii
    stored = stored.first_copies(k)
    if len(stored.ids) > k and np.isinf(radii).any():
        radii = np.minimum(radii, _initial_radii(queries, stored, k))
    query, candidate = np.nonzero(
        find_candidate_pairs(queries, stored, radii, significance)
    )
    distances = _exact_distances(queries, query, stored, candidate)
    in_radius = np.flatnonzero(distances <= radii[query])
    order = in_radius[
        np.lexsort(
            (stored.ids[candidate[in_radius]], distances[in_radius], query[in_radius])
        )
    ]
    top_k = order[concat_ranges(0, np.bincount(query[in_radius])) < k]
    return queries.ids[query[top_k]], stored.ids[candidate[top_k]], distances[top_k]


def find_candidate_pairs(
    queries: VectorBlock, stored: VectorBlock, radii: np.ndarray, significance: float
) -> np.ndarray:
    """Return a mask of the pairs not pruned after any column block. The last test, on all columns, has no slack.

    While the mask is dense, a single matrix product is cheaper than gathering the remaining pairs.
    """
    n_dims, n_scanned = stored.originals.shape[1], 0
    partial_sums = np.zeros((len(queries.ids), len(stored.ids)))
    active = np.ones(partial_sums.shape, bool)
    tolerance = _ROUNDING_TOLERANCE * np.einsum(
        "ij,ij->i", queries.originals, queries.originals
    )
    for query_cols, stored_cols in zip(queries.columns, stored.columns):
        if active.mean() > _DENSITY_THRESHOLD:
            partial_sums += squared_distances(query_cols, stored_cols)
        else:
            query, candidate = np.nonzero(active)
            partial_sums[query, candidate] += np.square(
                query_cols[query] - stored_cols[candidate]
            ).sum(axis=1)
        n_scanned += stored_cols.shape[1]
        slack = (1 + significance / np.sqrt(n_scanned)) ** 2 * n_scanned / n_dims
        active &= ~(
            partial_sums
            > ((min(slack, 1) + _ROUNDING_TOLERANCE) * np.square(radii) + tolerance)[
                :, None
            ]
        )
        if not active.any():
            break
    return active


def _initial_radii(queries: VectorBlock, stored: VectorBlock, k: int) -> np.ndarray:
    """Return an initial radius per query that covers the `k` vectors nearest to it in the first column block."""
    candidates = np.argpartition(
        squared_distances(queries.columns[0], stored.columns[0]), k - 1, axis=1
    )[:, :k]
    query = np.repeat(np.arange(len(queries.ids)), k)
    return (
        _exact_distances(queries, query, stored, candidates.ravel())
        .reshape(-1, k)
        .max(axis=1)
    )


def _exact_distances(
    queries: VectorBlock, query: np.ndarray, stored: VectorBlock, candidate: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(query))
    chunk_size = max(_MAX_VALUES_PER_CHUNK // stored.originals.shape[1], 1)
    for start in range(0, len(query), chunk_size):
        chunk = slice(start, start + chunk_size)
        differences = (
            queries.originals[query[chunk]] - stored.originals[candidate[chunk]]
        )
        distances[chunk] = np.sqrt(np.square(differences).sum(axis=1))
    return distances

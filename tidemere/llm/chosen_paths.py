"""Executor-side shingling, MinHash signatures and random trees for a Chosen Path similarity join.

In a Chosen Path tree (Christiani, Pagh and Sivertsen 2018), each node samples `1 / threshold` MinHash
functions on average and, for each one, partitions its sets into child nodes by MinHash token. Two sets
at the similarity threshold therefore share one child on average, while less similar sets quickly diverge.
Sampling depends only on the node ID, so tasks can traverse the trees independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tidemere.llm.arrays import (
    matrix_to_binary,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    struct_array,
)
from tidemere.llm.texts import NOT_SPACE, Texts, shingles

N_TOKENS = 128
SKETCH_BITS = 32

_MULTIPLIERS = mix64(np.arange(N_TOKENS, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_MAX_CELLS_PER_CHUNK = 2**22


def shingle_sets(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flattened array of each text's distinct 64-bit shingle hashes, and the count per text."""
    texts = texts.lower()
    words = texts.words(NOT_SPACE)
    hashes, counts = shingles(
        texts.hashes(words.starts, words.ends), words.offsets, shingle_size
    )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = run_starts(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(counts_to_offsets(is_first)[offsets])


def signatures(texts: Texts, shingle_size: int) -> pa.StructArray:
    """Compute the size, 128-bit digest and MinHash tokens of each text's shingle set."""
    hashes, sizes = shingle_sets(texts, shingle_size)
    nonempty = np.flatnonzero(sizes)
    starts = counts_to_offsets(sizes)[nonempty]
    digests = np.zeros((len(texts), 2), np.uint64)
    tokens = np.zeros((len(texts), N_TOKENS), np.uint16)
    if len(nonempty):
        digests[nonempty] = np.column_stack(
            [np.add.reduceat(values, starts) for values in (hashes, mix64(hashes))]
        )
        hashes32 = hashes.astype(np.uint32)
        tokens[nonempty] = np.column_stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in _MULTIPLIERS]
        )
    return struct_array(
        n_shingles=sizes,
        digest=matrix_to_binary(digests),
        tokens=matrix_to_binary(tokens),
    )


def compute_sketches(tokens: np.ndarray) -> np.ndarray:
    """Build 1-bit MinHash sketches of `SKETCH_BITS` bits. At similarity `s`, P(bit matches) = `(1 + s) / 2`."""
    return np.packbits(tokens[:, :SKETCH_BITS] & 1, axis=1).view(np.int32).ravel()


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized for a target recall and traversed `levels_per_pass` levels at a time."""

    threshold: float
    recall: float
    max_passes: int

    @property
    def levels_per_pass(self) -> int:
        """Number of levels per pass (2 to 4), chosen to limit a set's fan-out to about 2.5x per pass."""
        return next((levels for levels in (4, 3) if self.threshold**levels >= 0.4), 2)

    @property
    def n_trees(self) -> int:
        """Number of trees needed for two sets at the threshold to share a leaf with probability `recall`.

        All trees use the same MinHash tokens, so the probability is averaged over the number of matching tokens.
        """
        n_matches = np.arange(N_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(N_TOKENS, count)) for count in n_matches]
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**n_matches
            * (1 - self.threshold) ** (N_TOKENS - n_matches)
        )
        p_extra_branch, min_branches = math.modf(1 / self.threshold)
        p_survival = np.ones(N_TOKENS + 1)
        for _ in range(self.levels_per_pass * self.max_passes):
            p_branch_miss = 1 - p_survival * n_matches / N_TOKENS
            p_survival = 1 - p_branch_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        n_trees = 1
        while match_pmf @ (1 - p_survival) ** n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees

    def descend(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (node, row) pairs into their descendants `levels_per_pass` levels down. `rows` indexes `tokens`."""
        for _ in range(self.levels_per_pass):
            node_hashes = mix64(nodes)
            n_branches = (1 / self.threshold + node_hashes / 2.0**64).astype(np.int64)
            branch_hashes = mix64(
                np.repeat(node_hashes, n_branches)
                + concat_ranges(0, n_branches).astype(np.uint64)
            )
            rows = np.repeat(rows, n_branches)
            nodes = mix64(
                branch_hashes + tokens[rows, branch_hashes % np.uint64(N_TOKENS)]
            )
        return nodes, rows


def cluster_sets_exact(
    hashes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Cluster a few sets by all-pairs Jaccard similarity. Label each with its connected component's lowest index."""
    overlap = _intersection_sizes(hashes, sizes)
    adjacency = threshold.denominator * overlap >= threshold.numerator * (
        sizes[:, None] + sizes - overlap
    )
    labels = np.arange(len(sizes))
    while True:
        min_neighbour_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(labels, min_neighbour_labels)
        np.minimum.at(new_labels, labels, min_neighbour_labels)
        new_labels = new_labels[new_labels]
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def _intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as `incidence @ incidence.T`, using only shingles in at least two sets."""
    order = np.argsort(hashes)
    is_first = run_starts(hashes[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    chunk_size = _MAX_CELLS_PER_CHUNK // len(sizes)
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap

"""Two-stage suffix sorting (Itoh and Tanaka 1999, Ko and Aluru 2003) for a block of text within one task.

Suffixes are compared on their first `depth` bytes only, since no caller needs longer matches.
The text is treated as zero-padded at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidemere.llm.arrays import counts_to_offsets

_COMPARISON_BATCH_ROWS = 2048


def sort_suffixes(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by `mask`, sorted by suffix.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. The order of L-type suffixes
    (larger than their successor) is induced from their successors, so those are included in the sort.
    """
    is_l_type = _l_type_mask(text)
    required = _with_successors(mask, is_l_type)
    s_type_order = _sort_directly(text, np.flatnonzero(required & ~is_l_type), depth)
    order = _induced_sort(text, s_type_order, required & is_l_type)
    return order[mask[order]]


def adjacent_lcp_lengths(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes in `order`, capped at `depth`."""
    prefixes = _prefixes(text, depth + 1)
    lcp = np.empty(max(len(order) - 1, 0), np.int32)
    for start in range(0, len(lcp), _COMPARISON_BATCH_ROWS):
        rows = prefixes[order[start : start + _COMPARISON_BATCH_ROWS + 1]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARISON_BATCH_ROWS] = mismatches.argmax(axis=1)
    return lcp


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)


def _l_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of L-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    next_bytes = np.append(text[1:], np.uint8(0))
    is_run_end = text != next_bytes
    is_run_end[-1:] = True
    run_ends = np.flatnonzero(is_run_end)
    return np.repeat((text > next_bytes)[run_ends], np.diff(run_ends, prepend=-1))


def _with_successors(mask: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
    """Extend `mask` with the successors of each selected L-type suffix, through the next S-type suffix."""
    required = mask.copy()
    frontier = np.flatnonzero(mask[:-1] & is_l_type[:-1] & ~mask[1:]) + 1
    while len(frontier):
        required[frontier] = True
        frontier = frontier[is_l_type[frontier] & (frontier + 1 < len(required))] + 1
        frontier = frontier[~required[frontier]]
    return required


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    if not len(positions):
        return positions
    keys = pa.Array.from_buffers(
        pa.binary(depth),
        len(positions),
        [None, pa.py_buffer(_prefixes(text, depth)[positions])],
    )
    return positions[pc.sort_indices(keys).to_numpy()]


def _induced_sort(
    text: np.ndarray, s_type_order: np.ndarray, l_type_mask: np.ndarray
) -> np.ndarray:
    """Induce the order of the suffixes in `l_type_mask` from `s_type_order` and return the combined order.

    Suffixes are bucketed by first byte, with L-type before S-type in each bucket. Buckets are scanned in
    order, and each visited suffix's L-type predecessor is placed in the next free slot of its own bucket.
    """
    n_l_type = np.bincount(text[l_type_mask], minlength=256)
    n_s_type = np.bincount(text[s_type_order], minlength=256)
    bucket_offsets = counts_to_offsets(n_l_type + n_s_type)
    order = np.empty(bucket_offsets[-1], np.int64)
    order[np.repeat(np.cumsum(n_l_type), n_s_type) + np.arange(len(s_type_order))] = (
        s_type_order
    )
    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, l_type_mask)

    def place_predecessors(suffixes: np.ndarray) -> None:
        positions = suffixes[follows_l_type[suffixes]] - 1
        if len(positions):
            first_bytes = text[positions]
            counts = np.bincount(first_bytes, minlength=256)
            slots = np.repeat(
                bucket_heads + counts - np.cumsum(counts), counts
            ) + np.arange(len(positions))
            order[slots] = positions[np.argsort(first_bytes, kind="stable")]
            bucket_heads[:] += counts

    place_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(n_l_type + n_s_type).tolist():
        cursor = bucket_offsets[byte]
        while cursor < (head := bucket_heads[byte]):
            place_predecessors(order[cursor:head])
            cursor = head
        place_predecessors(order[cursor : bucket_offsets[byte + 1]])
    return order

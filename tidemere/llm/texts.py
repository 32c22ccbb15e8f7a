"""Batches of texts packed into one byte buffer for vectorised splitting and hashing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemere.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    chunk_bounds,
    concat_ranges,
    mix64,
)

SLICE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a `Texts`. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """The concatenated UTF-8 bytes of a batch of texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Texts:
        """Build from an Arrow string or binary array, treating nulls as empty."""
        buffer, offsets = _get_arrow_buffers(values)
        return cls(buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @classmethod
    def slices(cls, values: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
        """Like `of`, but yield consecutive chunks of about `size` bytes to bound memory usage."""
        buffer, offsets = _get_arrow_buffers(values)
        for start, end in chunk_bounds(offsets, size):
            yield cls(
                buffer[offsets[start] : offsets[end]].to_pybytes(),
                offsets[start : end + 1] - offsets[start],
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> Texts:
        """Return a copy with only ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(class_table)), self.offsets)
        )

    def words(self, class_table: bytes) -> Spans:
        """Return the maximal runs of a `byte_class` within each text."""
        in_word = self.mask(class_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Spans(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, in 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = ends - starts
        hashes = mix64(
            (blocks[starts] & low_byte_masks(lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            counts = (lengths[long_idx] - 1) // 8
            range_idx = np.repeat(long_idx, counts)
            offsets = 8 * concat_ranges(1, counts)
            tail = blocks[starts[range_idx] + offsets] & low_byte_masks(
                lengths[range_idx] - offsets
            )
            hashes[long_idx] += np.add.reduceat(
                mix64(tail ^ mix64(offsets.astype(np.uint64))),
                counts_to_offsets(counts)[:-1],
            )
        return hashes

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the byte ranges, which may overlap, into an Arrow binary array."""
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def without(self, spans: Spans) -> Texts:
        """Return the texts with `spans` removed. The spans must not overlap."""
        kept_ranges = zip(
            [0, *spans.ends.tolist()], [*spans.starts.tolist(), len(self.data)]
        )
        removed_before = counts_to_offsets(spans.ends - spans.starts)[spans.offsets]
        return Texts(
            b"".join(self.data[start:end] for start, end in kept_ranges),
            self.offsets - removed_before,
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def _get_arrow_buffers(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    return (
        data,
        np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8 bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def low_byte_masks(counts: np.ndarray | int) -> np.ndarray:
    """Return bitmasks that keep the lowest `counts` bytes (at most 8) of a uint64."""
    return _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each n-gram of `width` words, indexed by its first word."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def shingles(
    word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and the number of shingles per text.

    A text with fewer than `width` words has one shingle covering all of them. A text with no words has none.
    """
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingle_hashes = np.zeros(len(word_hashes), np.uint64)
    full_width_hashes = ngram_hashes(word_hashes, width)
    shingle_hashes[: len(full_width_hashes)] = full_width_hashes
    for short_width in np.unique(n_words[(n_words > 0) & (n_words < width)]).tolist():
        starts = word_offsets[:-1][n_words == short_width]
        short_text_hashes = word_hashes[
            (starts[:, None] + np.arange(short_width)).ravel()
        ]
        shingle_hashes[starts] = ngram_hashes(short_text_hashes, short_width)[
            ::short_width
        ]
    return shingle_hashes[concat_ranges(word_offsets[:-1], counts)], counts


def make_text_udf(
    name: str,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of a text column (as `Texts`) and any additional columns.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        results, row_offset = [], 0
        for texts in Texts.slices(columns[0], slice_bytes):
            results.append(
                func(
                    texts,
                    *(column.slice(row_offset, len(texts)) for column in columns[1:]),
                )
            )
            row_offset += len(texts)
        return pa.concat_arrays(results)

    apply.__name__ = name
    return F.arrow_udf(apply, return_type).asNondeterministic()

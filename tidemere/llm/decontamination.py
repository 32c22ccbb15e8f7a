"""Detect benchmark contamination in training documents, and remove the matching spans or whole documents.

Texts are tokenised into words: runs of ASCII letters, digits and characters of any other script, with A to Z
lowercased. A *window* is an n-gram of `width` words from a benchmark item, or all the words of a shorter
item. The window hashes are broadcast, each task looks up the n-gram hashes of its documents, and every hit
is verified against the actual words. The corpus is scanned once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.llm.arrays import (
    list_array,
    parent_indices,
    concat_ranges,
    run_starts,
    struct_array,
)
from tidemere.llm.frames import (
    KEY_COLUMNS,
    join_to_documents,
    unique_column_name,
    key_columns,
    checkpoint_step,
    with_struct_fields,
)
from tidemere.llm.texts import (
    LETTERS_AND_DIGITS,
    Spans,
    Texts,
    ngram_hashes,
    shingles,
    make_text_udf,
)
from tidemere.runtime import union_all

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 2**25

_HITS_SCHEMA = "n_words long, hit_words array<int>, hit_items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Search the full text of each document for the windows of `benchmark` (`item_id`, `text`). Adds:

    - `n_words`: the document's word count;
    - `hit_words`: the zero-based, ascending indices of the words covered by a matching window;
    - `hit_items`: the ids, as sorted strings, of the benchmark items with a matching window.

    The benchmark's size is computed first. If its texts exceed `max_broadcast_bytes`, it is broadcast in parts of
    at most that size plus one item, and the corpus is scanned once per part.

    Null texts have no words, in either table. Duplicate items count once; an item with a null id contributes to
    `hit_words` only. Rows are evaluated independently, so ids may be null or duplicated. Either table may be empty.
    """
    scanned, hits_col = _with_hits(docs, benchmark, width, max_broadcast_bytes)
    annotated = with_struct_fields(scanned, F.col(hits_col)).drop(hits_col)
    return annotated.withColumn(
        "hit_items", F.array_sort(F.array_distinct(F.array_compact("hit_items")))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a hit, leaving the rest unchanged."""
    scanned, hits_col = _with_hits(docs, benchmark, width, max_broadcast_bytes)
    return scanned.filter(F.size(F.col(hits_col)["hit_words"]) == 0).drop(hits_col)


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Remove each run of `hit_words`, including inner separators, from `text` in the output of `find_contamination`."""
    cleaned_text = make_text_udf("cut_words", _remove_hit_words, "string")(
        "text", "hit_words"
    )
    return annotated.withColumn("text", F.when(F.col("text").isNotNull(), cleaned_text))


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added `_HITS_SCHEMA` struct column, and the name of that column."""
    if min(width, max_bytes) < 1:
        raise ValueError("width and max_broadcast_bytes must be positive")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    parts = _split_for_broadcast(items, max_bytes)
    if len(parts) > 1:
        return join_to_documents(
            docs, _find_hits_across_parts(docs, parts, width), "hits"
        )
    hits_col = unique_column_name(docs, "hits")
    return docs.withColumn(hits_col, _hits_column(parts[0], width)), hits_col


def _split_for_broadcast(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    n_parts, size = 1, F.octet_length("text")
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        part_sizes = items.groupBy(part_id).agg(
            (F.sum(size) - F.max(size)).alias("bytes")
        )
        largest_size = part_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.filter(part_id == index) for index in range(n_parts)]
        n_parts = n_parts * largest_size // max_bytes + 1


def _hits_column(items: DataFrame, width: int) -> Column:
    table = items.toArrow()
    windows = _index_windows(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), width
    )
    broadcast = items.sparkSession.sparkContext.broadcast(tuple(windows))
    return make_text_udf(
        "find_windows",
        lambda texts: _scan_for_hits(texts, _WindowIndex(*broadcast.value)),
        _HITS_SCHEMA,
    )("text")


def _find_hits_across_parts(
    docs: DataFrame, parts: list[DataFrame], width: int
) -> DataFrame:
    def scan_parts() -> Iterator[DataFrame]:
        for index, part in enumerate(parts):
            hits = docs.select(
                *key_columns(), _hits_column(part, width).alias("hits")
            ).select(*KEY_COLUMNS, "hits.*")
            yield checkpoint_step(
                hits.filter(F.size("hit_words") > 0) if index else hits,
                "benchmark-hits",
            )

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    hits = F.struct(
        F.max("n_words").alias("n_words"),
        union_arrays("hit_words"),
        union_arrays("hit_items"),
    )
    return union_all(scan_parts()).groupBy(*KEY_COLUMNS).agg(hits.alias("hits"))


class _WindowIndex(NamedTuple):
    """Lookup index of the distinct windows in a set of benchmark items, sorted by hash."""

    hashes: np.ndarray
    hash_is_present: (
        np.ndarray
    )  # Prefilter on the low hash bits; avoids a binary search of `hashes` for most words
    first_word: np.ndarray
    n_words: np.ndarray
    widths: list[int]
    item_offsets: np.ndarray  # Offsets into `items` for each window
    items: np.ndarray
    item_ids: pa.Array
    words: pa.Array


def _word_values(texts: Texts, words: Spans) -> pa.Array:
    words_and_gaps = Texts(
        texts.data,
        np.append(np.column_stack([words.starts, words.ends]), len(texts.data)),
    )
    return words_and_gaps.to_arrow().take(2 * np.arange(len(words.starts)))


def _word_spans_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return whether the spans of `counts[i]` words at `left_starts[i]` and `right_starts[i]` are byte-identical."""
    differs = pc.not_equal(
        left.take(concat_ranges(left_starts, counts)),
        right.take(concat_ranges(right_starts, counts)),
    )
    return (
        np.bincount(
            parent_indices(counts)[differs.to_numpy(zero_copy_only=False)],
            minlength=len(counts),
        )
        == 0
    )


def _index_windows(
    item_ids: pa.Array, item_texts: pa.Array, width: int
) -> _WindowIndex:
    texts = Texts.of(item_texts).lower()
    words = texts.words(LETTERS_AND_DIGITS)
    values = _word_values(texts, words)
    hashes, counts = shingles(
        texts.hashes(words.starts, words.ends), words.offsets, width
    )
    order = np.argsort(hashes)
    hashes = hashes[order]
    items = parent_indices(counts)[order]
    first_word = concat_ranges(words.offsets[:-1], counts)[order]
    n_words = np.minimum(words.counts, width)[items]

    is_new = run_starts(hashes) | run_starts(n_words)
    same_hash = np.flatnonzero(~is_new)
    is_new[same_hash] = ~_word_spans_equal(
        values,
        first_word[same_hash],
        values,
        first_word[same_hash - 1],
        n_words[same_hash],
    )

    hash_is_present = np.zeros(2 ** max(16, (4 * len(hashes)).bit_length()), bool)
    hash_is_present[hashes.view(np.int64) & (len(hash_is_present) - 1)] = True
    return _WindowIndex(
        hashes=hashes[is_new],
        hash_is_present=hash_is_present,
        first_word=first_word[is_new].astype(np.int32),
        n_words=n_words[is_new].astype(np.int32),
        widths=np.unique(n_words).tolist(),
        item_offsets=np.append(np.flatnonzero(is_new), len(hashes)).astype(np.int32),
        items=items.astype(np.int32),
        item_ids=item_ids,
        words=values,
    )


def _find_hash_matches(
    word_hashes: np.ndarray, windows: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and window indices of all n-grams whose hash matches a window's."""
    first_words = [np.empty(0, np.int64)]
    matched_windows = [np.empty(0, np.int64)]
    for width in windows.widths:
        hashes = ngram_hashes(word_hashes, width)
        candidates = np.flatnonzero(
            windows.hash_is_present[
                hashes.view(np.int64) & (len(windows.hash_is_present) - 1)
            ]
        )
        first_match = np.searchsorted(windows.hashes, hashes[candidates])
        counts = (
            np.searchsorted(windows.hashes, hashes[candidates], "right") - first_match
        )
        window = concat_ranges(first_match, counts)
        same_width = windows.n_words[window] == width
        first_words.append(np.repeat(candidates, counts)[same_width])
        matched_windows.append(window[same_width])
    return np.concatenate(first_words), np.concatenate(matched_windows)


def _scan_for_hits(texts: Texts, windows: _WindowIndex) -> pa.StructArray:
    texts = texts.lower()
    words = texts.words(LETTERS_AND_DIGITS)
    start, window = _find_hash_matches(texts.hashes(words.starts, words.ends), windows)
    row = np.searchsorted(words.offsets, start, "right") - 1
    verified = start + windows.n_words[window] <= words.offsets[row + 1]
    if verified.any():
        hit = window[verified]
        verified[verified.copy()] = _word_spans_equal(
            _word_values(texts, words),
            start[verified],
            windows.words,
            windows.first_word[hit],
            windows.n_words[hit],
        )
    row = row[verified]
    start = start[verified]
    window = window[verified]

    hit_words = np.unique(concat_ranges(start, windows.n_words[window]))
    hit_offsets = np.searchsorted(hit_words, words.offsets)
    hit_words -= np.repeat(words.offsets[:-1], np.diff(hit_offsets))

    row, window = _distinct_pairs(row, window)
    n_items = windows.item_offsets[window + 1] - windows.item_offsets[window]
    row, item = _distinct_pairs(
        np.repeat(row, n_items),
        windows.items[concat_ranges(windows.item_offsets[window], n_items)],
    )
    return struct_array(
        n_words=words.counts,
        hit_words=list_array(hit_offsets, hit_words.astype(np.int32)),
        hit_items=list_array(
            np.searchsorted(row, np.arange(len(texts) + 1)), windows.item_ids.take(item)
        ),
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)


def _remove_hit_words(texts: Texts, hit_words: pa.ListArray) -> pa.Array:
    words = texts.words(LETTERS_AND_DIGITS)
    rows = parent_indices(hit_words.value_lengths().to_numpy())
    hit_indices = words.offsets[rows] + hit_words.flatten().to_numpy()
    is_span_start = run_starts(rows) | run_starts(
        hit_indices - np.arange(len(hit_indices))
    )
    offsets = np.searchsorted(rows[is_span_start], np.arange(len(texts) + 1))
    spans = Spans(
        words.starts[hit_indices[is_span_start]],
        words.ends[hit_indices[np.roll(is_span_start, -1)]],
        offsets,
    )
    return texts.without(spans).to_arrow().cast(pa.string())

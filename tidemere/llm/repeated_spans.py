"""Exact substring deduplication: use suffix arrays to remove long strings that are repeated in a corpus.

The suffix array of a corpus doesn't fit in one task, so suffixes are partitioned such that matching ones
are colocated. A *window* is the `min_bytes` bytes starting at a position. Its *anchor* (a minimizer) is the
minimum hash of its shorter fixed-length substrings, and depends only on the window's contents. Adjacent
windows usually share an anchor and are shuffled together as one *piece* of text.

1. Count the anchors. A window with a unique anchor can't be repeated, so it is filtered out.
2. Shuffle the remaining pieces by anchor. Each task sorts their suffixes block by block. Adjacent
   suffixes with a common prefix of `min_bytes` bytes are repeats.
3. Split skewed anchors, which have too many pieces for one block, before sorting: deduplicate their pieces,
   then re-split the distinct ones with longer anchors until every group is small.

Hashes only determine partitioning. Repeats are always detected by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    parent_indices,
    chunk_bounds,
    concat_ranges,
    run_starts,
    struct_array,
    rebatch_by_key,
)
from tidemere.llm.frames import (
    KEY_COLUMNS,
    join_to_documents,
    key_columns,
    checkpoint_small_step,
    checkpoint_step,
    with_struct_fields,
)
from tidemere.llm.suffix_array import adjacent_lcp_lengths, sort_suffixes
from tidemere.llm.texts import (
    Spans,
    Texts,
    sliding_uint64,
    low_byte_masks,
    make_text_udf,
)
from tidemere.operators.joins import join_on
from tidemere.runtime import union_all

MIN_BYTES = 200
MAX_PIECES_PER_ANCHOR = 1000

_MAX_WINDOWS_PER_PIECE = 256
_HASH_BATCH_WINDOWS = 2**15
_BLOCK_BYTES = 2**19

_LOCATIONS_SCHEMA = "key_id long, key_text int, start int, anchor long, size int, repeats_anchor boolean"
_PIECES_SCHEMA = "key_id long, key_text int, start int, anchor long, piece binary"
_SPANS_SCHEMA = "key_id long, key_text int, start int, piece binary, end int"
_SPAN_REMOVAL_SCHEMA = (
    "removed_spans array<struct<start int, end int>>, kept_bytes binary"
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, even overlapping ones and those within one document. Matches never span documents.
    `max_pieces_per_anchor` bounds per-task memory and does not affect the result. Adds these columns:

    - `removed_spans`: the maximal removed ranges, as UTF-8 byte offsets `start` and `end` (exclusive);
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes as a string, with U+FFFD replacing partially removed characters.

    Null text is treated as empty. Ids may be null or non-unique, and duplicate rows count as repeats.
    Long texts are never truncated. Empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(*key_columns(), "text")
    anchor_bytes = max(min_bytes // 6, min(min_bytes, 8))
    locations = _find_candidate_locations(texts, min_bytes, anchor_bytes)

    # Skewed pieces are spread across partitions and skip the suffix sort, so one pass can fetch all pieces.
    is_skewed = F.col("n_pieces") > max_pieces_per_anchor
    partition_key = F.when(is_skewed, F.xxhash64(*KEY_COLUMNS, "start")).otherwise(
        F.col("anchor")
    )
    pieces = _fetch_pieces(
        texts, locations.withColumns({"anchor": partition_key, "crowded": is_skewed})
    )
    first_pass = checkpoint_step(_find_repeats_by_anchor(pieces, min_bytes), "repeats")

    span_dfs, skewed_pieces = [
        first_pass.filter(F.col("piece").isNull())
    ], first_pass.filter(F.col("piece").isNotNull())
    if split_passes := list(
        _split_skewed_anchors(
            skewed_pieces, min_bytes, anchor_bytes, max_pieces_per_anchor
        )
    ):
        piece_dfs, duplicate_dfs = zip(*split_passes)
        span_dfs += [
            *duplicate_dfs,
            _find_repeats_by_anchor(
                union_all(piece_dfs).withColumn("crowded", F.lit(False)), min_bytes
            ),
        ]
    all_spans = union_all(
        df.select(*KEY_COLUMNS, F.struct("start", "end").alias("span"))
        for df in span_dfs
    )
    spans_by_doc = all_spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_list("span").alias("spans")
    )

    joined, spans_col = join_to_documents(docs, spans_by_doc, "spans")
    result = with_struct_fields(
        joined,
        make_text_udf("cut_spans", _remove_spans, _SPAN_REMOVAL_SCHEMA)(
            "text", spans_col
        ),
    ).drop(spans_col)
    return result.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_candidate_locations(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of pieces that may contain a repeated window, without shuffling any text."""

    def locate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in Texts.slices(batch["text"], 8 * _BLOCK_BYTES):
                rows, locations = _split_into_pieces(chunk, min_bytes, anchor_bytes)
                yield _build_keyed_batch(batch, row_offset + rows, **locations)
                row_offset += len(chunk)

    locations = checkpoint_step(
        texts.mapInArrow(locate_pieces, _LOCATIONS_SCHEMA), "piece-places"
    )
    return checkpoint_step(_filter_shared_anchors(locations), "shared-places")


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    """Keep pieces whose anchor recurs in the same piece or another one, and add the per-anchor count `n_pieces`."""
    anchor_stats = pieces.groupBy("anchor").agg(
        F.count("*").alias("n_pieces"), F.max("repeats_anchor").alias("within")
    )
    shared_anchors = anchor_stats.filter(
        (F.col("n_pieces") > 1) | F.col("within")
    ).drop("within")
    return join_on(pieces.drop("repeats_anchor"), shared_anchors, ["anchor"])


def _fetch_pieces(texts: DataFrame, locations: DataFrame) -> DataFrame:
    def copy_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in Texts.slices(batch["text"]):
                location_lists = batch["places"].slice(row_offset, len(chunk))
                rows = parent_indices(location_lists.value_lengths().to_numpy())
                start, anchor, size, is_skewed = location_lists.flatten().flatten()
                buffer_starts = chunk.offsets[rows] + start.to_numpy()
                piece = chunk.take(buffer_starts, buffer_starts + size.to_numpy())
                yield _build_keyed_batch(
                    batch,
                    row_offset + rows,
                    start=start,
                    anchor=anchor,
                    piece=piece,
                    crowded=is_skewed,
                )
                row_offset += len(chunk)

    doc_locations = locations.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "anchor", "size", "crowded")).alias("places")
    )
    return texts.join(doc_locations.hint("merge"), list(KEY_COLUMNS)).mapInArrow(
        copy_pieces, f"{_PIECES_SCHEMA}, crowded boolean"
    )


def _find_repeats_by_anchor(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Return repeated spans as rows with a null `piece`, and pass skewed (`crowded`) pieces through unchanged."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            skewed = batch.filter(batch["crowded"]).select(
                [*KEY_COLUMNS, "start", "piece"]
            )
            yield skewed.append_column(
                "end", pc.add(skewed["start"], pc.binary_length(skewed["piece"]))
            )
            yield from _find_repeats_in_batch(
                batch.filter(pc.invert(batch["crowded"])), min_bytes
            )

    return (
        pieces.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_repeats, _SPANS_SCHEMA)
    )


def _split_skewed_anchors(
    skewed: DataFrame, min_bytes: int, anchor_bytes: int, max_pieces: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each pass, yield the pieces in groups small enough to sort and the spans of duplicate pieces.

    Each pass halves the gap between the anchor length and the window length. Once the anchor covers the whole
    window, the distinct pieces in a group are runs of a single byte, so there are few of them.
    """
    anchor_covers_window = False
    while not skewed.isEmpty():
        first_location = F.min(F.struct(*skewed.drop("piece").columns)).alias("first")
        piece_counts = checkpoint_step(
            skewed.groupBy("piece").agg(first_location, F.count("*").alias("n_copies")),
            "variants",
        )
        duplicates = join_on(
            skewed, piece_counts.filter(F.col("n_copies") > 1), ["piece"], "left_semi"
        )
        duplicate_spans = checkpoint_small_step(
            duplicates.selectExpr(
                *KEY_COLUMNS, "start", "start + length(piece) AS end"
            ),
            "twins",
        )
        distinct_pieces = piece_counts.select("first.*", "piece")
        if anchor_covers_window:
            yield distinct_pieces, duplicate_spans
            return
        anchor_bytes = (anchor_bytes + min_bytes + 1) // 2
        anchor_covers_window = anchor_bytes == min_bytes
        resplit = distinct_pieces.mapInArrow(
            partial(_resplit_pieces, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
            f"{_PIECES_SCHEMA}, repeats_anchor boolean",
        )
        pieces = checkpoint_step(
            _filter_shared_anchors(checkpoint_step(resplit, "recut-pieces")),
            "split-pieces",
        )
        yield pieces.filter(F.col("n_pieces") <= max_pieces), duplicate_spans
        skewed = pieces.filter(F.col("n_pieces") > max_pieces)


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {**{name: batch[name].take(rows) for name in KEY_COLUMNS}, **columns}
    )


def _resplit_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Texts.of(batch["piece"])
        rows, locations = _split_into_pieces(texts, min_bytes, anchor_bytes)
        buffer_starts = texts.offsets[rows] + locations["start"]
        yield _build_keyed_batch(
            batch,
            rows,
            start=batch["start"].to_numpy()[rows] + locations["start"],
            anchor=locations["anchor"],
            piece=texts.take(buffer_starts, buffer_starts + locations["size"]),
            repeats_anchor=locations["repeats_anchor"],
        )


def _split_into_pieces(
    texts: Texts, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each piece's text index and its location, as the non-key columns of `_LOCATIONS_SCHEMA`."""
    run_offsets, anchors, occurrences = _find_anchor_runs(
        texts.data, min_bytes, anchor_bytes
    )
    windows_end = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    boundaries = np.unique(np.concatenate([run_offsets, texts.offsets, windows_end]))
    rows = texts.text_at(boundaries[:-1])
    in_bounds = boundaries[:-1] < windows_end[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]

    n_pieces = -((starts - ends) // _MAX_WINDOWS_PER_PIECE)
    segment_idx = parent_indices(n_pieces)
    rows = rows[segment_idx]
    starts = starts[segment_idx] + _MAX_WINDOWS_PER_PIECE * concat_ranges(0, n_pieces)
    n_windows = np.minimum(ends[segment_idx] - starts, _MAX_WINDOWS_PER_PIECE)
    run_idx = np.searchsorted(run_offsets, starts, "right") - 1
    return rows, {
        "start": (starts - texts.offsets[rows]).astype(np.int32),
        "anchor": anchors[run_idx].view(np.int64),
        "size": (n_windows + min_bytes - 1).astype(np.int32),
        "repeats_anchor": occurrences[run_idx] > 1,
    }


def _find_anchor_runs(
    data: bytes, min_bytes: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the start offset, anchor and anchor occurrence count for each run of windows sharing an anchor.

    A count above 1 flags a possible repeat within the run: two equal windows put its anchor at two positions.
    """
    max_anchor_offset = min_bytes - anchor_bytes
    runs = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for batch_start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_WINDOWS):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _HASH_BATCH_WINDOWS + min_bytes - 1],
            anchor_bytes,
        )
        min_hashes = _widen(hashes, 1, max_anchor_offset + 1, np.minimum)
        starts = np.flatnonzero(run_starts(min_hashes))
        anchors = min_hashes[starts]
        candidates = np.sort(hashes[hashes <= anchors.max()])
        counts = np.searchsorted(candidates, anchors, "right") - np.searchsorted(
            candidates, anchors
        )
        runs.append((batch_start + starts, anchors, counts))
    return [np.concatenate(column) for column in zip(*runs)]


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = left >> np.uint64(29)
        hashes ^= left
        hashes *= GOLDEN_GAMMA
        hashes += right
        return hashes

    prefix_bytes = min(length, 8)
    prefixes = sliding_uint64(data)[: len(data) - prefix_bytes + 1] & low_byte_masks(
        prefix_bytes
    )
    return _widen(prefixes * GOLDEN_GAMMA, prefix_bytes, length, combine)


def _widen(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend a sliding-window aggregate from `width` to `target_width` elements by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeats_in_batch(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    group_offsets = np.append(
        np.flatnonzero(run_starts(batch["anchor"].to_numpy())), len(batch)
    )
    for first, end in chunk_bounds(
        Texts.of(batch["piece"]).offsets[group_offsets], _BLOCK_BYTES
    ):
        block = batch.slice(
            group_offsets[first], group_offsets[end] - group_offsets[first]
        )
        rows, starts, ends = _find_repeats_in_block(Texts.of(block["piece"]), min_bytes)
        start, end = (
            (block["start"].to_numpy()[rows] + offsets).astype(np.int32)
            for offsets in (starts, ends)
        )
        yield _build_keyed_batch(
            block, rows, start=start, piece=pa.nulls(len(rows), pa.binary()), end=end
        )


def _find_repeats_in_block(
    pieces: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index and the byte range within that piece for each run of repeated windows."""
    # A zero separator after each piece breaks up single-byte runs, which the bucket scans process one step at a time.
    text = np.insert(np.frombuffer(pieces.data, np.uint8), pieces.offsets[1:], 0)
    offsets = pieces.offsets + np.arange(len(pieces.offsets))
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets[:-1], pieces.lengths - min_bytes + 1)] = True

    order = sort_suffixes(text, is_window_start, min_bytes)
    equals_next = adjacent_lcp_lengths(text, order, min_bytes) == min_bytes
    is_repeated = np.zeros(len(text), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    rows = np.searchsorted(offsets, edges[::2], "right") - 1
    return rows, edges[::2] - offsets[rows], edges[1::2] - offsets[rows] + min_bytes - 1


def _remove_spans(texts: Texts, found: pa.ListArray) -> pa.StructArray:
    rows = parent_indices(found.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        texts.offsets[rows] + field.to_numpy() for field in found.flatten().flatten()
    )
    # Sorting starts and ends independently preserves both the per-text grouping and the set of covered bytes.
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = run_starts(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    rows = rows[is_span_start]
    spans = Spans(
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )
    relative_spans = struct_array(
        start=(spans.starts - texts.offsets[rows]).astype(np.int32),
        end=(spans.ends - texts.offsets[rows]).astype(np.int32),
    )
    return struct_array(
        removed_spans=list_array(spans.offsets, relative_spans),
        kept_bytes=texts.without(spans).to_arrow(),
    )

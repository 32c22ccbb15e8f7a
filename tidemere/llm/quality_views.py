"""Task-level feature extraction for the two document views used by the quality classifier.

The *content* view records only which terms a text contains. The *page* view ignores the terms and uses only
metadata, such as source and language, and shape features, such as length, line length and markup ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemere.llm.arrays import (
    list_array,
    counts_to_offsets,
    parent_indices,
    run_starts,
    mix64,
)
from tidemere.llm.texts import LETTERS_AND_DIGITS, Spans, Texts, byte_class

N_METADATA_BUCKETS = 64
N_SHAPE_FEATURES = 9

_STEM_BYTES = (4, 6)
_SYMBOLS = byte_class(rb"[!-/:-@\[-`{-~]")
_MARKUP = byte_class(rb"[!#-&*+/<->@\[-`{-~]")
_SENTENCE_MARKS = byte_class(rb"[.,;?]")
_CAPITALS = byte_class(rb"[A-Z]")
_DIGITS = byte_class(rb"[0-9]")
_LINE_ENDS = byte_class(rb"\n")
_REPEATED_WORD_HASH = np.uint64(1)


class FeatureViews:
    """Feature extractor for a batch of texts."""

    def __init__(self, texts: Texts) -> None:
        self._texts, self._lowered = texts, texts.lower()
        self._words = self._lowered.words(LETTERS_AND_DIGITS)
        self._word_rows = parent_indices(self._words.counts)
        self._word_hashes = self._hashes(self._words)
        is_repeat = ~(run_starts(self._word_hashes) | run_starts(self._word_rows))
        self._stutter_rows = self._word_rows[1:][is_repeat[1:] & is_repeat[:-1]]

    @property
    def has_words(self) -> np.ndarray:
        return self._words.counts > 0

    def distinct_terms(self) -> pa.ListArray:
        """Return the distinct term hashes of each text."""
        split_rows = np.arange(1, len(self._texts))
        hashes_by_type = [
            np.split(hashes, np.searchsorted(rows, split_rows))
            for rows, hashes in self._terms()
        ]
        sorted_hashes = (
            np.sort(np.concatenate(text_hashes)) for text_hashes in zip(*hashes_by_type)
        )
        distinct_hashes = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
        return list_array(
            counts_to_offsets([len(hashes) for hashes in distinct_hashes]),
            np.concatenate(distinct_hashes).view(np.int64),
        )

    def content(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a boolean document-term matrix for `vocabulary`, a sorted array of term hashes."""
        doc_term_matrix = np.zeros((len(self._texts), len(vocabulary)), bool)
        prefilter = np.zeros(2**16, bool)
        prefilter[vocabulary.astype(np.uint16)] = True
        for rows, hashes in self._terms():
            candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
            term_indices = np.searchsorted(vocabulary[:-1], hashes[candidates])
            in_vocabulary = vocabulary[term_indices] == hashes[candidates]
            doc_term_matrix[
                rows[candidates[in_vocabulary]], term_indices[in_vocabulary]
            ] = True
        return doc_term_matrix

    def shape(self) -> np.ndarray:
        """Return `N_SHAPE_FEATURES` similarly scaled features per text. Ratios are smoothed for very short texts."""
        texts = self._texts
        n_bytes = self._texts.lengths
        n_words = self._words.counts
        word_bytes = np.bincount(
            self._word_rows, self._words.ends - self._words.starts, len(texts)
        )
        ratios = [
            texts.count(char_class) / (n_bytes + 50)
            for char_class in (_MARKUP, _SENTENCE_MARKS, _CAPITALS, _DIGITS)
        ]
        ratios.append(
            np.bincount(self._stutter_rows, minlength=len(texts)) / (n_words + 10)
        )
        sizes = [
            n_bytes,
            n_bytes / (texts.count(_LINE_ENDS) + 1),
            word_bytes / np.maximum(n_words, 1),
            n_words,
        ]
        return np.column_stack([*(10 * np.sqrt(ratios)), *np.log1p(sizes)]).astype(
            np.float32
        )

    def _hashes(self, spans: Spans) -> np.ndarray:
        return self._lowered.hashes(spans.starts, spans.ends)

    def _terms(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return row indices and hashes for words, symbol runs, any word occurring three times in a row, and stems."""
        symbols = self._lowered.words(_SYMBOLS)
        terms = [
            (self._word_rows, self._word_hashes),
            (parent_indices(symbols.counts), self._hashes(symbols)),
            (self._stutter_rows, np.full(len(self._stutter_rows), _REPEATED_WORD_HASH)),
        ]
        word_lengths = self._words.ends - self._words.starts
        for stem_length in _STEM_BYTES:
            word_indices = np.flatnonzero(word_lengths >= stem_length)
            starts = self._words.starts[word_indices]
            terms.append(
                (
                    self._word_rows[word_indices],
                    mix64(self._lowered.hashes(starts, starts + stem_length)),
                )
            )
        return terms


def build_page_view(
    shape_features: np.ndarray, metadata_buckets: pa.ListArray
) -> np.ndarray:
    """Concatenate each document's shape features with a multi-hot encoding of its metadata hash buckets."""
    indicators = np.zeros((len(shape_features), N_METADATA_BUCKETS), np.float32)
    indicators[
        parent_indices(metadata_buckets.value_lengths().to_numpy()),
        metadata_buckets.flatten().to_numpy(),
    ] = 1
    return np.hstack([shape_features, indicators])

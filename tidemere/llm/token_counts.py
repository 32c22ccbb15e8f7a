"""Count tokens per document with a unigram tokenizer (Kudo 2018), without segmenting each document separately.

A unigram tokenizer splits a pre-token into the pieces with the highest total score. The Viterbi forward score at
a position depends only on the preceding bytes. Each task therefore builds a trie of the distinct pre-tokens in a
few megabytes of text, computes one forward score per node, level by level, and reads each pre-token's token
count from its terminal node. Pre-tokens that are too long for the trie each get a separate forward pass over
their full length. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tidemere.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    struct_array,
)
from tidemere.llm.frames import with_struct_fields
from tidemere.llm.texts import Texts, make_text_udf

# Limits the number of trie levels and keeps costs within 64 bits. Does not affect token counts.
MAX_TRIE_DEPTH = 4096

_COUNTS_SCHEMA = "n_pre_tokens long, n_tokens long"
_TRIE_BYTES = 2**22
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10

# A cost packs a negated fixed-point score into the high bits and a token count into the low bits.
# Adding costs sums both fields, and the minimum cost has the best score, with ties broken by fewest tokens.
_COUNT_BITS = 16
_LONG_COUNT_BITS = 32
_SCORE_SCALE = 2**20
_NO_PIECE_COST = 2**62


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Load a SentencePiece model's pieces and their log probabilities, converting space markers to spaces.

    A unigram model stores log probabilities directly. A BPE model only ranks its pieces, roughly by
    descending frequency, so their probabilities are estimated from rank using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
        scores = [
            -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
        ]
    return {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): score
        for piece_id, score in zip(piece_ids, scores)
    }


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens` for the full `text` of each row, given pieces and their log probabilities.

    As in SentencePiece, a space is prepended to the text, each run of spaces starts a new pre-token, and
    out-of-vocabulary characters fall back to one token per byte. Text isn't normalised, and no special tokens
    are added. Ties between segmentations are broken by fewest tokens. Pre-tokens may have any length.

    Null and empty texts have zero tokens. Rows are counted independently and only `text` is read, so nulls in
    other columns and duplicate rows have no effect. Empty input returns an empty result.
    """
    automaton = _PieceAutomaton.of(piece_scores)
    count_udf = make_text_udf(
        "count_tokens",
        lambda texts: _count_batch_tokens(texts, automaton),
        _COUNTS_SCHEMA,
        _TRIE_BYTES,
    )
    return with_struct_fields(docs, count_udf("text"))


@dataclass(frozen=True)
class _PieceAutomaton:
    """A byte-level automaton that matches vocabulary pieces. State 0 is the empty prefix."""

    transitions: (
        np.ndarray
    )  # sorted keys of 256 * state + byte; transition i leads to state i + 1
    costs: np.ndarray  # indexed by state; `_NO_PIECE_COST` for non-accepting states
    fallback_costs: (
        np.ndarray
    )  # indexed by byte; only a character's leading byte is penalised

    @classmethod
    def of(cls, piece_scores: Mapping[str, float]) -> _PieceAutomaton:
        def to_cost(score: float) -> int:
            return (round(-score * _SCORE_SCALE) << _COUNT_BITS) + 1

        costs = {
            piece.encode(): to_cost(score) for piece, score in piece_scores.items()
        }
        prefixes = {
            piece[:length] for piece in costs for length in range(1, len(piece) + 1)
        }
        prefixes = [b"", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        fallback_costs = np.full(
            256, to_cost(min(piece_scores.values(), default=0) - _UNKNOWN_PENALTY)
        )
        fallback_costs[0x80:0xC0] = to_cost(0)
        return cls(
            np.array(
                [
                    *(
                        256 * states[prefix[:-1]] + prefix[-1]
                        for prefix in prefixes[1:]
                    ),
                    256 * len(prefixes),
                ]
            ),
            np.array([costs.get(prefix, _NO_PIECE_COST) for prefix in prefixes]),
            fallback_costs,
        )

    def step(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the states that have a transition on their next byte, and the resulting states."""
        keys = 256 * states + next_bytes
        positions = np.searchsorted(self.transitions, keys)
        matched = np.flatnonzero(self.transitions[positions] == keys)
        return matched, positions[matched] + 1


def _count_batch_tokens(texts: Texts, automaton: _PieceAutomaton) -> pa.StructArray:
    pre_tokens, text_offsets = _pre_tokenize(texts)
    encoded = pre_tokens.to_arrow().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    fits_trie = pc.binary_length(encoded.dictionary).to_numpy()[order] <= MAX_TRIE_DEPTH
    short_idx = order[fits_trie]
    long_idx = order[~fits_trie]
    counts = np.zeros(len(order), np.int64)
    counts[short_idx] = _count_tokens_with_trie(
        Texts.of(encoded.dictionary.take(short_idx)), automaton
    )
    if len(long_idx):
        counts[long_idx] = _count_tokens_in_long_words(
            encoded.dictionary.take(long_idx).to_pylist(), automaton
        )
    running_total = counts_to_offsets(counts[encoded.indices.to_numpy()])
    return struct_array(
        n_pre_tokens=np.diff(text_offsets),
        n_tokens=np.diff(running_total[text_offsets]),
    )


def _pre_tokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return all pre-tokens in order and the index of each text's first pre-token."""
    non_empty = texts.lengths > 0
    data = np.insert(
        np.frombuffer(texts.data, np.uint8), texts.offsets[:-1][non_empty], ord(" ")
    )
    offsets = texts.offsets + counts_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(data.tobytes(), boundaries), np.searchsorted(boundaries, offsets)


def _count_tokens_with_trie(words: Texts, automaton: _PieceAutomaton) -> np.ndarray:
    """Return the token count of each pre-token in `words`, which must be distinct and sorted.

    Sorting makes the words under each trie node contiguous. Each node tracks its *active* matches: the
    automaton states reached by suffixes of its prefix, each with the forward cost at the start of the match.
    """
    data = np.frombuffer(words.data, np.uint8)
    lengths = words.lengths
    counts = np.zeros(len(words), np.int64)
    word_idx = np.arange(len(words))
    word_nodes = np.zeros(len(words), np.int64)
    active_offsets = np.array([0, 1])
    active_states = np.zeros(1, np.int64)
    active_costs = np.zeros(1, np.int64)
    depth = 0
    while len(word_idx):
        next_bytes = data[words.offsets[word_idx] + depth]
        is_new_node = run_starts(word_nodes) | run_starts(next_bytes)
        parents = word_nodes[is_new_node]
        node_bytes = next_bytes[is_new_node]
        word_nodes = np.cumsum(is_new_node) - 1
        depth += 1

        n_inherited = np.diff(active_offsets)[parents]
        nodes = parent_indices(n_inherited)
        inherited = concat_ranges(active_offsets[parents], n_inherited)
        matched, states = automaton.step(active_states[inherited], node_bytes[nodes])
        nodes = nodes[matched]
        start_costs = active_costs[inherited[matched]]

        # Each node's last active match is the empty prefix, whose start cost is the node's own forward cost.
        forward_costs = (
            active_costs[active_offsets[parents + 1] - 1]
            + automaton.fallback_costs[node_bytes]
        )
        np.minimum.at(forward_costs, nodes, start_costs + automaton.costs[states])

        active_offsets = counts_to_offsets(
            np.bincount(nodes, minlength=len(parents)) + 1
        )
        active_states = np.zeros(active_offsets[-1], np.int64)
        active_costs = np.repeat(forward_costs, np.diff(active_offsets))
        slots = np.arange(len(nodes)) + nodes
        active_states[slots], active_costs[slots] = states, start_costs

        is_terminal = lengths[word_idx] == depth
        counts[word_idx[is_terminal]] = (
            forward_costs[word_nodes[is_terminal]] % 2**_COUNT_BITS
        )
        word_idx = word_idx[~is_terminal]
        word_nodes = word_nodes[~is_terminal]
    return counts


def _count_tokens_in_long_words(
    words: list[bytes], automaton: _PieceAutomaton
) -> list[int]:
    """Like `_count_tokens_with_trie`, but process one pre-token at a time and use Python ints to avoid overflow."""

    def widen_costs(costs: np.ndarray) -> list[int]:
        return [
            (score << _LONG_COUNT_BITS) + 1 for score in (costs >> _COUNT_BITS).tolist()
        ]

    next_states = {
        transition: index + 1
        for index, transition in enumerate(automaton.transitions.tolist())
    }
    costs = widen_costs(automaton.costs)
    fallback_costs = widen_costs(automaton.fallback_costs)
    counts = []
    for word in words:
        forward_cost, active_matches = 0, []
        for byte in word:
            active_matches.append((0, forward_cost))
            previous_matches = active_matches
            active_matches = []
            forward_cost += fallback_costs[byte]
            for state, start_cost in previous_matches:
                if next_state := next_states.get(256 * state + byte):
                    active_matches.append((next_state, start_cost))
                    forward_cost = min(forward_cost, start_cost + costs[next_state])
        counts.append(forward_cost % 2**_LONG_COUNT_BITS)
    return counts

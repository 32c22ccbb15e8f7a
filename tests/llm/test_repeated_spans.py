import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, check_and_collect, normalize_rows, random_text
from tidemere.llm.repeated_spans import remove_repeated_spans
from tidemere.llm.suffix_array import adjacent_lcp_lengths, sort_suffixes


def brute_force(rows, min_bytes):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[offset : offset + min_bytes]
        for _, data in encoded
        for offset in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if window_counts[data[offset : offset + min_bytes]] > 1:
                repeat_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", repeat_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result_df = remove_repeated_spans(documents(spark, rows), min_bytes, **options)
    actual = check_and_collect(result_df, "doc_id", "removed_spans", "kept_bytes")
    assert normalize_rows(actual) == normalize_rows(brute_force(rows, min_bytes))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()), max_size=60),
    st.integers(1, 70),
)
def test_induced_sort_and_lcp_lengths_match_naive_sort(flagged_bytes, depth):
    text = np.array([byte for byte, _ in flagged_bytes], np.uint8)
    suffix_mask = np.array([is_selected for _, is_selected in flagged_bytes], bool)
    order = sort_suffixes(text, suffix_mask, depth)

    prefixes = [
        (text.tobytes() + bytes(depth))[offset : offset + depth] for offset in order
    ]
    assert sorted(order) == list(np.flatnonzero(suffix_mask))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        next((i for i in range(depth) if a[i] != b[i]), depth)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert list(adjacent_lcp_lengths(text, order, depth)) == expected_lcp


def test_handles_edge_case_rows_and_matches_at_min_bytes_boundary(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, duplicate_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 240, 300)
    )
    passage = random_text(rng, 60)
    texts = [
        *(
            None,
            "",
            "x",
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"5{below_threshold}6",
            f"7{below_threshold}8",
            split_text[:120],
            split_text[120:],
            split_text,
        ),
        *(
            "q" * 200,
            "r" * 201,
            "\0" * 500,
            "ab" * 101,
            "zyx " * 900,
            f"é{passage}é",
            f"è{passage}è",
        ),
        f"{random_text(rng, 20_000)} {passage} {random_text(rng, 60_000)}",
    ]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (50, duplicate_text),
            (50, duplicate_text),
            (50, random_text(rng, 80)),
            (None, passage),
        ],
        200,
    )


@pytest.mark.parametrize("min_bytes", [3, 24])
def test_small_alphabet_texts_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 150))) + random_text(rng, 2)
        for _ in range(40)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), min_bytes)


def test_splitting_skewed_anchors_preserves_result(spark):
    rng = random.Random(2)
    duplicate_text = random_text(rng, 30)
    below_threshold = "".join(rng.choices("stuvwxyz", k=38))
    padded_texts = [
        "".join([*rng.choices("abcd", k=9), below_threshold, *rng.choices("abcd", k=9)])
        for _ in range(60)
    ]
    texts = (
        [duplicate_text] * 30
        + padded_texts
        + ["a" * size for size in range(35, 50)]
        + [duplicate_text[:90] + random_text(rng, 9)]
    )
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 42, max_pieces_per_anchor=4
    )


def test_split_multibyte_character_becomes_replacement_character(spark):
    result_df = remove_repeated_spans(
        documents(spark, [(1, "one sameé"), (2, "two,sameè")]), min_bytes=5
    )
    assert sorted(check_and_collect(result_df, "kept_text")) == [
        ("one \N{REPLACEMENT CHARACTER}",),
        ("two,\N{REPLACEMENT CHARACTER}",),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 200)

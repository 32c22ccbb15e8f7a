import math
import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.corpus import documents, check_and_collect, normalize_rows, random_text
from tidemere.llm.queries import TOKENIZER_FILE
from tidemere.llm.token_counts import MAX_TRIE_DEPTH, count_tokens, read_piece_scores


@pytest.fixture(scope="module")
def public_pieces():
    return read_piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def assert_matches_unigram_tokenizer(spark, texts, scores):
    """Assert that token counts match the `tokenizers` package, which encodes each text without pre-tokenization."""
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    tokenizer = Tokenizer(
        Unigram(
            [*((piece, 0.0) for piece in special_tokens), *scores.items()],
            0,
            byte_fallback=True,
        )
    )
    expected = [
        (doc_id, len(tokenizer.encode(f" {text}").ids))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            check_and_collect(
                count_tokens(documents(spark, enumerate(texts)), scores),
                "doc_id",
                "n_tokens",
            )
        )
        == expected
    )


def test_counts_match_tokenizer_on_public_vocabulary(spark, public_pieces):
    rng = random.Random(10)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(50)] + [
        random_text(rng, 30_000)
    ]
    texts += [
        "The  quick   brown fox.\n\tJumps! ",
        "   ",
        "naïve 東京 🙂🦕\0",
        "inter internal international",
    ]
    assert_matches_unigram_tokenizer(spark, texts, public_pieces)
    assert sum(map(math.exp, public_pieces.values())) == pytest.approx(1)


def test_uses_highest_scoring_segmentation(spark):
    rng = random.Random(11)
    pieces = [
        rng.choice(["", " "]) + "".join(rng.choices("abé", k=rng.randint(1, 5)))
        for _ in range(80)
    ]
    scores = {piece: -rng.uniform(1, 12) for piece in [*pieces, " ", "  "]}
    assert_matches_unigram_tokenizer(
        spark, ["".join(rng.choices("aabbé€ ", k=60)) for _ in range(300)], scores
    )


def test_long_text_without_spaces_is_segmented_whole(spark, public_pieces):
    rng = random.Random(12)
    texts = [
        random_text(rng, 20_000).replace(" ", separator) for separator in ("", "\n")
    ]
    texts += [
        "".join(rng.choices("東京の本🦕", k=30_000)),
        "international" * 2000,
        f"a{' ' * 10_000}b and more",
    ]
    assert_matches_unigram_tokenizer(spark, texts, public_pieces)


def test_piece_can_cross_max_trie_depth(spark):
    scores = {" ": -1.0, "x": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "abc": -1.5}
    texts = [
        "x" * length + "abc" for length in range(MAX_TRIE_DEPTH - 5, MAX_TRIE_DEPTH + 1)
    ]
    assert_matches_unigram_tokenizer(spark, texts, scores)


def test_handles_edge_case_rows_score_ties_and_very_long_words(spark):
    scores = {" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "é": -1.0}
    rows = [
        (1, None),
        (2, ""),
        (None, "ab"),
        (3, "ab ab"),
        (3, "ab ab"),
        (4, "é" * 50 * MAX_TRIE_DEPTH),
    ]
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 1, 2),
        (3, 2, 4),
        (3, 2, 4),
        (4, 1, 1 + 50 * MAX_TRIE_DEPTH),
    ]
    actual = check_and_collect(
        count_tokens(documents(spark, rows), scores),
        "doc_id",
        "n_pre_tokens",
        "n_tokens",
    )
    assert normalize_rows(actual) == normalize_rows(expected)


@pytest.mark.parametrize(("rows", "counts"), [([], []), ([(1, None)], [(0,)])])
def test_handles_empty_table_and_null_text(spark, rows, counts):
    assert (
        check_and_collect(count_tokens(documents(spark, rows), {"a": -1.0}), "n_tokens")
        == counts
    )

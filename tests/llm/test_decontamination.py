import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    check_and_collect,
    normalize_rows,
    physical_plan,
    random_text,
    words,
)
from tidemere.llm import decontamination
from tidemere.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tidemere.llm.texts import Texts
from tidemere.runtime import create_small_df

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(rows, items, ngram_size=10):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngram_index.setdefault(
                tuple(tokens[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        hit_items = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    hit_items.update(item_ids)
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            map(str, hit_items - {None})
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    long_item = words(rng, 25)
    null_id_item = words(rng, 12)
    items = [
        (10, " ".join(long_item)),
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:17])),
        (2, "Short one"),
        (3, None),
    ]
    items += [(4, "?!"), (None, " ".join(null_id_item)), (5, "Élan"), (6, "la " * 12)]
    texts = [
        *(
            None,
            "",
            "...",
            "short",
            "one",
            "SHORT, one!",
            "a short\none short one",
            "élan",
            "Élan",
            "la " * 30,
        ),
        *(
            " ".join(long_item[:9]),
            " ".join(long_item[9:18]),
            "_".join(long_item[:10]),
            " - ".join(long_item[3:20]),
            " ".join(null_id_item),
        ),
        f"{random_text(rng, 100_000)} {' '.join(long_item[-10:])}",
    ]
    return [
        *enumerate(texts),
        (None, "short one"),
        (5, "SHORT, one!"),
        (5, "clean"),
    ], items


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 150], ids=["one broadcast", "in parts"]
)
def test_hits_match_brute_force(spark, corpus, max_broadcast_bytes):
    rows, items = corpus
    hits_df = find_contamination(
        documents(spark, rows),
        documents(spark, items, BENCHMARK_SCHEMA),
        10,
        max_broadcast_bytes,
    )
    hits = check_and_collect(hits_df, "doc_id", "n_words", "hit_words", "hit_items")
    assert normalize_rows(hits) == normalize_rows(brute_force(rows, items))


def test_drops_contaminated_documents_and_preserves_clean_ones(spark, corpus):
    rows, items = corpus
    expected = [
        row
        for row, (_, _, hit_positions, _) in zip(rows, brute_force(rows, items))
        if not hit_positions
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == documents(spark, []).columns
    assert normalize_rows(
        check_and_collect(clean_df, "doc_id", "text")
    ) == normalize_rows(expected)


def test_removes_spans_including_inner_separators(spark):
    rows = [
        (1, "Keep: Two, words! and (two words two words) é"),
        (2, None),
        (3, "two words"),
        (4, "words two"),
    ]
    hits_df = find_contamination(
        documents(spark, rows), documents(spark, [(1, "two words")], BENCHMARK_SCHEMA)
    )
    assert sorted(
        check_and_collect(remove_contaminated_spans(hits_df), "doc_id", "text")
    ) == [
        (1, "Keep: ! and () é"),
        (2, None),
        (3, ""),
        (4, "words two"),
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Texts, "hashes", lambda _, starts, ends: np.zeros(len(starts), np.uint64)
    )
    window_index = decontamination._index_windows(
        pa.array(["1", "2"]), pa.array(["red fox", "blue hen"]), 10
    )
    hits = decontamination._scan_for_hits(
        Texts.of(pa.array(["a blue hen", "red hen"])), window_index
    )
    assert [(row["hit_words"], row["hit_items"]) for row in hits.to_pylist()] == [
        ([1, 2], ["2"]),
        ([], []),
    ]


def test_empty_tables(spark):
    empty_df = documents(spark, [], BENCHMARK_SCHEMA)
    single_item_df = documents(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert check_and_collect(
        find_contamination(documents(spark, [(1, "a b")]), empty_df),
        "n_words",
        "hit_words",
    ) == [(2, [])]
    assert (
        check_and_collect(
            find_contamination(documents(spark, []), single_item_df), "hit_words"
        )
        == []
    )


def test_scans_corpus_once_without_shuffle(spark):
    docs = create_small_df(spark, [(1, "a")], "doc_id long, text string")
    plan = physical_plan(
        drop_contaminated(docs, documents(spark, [(1, "a")], BENCHMARK_SCHEMA))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    check_and_collect,
    normalize_rows,
    random_text,
    words,
)
from tidemere.llm.arrays import binary_to_matrix
from tidemere.llm.chosen_paths import N_TOKENS, ChosenPathForest, signatures
from tidemere.llm.components import connected_components
from tidemere.llm.near_duplicates import (
    SimilaritySpec,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidemere.llm.texts import Texts
from tidemere.runtime import create_small_df


def brute_force(texts, shingle_size, threshold_pct):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        }
        for tokens in tokenized
    ]
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = {labels[a], labels[b]}
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (doc_id, len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def assert_matches_brute_force(spark, texts, spec):
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), spec)
    expected = brute_force(texts, spec.shingle_words, round(100 * spec.threshold))
    assert sorted(map(tuple, groups_df.collect())) == expected


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = words(rng, 1)[0]
    return edited


def test_transitive_matches_exact_duplicates_short_texts_and_threshold_boundary(spark):
    rng = random.Random(4)
    chain = [words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    borderline = [
        tokens[:size]
        for prefix_size in (87, 86) * 10
        for tokens in [words(rng, 102)]
        for size in (102, prefix_size)
    ]
    long_doc = words(rng, 90_000)
    texts = [
        " ".join(tokens)
        for tokens in (
            *chain,
            *borderline,
            long_doc,
            apply_random_edits(rng, long_doc, 900),
            long_doc[:60_000],
        )
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "one two",
        "two one",
        "ONE  two",
        "É",
        "é",
        "a a a",
        "a a a a",
        "a a",
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, SimilaritySpec(3, 0.85))


def test_finds_all_matches_when_clusters_and_shared_passages_exceed_node_size(spark):
    rng = random.Random(5)
    base = words(rng, 120)
    shared_prefix = random_text(rng, 60)
    variants = [
        " ".join(apply_random_edits(rng, base, rng.choice([1, 2, 2, 3, 4])))
        for _ in range(150)
    ]
    prefixed = [f"{shared_prefix} {random_text(rng, 25)}" for _ in range(150)]
    texts = [
        *variants,
        *[" ".join(base)] * 50,
        *prefixed,
        *(f"{text} too" for text in prefixed[:40]),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, SimilaritySpec(5, 0.8, node_size=12))


def test_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (7, "c"),
        (3, "c"),
        (None, "d"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    docs = documents(spark, rows)
    actual = (
        near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect()
    )
    assert normalize_rows(map(tuple, actual)) == normalize_rows(
        (doc_id, component_id, doc_id == component_id)
        for (doc_id, _), component_id in zip(rows, [7, 7, 7, 3, 3, None, 8, 9, 10])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert normalize_rows(
        check_and_collect(deduped_df, "doc_id", "text")
    ) == normalize_rows([rows[1], *rows[4:]])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_forest_meets_target_recall_at_max_depth(recall):
    n_pairs = 1000
    forest = ChosenPathForest(threshold=0.8, recall=recall, max_passes=2)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(n_pairs)
        for size in (80, 100)
    ]
    tokens = binary_to_matrix(
        signatures(Texts.of(pa.array(texts)), 1).field("tokens"), np.uint16, N_TOKENS
    )
    rows, nodes = np.indices((len(texts), forest.n_trees)).reshape(2, -1)
    for _ in range(forest.max_passes):
        nodes, rows = forest.descend(nodes.astype(np.uint64), rows, tokens)

    leaf_assignments = [
        set(
            zip(
                nodes[rows % 2 == side].tolist(), (rows[rows % 2 == side] // 2).tolist()
            )
        )
        for side in (0, 1)
    ]
    n_matched = len({pair for _, pair in leaf_assignments[0] & leaf_assignments[1]})
    assert (
        n_pairs - n_matched
        <= (1 - recall) * n_pairs + 3 * ((1 - recall) * n_pairs) ** 0.5
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (900, 900),
        (500, 200),
    ]
    components = dict(
        connected_components(
            create_small_df(spark, edges, "node long, root long")
        ).collect()
    )
    assert components == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(201, 300), 500], 200),
    }

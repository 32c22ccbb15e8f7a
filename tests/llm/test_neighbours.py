import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tidemere.llm.dimension_scan import (
    VectorBlock,
    nearest_in_block,
    find_candidate_pairs,
)
from tidemere.llm.neighbours import build_index, search

SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(vectors, query_id, k=10):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    return [
        (int(vec_id), distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:k]


def clustered(rng, n_vectors, n_dims):
    centroids = 3 * rng.standard_normal((30, n_dims))
    return centroids[rng.integers(30, size=n_vectors)] + rng.standard_normal(
        (n_vectors, n_dims)
    )


@pytest.mark.parametrize("shape", ["clustered", "uniform", "a third equal"])
def test_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(16)
    vectors = (
        clustered(rng, 4000, 40)
        if shape == "clustered"
        else rng.standard_normal((4000, 40))
    )
    if shape == "a third equal":
        vectors[::3] = vectors[0]
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(vectors_df, max_sample=2000)
    results = (
        search(index, vectors_df.filter(F.col("vec_id") % 50 == 0))
        .orderBy("query_id", "rank")
        .collect()
    )

    assert index.list_sizes.sum() == len(vectors)
    assert (index.shares(n_tasks=8) > 1).sum() == (shape == "a third equal")
    assert index.n_probes < len(index.centroids) / (4 if shape == "clustered" else 1)
    assert [row[:2] for row in results] == [
        (query_id, rank + 1) for query_id in range(0, 4000, 50) for rank in range(10)
    ]
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(distances, rel=1e-14)
    true_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 50)
        for vec_id, _ in exact_neighbours(vectors, query_id)
    }
    assert len(
        true_pairs & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.93 * len(true_pairs)
    if shape == "a third equal":
        assert [row.vec_id for row in results if row.query_id == 0] == [
            *range(3, 33, 3)
        ]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (-2, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, -2, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
    ]


def test_empty_index_or_queries_return_no_results(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_vector_df = documents(spark, [(1, [1.0])], SCHEMA)
    result_df = search(build_index(empty_df), single_vector_df)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
    assert search(build_index(single_vector_df), empty_df).collect() == []


def test_prunes_most_candidates_on_leading_dimensions_with_high_recall():
    rng = np.random.default_rng(17)
    vectors = clustered(rng, 1000, 128)
    rotation = np.linalg.qr(rng.standard_normal((128, 128)))[0]
    ground_truth = [exact_neighbours(vectors, query_id) for query_id in range(50)]
    radii = np.array([neighbours[-1][1] for neighbours in ground_truth])
    indexed = VectorBlock.of(np.arange(1000), vectors, rotation, np.zeros(0))
    queries = VectorBlock.of(np.arange(50), vectors[:50], rotation, radii)

    truncated_queries = VectorBlock(
        queries.ids, queries.originals, queries.columns[:1], radii
    )
    assert (
        find_candidate_pairs(truncated_queries, indexed, radii, significance=2.1).mean()
        < 0.1
    )
    query_ids, vec_ids, _ = nearest_in_block(queries, indexed, 11, significance=2.1)
    true_pairs = {
        (query_id, vec_id)
        for query_id in range(50)
        for vec_id, _ in ground_truth[query_id]
    }
    assert len(
        true_pairs & set(zip(query_ids.tolist(), vec_ids.tolist()))
    ) >= 0.99 * len(true_pairs)


def test_skips_duplicate_vectors_only_after_k_copies_with_lower_ids():
    ids = np.array([1, 2, 3, 4, 0, 5, 6, 7])
    vectors = np.array([[1.0]] * 5 + [[2.0]] * 3)
    assert VectorBlock.of(ids, vectors, np.eye(1), np.zeros(0)).first_copies(
        2
    ).ids.tolist() == [1, 2, 0, 5, 6]

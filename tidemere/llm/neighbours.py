"""Approximate nearest neighbour search by Euclidean distance, using an inverted file (IVF) index and `dimension_scan`.

Centroids are fitted on a bounded sample, and each vector is assigned to the inverted list of its nearest centroid.
Lists are stored in blocks of bounded size, and queries are packed into such blocks for each list that they probe.
The two are joined by list, so neither side is broadcast, and skewed lists are salted in proportion to their size.

A query first scans its nearest list. The resulting search radius prunes most candidates in the remaining lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemere.llm.arrays import runs
from tidemere.llm.dimension_scan import (
    BLOCK_SCHEMA,
    VectorBlock,
    nearest_in_block,
    squared_distances,
)
from tidemere.llm.frames import checkpoint_step
from tidemere.runtime import create_empty_df

_VALUES_PER_BLOCK = 2**16
_MAX_VECTORS_PER_BLOCK = 1024
_MAX_DISTANCES_PER_CHUNK = 2**20
_SAMPLES_PER_LIST = 32
_KMEANS_ITERATIONS = 10
_TUNING_QUERIES = 256
_TUNING_NEIGHBOURS = 10
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index created by `build_index`, including the number of lists to probe per query."""

    blocks: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    n_probes: int

    def shares(self, n_tasks: int) -> np.ndarray:
        """Return the number of salt buckets per list, sized to hold at most one task's share of the vectors."""
        max_bucket_size = max(
            self.list_sizes.sum() / n_tasks, _block_size(len(self.rotation))
        )
        return np.maximum(np.ceil(self.list_sizes / max_bucket_size), 1).astype(
            np.int32
        )


def build_index(
    vectors: DataFrame, recall: float = 0.97, max_sample: int = 32_768, seed: int = 0
) -> VectorIndex:
    """Build an index from the valid rows of `vectors` (`vec_id`, `embedding`); no other column is read.

    At most `max_sample` vectors are collected to the driver to fit the centroids. Some are held out to estimate how
    many lists must be probed to reach `recall` for ten neighbours: few for clustered data, most otherwise.

    A row is invalid if its id or vector is null, if the vector is empty, zero or has a null or non-finite
    component, or if its dimension isn't the most common one. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Empty input produces an empty index.
    """
    valid_df = checkpoint_step(_filter_valid_vectors(vectors), "vectors")
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_vectors = length_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    if not n_vectors:
        return VectorIndex(
            create_empty_df(valid_df.sparkSession, BLOCK_SCHEMA),
            np.eye(0),
            np.eye(0),
            np.zeros(0, int),
            0,
        )
    valid_df = valid_df.filter(F.size("embedding") == dimension)

    rng = np.random.default_rng(seed)
    sample = _sample(valid_df, n_vectors, max_sample, seed)
    n_held_out = min(_TUNING_QUERIES, len(sample) // 4)
    n_lists = max(min(math.isqrt(n_vectors) // 2, len(sample) // _SAMPLES_PER_LIST), 1)
    centroids = _kmeans(sample[n_held_out:], n_lists, rng)
    rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]

    @F.arrow_udf("int")
    def assign_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(_to_matrix(embeddings), centroids), pa.int32()
        )

    blocks = checkpoint_step(
        _pack_blocks(
            valid_df.withColumn("list_no", assign_list("embedding")), rotation
        ),
        "vector-blocks",
    )
    list_sizes = np.zeros(len(centroids), int)
    for list_no, size in blocks.groupBy("list_no").sum("size").collect():
        list_sizes[list_no] = size
    return VectorIndex(
        blocks,
        rotation,
        centroids,
        list_sizes,
        _estimate_n_probes(sample, n_held_out, centroids, recall),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    significance: float = 2.1,
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each query (`vec_id`, `embedding`), or all if there are fewer.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact distance between the original vectors in
    double precision. Ties go to the smaller id. A higher `significance` prunes fewer true neighbours by mistake.
    Queries that fail the validation in `build_index` produce no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    if not index.n_probes:
        return _top_k_per_query(
            create_empty_df(queries.sparkSession, _NEIGHBOURS_SCHEMA), k
        )
    valid_queries = checkpoint_step(
        _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(index.rotation)
        ),
        "queries",
    )
    search_k = k + exclude_self

    def scan(df: DataFrame, nearest_only: bool) -> DataFrame:
        return _scan_probed_lists(
            _assign_probes(df, index, search_k, nearest_only),
            index,
            search_k,
            significance,
        )

    first_pass = checkpoint_step(
        _top_k_per_query(
            scan(valid_queries.withColumn("radius", F.lit(math.inf)), True), search_k
        ),
        "first-neighbours",
    )
    radii = (
        first_pass.filter(F.col("rank") == search_k)
        .select("query_id", "score")
        .toDF("vec_id", "radius")
    )
    second_pass = scan(
        valid_queries.join(radii, "vec_id", "left").fillna({"radius": math.inf}), False
    )
    candidates = first_pass.drop("rank").unionByName(second_pass)
    return _top_k_per_query(
        (
            candidates.filter(F.col("query_id") != F.col("vec_id"))
            if exclude_self
            else candidates
        ),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _sample(df: DataFrame, n_vectors: int, max_sample: int, seed: int) -> np.ndarray:
    """Collect the vectors with the smallest id hashes, prefiltering by hash to reduce the sort input."""
    hash_fraction = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**53)) / 2**53
    candidates = df.filter(hash_fraction < 2 * max_sample / n_vectors)
    return _to_matrix(
        candidates.orderBy(hash_fraction, "vec_id")
        .limit(max_sample)
        .toArrow()["embedding"]
        .combine_chunks()
    )


def _chunked_distances(
    vectors: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the squared distances to all `targets` for one chunk of `vectors` at a time."""
    chunk_size = max(_MAX_DISTANCES_PER_CHUNK // len(targets), 1)
    for start in range(0, len(vectors), chunk_size):
        yield squared_distances(vectors[start : start + chunk_size], targets)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in _chunked_distances(vectors, centroids)
        ]
    )


def _kmeans(sample: np.ndarray, n_lists: int, rng: np.random.Generator) -> np.ndarray:
    unique_vectors = np.unique(sample, axis=0)
    centroids = unique_vectors[rng.permutation(len(unique_vectors))[:n_lists]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unique_vectors, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [
                np.bincount(assignments, values, len(centroids))
                for values in unique_vectors.T
            ]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _estimate_n_probes(
    sample: np.ndarray, n_held_out: int, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many lists the held-out vectors must probe to reach `recall` within the sample.

    The estimate is conservative because neighbours in the full table are closer than those in a sample.
    """
    queries = sample[:n_held_out]
    train_vectors = sample[n_held_out:]
    if len(centroids) == 1 or len(train_vectors) <= _TUNING_NEIGHBOURS:
        return len(centroids)
    nearest_first = (
        np.argpartition(distances, _TUNING_NEIGHBOURS)
        for distances in _chunked_distances(queries, train_vectors)
    )
    neighbours = np.vstack(
        [order[:, :_TUNING_NEIGHBOURS].copy() for order in nearest_first]
    )
    list_ranks = squared_distances(queries, centroids).argsort(axis=1).argsort(axis=1)
    neighbour_list_ranks = np.take_along_axis(
        list_ranks, _nearest_centroids(train_vectors, centroids)[neighbours], axis=1
    )
    return int(np.quantile(neighbour_list_ranks, recall, method="higher")) + 1


def _assign_probes(
    queries: DataFrame, index: VectorIndex, k: int, nearest_only: bool
) -> DataFrame:
    """Return one row per query and probed `list_no`: the nearest list if `nearest_only`, otherwise the remaining ones.

    A query probes more than `n_probes` lists if those hold fewer than `k` vectors.
    """
    centroids = index.centroids
    list_sizes = index.list_sizes
    n_probes = index.n_probes

    @F.arrow_udf("array<int>")
    def select_probe_lists(embeddings: pa.Array) -> pa.Array:
        probe_lists = []
        for distances in _chunked_distances(_to_matrix(embeddings), centroids):
            order = distances.argsort(axis=1, kind="stable")
            counts = np.maximum(
                (list_sizes[order].cumsum(axis=1) < k).sum(axis=1) + 1, n_probes
            )
            probe_lists += [
                list_ids[:1] if nearest_only else list_ids[1:count]
                for list_ids, count in zip(order.tolist(), counts)
            ]
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return queries.withColumn("list_no", F.explode(select_probe_lists("embedding")))


def _block_size(dimension: int) -> int:
    return min(max(_VALUES_PER_BLOCK // dimension, 1), _MAX_VECTORS_PER_BLOCK)


def _pack_blocks(df: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Pack vectors by `list_no` into rows of `BLOCK_SCHEMA`. Spark rebalances skewed lists across several tasks.

    Duplicate vectors are sorted next to each other, so that a scan can skip all but the first few.
    """
    block_size = _block_size(len(rotation))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = batch["list_no"].to_numpy()
            vec_ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["embedding"])
            radii = (
                batch["radius"].to_numpy()
                if "radius" in batch.schema.names
                else np.zeros(0)
            )
            for start, end in runs(list_ids):
                for block_start in range(start, end, block_size):
                    rows = slice(block_start, min(block_start + block_size, end))
                    yield VectorBlock.of(
                        vec_ids[rows], vectors[rows], rotation, radii[rows]
                    ).to_row(int(list_ids[block_start]))

    sorted_df = df.hint("rebalance", "list_no").sortWithinPartitions(
        "list_no", F.hash("embedding"), "vec_id"
    )
    return sorted_df.mapInArrow(pack, BLOCK_SCHEMA)


def _scan_probed_lists(
    probes: DataFrame, index: VectorIndex, k: int, significance: float
) -> DataFrame:
    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_row, index_row in zip(batch["asked"], batch["stored"]):
                neighbours = nearest_in_block(
                    VectorBlock.from_row(query_row),
                    VectorBlock.from_row(index_row),
                    k,
                    significance,
                )
                yield pa.RecordBatch.from_arrays(
                    list(neighbours), ["query_id", "vec_id", "score"]
                )

    n_tasks = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salt_buckets = F.get(F.lit(index.shares(n_tasks)), F.col("list_no"))
    query_blocks = _pack_blocks(probes, index.rotation).select(
        "list_no", F.struct("*").alias("asked")
    )
    query_blocks = query_blocks.withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    index_blocks = index.blocks.select("list_no", F.struct("*").alias("stored"))
    index_blocks = index_blocks.withColumn(
        "share", F.pmod(F.hash("stored.ids"), n_salt_buckets)
    )
    return query_blocks.join(index_blocks, ["list_no", "share"]).mapInArrow(
        scan_blocks, _NEIGHBOURS_SCHEMA
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates per query. Each task keeps only its local top `k` before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )

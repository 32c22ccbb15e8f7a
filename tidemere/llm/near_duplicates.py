"""Group near-duplicate documents with a chosen-path set similarity join.

1. Deduplicate documents by shingle set, so that exact copies add no further work.
2. Route the sets through the `chosen_paths` trees, using only ids and tokens. A node stops splitting when it is
   small, when its sets are too similar for a split to separate them, or at the maximum depth.
3. Merge nodes with the same minimum set id into a candidate *group*, since the trees mostly find the same sets.
   Shuffle each group's texts together once and compare their full sets, emitting only a spanning forest of matches.
4. Split groups that are too large for one task into random blocks first, which connects a cluster of near
   duplicates at linear cost. Then compare every set outside the group's largest component with all the others,
   one pair of blocks at a time, so no match within a group is missed.

The last step is quadratic only for a large cluster whose pairwise similarities all fall just below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemere.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    chunk_bounds,
    binary_to_matrix,
    run_starts,
    runs,
    rebatch_by_key,
)
from tidemere.llm.chosen_paths import (
    N_TOKENS,
    SKETCH_BITS,
    ChosenPathForest,
    cluster_sets_exact,
    shingle_sets,
    signatures,
    compute_sketches,
)
from tidemere.llm.components import connected_components
from tidemere.llm.frames import (
    KEY_COLUMNS,
    join_to_documents,
    key_columns,
    key_values,
    checkpoint_small_step,
    checkpoint_step,
)
from tidemere.llm.texts import SLICE_BYTES, Texts, make_text_udf
from tidemere.operators.joins import join_on
from tidemere.runtime import union_all

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, tokens binary"
_SHINGLES_PER_SLOT = 2048


@dataclass(frozen=True)
class SimilaritySpec:
    """Match criteria and search parameters for the similarity join.

    A document's set holds its distinct n-grams of `shingle_words` words, or all its words as one shingle if it has
    fewer. Words are split on ASCII whitespace, and A to Z are lowercased. Two documents match if the Jaccard
    similarity of their full sets of 64-bit shingle hashes is at least `threshold`.

    `recall` is the probability of finding a match exactly at the threshold and at the maximum depth, after
    `max_passes`; for nearly all matches it is much higher. `node_size` is how many sets a task compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_passes: int = 3
    node_size: int = 400

    def __post_init__(self) -> None:
        if not (0.25 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must lie between 0.25 and 1, and recall strictly between 0 and 1"
            )
        if min(self.shingle_words, self.max_passes, self.node_size - 1) < 1:
            raise ValueError(
                "shingle_words and max_passes must be at least 1, and node_size at least 2"
            )


def near_duplicate_groups(
    docs: DataFrame, spec: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the document's connected component, including its own, and `kept`
    is true when it equals `doc_id`. Texts are compared in full, regardless of length.

    A text that is null or has no words matches nothing. Null ids sort last, so `component_id` is null only if no
    member has an id. Rows that share an id are each matched on their own text. Empty input returns an empty result.
    """
    labelled = _with_representatives(docs, spec).select(
        "doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )
    return labelled.withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, spec: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of `near_duplicate_groups`.

    Rows with the same id and text are deduplicated to one.
    """
    is_representative = F.struct(*KEY_COLUMNS, "doc_id") == F.col("keeper")
    representatives = (
        _with_representatives(docs, spec)
        .filter(is_representative)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    joined, temp_col = join_to_documents(docs, representatives, "n_rows", "inner")
    numbered = joined.withColumn(
        temp_col,
        F.row_number().over(Window.partitionBy(*key_values()).orderBy(temp_col)),
    )
    return numbered.filter(F.col(temp_col) == 1).drop(temp_col)


def _with_representatives(docs: DataFrame, spec: SimilaritySpec) -> DataFrame:
    """Return each row's key, id and `n_shingles`, with the key and id of its component's first document as `keeper`."""
    texts = docs.select(*key_columns(), F.col("doc_id").cast("long"), "text")
    signature_udf = make_text_udf(
        "sign_sets",
        lambda chunk: signatures(chunk, spec.shingle_words),
        _SIGNATURE_SCHEMA,
    )
    doc_signatures = checkpoint_step(
        texts.withColumn("set", signature_udf("text")).select(
            *KEY_COLUMNS, "doc_id", "set.*"
        ),
        "signatures",
    )

    first_doc = F.min(F.struct(*KEY_COLUMNS, "doc_id", "n_shingles", "tokens")).alias(
        "first"
    )
    distinct_sets = (
        doc_signatures.filter(F.col("n_shingles") > 0).groupBy("digest").agg(first_doc)
    )
    sets = checkpoint_step(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("set_id"), "digest", "first.*"
        ),
        "sets",
    )

    labelled = _with_component(sets, _link_sets(sets, texts.drop("doc_id"), spec))
    doc_key = F.struct(*KEY_COLUMNS, "doc_id")
    representatives = join_on(
        labelled,
        labelled.groupBy("component").agg(F.min(doc_key).alias("keeper")),
        ["component"],
    )
    joined = doc_signatures.join(
        representatives.select("digest", "keeper"), "digest", "left"
    )
    return joined.select(
        *KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        F.coalesce("keeper", doc_key).alias("keeper"),
    )


def _with_component(
    df: DataFrame, components: DataFrame, of: str = "set_id", name: str = "component"
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", of), of, "left")
    return joined.withColumn(name, F.coalesce("root", of)).drop("root")


def _link_sets(sets: DataFrame, texts: DataFrame, spec: SimilaritySpec) -> DataFrame:
    """Return the `connected_components` of matching sets. A long text uses several of a block's `node_size` slots."""
    slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("slots")
    members = _candidate_groups(sets, spec).join(
        sets.select("set_id", *KEY_COLUMNS, slots), "set_id"
    )
    block_counts = members.groupBy("group").agg(
        _n_blocks(F.count("*"), F.sum("slots"), spec).alias("n_blocks")
    )
    members = checkpoint_small_step(join_on(members, block_counts, ["group"]), "groups")

    def assign_block(seed: int) -> Column:
        return F.xxhash64(
            "group",
            F.lit(seed),
            F.pmod(F.xxhash64("group", "set_id", F.lit(seed)), "n_blocks"),
        )

    is_large = F.col("n_blocks") > 1
    # Hashing with two seeds connects a large group's blocks. Use only a set's first large group to avoid redundant work.
    large_group_blocks = F.min(
        F.when(
            is_large,
            F.struct(
                "group", F.array(assign_block(1), assign_block(2)).alias("blocks")
            ),
        )
    )["blocks"]
    block_ids = F.concat(
        F.collect_list(F.when(~is_large, assign_block(0))),
        F.coalesce(large_group_blocks, F.array()),
    )
    candidates = members.groupBy(*KEY_COLUMNS, "set_id").agg(
        block_ids.alias("meetings"), F.max("n_blocks").alias("n_blocks")
    )
    candidates = checkpoint_step(
        candidates.hint("merge").join(texts, list(KEY_COLUMNS)), "group-texts"
    )
    components = connected_components(_compare_within_blocks(candidates, spec))
    if members.filter(is_large).isEmpty():
        return components
    remaining = checkpoint_small_step(
        _remaining_comparison_blocks(members.filter(is_large), components, spec),
        "meetings",
    )
    if remaining.isEmpty():
        return components
    remaining = remaining.join(
        candidates.filter(is_large).select("set_id", "text"), "set_id"
    )
    return connected_components(
        components.unionByName(_compare_within_blocks(remaining, spec))
    )


def _n_blocks(n_sets: Column, slots: Column, spec: SimilaritySpec) -> Column:
    return F.least(F.ceil(slots / spec.node_size), n_sets)


def _candidate_groups(sets: DataFrame, spec: SimilaritySpec) -> DataFrame:
    """Return (`group`, `set_id`) rows for groups to compare pairwise, each identified by its minimum set id."""
    forest = ChosenPathForest(spec.threshold, spec.recall, spec.max_passes)
    roots = F.sequence(F.lit(1).cast("long"), F.lit(forest.n_trees).cast("long"))
    frontier, leaves = sets.withColumn("nodes", roots), []
    for passes_left in reversed(range(forest.max_passes)):
        paths = _traverse_forest(frontier, forest)
        nodes = paths.groupBy("node").agg(
            F.min("set_id").alias("group"), F.count("*").alias("n_sets")
        )
        shared_nodes = checkpoint_step(
            join_on(paths, nodes.filter(F.col("n_sets") > 1), ["node"]), "tree-nodes"
        )
        is_large = F.col("n_sets") > spec.node_size
        if not passes_left or shared_nodes.filter(is_large).isEmpty():
            leaves.append(shared_nodes)
            break
        large_nodes = checkpoint_step(
            _with_mean_similarity(shared_nodes.filter(is_large)), "large-nodes"
        )
        is_dense = F.col("mean_similarity") >= 0.85 * spec.threshold
        leaves += [shared_nodes.filter(~is_large), large_nodes.filter(is_dense)]
        if large_nodes.filter(~is_dense).isEmpty():
            break
        frontier = (
            large_nodes.filter(~is_dense)
            .groupBy("set_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        frontier = frontier.join(sets, "set_id")
    return union_all(leaf.select("group", "set_id") for leaf in leaves).distinct()


def _traverse_forest(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = binary_to_matrix(batch["tokens"], np.uint16, N_TOKENS)
            node_lists = batch["nodes"]
            nodes = node_lists.flatten().to_numpy().view(np.uint64)
            rows = parent_indices(node_lists.value_lengths().to_numpy())
            nodes, rows = forest.descend(nodes, rows, tokens)
            yield pa.RecordBatch.from_pydict(
                {
                    "node": nodes.view(np.int64),
                    "set_id": batch["set_id"].take(rows),
                    "sketch": compute_sketches(tokens)[rows],
                }
            )

    return sets.select("set_id", "tokens", "nodes").mapInArrow(
        descend, "node long, set_id long, sketch int"
    )


def _with_mean_similarity(members: DataFrame) -> DataFrame:
    """Add each node's pairwise `mean_similarity`, estimated from sketch bit bias, which grows with similarity."""
    squared_biases = (
        F.pow(2 * F.avg(F.bit_get("sketch", F.lit(bit))) - 1, 2)
        for bit in range(SKETCH_BITS)
    )
    similarities = members.groupBy("node").agg(
        (sum(squared_biases) / SKETCH_BITS).alias("mean_similarity")
    )
    return join_on(members, similarities, ["node"])


def _remaining_comparison_blocks(
    members: DataFrame, components: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Assign blocks so that each set outside a large group's largest component is compared with the rest of the group.

    Groups whose minimum set ids are already in the same component mostly overlap, so they are merged.
    """
    merged = _with_component(members, components, of="group", name="group").select(
        "group", "set_id", "slots"
    )
    labelled = checkpoint_small_step(
        _with_component(merged.distinct(), components), "large-groups"
    )
    component_sizes = labelled.groupBy("group", "component").agg(
        F.count("*").alias("n_sets"), F.sum("slots").alias("slots")
    )
    largest = F.max(F.struct("n_sets", "slots", "component"))
    block_counts = component_sizes.groupBy("group").agg(
        largest["component"].alias("largest"),
        _n_blocks(largest["n_sets"], largest["slots"], spec).alias("n_inner"),
        _n_blocks(
            F.sum("n_sets") - largest["n_sets"], F.sum("slots") - largest["slots"], spec
        ).alias("n_outer"),
    )

    is_outer = F.col("component") != F.col("largest")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    set_hash = F.xxhash64("set_id")
    block = F.when(is_outer, F.pmod(set_hash, n_outer)).otherwise(
        n_outer + F.pmod(set_hash, n_inner)
    )
    target_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1,
    )
    block_pair_ids = F.transform(
        F.array_remove(target_blocks, block),
        lambda other: F.xxhash64(
            "group", F.least(block, other), F.greatest(block, other)
        ),
    )
    return join_on(labelled, block_counts.filter(n_outer > 0), ["group"]).select(
        "set_id", block_pair_ids.alias("meetings")
    )


def _compare_within_blocks(candidates: DataFrame, spec: SimilaritySpec) -> DataFrame:
    """Shuffle each set's `text` to the blocks listed in `meetings`, and emit edges connecting each block's matches."""
    shingle_words = spec.shingle_words
    threshold = Fraction(spec.threshold).limit_denominator(10**6)

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, sizes = map(
            np.concatenate,
            zip(
                *(
                    shingle_sets(chunk, shingle_words)
                    for chunk in Texts.slices(batch["text"])
                )
            ),
        )
        offsets = counts_to_offsets(sizes)
        set_ids = batch["set_id"].to_numpy()
        roots = set_ids.copy()
        for start, end in runs(batch["meeting"].to_numpy()):
            root_indices = cluster_sets_exact(
                hashes[offsets[start] : offsets[end]], sizes[start:end], threshold
            )
            roots[start:end] = set_ids[start + root_indices]
        return pa.RecordBatch.from_pydict({"node": set_ids, "root": roots}).filter(
            set_ids != roots
        )

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "meeting"):
            block_offsets = np.append(
                np.flatnonzero(run_starts(batch["meeting"].to_numpy())), len(batch)
            )
            for start, end in chunk_bounds(
                counts_to_offsets(batch["n_bytes"].to_numpy())[block_offsets],
                SLICE_BYTES,
            ):
                yield find_edges(
                    batch.slice(
                        block_offsets[start], block_offsets[end] - block_offsets[start]
                    )
                )

    exploded = candidates.select(
        F.explode("meetings").alias("meeting"), "set_id", "text"
    )
    partitioned = exploded.repartition("meeting").sortWithinPartitions(
        "meeting", "set_id"
    )
    return partitioned.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        compare_sets, "node long, root long"
    )

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, check_and_collect, normalize_rows
from tidemere.llm.frames import key_values
from tidemere.llm.mixing import (
    MixSpec,
    allocate_copies,
    mix_sources,
    weights_by_name,
    round_robin_weights,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights, budget, max_copies):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = rng.choices(
        ["hot", "B", "a", "é", "tiny", None], [40, 10, 20, 15, 1, 14], k=4000
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_meets_redistributed_targets_deterministically(spark, rows):
    spec = MixSpec(round_robin_weights(3, 1, 2), budget=1.5)
    allocations = allocate_copies(documents(spark, rows, SCHEMA), spec).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(text.split())
    targets = compute_expected_targets(
        source_sizes,
        dict(zip(["B", "a", "hot", "tiny", "é", None], [3, 1, 2] * 2)),
        1.5,
        2,
    )
    for row in allocations:
        sampled_sizes[row.source] += row.size * row.copies
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies <= 2 and (
            not row.size or abs(row.copies - row.target / row.source_size) < 1
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.02)

    mixed_df = mix_sources(
        documents(spark, reversed(rows), SCHEMA).repartition(5), spec
    )
    expected = [
        (row.doc_id, copy_no + 1)
        for row in allocations
        for copy_no in range(row.copies)
    ]
    assert sorted(check_and_collect(mixed_df, "doc_id", "copy_no")) == sorted(expected)


def test_stratified_sampling_follows_pareto_rank_and_inclusion_probabilities(
    spark, rows
):
    docs = documents(spark, rows, SCHEMA)
    spec = MixSpec(
        F.col("source_size"),
        budget=0.5,
        preference=F.when(F.col("doc_id") % 2 == 0, 0.8).otherwise(0.2),
    )
    allocations = allocate_copies(docs, spec).filter("size > 0").collect()
    doc_hashes = dict(
        docs.select("doc_id", F.xxhash64(F.lit(spec.seed), *key_values())).collect()
    )

    strata = defaultdict(list)
    for row in allocations:
        uniform = doc_hashes[row.doc_id] % 2**64 / 2**64
        rank = (uniform / (1 - uniform)) / (row.extra_chance / (1 - row.extra_chance))
        strata[row.source, row.size.bit_length()].append((rank, row.copies))
    for stratum in strata.values():
        copies_by_rank = [copies for _, copies in sorted(stratum)]
        assert copies_by_rank == sorted(copies_by_rank, reverse=True)
    for parity, probability in enumerate([0.65, 0.35]):
        copy_counts = [row.copies for row in allocations if row.doc_id % 2 == parity]
        assert sum(copy_counts) / len(copy_counts) == pytest.approx(
            probability, abs=0.04
        )


def test_edge_case_rows(spark):
    rows = [
        (None, "a\tb\nc", "x"),
        (1, None, "x"),
        (2, " ", "x"),
        (3, "a\xa0b", "x"),
        (3, "a\xa0b", "x"),
    ]
    rows += [(4, "", "wordless"), (5, "w " * 300_000, None), (6, "a b", "unwanted")]
    spec = MixSpec(weights_by_name({"x": 1, None: 1, "wordless": 5}), budget=10)
    actual = (
        allocate_copies(documents(spark, rows, SCHEMA), spec)
        .select("doc_id", "size", "target", "copies")
        .collect()
    )
    expected = [
        (None, 3, 10.0, 2),
        (1, 0, 10.0, 0),
        (2, 0, 10.0, 0),
        (3, 1, 10.0, 2),
        (3, 1, 10.0, 2),
    ]
    expected += [(4, 0, 0.0, 0), (5, 300_000, 600_000.0, 2), (6, 2, 0.0, 0)]
    assert normalize_rows(map(tuple, actual)) == normalize_rows(expected)


def test_duplicate_rows_tie_and_are_sampled_together(spark):
    docs = documents(spark, [(doc_id, "w", "x") for doc_id in range(10)] * 2, SCHEMA)
    sample_counts = Counter(
        check_and_collect(mix_sources(docs, MixSpec(F.lit(1), budget=0.5)), "doc_id")
    )
    assert list(sample_counts.values()) == [2] * 5


def test_empty_table(spark):
    assert (
        check_and_collect(
            mix_sources(documents(spark, [], SCHEMA), MixSpec(round_robin_weights(1))),
            "copy_no",
        )
        == []
    )

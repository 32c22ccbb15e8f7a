"""Tests for the queries and the pipeline, run against the corpus tables."""

import hashlib
import html
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.llm import test_neighbours, test_repeated_spans
from tests.llm.corpus import (
    documents,
    check_and_collect,
    normalize_rows,
    with_conflicting_columns,
)
from tidemere.llm import queries, queries_sql
from tidemere.llm.decontamination import find_contamination
from tidemere.llm.frames import checkpoint_step


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES_SQL),
    ],
    ids=["contamination", "near duplicates", "lines"],
)
def test_query_matches_reference_sql(spark, medium, query, sql):
    actual = query(spark, medium).toArrow()
    expected = run_sql(sql, medium)
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_repeated_spans_match_brute_force(spark, small):
    rows = fetch_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", small)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, test_repeated_spans.brute_force(rows, 200)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_spans(spark, small).collect())) == expected
    )


def test_nearest_neighbours_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *fetch_sql_rows(
            "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id", data_dir
        )
    )
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 100 == 0]
    ground_truth = {
        i: test_neighbours.exact_neighbours(np.array(vectors), i) for i in query_indices
    }
    expected_pairs = {
        (ids[i], ids[j]) for i in query_indices for j, _ in ground_truth[i]
    }
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, data_dir).collect()
    }
    assert len(actual_pairs) == len(expected_pairs) and len(
        actual_pairs & expected_pairs
    ) >= 0.9 * len(expected_pairs)


def test_source_mix(spark, medium):
    mixed_df = queries.source_mix(spark, medium)
    source_totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    for _, source_size, target, total_size, sampled_size in source_totals:
        assert total_size == source_size and sampled_size == pytest.approx(
            target, rel=0.1
        )


def test_token_counts(spark, small):
    byte_lengths = dict(
        fetch_sql_rows("SELECT doc_id, strlen(text) FROM documents", small)
    )
    counts = queries.token_counts(spark, small).collect()
    assert len(counts) == len(byte_lengths)
    assert all(
        row.n_pre_tokens <= row.n_tokens <= byte_lengths[row.doc_id] + 1
        for row in counts
    )


def test_page_texts_extracts_article_blocks(spark, medium):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(page_html)
        for page_id, page_html in fetch_sql_rows(
            "SELECT page_id, html FROM pages", medium
        )
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, medium).collect()
    } == expected


def test_pipeline_stages_handle_edge_case_rows_and_conflicting_columns(spark, medium):
    input_df = queries.read_table(spark, medium, "documents")
    long_text = " ".join(
        text for (text,) in fetch_sql_rows("SELECT text FROM documents", medium)
    )
    edge_case_rows = [
        (None, "Some words, but no id.", None, None, None),
        (-1, None, "en", "a", 0),
        (-2, "", None, None, None),
    ]
    edge_case_rows += [(-3, long_text, "en", None, len(long_text))]
    docs = with_conflicting_columns(
        input_df.union(input_df.filter("doc_id % 9 = 0"))
    ).union(documents(spark, edge_case_rows, input_df.schema))

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_step(stage(spark, docs, medium), name)
        assert [column for column in docs.columns if column != "copy_no"] == columns
        outputs[name] = check_and_collect(docs, "doc_id", "text", "n_chars")
    filtered, trimmed, deduplicated, decontaminated, mixed = outputs.values()

    expected_keep = dict(
        fetch_sql_rows("SELECT doc_id, quality = 1 AND toxic = 0 FROM labels", medium)
    )
    accepted_ids = {doc_id for doc_id, _, _ in filtered}
    assert sum(
        (doc_id in accepted_ids) == should_keep
        for doc_id, should_keep in expected_keep.items()
    ) >= 0.96 * len(expected_keep)
    assert set(trimmed) - set(filtered) and all(
        len(text) == n_chars for _, text, n_chars in trimmed
    )
    assert set(deduplicated) < set(trimmed) and len(
        {text for _, text, _ in deduplicated}
    ) == len(deduplicated)
    assert (
        set(decontaminated) < set(deduplicated)
        and set(mixed) <= set(decontaminated)
        and max(Counter(mixed).values()) == 2
    )
    benchmark = queries.read_table(spark, medium, "benchmark")
    assert find_contamination(docs, benchmark).filter("size(hit_words) > 0").isEmpty()
    n_words = [
        sum(len(text.split()) for _, text, _ in rows)
        for rows in (decontaminated, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.03)


def test_pipeline_handles_empty_tables(spark, small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, small, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
    assert normalize_rows(mixed_df.collect()) == []

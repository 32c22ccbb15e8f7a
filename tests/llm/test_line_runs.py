import itertools
import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import (
    assert_no_python_execution,
    documents,
    check_and_collect,
    normalize_rows,
    random_text,
)
from tidemere.llm.line_runs import (
    RunThresholds,
    drop_repeated_line_runs,
    remove_repeated_line_runs,
)


def brute_force(rows, thresholds):
    seen = set()
    doc_frequency = Counter(
        line
        for _, text in rows
        for line in {raw_line.strip(" \t\r") for raw_line in text.split("\n")}
    )
    for doc_id, text in rows:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed = set()
        for start, end in itertools.combinations(range(len(nonblank_indices) + 1), 2):
            run = tuple(lines[i].strip(" \t\r") for i in nonblank_indices[start:end])
            if run in seen and (
                len(run) >= thresholds.min_lines
                or len(" ".join(run).split()) >= thresholds.min_words
            ):
                removed.update(nonblank_indices[start:end])
            if run in seen and all(
                doc_frequency[line] >= thresholds.min_documents for line in run
            ):
                removed.update(nonblank_indices[start:end])
            seen.add(run)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if prev_index in removed and next_index in removed:
                removed.update(range(prev_index, next_index))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


@pytest.fixture(params=[10, 1000], ids=["with common lines", "by length alone"])
def min_documents(request):
    """Run with and without frequent-line removal, which would mask a missed long run if every line is frequent."""
    return request.param


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_frequent_lines_in_varying_contexts_match_brute_force(
    spark, min_lines, min_documents
):
    thresholds = RunThresholds(min_lines, min_documents=min_documents)
    rng = random.Random(min_lines)
    lines = ["a", "a", "a", " a\t", "b", "c\r", "d", "é", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 25))))
        for doc_id in range(-5, 80)
    ]
    deduped_df = remove_repeated_line_runs(documents(spark, rows), thresholds)
    assert sorted(
        check_and_collect(deduped_df, "doc_id", "text", "removed_lines")
    ) == list(brute_force(rows, thresholds))
    assert_no_python_execution(deduped_df)


@pytest.mark.parametrize(
    "length", [RunThresholds(2, 1), RunThresholds(3, 4), RunThresholds(5, 7)], ids=str
)
def test_variable_length_lines_match_brute_force(spark, length, min_documents):
    length = replace(length, min_documents=min_documents)
    rng = random.Random(length.min_words)
    lines = [
        "",
        "a",
        "a",
        "b  c",
        *(
            random_text(rng, n_words).replace(" ", "\t", 1)
            for n_words in (1, 2, 3, 3, 4, 6, 7, 9)
        ),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 9))))
        for doc_id in range(150)
    ]
    deduped_df = remove_repeated_line_runs(documents(spark, rows), length)
    assert sorted(
        check_and_collect(deduped_df, "doc_id", "text", "removed_lines")
    ) == list(brute_force(rows, length))


def test_removes_one_or_two_line_runs_that_meet_word_threshold(spark):
    rng = random.Random(4)
    long_line, first_half, second_half, short_line = (
        random_text(rng, n_words) for n_words in (50, 25, 25, 49)
    )
    first_row = (1, f"{long_line}\na\n{first_half}\n{second_half}\nb\n{short_line}")
    rows = [
        first_row,
        (2, f"c\n{long_line}\nd"),
        (3, f"{first_half}\n\n{second_half}\ne"),
        (4, f"{short_line}\n{first_half}"),
        (5, long_line),
    ]
    deduped_df = drop_repeated_line_runs(documents(spark, rows))
    assert sorted(check_and_collect(deduped_df, "doc_id", "text")) == [
        first_row,
        (2, "c\nd"),
        (3, "e"),
        rows[3],
    ]


@pytest.mark.parametrize(
    "notice", ["Imprint", "All rights reserved.", "Share this page\n\n Back to top\r"]
)
def test_keeps_only_first_occurrence_of_boilerplate_shared_by_ten_documents(
    spark, notice
):
    # The notices are synthetic test data.
    rows = [
        (doc_id, f"above {doc_id}\n{notice}\nbelow {doc_id}\n{notice}")
        for doc_id in range(9)
    ] + [(9, notice)]
    expected = [
        (0, f"above 0\n{notice}\nbelow 0"),
        *((doc_id, f"above {doc_id}\nbelow {doc_id}") for doc_id in range(1, 9)),
    ]
    docs = documents(spark, rows)
    assert sorted(
        check_and_collect(remove_repeated_line_runs(docs), "doc_id", "text")
    ) == [*expected, (9, "")]
    assert (
        sorted(check_and_collect(drop_repeated_line_runs(docs), "doc_id", "text"))
        == expected
    )


def test_keeps_short_line_below_document_threshold_despite_duplicates(spark):
    rows = 2 * [(doc_id, f"refrain\nverse {doc_id}\nrefrain") for doc_id in range(9)]
    assert sorted(
        check_and_collect(
            remove_repeated_line_runs(documents(spark, rows)), "doc_id", "text"
        )
    ) == sorted(rows)


def test_processes_very_long_document_without_truncation(spark):
    lines = [f"line {i}" for i in range(60_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["start", *lines[100:], "end", *lines[:2]])),
    ]
    deduped_df = remove_repeated_line_runs(documents(spark, rows))
    assert sorted(check_and_collect(deduped_df, "doc_id", "text")) == [
        rows[0],
        (2, "start\nend\nline 0\nline 1"),
    ]


def test_edge_case_rows(spark):
    run = "a\nb\nc"
    rows = [
        (None, f"{run}\nd"),
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, f"x\n{run}"),
        (4, "p\nq\nr\ns"),
    ]
    rows += [(5, f"{run}\n")]
    expected = [
        (None, "d"),
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, "x"),
        (4, "p\nq\nr\ns"),
    ]
    docs = documents(spark, rows)
    assert normalize_rows(
        check_and_collect(remove_repeated_line_runs(docs), "doc_id", "text")
    ) == normalize_rows([*expected, (5, "")])
    deduped_df = drop_repeated_line_runs(docs)
    assert deduped_df.columns == docs.columns
    assert normalize_rows(
        check_and_collect(deduped_df, "doc_id", "text")
    ) == normalize_rows(expected)


def test_empty_table(spark):
    assert (
        check_and_collect(
            remove_repeated_line_runs(documents(spark, [])), "removed_lines"
        )
        == []
    )

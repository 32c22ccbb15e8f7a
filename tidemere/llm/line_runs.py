"""Deduplicate runs of lines across the corpus, keeping the first occurrence. Uses only built-in Spark functions.

A *window* is `min_lines` consecutive lines, or fewer that contain `min_words` words. Winnowing (Schleimer, Wilkerson
and Aiken 2003) selects the minimum line hash of every window as a fingerprint, so two identical runs that meet
either threshold are guaranteed to share one.

1. Each occurrence of a fingerprint is joined to its first occurrence, and the match is extended in both directions.
2. A line shared by many documents may appear in a different context from its first occurrence. The windows
   around it that step 1 didn't cover are matched against each other, using the whole window as the join key.
3. Boilerplate can be shorter than a window. Each line's document frequency is computed, and a line found in at least
   `min_documents` documents is kept only at its first occurrence. This covers every short run that is that common.

Each position is joined to at most one other, so a very common line costs no more per occurrence than a rare one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemere.llm.frames import (
    KEY_COLUMNS,
    join_to_documents,
    key_columns,
    bind_once,
    checkpoint_step,
    with_struct_fields,
)
from tidemere.operators.joins import join_on


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for removing a duplicate run: at least `min_lines` lines or at least `min_words` words.

    A run of any length is removed if it occurs in `min_documents` documents, including the first. So a copied
    paragraph or a common licence notice is removed even if it is one line, while a short, rare line is kept.
    Words are separated by spaces and tabs.
    """

    min_lines: int = 3
    min_words: int = 50
    min_documents: int = 10

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words, self.min_documents) < 1:
            raise ValueError("min_lines, min_words and min_documents must be positive")

    def is_reached_by(self, run: Column) -> Column:
        """Return whether a slice of `_line_features` meets the line or word threshold."""
        n_words = F.aggregate(run, F.lit(0), lambda total, line: total + line["words"])
        return (F.size(run) >= self.min_lines) | (n_words >= self.min_words)


def remove_repeated_line_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove from `text` each run of whole lines that meets `thresholds` and duplicates a run starting earlier.

    Earlier means in a document with a smaller id, or further up in the same one, so the first occurrence of
    every line is kept. Lines are split on `\\n`, trimmed of spaces, tabs and `\\r`, and compared by a 64-bit
    hash. Blank lines neither count towards nor interrupt a run, and are removed if the lines around them are.
    Adds `removed_lines`, the zero-based, ascending indices of the removed lines.

    Null and empty texts are unchanged, and long texts are never truncated. Null ids sort last, and a hash
    of the text breaks ties between equal ids. Rows with the same id and text count as one document
    and get the same result. An empty table gives an empty result.
    """
    joined, repeated_col = join_to_documents(
        docs, _find_repeated_lines(docs, thresholds), "repeated"
    )
    return with_struct_fields(
        joined, _remove_lines(F.col("text"), F.col(repeated_col))
    ).drop(repeated_col)


def drop_repeated_line_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Like `remove_repeated_line_runs`, but add no column and drop documents that lose all their non-blank lines."""
    joined, repeated_col = join_to_documents(
        docs, _find_repeated_lines(docs, thresholds), "repeated"
    )
    text = F.col("text")
    repeated = F.col(repeated_col)
    keep_doc = repeated.isNull() | (F.size(repeated) < F.size(_non_blank_lines(text)))
    return (
        joined.filter(keep_doc)
        .withColumn("text", _remove_lines(text, repeated)["text"])
        .drop(repeated_col)
    )


def _find_repeated_lines(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return one row per affected document, with the sorted `_non_blank_lines` indices to remove as `repeated`."""
    fingerprints = bind_once(
        _line_features(F.col("text"), thresholds),
        lambda lines: _winnow(lines, thresholds),
    )
    keyed_docs = docs.select(*key_columns(), "text")
    positions = checkpoint_step(
        keyed_docs.select(*KEY_COLUMNS, F.inline(fingerprints)), "line-fingerprints"
    )

    matches = _join_to_first_occurrence(
        positions, "fingerprint", "before", "after"
    ).withColumns(
        {
            "equal_before": _common_prefix_length(
                F.col("before"), F.col("earliest.before")
            ),
            "equal_after": _common_prefix_length(
                F.col("after"), F.col("earliest.after")
            ),
        }
    )
    line = F.col("line")
    equal_before = F.col("equal_before")
    equal_after = F.col("equal_after")
    extended = matches.filter(
        bind_once(_context_window(equal_before, equal_after), thresholds.is_reached_by)
    ).select(
        *KEY_COLUMNS, F.sequence(line - equal_before, line + equal_after).alias("lines")
    )
    uncovered_runs = matches.select(
        *KEY_COLUMNS, F.inline(_uncovered_windows(thresholds))
    )
    rematched = _join_to_first_occurrence(uncovered_runs, "run").select(
        *KEY_COLUMNS, F.sequence(line, line + F.size("run") - 1).alias("lines")
    )
    common = _find_common_line_duplicates(keyed_docs, thresholds.min_documents).select(
        *KEY_COLUMNS, F.array(line).alias("lines")
    )
    repeated = F.sort_array(F.array_distinct(F.flatten(F.collect_set("lines"))))
    return (
        extended.unionByName(rematched)
        .unionByName(common)
        .groupBy(*KEY_COLUMNS)
        .agg(repeated.alias("repeated"))
    )


def _find_common_line_duplicates(
    keyed_docs: DataFrame, min_documents: int
) -> DataFrame:
    """Return all but the first occurrence of each line found in at least `min_documents` distinct documents."""
    hashes = F.transform(_non_blank_lines(F.col("text")), lambda line: F.xxhash64(line))
    positions = checkpoint_step(
        keyed_docs.select(*KEY_COLUMNS, F.posexplode(hashes).alias("line", "hash")),
        "line-hashes",
    )
    return _join_to_first_occurrence(
        positions, "hash", having=F.count_distinct(*KEY_COLUMNS) >= min_documents
    )


def _strip_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _non_blank_lines(text: Column) -> Column:
    """Return the trimmed, non-blank lines. Line indices refer to this array until the removal step."""
    return F.filter(
        F.transform(F.split(text, "\n"), _strip_line), lambda line: line != ""
    )


def _line_features(text: Column, thresholds: RunThresholds) -> Column:
    """Return the `hash` and word count (`words`, capped at `min_words`) of each line in `_non_blank_lines`."""

    def extract_features(line: Column) -> Column:
        n_words = F.size(F.split(line, "[ \t]+", thresholds.min_words))
        return F.struct(F.xxhash64(line).alias("hash"), n_words.alias("words"))

    return F.transform(_non_blank_lines(text), extract_features)


def _min_hash_index(run: Column) -> Column:
    """Return the zero-based index of the first line with the minimum hash."""
    return F.array_position(run["hash"], F.array_min(run["hash"])).cast("int") - 1


def _winnow(lines: Column, thresholds: RunThresholds) -> Column:
    """Select the first minimum-hash line of each window, with up to `min_lines - 1` context lines on each side."""
    max_width = thresholds.min_lines

    def get_lines(line: Column, offsets: range) -> Column:
        """Fetch lines individually, because `slice` would copy all lines of the text for every window."""
        return F.array_compact(
            F.array(*(F.get(lines, line + offset) for offset in offsets))
        )

    def find_min_line(start: Column, width: int) -> Column:
        offset = bind_once(
            get_lines(start, range(width)),
            lambda run: F.when(thresholds.is_reached_by(run), _min_hash_index(run)),
        )
        return start + offset

    def build_fingerprint(line: Column) -> Column:
        return F.struct(
            F.get(lines, line)["hash"].alias("fingerprint"),
            F.get(lines, line)["words"].alias("words"),
            line.alias("line"),
            F.slice(get_lines(line, range(0, -max_width, -1)), 2, max_width).alias(
                "before"
            ),
            F.slice(get_lines(line, range(max_width)), 2, max_width).alias("after"),
        )

    selected = F.transform(
        lines,
        lambda _, start: F.array(
            *(find_min_line(start, width + 1) for width in range(max_width))
        ),
    )
    return F.transform(
        F.array_compact(F.array_distinct(F.flatten(selected))), build_fingerprint
    )


def _join_to_first_occurrence(
    positions: DataFrame, join_key: str, *extra_cols: str, having: Column | None = None
) -> DataFrame:
    """Join each position to the `earliest` one with the same `join_key`, excluding that first occurrence itself.

    `having` is an aggregate predicate that selects which keys to include; by default, all duplicated keys.
    """
    occurrence = F.struct(*KEY_COLUMNS, "line", *extra_cols)
    predicate = F.count("*") > 1 if having is None else having
    groups = positions.groupBy(join_key).agg(
        F.min(occurrence).alias("earliest"), predicate.alias("wanted")
    )
    joined = join_on(positions, groups.filter("wanted").drop("wanted"), [join_key])
    return joined.filter(occurrence > F.col("earliest"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading elements two arrays share."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _context_window(n_before: Column, n_after: Column) -> Column:
    """Return the fingerprint line with up to `n_before` preceding and `n_after` following lines."""
    current_line = F.struct(F.col("fingerprint").alias("hash"), "words")
    return F.concat(
        F.reverse(F.slice("before", 1, n_before)),
        F.array(current_line),
        F.slice("after", 1, n_after),
    )


def _uncovered_windows(thresholds: RunThresholds) -> Column:
    """Return the windows fingerprinted by a position that its match with the first occurrence doesn't cover."""

    def build_window(n_before: int, n_after: int) -> Column:
        def to_keyed_run(run: Column) -> Column:
            keyed_run = F.struct(
                run["hash"].alias("run"), (F.col("line") - n_before).alias("line")
            )
            return F.when(
                thresholds.is_reached_by(run) & (_min_hash_index(run) == n_before),
                keyed_run,
            )

        uncovered = (F.col("equal_before") < n_before) | (
            F.col("equal_after") < n_after
        )
        in_bounds = (F.size("before") >= n_before) & (F.size("after") >= n_after)
        return F.when(
            uncovered & in_bounds,
            bind_once(_context_window(F.lit(n_before), F.lit(n_after)), to_keyed_run),
        )

    max_width = thresholds.min_lines
    windows = (
        build_window(n_before, n_after)
        for n_before in range(max_width)
        for n_after in range(max_width - n_before)
    )
    return F.array_compact(F.array(*windows))


def _remove_lines(text: Column, repeated: Column) -> Column:
    """Return a struct of the new `text` and `removed_lines`, given `repeated` indices into the non-blank lines."""

    def find_removed_lines(non_blank: Column) -> Column:
        def with_preceding_blanks(rank: Column, index: Column) -> Column:
            follows_removed = F.get(repeated, index - 1) == rank - 1
            line = F.get(non_blank, rank)
            return F.sequence(
                F.when(follows_removed, F.get(non_blank, rank - 1) + 1).otherwise(line),
                line,
            )

        return F.flatten(F.transform(repeated, with_preceding_blanks))

    def remove_repeated(lines: Column) -> Column:
        line_indices = F.sequence(F.lit(0), F.size(lines) - 1)
        non_blank = F.filter(
            line_indices, lambda index: _strip_line(F.get(lines, index)) != ""
        )

        def build_result(removed: Column) -> Column:
            remaining_lines = F.transform(
                F.array_except(line_indices, removed), lambda index: F.get(lines, index)
            )
            return F.struct(
                F.array_join(remaining_lines, "\n").alias("text"),
                removed.alias("removed_lines"),
            )

        return bind_once(bind_once(non_blank, find_removed_lines), build_result)

    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<int>").alias("removed_lines")
    )
    return F.when(
        repeated.isNotNull(), bind_once(F.split(text, "\n"), remove_repeated)
    ).otherwise(unchanged)

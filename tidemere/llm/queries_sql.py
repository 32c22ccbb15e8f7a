"""Straightforward DuckDB SQL reference implementations of some of the `queries`."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM items, generate_series(1, len(words) - width + 1) starts(start) WHERE width > 0
), phrases AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)])
               AS phrase
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM docs
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_id = doc_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(13)) AS stripped FROM lines WHERE stripped <> ''
), starts AS (
    SELECT doc_id, line_no, list(stripped) OVER three AS texts, list(line_no) OVER three AS numbers FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, texts[:width] AS run, numbers[:width] AS run_numbers FROM starts, generate_series(1, 3) widths(width)
    WHERE width <= len(texts) AND (width = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^ \t]+')) >= 50)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, line_no) > 1
), later_common_lines AS (
    SELECT doc_id, line_no FROM filled
    WHERE stripped IN (SELECT stripped FROM filled GROUP BY stripped HAVING count(DISTINCT doc_id) >= 10)
    QUALIFY row_number() OVER (PARTITION BY stripped ORDER BY doc_id, line_no) > 1
), later AS (
    SELECT doc_id, unnest(run_numbers) AS line_no FROM later_runs
    UNION
    SELECT doc_id, line_no FROM later_common_lines
), filled_lines AS (
    SELECT doc_id, line_no, later.line_no IS NOT NULL AS repeated
    FROM filled LEFT JOIN later USING (doc_id, line_no)
), judged AS (
    SELECT doc_id, line, line_no, coalesce(
        last_value(repeated IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no)
        AND last_value(repeated IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no DESC), false) AS goes
    FROM lines LEFT JOIN filled_lines USING (doc_id, line_no)
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS n_removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

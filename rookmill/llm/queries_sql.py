"""DuckDB equivalents of the training-data queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT
        doc_id,
        min(doc_id) OVER equal_texts AS keep_id,
        count(*) OVER equal_texts AS group_size,
        row_number() OVER (equal_texts ORDER BY doc_id NULLS LAST) = 1 AS kept,
        sha256(text) AS text_sha256
    FROM normalised
    WINDOW equal_texts AS (PARTITION BY text)
"""

DEDUPLICATED_LINES_SQL = r"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ), lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ), judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM keyed
    )
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
            AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

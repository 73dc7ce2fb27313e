"""Equivalent DuckDB queries for the jobs with exact results, run against a `documents` view."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

LINES_KEPT = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS originals,
        string_split({_LOWERCASE_TEXT_SQL}, chr(10)) AS lowered
    FROM documents
), lines AS (
    SELECT doc_id, unnest(originals) AS line, generate_subscripts(originals, 1) AS place,
        trim(unnest(lowered), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key
    FROM split
), keepers AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT lines.*, coalesce(doc_id <> keeper, false) AS dropped
    FROM lines LEFT JOIN keepers USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

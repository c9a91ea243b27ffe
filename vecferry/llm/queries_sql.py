"""DuckDB SQL reference implementations of selected ``queries``, run against the corpus tables."""

from string import ascii_lowercase, ascii_uppercase

from vecferry.llm.words import WORD_PATTERN

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
        regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM texts WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n_common >= 80 * (x.n_shingles + y.n_shingles - n_common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_REPEATS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS w FROM documents),
words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, unnest(list_transform(
        range(1, len(w) - 18), lambda i: array_to_string(w[i:i + 19], ' '))) AS passage
    FROM texts
),
starts AS (
    SELECT *, passage IS NOT NULL
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM words
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

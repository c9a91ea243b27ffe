"""DuckDB SQL that computes the expected results of ``verification`` queries from the snapshot."""

from vecferry.queries.common_sql import (
    BOTH_SIDES,
    HAS_BAD_ELEMENT,
    PASSAGE_VALUES,
    SOURCE_ROWS,
)

_COPIED = """FROM source_collections SEMI JOIN target_collections USING (db_name, collection_name)
    WHERE row_table = 'passages'"""
_ALL_COPIED = f"scope AS ({_COPIED}), {BOTH_SIDES}"
_COPIED_WITH_STABLE_KEYS = f"scope AS ({_COPIED} AND NOT auto_id), {BOTH_SIDES}"

# The source row (s) and target row (t) for each key that occurs exactly once on each side.
_MATCHED_ROWS = """pairs AS (
    SELECT db_name, collection_name, passage_id, s, t
    FROM by_key JOIN passages s USING (db_name, collection_name, passage_id)
    JOIN target_passages t USING (db_name, collection_name, passage_id)
    WHERE n_source = 1 AND n_target = 1
)"""

ROW_COUNT_COMPARISON = f"""
WITH {SOURCE_ROWS},
partitions AS (
    SELECT db_name, collection_name, partition_name, sum(s) AS s, sum(1 - s) AS t FROM (
        SELECT db_name, collection_name, partition_name, 1 AS s FROM source_rows
        UNION ALL SELECT db_name, collection_name, partition_name, 0 FROM target_passages
    ) GROUP BY db_name, collection_name, partition_name
),
listed AS (
    SELECT db_name, collection_name, row_table IS NOT NULL AS in_source,
        is_loaded IS NOT NULL AS in_target
    FROM source_collections FULL JOIN target_collections USING (db_name, collection_name)
)
SELECT db_name, collection_name,
    if(in_source, coalesce(sum(s), 0), NULL)::BIGINT AS n_source,
    if(in_target, coalesce(sum(t), 0), NULL)::BIGINT AS n_target,
    CASE WHEN NOT in_target THEN 'not_migrated' WHEN NOT in_source THEN 'target_only'
        WHEN n_target < n_source THEN 'short' WHEN n_target > n_source THEN 'surplus'
        ELSE 'equal' END AS status,
    if(in_source AND in_target, count(*) FILTER (s != t), NULL) AS n_partitions_off
FROM listed LEFT JOIN partitions USING (db_name, collection_name)
GROUP BY db_name, collection_name, in_source, in_target
"""

# Omits the fingerprint values.
EQUAL_COPIES = f"""
WITH {_ALL_COPIED}
SELECT db_name, collection_name, coalesce(sum(c.n_source), 0)::BIGINT AS n_source,
    coalesce(sum(c.n_target), 0)::BIGINT AS n_target,
    coalesce(bool_and(c.n_source = c.n_target), true) AS is_equal
FROM scope LEFT JOIN by_content c USING (db_name, collection_name)
GROUP BY db_name, collection_name
"""

DIFFERING_ROWS = f"""
WITH {_ALL_COPIED}
SELECT * FROM by_content WHERE n_source != n_target
"""

DIFFERING_KEYS = f"""
WITH {_COPIED_WITH_STABLE_KEYS}, {_MATCHED_ROWS},
unequal AS (
    SELECT db_name, collection_name, passage_id FROM sides
    GROUP BY db_name, collection_name, passage_id, partition_name, {PASSAGE_VALUES}
    HAVING sum(if(in_source, 1, -1)) != 0
)
SELECT db_name, collection_name, passage_id,
    CASE WHEN n_target = 0 THEN 'missing' WHEN n_source = 0 THEN 'extra'
        WHEN s IS NOT NULL THEN 'changed' ELSE 'repeated' END AS status,
    n_source, n_target,
    list_filter([
        if(s.body IS DISTINCT FROM t.body, 'body', NULL),
        if(s.doc_ref IS DISTINCT FROM t.doc_ref, 'doc_ref', NULL),
        if(s.embedding IS DISTINCT FROM t.embedding, 'embedding', NULL),
        if(s.extra IS DISTINCT FROM t.extra, 'extra', NULL),
        if(s.partition_name IS DISTINCT FROM t.partition_name, 'partition_name', NULL),
        if(s.tags IS DISTINCT FROM t.tags, 'tags', NULL),
        if(s.tenant IS DISTINCT FROM t.tenant, 'tenant', NULL),
        if(s.written_at IS DISTINCT FROM t.written_at, 'written_at', NULL)
    ], lambda c: c IS NOT NULL) AS changed_columns
FROM by_key SEMI JOIN unequal USING (db_name, collection_name, passage_id)
LEFT JOIN pairs USING (db_name, collection_name, passage_id)
"""

MISSING_KEY_RANGES = f"""
WITH {_COPIED_WITH_STABLE_KEYS},
keys AS (
    SELECT *, sum(n_target) OVER (PARTITION BY db_name, collection_name ORDER BY passage_id) AS run
    FROM by_key WHERE n_source > 0
)
SELECT db_name, collection_name, min(passage_id) AS first_id, max(passage_id) AS last_id,
    count(*) AS n_keys, sum(n_source)::BIGINT AS n_rows
FROM keys WHERE n_target = 0 GROUP BY db_name, collection_name, run
"""

REASSIGNED_IDS = f"""
WITH scope AS ({_COPIED} AND auto_id), {BOTH_SIDES},
contents AS (
    SELECT db_name, collection_name, in_source, passage_id,
        dense_rank() OVER (ORDER BY db_name, collection_name, {PASSAGE_VALUES}) AS content
    FROM sides
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY content, in_source ORDER BY passage_id) AS place,
        count(*) OVER (PARTITION BY content) AS n_copies
    FROM contents
)
SELECT db_name, collection_name, max(passage_id) FILTER (in_source) AS old_id,
    max(passage_id) FILTER (NOT in_source) AS new_id,
    CASE WHEN new_id IS NULL THEN 'source_only' WHEN old_id IS NULL THEN 'target_only'
        WHEN n_copies = 2 THEN 'matched' ELSE 'ambiguous' END AS status
FROM ranked GROUP BY db_name, collection_name, content, place, n_copies
"""

TRANSLATED_CHANGES = f"""
WITH verdicts AS (
    SELECT db_name, collection_name, old_id AS passage_id, max(new_id) AS candidate,
        CASE WHEN candidate IS NULL THEN 'not_copied'
            WHEN list(status) = ['matched'] THEN 'translated' ELSE 'ambiguous' END AS verdict
    FROM ({REASSIGNED_IDS}) GROUP BY db_name, collection_name, old_id
)
SELECT db_name, collection_name, change_id, change_kind, passage_id AS old_id,
    if(verdict = 'translated', candidate, NULL) AS new_id, coalesce(verdict, 'unknown') AS status
FROM passage_changes SEMI JOIN ({_COPIED} AND auto_id) USING (db_name, collection_name)
LEFT JOIN verdicts USING (db_name, collection_name, passage_id)
"""

VECTOR_DRIFT = f"""
WITH {_COPIED_WITH_STABLE_KEYS}, {_MATCHED_ROWS},
compared AS (
    SELECT db_name, collection_name, passage_id, if(
        len(s.embedding) = len(t.embedding) AND NOT {HAS_BAD_ELEMENT},
        list_transform(list_zip(s.embedding, t.embedding), lambda p: abs(p[1]::DOUBLE - p[2])),
        NULL) AS gaps, list_max(gaps) AS gap
    FROM (SELECT *, s.embedding || t.embedding AS embedding FROM pairs)
)
SELECT db_name, collection_name, count(passage_id) AS n_pairs,
    count(passage_id) - count(gap) AS n_unusable, count(*) FILTER (gap = 0) AS n_identical,
    count(*) FILTER (gap > 0) AS n_changed, max(gap) FILTER (gap > 0) AS max_abs_diff,
    avg(sqrt(list_sum(list_transform(gaps, lambda g: g * g)))) FILTER (gap > 0) AS mean_distance
FROM scope LEFT JOIN compared USING (db_name, collection_name) GROUP BY db_name, collection_name
"""

NEAREST_PASSAGES = f"""
WITH candidates AS (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM (
        SELECT 'source' AS side, * FROM passages
        UNION ALL BY NAME SELECT 'target' AS side, * FROM target_passages
    ) WHERE len(embedding) > 0 AND NOT {HAS_BAD_ELEMENT}
),
zipped AS (
    SELECT probe_id, metric, side, passage_id, list_zip(embedding, query_vector::DOUBLE[]) AS xy
    FROM search_probes JOIN candidates USING (db_name, collection_name)
    WHERE len(embedding) = len(list_filter(query_vector, lambda x: isfinite(x)))
        AND len(embedding) = len(query_vector)
),
scored AS (
    SELECT *, CASE metric
        WHEN 'L2' THEN list_sum(list_transform(xy, lambda p: (p[1] - p[2]) * (p[1] - p[2])))
        WHEN 'IP' THEN list_sum(list_transform(xy, lambda p: p[1] * p[2]))
        WHEN 'COSINE' THEN list_sum(list_transform(xy, lambda p: p[1] * p[2])) / nullif(
            sqrt(list_sum(list_transform(xy, lambda p: p[1] * p[1])))
            * sqrt(list_sum(list_transform(xy, lambda p: p[2] * p[2]))), 0)
        END AS row_score
    FROM zipped
),
nearest AS (
    SELECT probe_id, side, passage_id, if(metric = 'L2', min(row_score), max(row_score)) AS score,
        row_number() OVER (
            PARTITION BY probe_id, side ORDER BY if(metric = 'L2', score, -score), passage_id
        ) AS place
    FROM scored WHERE row_score IS NOT NULL GROUP BY probe_id, metric, side, passage_id
)
SELECT probe_id, side, place::INTEGER AS place, passage_id, score,
    count(*) OVER (PARTITION BY probe_id, passage_id) = 2 AS on_both
FROM nearest WHERE place <= 10
"""

# Expected result when the sample includes every key.
KEY_MISMATCH_RATES = f"""
WITH {_COPIED_WITH_STABLE_KEYS},
verdicts AS (
    SELECT db_name, collection_name, bool_or(n_source != n_target) AS is_bad
    FROM by_content GROUP BY db_name, collection_name, passage_id HAVING sum(n_source) > 0
)
SELECT db_name, collection_name, count(is_bad) AS n_keys, count(is_bad) AS n_sampled,
    count(*) FILTER (is_bad) AS n_bad, avg(is_bad::INTEGER) AS bad_share
FROM scope LEFT JOIN verdicts USING (db_name, collection_name) GROUP BY db_name, collection_name
"""

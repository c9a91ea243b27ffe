"""DuckDB SQL that computes the expected ``inventory`` results from the snapshot tables."""

from vecferry.queries.common_sql import HAS_BAD_ELEMENT, SOURCE_CONTENTS, SOURCE_ROWS

COUNTS_WITH_TOTALS = f"""
WITH {SOURCE_CONTENTS},
covered AS (
    SELECT 'collection' AS grain, db_name, collection_name, n_rows AS n FROM source_contents
    UNION ALL SELECT 'database', db_name, '*', n_rows FROM source_contents
    UNION ALL SELECT 'database', db_name, '*', NULL FROM source_databases
    UNION ALL SELECT 'total', '*', '*', n_rows FROM source_contents
)
SELECT grain, db_name, collection_name, count(n) AS n_collections,
    count(*) FILTER (n = 0) AS n_empty, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM covered GROUP BY ALL
"""

LOAD_VOLUMES = f"""
WITH {SOURCE_ROWS},
volumes AS (
    SELECT db_name, collection_name, count(key_text) AS n_rows,
        coalesce(sum(list_sum(
            [4 * len(embedding), 8 * cardinality(sparse_terms)::BIGINT, octet_length(bit_code)]
        )), 0)::BIGINT AS vector_bytes,
        sum(strlen(concat(tenant, doc_ref, body, sku, brand, title, object_path, extra)))::BIGINT
            AS text_bytes
    FROM source_collections LEFT JOIN source_rows USING (db_name, collection_name)
    GROUP BY db_name, collection_name
)
SELECT *, (vector_bytes + text_bytes) / nullif(sum(vector_bytes + text_bytes) OVER (), 0) AS share
FROM volumes
"""

# CTEs listing rule violations per field. Must follow a CTE named checked with a row_no column.
FIELD_VIOLATIONS = f"""declared AS (
    SELECT db_name, collection_name, unnest(field_defs, recursive := true) FROM source_collections
),
field_violations AS (
    SELECT row_no, db_name, collection_name, field_name, unnest([
        if(NOT is_nullable AND (fields ->> field_name) IS NULL, 'null_value', NULL),
        if(data_type = 'string' AND strlen(fields ->> field_name) > max_length, 'too_long', NULL),
        if(data_type = 'binary' AND n_bits != dim, 'wrong_dim', NULL),
        if(json_type(fields, field_name) = 'ARRAY' AND json_array_length(fields, field_name) != dim,
            'wrong_dim', NULL),
        if(field_name = 'embedding' AND {HAS_BAD_ELEMENT}, 'bad_element', NULL)
    ]) AS violation
    FROM checked JOIN declared USING (db_name, collection_name)
)"""

VIOLATION_COUNTS = f"""
WITH {SOURCE_ROWS},
checked AS (
    SELECT row_number() OVER () AS row_no, db_name, collection_name, embedding,
        8 * octet_length(bit_code) AS n_bits, to_json(source_rows) AS fields
    FROM source_rows
),
{FIELD_VIOLATIONS},
violations AS (
    SELECT db_name, collection_name, field_name, violation FROM field_violations
    UNION ALL SELECT db_name, collection_name, 'extra', CASE
        WHEN NOT enable_dynamic THEN 'not_dynamic'
        WHEN NOT json_valid(extra) THEN 'bad_json'
        WHEN json_type(extra) != 'OBJECT' THEN 'bad_json' END
    FROM source_rows JOIN source_collections USING (db_name, collection_name)
    WHERE extra IS NOT NULL
)
SELECT *, count(*) AS n_rows FROM violations WHERE violation IS NOT NULL GROUP BY ALL
"""

REPEATED_KEYS = f"""
WITH {SOURCE_ROWS}
SELECT db_name, collection_name, key_text, count(*) AS n_rows,
    count(DISTINCT [embedding]) AS n_vectors,
    min(written_at) AS first_written, max(written_at) AS last_written
FROM source_rows GROUP BY ALL HAVING count(*) > 1
"""

SHARED_KEYS = """
SELECT collection_name, passage_id, list_sort(list(DISTINCT db_name)) AS source_dbs,
    count(*) AS n_rows, count(DISTINCT (tenant, doc_ref, body, tags, embedding)) AS n_variants,
    max(written_at) AS newest
FROM passages GROUP BY collection_name, passage_id HAVING count(DISTINCT db_name) > 1
"""

EXACT_KEY_COUNTS = f"""
WITH {SOURCE_ROWS}
SELECT db_name, collection_name, count(key_text) AS n_rows, count(DISTINCT key_text) AS n_keys
FROM source_collections LEFT JOIN source_rows USING (db_name, collection_name) GROUP BY ALL
"""

SORTED_ROW_SIZES = """
SELECT db_name, collection_name, list_sort(list(
    strlen(concat(tenant, doc_ref, body, extra, array_to_string(tags, '')))
    + 4 * coalesce(len(embedding), 0)
)) AS sizes
FROM passages GROUP BY db_name, collection_name
"""

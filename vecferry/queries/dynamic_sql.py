"""DuckDB SQL that computes the expected ``dynamic`` results from the snapshot tables."""

from vecferry.queries.common_sql import SOURCE_CONTENTS
from vecferry.queries.inventory_sql import FIELD_VIOLATIONS

DYNAMIC_FIELD_PROFILE = f"""
WITH {SOURCE_CONTENTS},
objects AS (
    SELECT row_number() OVER () AS row_no, db_name, collection_name,
        TRY_CAST(extra AS JSON) AS document
    FROM source_rows WHERE json_type(TRY_CAST(extra AS JSON)) = 'OBJECT'
),
members AS (
    SELECT db_name, collection_name, m.key AS member_name,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN m.type = 'VARCHAR' THEN 'string' ELSE lower(m.type) END AS json_type,
        if(m.type = 'VARCHAR', strlen(m.value ->> '$'), NULL) AS n_bytes
    FROM objects, json_each(document) m
    QUALIFY row_number() OVER (PARTITION BY row_no, m.key ORDER BY m.id DESC) = 1
)
SELECT db_name, collection_name, member_name, json_type, count(*) AS n_rows,
    count(*) / max(c.n_rows) AS share, max(n_bytes) AS max_bytes
FROM members JOIN source_contents c USING (db_name, collection_name)
GROUP BY db_name, collection_name, member_name, json_type
"""

QUARANTINE_OUTCOMES = f"""
WITH checked AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, NULL::BIGINT AS n_bits, to_json(passages) AS fields
    FROM passages
),
{FIELD_VIOLATIONS},
broken AS (SELECT row_no, list(violation) AS rules FROM field_violations GROUP BY row_no)
SELECT db_name, collection_name, passage_id, written_at, CASE
    WHEN row_table IS DISTINCT FROM 'passages' THEN 'unknown_collection'
    WHEN list_contains(rules, 'null_value') THEN 'null_value'
    WHEN list_contains(rules, 'wrong_dim') THEN 'wrong_dim'
    WHEN list_contains(rules, 'bad_element') THEN 'bad_element'
    WHEN list_contains(rules, 'too_long') THEN 'too_long'
    ELSE 'copied' END AS outcome
FROM checked LEFT JOIN broken USING (row_no)
LEFT JOIN source_collections USING (db_name, collection_name)
"""

"""DuckDB SQL that computes the expected results of the ``redesigns`` queries from the snapshot."""

from vecferry.queries.common_sql import (
    ABS_SUM,
    HAS_BAD_ELEMENT,
    KEYED_ROWS,
    SIGNATURE,
    SOURCE_CONTENTS,
    SOURCE_ROWS,
)

RENAMED_COLLECTIONS = f"""
WITH {SOURCE_CONTENTS},
contested AS (
    SELECT coalesce(list(name), []) AS names FROM (
        SELECT name FROM (
            SELECT unnest(list_distinct(list_append(alias_names, collection_name))) AS name
            FROM source_collections
        ) GROUP BY name HAVING count(*) > 1
    )
)
SELECT if(list_contains(names, collection_name), db_name || '_', '') || collection_name
        AS collection_name,
    db_name AS source_db,
    list_sort(list_transform(
        coalesce(alias_names, []), lambda a: if(list_contains(names, a), db_name || '_', '') || a
    )) AS alias_names,
    n_rows, abs_sum
FROM (SELECT *, (FROM contested) AS names FROM source_contents)
"""

REBUCKETED_PASSAGES = f"""
WITH {SOURCE_CONTENTS},
tenants AS (
    SELECT db_name, collection_name, count(*) AS n_values
    FROM (SELECT DISTINCT db_name, collection_name, tenant FROM passages) GROUP BY ALL
)
SELECT db_name, collection_name, 4 AS num_partitions, n_rows, coalesce(n_values, 0) AS n_values,
    0::BIGINT AS n_torn_values, abs_sum
FROM source_contents LEFT JOIN tenants USING (db_name, collection_name)
WHERE row_table = 'passages'
"""

SPLIT_COLLECTIONS = f"""
WITH {SOURCE_ROWS}, {KEYED_ROWS},
by_value AS (
    SELECT db_name, collection_name, key_value, count(*) AS n_rows,
        coalesce(sum({ABS_SUM}), 0) AS abs_sum, key_value IS NOT NULL AND count(*) >=
            0.05::DOUBLE * sum(count(*)) OVER (PARTITION BY db_name, collection_name) AS is_hot
    FROM keyed_rows GROUP BY db_name, collection_name, key_value
)
SELECT db_name, collection_name || '_' || row_number() OVER (
        PARTITION BY db_name, collection_name ORDER BY n_rows DESC, key_value
    ) AS collection_name,
    collection_name AS split_from, key_value, n_rows, abs_sum
FROM by_value WHERE is_hot
UNION ALL
SELECT db_name, collection_name, NULL, NULL,
    coalesce(sum(n_rows), 0)::BIGINT, coalesce(sum(abs_sum), 0)
FROM keyed LEFT JOIN (FROM by_value WHERE NOT is_hot) USING (db_name, collection_name)
GROUP BY db_name, collection_name
"""

# In general only the totals across outcomes apply, because casts depend on the target schema.
# Covers the schema differences found in manually created collections: field name case, length
# limits, vector dimensions, and a price stored as a double.
SCHEMA_ADAPTATION_OUTCOMES = f"""
WITH {SOURCE_ROWS},
differing AS (
    SELECT db_name, collection_name,
        map_from_entries(list_transform(t.field_defs, lambda f: (lower(f.field_name), f))) AS goal
    FROM (SELECT *, {SIGNATURE} AS signature FROM source_collections) s
    JOIN (SELECT *, {SIGNATURE} AS signature FROM target_collections) t
        USING (db_name, collection_name)
    WHERE s.signature IS DISTINCT FROM t.signature
),
judged AS (
    SELECT *, map_entries(map(
        ['tenant', 'doc_ref', 'body', 'sku', 'brand', 'title'],
        [tenant, doc_ref, body, sku, brand, title]
    )) AS texts
    FROM source_rows JOIN differing USING (db_name, collection_name)
)
SELECT db_name, collection_name, CASE
    WHEN goal['price'].data_type = 'double'
        AND price IS DISTINCT FROM try_cast(price::VARCHAR::DOUBLE::VARCHAR AS DECIMAL(38, 10))
        THEN 'lost_value'
    WHEN embedding IS NULL AND NOT goal['embedding'].is_nullable
        OR len(list_filter(texts, lambda t: t.value IS NULL AND NOT goal[t.key].is_nullable)) > 0
        THEN 'null_value'
    WHEN len(embedding) != goal['embedding'].dim THEN 'wrong_dim'
    WHEN {HAS_BAD_ELEMENT} THEN 'bad_element'
    WHEN len(list_filter(texts, lambda t: strlen(t.value) > goal[t.key].max_length)) > 0
        THEN 'too_long'
    ELSE 'copied' END AS outcome, count(*) AS n_rows
FROM judged GROUP BY 1, 2, 3
"""

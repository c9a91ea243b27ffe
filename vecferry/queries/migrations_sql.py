"""DuckDB SQL that computes the expected ``migrations`` results from the snapshot tables."""

from vecferry.queries.common_sql import SIGNATURE, SOURCE_CONTENTS, TARGET_CONTENTS

FULL_MIGRATION = f"""
WITH {SOURCE_CONTENTS}
SELECT db_name, collection_name,
    row_number() OVER (ORDER BY db_name, collection_name) AS progress_no,
    count(*) OVER () AS n_collections, n_rows AS rows_read, n_rows AS rows_written,
    n_keys, abs_sum, n_aliases, n_indexes
FROM source_contents
"""

SELECTED_MIGRATION = f"""
WITH {SOURCE_CONTENTS}
SELECT db_name, collection_name, n_rows, n_keys, abs_sum
FROM source_contents
WHERE db_name = 'support' AND collection_name != 'tickets'
    OR db_name || '.' || collection_name IN ('shop.products', 'default.faq', 'media.frames')
"""

ONE_DATABASE_MIGRATION = f"""
WITH {SOURCE_CONTENTS}
SELECT 'combined' AS target_db, collection_name, db_name AS source_db, n_rows, abs_sum, n_aliases,
    0::BIGINT AS n_db_props
FROM source_contents
WHERE db_name IN ('default', 'media')
    OR db_name || '.' || collection_name IN ('support.kb', 'shop_eu.products')
"""

UNINDEXED_MIGRATION = f"""
WITH {SOURCE_CONTENTS}
SELECT db_name, collection_name, n_rows, len(field_defs) AS n_fields, n_aliases,
    0::BIGINT AS n_indexes,
    coalesce(list_sort(list_transform(index_defs, lambda i: i.index_name)), []) AS pending_indexes
FROM source_contents
"""

APPENDED_COLLECTIONS = f"""
WITH {SOURCE_CONTENTS}, {TARGET_CONTENTS},
paired AS (
    SELECT db_name, collection_name, s.signature = t.signature AS fits,
        s.n_rows AS source_rows, s.abs_sum AS source_sum, t.n_rows, t.abs_sum
    FROM (SELECT *, {SIGNATURE} AS signature FROM source_contents) s
    JOIN (SELECT *, {SIGNATURE} AS signature FROM target_contents) t
        USING (db_name, collection_name)
)
SELECT db_name, collection_name, if(fits, 'appended', 'mismatch') AS status,
    n_rows AS rows_before, if(fits, source_rows, 0) AS rows_appended,
    rows_before + rows_appended AS rows_after, abs_sum + if(fits, source_sum, 0) AS abs_sum
FROM paired
"""

REPLACED_COLLECTIONS = f"""
WITH {SOURCE_CONTENTS}, {TARGET_CONTENTS}
SELECT db_name, collection_name,
    CASE WHEN s.n_rows IS NULL THEN 'kept' WHEN t.n_rows IS NULL THEN 'created'
        ELSE 'replaced' END AS action,
    coalesce(t.n_rows, 0) AS rows_before, coalesce(s.n_rows, t.n_rows) AS rows_after,
    coalesce(s.abs_sum, t.abs_sum) AS abs_sum, coalesce(s.n_indexes, t.n_indexes) AS n_indexes
FROM source_contents s FULL JOIN target_contents t USING (db_name, collection_name)
"""

MERGED_COLLECTIONS = f"""
WITH {SOURCE_CONTENTS},
namesakes AS (
    SELECT collection_name, count(*) AS n_sources, bool_or(auto_id) AS auto_id,
        count(DISTINCT (row_table, auto_id, {SIGNATURE})) = 1 AS fits,
        sum(n_rows)::BIGINT AS all_rows, sum(abs_sum) AS all_sum
    FROM source_contents GROUP BY collection_name
),
keys AS (SELECT collection_name, count(DISTINCT key_text) AS all_keys FROM source_rows GROUP BY ALL)
SELECT collection_name,
    CASE WHEN NOT fits THEN 'refused' WHEN n_sources > 1 THEN 'merged' ELSE 'copied' END AS status,
    n_sources, if(fits, all_rows, 0) AS n_rows,
    if(fits, if(auto_id, all_rows, coalesce(all_keys, 0)), 0) AS n_keys,
    if(fits, all_sum, 0) AS abs_sum
FROM namesakes LEFT JOIN keys USING (collection_name)
"""

TABLES_AND_VIEWS = f"""
WITH {SOURCE_CONTENTS}
SELECT db_name, unnest(list_append(alias_names, collection_name)) AS known_as, n_rows, abs_sum
FROM source_contents
"""

LOADED_COLLECTIONS = f"""
WITH {TARGET_CONTENTS}
SELECT db_name, collection_name, if(is_loaded, 'skipped', 'loaded') AS status,
    true AS loaded_after, n_rows,
    row_number() OVER (ORDER BY db_name, collection_name) AS progress_no,
    count(*) OVER () AS n_collections
FROM target_contents SEMI JOIN source_collections USING (db_name, collection_name)
WHERE db_name = 'support' OR db_name = 'default' AND collection_name != 'notes'
"""

CUTOVER = f"""
WITH {SOURCE_CONTENTS}
SELECT collection_name, db_name AS source_db, n_rows AS n_source, 0::BIGINT AS n_missing,
    0::BIGINT AS n_extra, 'loaded' AS status, n_rows, abs_sum
FROM source_contents
WHERE db_name IN ('support', 'shop') OR db_name = 'media' AND collection_name != 'thumbs'
"""

# Omits the generated key columns because their values are unspecified.
JOINED_LINKED_COLLECTIONS = """
SELECT l_partkey, l_linenumber, o_orderkey AS old_orderkey, o_totalprice, c_custkey AS old_custkey,
    c_name
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
"""

BUDGETED_LOADS = """
WITH RECURSIVE sizes AS (
    SELECT db_name, collection_name, is_loaded, coalesce(sum(
        4 * coalesce(len(embedding), 0) + strlen(concat(tenant, doc_ref, body, extra))
    ), 0)::BIGINT AS n_bytes
    FROM target_collections LEFT JOIN target_passages USING (db_name, collection_name) GROUP BY ALL
),
selected AS (
    SELECT *, dense_rank() OVER (ORDER BY db_name) AS load_no
    FROM sizes SEMI JOIN source_collections USING (db_name, collection_name)
),
additions AS (SELECT load_no, sum(if(is_loaded, 0, n_bytes)) AS added FROM selected GROUP BY ALL),
loads AS (
    SELECT 0::BIGINT AS load_no, (sum(n_bytes) * 3 // 4)::BIGINT AS budget_bytes,
        0::BIGINT AS needed_bytes, sum(if(is_loaded, n_bytes, 0))::BIGINT AS resident
    FROM sizes
    UNION ALL SELECT a.load_no, budget_bytes, resident + added,
        resident + if(resident + added > budget_bytes, 0, added)
    FROM loads l JOIN additions a ON a.load_no = l.load_no + 1
)
SELECT db_name, collection_name, n_bytes, needed_bytes, budget_bytes,
    if(is_loaded, 'skipped', if(needed_bytes > budget_bytes, 'refused', 'loaded')) AS status,
    status != 'refused' AS loaded_after
FROM selected JOIN loads USING (load_no)
"""

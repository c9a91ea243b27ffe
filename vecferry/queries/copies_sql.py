"""Expected results of the queries in ``copies``, as DuckDB SQL over the snapshot tables.

Columns with implementation-defined values, such as generated keys or buckets, are omitted.
"""

from vecferry.queries.common_sql import (
    ABS_SUM,
    KEYED_ROWS,
    PASSAGE_VALUES,
    SOURCE_CONTENTS,
    SOURCE_ROWS,
)

COPIED_PASSAGES = f"""
SELECT db_name, collection_name, partition_name, passage_id, {PASSAGE_VALUES}
FROM passages JOIN source_collections USING (db_name, collection_name)
WHERE row_table = 'passages' AND NOT auto_id
"""

COPIED_LISTINGS = """
SELECT db_name, collection_name, partition_name, sku, brand, title, price, in_stock, rating,
    pack_size, stock, view_count, weight, margin, launched_on, carton,
    list_sort(map_entries(attrs)) AS attrs, list_sort(map_entries(sparse_terms)) AS sparse_terms,
    embedding, extra, written_at
FROM listings JOIN source_collections USING (db_name, collection_name)
WHERE row_table = 'listings'
"""

RESTORED_IMAGES = """
SELECT db_name, collection_name, image_id, partition_name, object_path, width, height, bit_code,
    embedding, extra, written_at
FROM images JOIN source_collections USING (db_name, collection_name)
WHERE row_table = 'images'
"""

IMAGES_WITH_KEPT_IDS = """
SELECT db_name, collection_name, if(auto_id, NULL, image_id) AS kept_id, partition_name,
    object_path, width, height, bit_code, embedding, extra, written_at
FROM images JOIN source_collections USING (db_name, collection_name)
WHERE row_table = 'images'
"""

DENSE_IDS = """
SELECT db_name, collection_name,
    row_number() OVER (PARTITION BY db_name, collection_name ORDER BY written_at, passage_id)
        AS new_id,
    passage_id AS old_id, written_at
FROM passages
"""

BATCH_TOTALS = f"""
WITH {SOURCE_CONTENTS}
SELECT db_name, collection_name, n_rows, abs_sum, n_rows AS batched_rows, 0::BIGINT AS n_oversized
FROM source_contents
"""

PARTITION_KEY_COUNTS = f"""
WITH {SOURCE_ROWS}, {KEYED_ROWS}
SELECT db_name, collection_name, key_value, count(*) AS n_rows, 1::BIGINT AS n_buckets,
    num_partitions
FROM keyed_rows GROUP BY ALL
"""

NAMED_PARTITIONS = f"""
WITH {SOURCE_ROWS},
figures AS (
    SELECT db_name, collection_name, partition_name, count(*) AS n, sum({ABS_SUM}) AS total
    FROM source_rows GROUP BY db_name, collection_name, partition_name
),
listed AS (
    SELECT db_name, collection_name, unnest(partition_names) AS partition_name
    FROM source_collections
)
SELECT db_name, collection_name, partition_name,
    list_contains(partition_names, partition_name) AS declared,
    coalesce(n, 0) AS n_rows, coalesce(total, 0) AS abs_sum
FROM (FROM figures FULL JOIN listed USING (db_name, collection_name, partition_name))
JOIN source_collections USING (db_name, collection_name)
WHERE len(list_filter(field_defs, lambda f: f.is_partition_key)) = 0
"""

LISTED_PARTITIONS = """
SELECT db_name, collection_name, partition_name, passage_id, tenant, body, embedding, written_at
FROM passages JOIN source_collections USING (db_name, collection_name)
WHERE row_table = 'passages' AND NOT auto_id AND partition_name IN ('01', 'open', '2025')
"""

LATEST_LISTINGS = """
SELECT collection_name, sku, first(db_name ORDER BY written_at DESC, db_name) AS source_db,
    max(written_at) AS written_at, count(*) AS n_candidates
FROM listings GROUP BY collection_name, sku
"""

# The generated column is omitted because DuckDB has no CRC-32 function.
LISTING_TITLES = """
SELECT db_name, collection_name, sku, title, embedding, written_at
FROM listings JOIN source_collections USING (db_name, collection_name) WHERE row_table = 'listings'
"""

"""DuckDB SQL fragments shared by the expected-result queries. Most are CTEs."""

ABS_SUM = """list_sum(list_transform(
    list_filter(embedding, lambda x: isfinite(x)), lambda x: abs(x::DOUBLE)))"""

HAS_BAD_ELEMENT = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) > 0"
)

SIGNATURE = "list_sort(list_transform(field_defs, lambda f: (f.field_name, f.data_type, f.dim)))"

# Passage columns other than the database, collection, partition and primary key.
PASSAGE_VALUES = "tenant, doc_ref, body, tags, embedding, extra, written_at"

SOURCE_ROWS = """source_rows AS (
    SELECT * FROM (
        SELECT 'passages' AS row_table, passage_id::VARCHAR AS key_text, * FROM passages
        UNION ALL BY NAME SELECT 'listings' AS row_table, sku AS key_text, * FROM listings
        UNION ALL BY NAME SELECT 'images' AS row_table, image_id::VARCHAR AS key_text, * FROM images
    ) SEMI JOIN source_collections USING (db_name, collection_name, row_table)
)"""

# Collections that have a partition key, and their rows with its value. Must follow SOURCE_ROWS.
KEYED_ROWS = """keyed AS (
    SELECT db_name, collection_name, num_partitions,
        list_filter(field_defs, lambda f: f.is_partition_key)[1].field_name AS partition_key
    FROM source_collections WHERE partition_key IS NOT NULL
),
keyed_rows AS (
    SELECT *, CASE partition_key WHEN 'tenant' THEN tenant WHEN 'brand' THEN brand END AS key_value
    FROM source_rows JOIN keyed USING (db_name, collection_name)
)"""

# Each source collection's definition, with the summary statistics a correct copy must match.
SOURCE_CONTENTS = f"""{SOURCE_ROWS},
source_contents AS (
    SELECT c.*, coalesce(f.n_rows, 0) AS n_rows,
        coalesce(if(auto_id, f.n_rows, f.n_keys), 0) AS n_keys,
        coalesce(f.abs_sum, 0) AS abs_sum, f.newest,
        coalesce(len(alias_names), 0) AS n_aliases, coalesce(len(index_defs), 0) AS n_indexes
    FROM source_collections c LEFT JOIN (
        SELECT db_name, collection_name, count(*) AS n_rows, count(DISTINCT key_text) AS n_keys,
            sum({ABS_SUM}) AS abs_sum, max(written_at) AS newest
        FROM source_rows GROUP BY db_name, collection_name
    ) f USING (db_name, collection_name)
)"""

TARGET_CONTENTS = f"""target_contents AS (
    SELECT c.*, coalesce(f.n_rows, 0) AS n_rows, coalesce(f.abs_sum, 0) AS abs_sum,
        coalesce(len(index_defs), 0) AS n_indexes
    FROM target_collections c LEFT JOIN (
        SELECT db_name, collection_name, count(*) AS n_rows, sum({ABS_SUM}) AS abs_sum
        FROM target_passages GROUP BY db_name, collection_name
    ) f USING (db_name, collection_name)
)"""

# Must follow a CTE named scope that lists the source collections to compare.
BOTH_SIDES = f"""sides AS (
    SELECT r.*, auto_id, if(auto_id, NULL, passage_id) AS stable_id FROM (
        SELECT true AS in_source, * FROM passages
        UNION ALL BY NAME SELECT false AS in_source, * FROM target_passages
    ) r JOIN scope USING (db_name, collection_name)
),
by_content AS (
    SELECT db_name, collection_name, stable_id AS passage_id, {PASSAGE_VALUES},
        count(*) FILTER (in_source) AS n_source, count(*) FILTER (NOT in_source) AS n_target
    FROM sides GROUP BY ALL
),
by_key AS (
    SELECT db_name, collection_name, passage_id,
        count(*) FILTER (in_source) AS n_source, count(*) FILTER (NOT in_source) AS n_target
    FROM sides GROUP BY ALL
)"""

LATEST_CHANGES = """last_changes AS (
    SELECT * FROM passage_changes
    QUALIFY row_number() OVER (
        PARTITION BY db_name, collection_name, passage_id ORDER BY written_at DESC, change_id DESC
    ) = 1
)"""

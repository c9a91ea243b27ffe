"""DuckDB SQL that computes the expected ``definitions`` results from the snapshot tables."""

from vecferry.queries.common_sql import SOURCE_CONTENTS, TARGET_CONTENTS

PREPARED_DATABASES = """
WITH databases AS (
    SELECT db_name, false AS created, props FROM target_databases
    UNION ALL SELECT db_name, true, props
    FROM (SELECT DISTINCT db_name FROM source_collections WHERE db_name != 'default')
    ANTI JOIN target_databases USING (db_name) LEFT JOIN source_databases USING (db_name)
)
SELECT db_name, created, coalesce(list_sort(map_entries(props)), []) AS props FROM databases
"""

REPLICATED_DEFINITIONS = """
SELECT db_name, collection_name, description, auto_id, enable_dynamic, consistency, num_shards,
    field_defs, coalesce(list_sort(map_entries(props)), []) AS props,
    list_filter(field_defs, lambda f: f.is_partition_key)[1].field_name AS partition_key,
    if(partition_key IS NULL, NULL, num_partitions) AS key_partitions,
    list_sort(list_filter(partition_names, lambda p: p != '_default')) AS created_partitions,
    coalesce(list_sort(alias_names), []) AS alias_names,
    coalesce(list_sort(list_transform(index_defs, lambda i: i.index_name)), []) AS index_names
FROM source_collections
"""

COMPLETED_INDEXES = """
WITH indexes AS (
    SELECT db_name, collection_name, unnest(index_defs) AS i, false AS added
    FROM target_collections
    UNION ALL SELECT db_name, collection_name, i, true
    FROM (SELECT db_name, collection_name, unnest(index_defs) AS i FROM source_collections)
    JOIN target_collections USING (db_name, collection_name)
    WHERE list_contains(list_transform(field_defs, lambda f: f.field_name), i.field_name)
        AND coalesce(len(list_filter(index_defs, lambda had:
            had.index_name = i.index_name OR had.field_name = i.field_name)), 0) = 0
)
SELECT db_name, collection_name, i.index_name, i.field_name, i.index_type, i.metric,
    coalesce(list_sort(map_entries(i.params)), []) AS params, added
FROM indexes
"""

CONTENTS_BY_ALIAS = f"""
WITH {SOURCE_CONTENTS}
SELECT db_name, unnest(alias_names) AS alias_name, collection_name, n_rows, abs_sum, newest
FROM source_contents
"""

SWITCHED_ALIASES = f"""
WITH {SOURCE_CONTENTS}, {TARGET_CONTENTS}
SELECT db_name, unnest(t.alias_names) AS alias_name, collection_name AS old_collection,
    collection_name || if(s.n_rows IS NULL, '', '_next') AS new_collection, t.n_rows AS rows_before,
    coalesce(s.n_rows, t.n_rows) AS rows_after, coalesce(s.abs_sum, t.abs_sum) AS abs_sum
FROM target_contents t LEFT JOIN source_contents s USING (db_name, collection_name)
"""

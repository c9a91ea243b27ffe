"""DuckDB SQL that computes the expected results of the ``updates`` queries from the snapshot."""

from vecferry.queries.common_sql import ABS_SUM, BOTH_SIDES, LATEST_CHANGES

_PARTIAL_COPIES = """FROM source_collections SEMI JOIN target_passages USING (db_name, collection_name)
    WHERE row_table = 'passages'"""
_ALL_PARTIAL_COPIES = f"scope AS ({_PARTIAL_COPIES}), {BOTH_SIDES}"
_PARTIAL_COPIES_WITH_STABLE_KEYS = (
    f"scope AS ({_PARTIAL_COPIES} AND NOT auto_id), {BOTH_SIDES}"
)

# Omits the latest row's values, because any of the rows tied on timestamp may be selected.
UPSERTED_KEYS = f"""
WITH {_PARTIAL_COPIES_WITH_STABLE_KEYS}
SELECT db_name, collection_name, passage_id,
    CASE WHEN bool_and(in_source) THEN 'inserted' WHEN bool_or(in_source) THEN 'replaced'
        ELSE 'kept' END AS action,
    if(bool_or(in_source), 1, count(*)) AS n_rows,
    coalesce(max(written_at) FILTER (in_source), max(written_at)) AS written_at
FROM sides GROUP BY db_name, collection_name, passage_id
"""

RESUMED_COPIES = f"""
WITH {_PARTIAL_COPIES_WITH_STABLE_KEYS}
SELECT db_name, collection_name, count(*) FILTER (NOT in_source) AS rows_before,
    count(*) FILTER (in_source) AS rows_appended, count(*) AS rows_after,
    count(DISTINCT passage_id) AS n_keys, coalesce(sum({ABS_SUM}), 0) AS abs_sum
FROM sides JOIN by_key USING (db_name, collection_name, passage_id)
WHERE NOT in_source OR n_target = 0
GROUP BY db_name, collection_name
"""

INCREMENTAL_COPIES = f"""
WITH {_PARTIAL_COPIES_WITH_STABLE_KEYS},
marks AS (
    SELECT db_name, collection_name, max(written_at) AS old_mark FROM target_passages GROUP BY ALL
)
SELECT db_name, collection_name, old_mark,
    count(*) FILTER (written_at > old_mark) AS rows_appended,
    count(*) FILTER (written_at <= old_mark AND n_target = 0) AS left_behind,
    count(*) FILTER (written_at > old_mark OR NOT in_source) AS rows_after,
    max(written_at) AS new_mark
FROM sides JOIN by_key USING (db_name, collection_name, passage_id)
JOIN marks USING (db_name, collection_name)
GROUP BY db_name, collection_name, old_mark
"""

PRUNED_COPIES = f"""
WITH {_PARTIAL_COPIES_WITH_STABLE_KEYS}
SELECT db_name, collection_name, count(*) AS rows_before,
    count(*) FILTER (n_source = 0) AS n_deleted, count(*) FILTER (n_source > 0) AS rows_after,
    coalesce(sum({ABS_SUM}) FILTER (n_source > 0), 0) AS abs_sum
FROM target_passages JOIN by_key USING (db_name, collection_name, passage_id)
GROUP BY db_name, collection_name
"""

DEDUPLICATED_COPIES = f"""
WITH {_ALL_PARTIAL_COPIES}
SELECT db_name, collection_name, sum(n_target)::BIGINT AS rows_before,
    sum(n_target - n_kept)::BIGINT AS rows_removed, sum(n_kept)::BIGINT AS rows_after,
    coalesce(sum(n_kept * {ABS_SUM}), 0) AS abs_sum
FROM (SELECT *, least(n_target, greatest(n_source, 1)) AS n_kept FROM by_content)
GROUP BY db_name, collection_name
"""

REPAIRED_COPIES = f"""
WITH {_ALL_PARTIAL_COPIES}
SELECT db_name, collection_name, sum(least(n_source, n_target))::BIGINT AS n_kept,
    sum(greatest(n_target - n_source, 0))::BIGINT AS n_deleted,
    sum(greatest(n_source - n_target, 0))::BIGINT AS n_inserted,
    sum(n_source)::BIGINT AS rows_after, coalesce(sum(n_source * {ABS_SUM}), 0) AS abs_sum
FROM by_content GROUP BY db_name, collection_name
"""

RESTORED_PARTITIONS = f"""
WITH {_PARTIAL_COPIES_WITH_STABLE_KEYS},
homes AS (
    SELECT db_name, collection_name, passage_id, min(partition_name) AS home
    FROM passages GROUP BY ALL HAVING count(DISTINCT partition_name) = 1
),
placed AS (
    SELECT db_name, collection_name, partition_name AS was_in,
        if(partition_name = '_default', coalesce(home, '_default'), partition_name) AS is_in
    FROM sides LEFT JOIN homes USING (db_name, collection_name, passage_id) WHERE NOT in_source
)
SELECT db_name, collection_name, partition_name,
    count(*) FILTER (partition_name = was_in) AS rows_before,
    count(*) FILTER (partition_name != was_in) AS moved_in,
    count(*) FILTER (partition_name = is_in) AS rows_after
FROM (SELECT *, unnest(list_distinct([was_in, is_in])) AS partition_name FROM placed) GROUP BY ALL
"""

ROWS_AFTER_CHANGES = f"""
WITH {LATEST_CHANGES}
SELECT db_name, collection_name, passage_id, tenant, body, embedding, written_at, change_id
FROM last_changes WHERE change_kind != 'delete'
UNION ALL SELECT db_name, collection_name, passage_id, tenant, body, embedding, written_at, NULL
FROM passages ANTI JOIN last_changes USING (db_name, collection_name, passage_id)
"""

# Omits the newly generated keys, whose values are unspecified.
ROWS_BY_SOURCE_KEY = f"""
SELECT db_name, collection_name, passage_id AS old_id, tenant, body, embedding, written_at
FROM ({ROWS_AFTER_CHANGES})
"""

"""DuckDB SQL that computes the expected results of the ``planning`` queries from the snapshot."""

from vecferry.queries.common_sql import SIGNATURE, SOURCE_CONTENTS, TARGET_CONTENTS

_TRIM_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

_REQUESTS = f"""trimmed AS (
    SELECT *, regexp_replace(coalesce(include_list, '*'), {_TRIM_PATTERN}, '', 'g') AS includes,
        string_split(regexp_replace(skip_list, {_TRIM_PATTERN}, '', 'g'), ',') AS skips,
        regexp_replace(coalesce(target_db, ''), {_TRIM_PATTERN}, '', 'g') = '' AS keeps_db
    FROM run_requests
),
tokenized AS (
    SELECT *, if(rtrim(includes, ',') = '', [], list_transform(
        string_split(rtrim(includes, ','), ','), lambda t: regexp_replace(t, {_TRIM_PATTERN}, '', 'g')
    )) AS tokens
    FROM trimmed
),
requests AS (
    SELECT *, includes = '' OR len(list_filter(tokens, lambda t:
        t = '' OR contains(t, '.') AND len(string_split(rtrim(t, '.'), '.')) != 2
    )) > 0 AS bad_selection
    FROM tokenized
)"""

REQUEST_VALIDATION_RESULTS = rf"""
WITH {_REQUESTS}
SELECT request_id, bad_selection,
    CASE WHEN batch_size IS NULL THEN 1000 WHEN regexp_full_match(batch_size, '\+?[0-9]+')
        THEN nullif(TRY_CAST(batch_size AS INTEGER), 0) END AS batch_rows,
    regexp_replace(coalesce(target_uri, ''), {_TRIM_PATTERN}, '', 'g') = '' AS no_target,
    coalesce(source_uri = target_uri, false) AND keeps_db AS self_copy,
    NOT (bad_selection OR no_target OR self_copy) AND batch_rows IS NOT NULL AS runnable
FROM requests
"""

RESOLVED_REQUESTS = f"""
WITH {SOURCE_CONTENTS}, {_REQUESTS},
patterns AS (
    SELECT request_id, token = '*' AS everything,
        if(contains(token, '.'), split_part(token, '.', 1), 'default') AS db,
        if(contains(token, '.'), split_part(token, '.', 2), token) AS member
    FROM (SELECT request_id, unnest(tokens) AS token FROM requests WHERE NOT bad_selection)
),
selected AS (
    SELECT request_id, db_name, collection_name, count(*) AS times FROM (
        SELECT request_id, db_name, collection_name
        FROM patterns JOIN source_collections ON member = '*' AND (everything OR db = db_name)
        UNION ALL SELECT request_id, db, member FROM patterns WHERE member != '*'
    ) GROUP BY ALL
)
SELECT request_id, db_name, collection_name,
    times - coalesce(len(list_filter(skips, lambda s: s = db_name || '.' || collection_name)), 0)
        AS times_selected,
    if(keeps_db, db_name, target_db) AS target_db, n_rows
FROM selected JOIN requests USING (request_id)
LEFT JOIN source_contents USING (db_name, collection_name)
WHERE times_selected > 0
"""

UNMATCHED_TOKENS = f"""
WITH {_REQUESTS},
full_names AS (SELECT db_name || '.' || collection_name FROM source_collections),
mentions AS (
    SELECT request_id, 'include' AS list_name, unnest(tokens) AS token FROM requests
    UNION ALL SELECT request_id, 'skip', unnest(skips) FROM requests
)
SELECT request_id, list_name, token, count(*) AS times_given
FROM mentions
WHERE token != '' AND NOT if(
    list_name = 'skip',
    token IN (FROM full_names),
    token = '*'
        OR token IN (SELECT collection_name FROM source_collections WHERE db_name = 'default')
        OR rtrim(token, '.') IN (FROM full_names)
        OR rtrim(token, '.') IN (SELECT db_name || '.*' FROM source_databases))
GROUP BY ALL
"""

EXISTING_TARGETS = f"""
WITH {SOURCE_CONTENTS}, {TARGET_CONTENTS}
SELECT db_name, collection_name,
    db_name = 'default' OR db_name IN (SELECT db_name FROM target_databases) AS db_exists,
    t.n_rows IS NOT NULL AS conflict, s.n_rows AS source_rows, t.n_rows AS target_rows,
    count(t.n_rows) OVER () = 0 AS run_allowed
FROM source_contents s LEFT JOIN target_contents t USING (db_name, collection_name)
"""

FLATTEN_COLLISIONS = f"""
WITH {SOURCE_CONTENTS}
SELECT collection_name, list(db_name ORDER BY db_name) AS source_dbs,
    sum(n_rows)::BIGINT AS n_rows, max(n_rows) AS largest_rows,
    count(DISTINCT (row_table, auto_id, {SIGNATURE})) = 1 AS mergeable
FROM source_contents GROUP BY collection_name HAVING count(*) > 1
"""

ALIAS_CONFLICTS = """
WITH holders AS (
    SELECT 'source:' || db_name || '.' || collection_name AS claimant, collection_name, alias_names
    FROM source_collections
    UNION ALL SELECT 'target:' || db_name || '.' || collection_name, collection_name, alias_names
    FROM target_collections WHERE db_name = 'unified'
),
claims AS (
    SELECT claimant, collection_name AS claimed_name, false AS as_alias FROM holders
    UNION ALL SELECT claimant, unnest(alias_names), true FROM holders
)
SELECT claimed_name, list_sort(list(DISTINCT claimant)) AS claimants,
    count(DISTINCT claimant) FILTER (as_alias) AS n_alias_claims
FROM claims GROUP BY claimed_name HAVING count(DISTINCT claimant) > 1 AND bool_or(as_alias)
"""

SCHEMA_DIFFERENCES = """
WITH s AS (
    SELECT db_name, collection_name, unnest(field_defs, recursive := true)
    FROM source_collections SEMI JOIN target_collections USING (db_name, collection_name)
),
t AS (
    SELECT db_name, collection_name, unnest(field_defs, recursive := true)
    FROM target_collections SEMI JOIN source_collections USING (db_name, collection_name)
),
compared AS (
    SELECT db_name, collection_name, field_name, unnest(CASE
        WHEN t.data_type IS NULL THEN [['missing_in_target', s.data_type, NULL]]
        WHEN s.data_type IS NULL THEN [['missing_in_source', NULL, t.data_type]]
        ELSE [
            ['data_type', s.data_type, t.data_type],
            ['dim', s.dim::VARCHAR, t.dim::VARCHAR],
            ['max_length', s.max_length::VARCHAR, t.max_length::VARCHAR],
            ['is_primary', s.is_primary::VARCHAR, t.is_primary::VARCHAR],
            ['is_partition_key', s.is_partition_key::VARCHAR, t.is_partition_key::VARCHAR],
            ['is_nullable', s.is_nullable::VARCHAR, t.is_nullable::VARCHAR]
        ] END) AS finding
    FROM s FULL JOIN t USING (db_name, collection_name, field_name)
)
SELECT db_name, collection_name, field_name,
    finding[1] AS problem, finding[2] AS source_value, finding[3] AS target_value
FROM compared WHERE finding[2] IS DISTINCT FROM finding[3]
"""

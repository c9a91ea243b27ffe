"""Tests that compare the built-in queries with independent reference SQL."""

import re

import pytest

from tests.comparing import assert_matches_sql
from vecferry.queries import (
    copies,
    copies_sql,
    definitions,
    definitions_sql,
    dynamic,
    dynamic_sql,
    inventory,
    inventory_sql,
    migrations,
    migrations_sql,
    planning,
    planning_sql,
    redesigns,
    redesigns_sql,
    updates,
    updates_sql,
    verification,
    verification_sql,
)

REFERENCE_SQL_BY_QUERY = {
    migrations.migrate_all_collections: migrations_sql.FULL_MIGRATION,
    migrations.migrate_selected_collections: migrations_sql.SELECTED_MIGRATION,
    migrations.migrate_into_target_db: migrations_sql.ONE_DATABASE_MIGRATION,
    migrations.migrate_without_indexes: migrations_sql.UNINDEXED_MIGRATION,
    migrations.append_into_existing_collections: migrations_sql.APPENDED_COLLECTIONS,
    migrations.replace_existing_collections: migrations_sql.REPLACED_COLLECTIONS,
    migrations.merge_collections: migrations_sql.MERGED_COLLECTIONS,
    migrations.migrate_into_spark_tables: migrations_sql.TABLES_AND_VIEWS,
    migrations.load_collections: migrations_sql.LOADED_COLLECTIONS,
    migrations.load_within_memory_budget: migrations_sql.BUDGETED_LOADS,
    migrations.migrate_verify_load: migrations_sql.CUTOVER,
    planning.validate_run_requests: planning_sql.REQUEST_VALIDATION_RESULTS,
    planning.resolve_run_requests: planning_sql.RESOLVED_REQUESTS,
    planning.find_unmatched_names: planning_sql.UNMATCHED_TOKENS,
    planning.preflight_existing_targets: planning_sql.EXISTING_TARGETS,
    planning.find_flatten_collisions: planning_sql.FLATTEN_COLLISIONS,
    planning.find_alias_clashes: planning_sql.ALIAS_CONFLICTS,
    planning.check_schema_conformity: planning_sql.SCHEMA_DIFFERENCES,
    definitions.create_missing_databases: definitions_sql.PREPARED_DATABASES,
    definitions.replicate_definitions: definitions_sql.REPLICATED_DEFINITIONS,
    definitions.add_missing_indexes: definitions_sql.COMPLETED_INDEXES,
    definitions.read_through_aliases: definitions_sql.CONTENTS_BY_ALIAS,
    definitions.recopy_and_switch_aliases: definitions_sql.SWITCHED_ALIASES,
    copies.copy_collection_rows: copies_sql.COPIED_PASSAGES,
    copies.copy_all_field_types: copies_sql.COPIED_LISTINGS,
    copies.assign_dense_ids: copies_sql.DENSE_IDS,
    copies.copy_named_partitions: copies_sql.NAMED_PARTITIONS,
    copies.copy_listed_partitions: copies_sql.LISTED_PARTITIONS,
    copies.export_restore_json: copies_sql.RESTORED_IMAGES,
    redesigns.flatten_with_renames: redesigns_sql.RENAMED_COLLECTIONS,
    redesigns.change_partition_key: redesigns_sql.REBUCKETED_PASSAGES,
    redesigns.split_hot_tenants: redesigns_sql.SPLIT_COLLECTIONS,
    dynamic.profile_dynamic_fields: dynamic_sql.DYNAMIC_FIELD_PROFILE,
    dynamic.copy_with_quarantine: dynamic_sql.QUARANTINE_OUTCOMES,
    inventory.count_collections: inventory_sql.COUNTS_WITH_TOTALS,
    inventory.estimate_load_memory: inventory_sql.LOAD_VOLUMES,
    inventory.check_row_conformity: inventory_sql.VIOLATION_COUNTS,
    inventory.find_repeated_keys: inventory_sql.REPEATED_KEYS,
    inventory.find_merge_key_conflicts: inventory_sql.SHARED_KEYS,
    updates.resume_partial_copy: updates_sql.RESUMED_COPIES,
    updates.copy_incremental: updates_sql.INCREMENTAL_COPIES,
    updates.delete_vanished_keys: updates_sql.PRUNED_COPIES,
    updates.remove_double_appends: updates_sql.DEDUPLICATED_COPIES,
    updates.repair_target: updates_sql.REPAIRED_COPIES,
    updates.restore_partition_placement: updates_sql.RESTORED_PARTITIONS,
    updates.apply_change_log: updates_sql.ROWS_AFTER_CHANGES,
    verification.reconcile_counts: verification_sql.ROW_COUNT_COMPARISON,
    verification.reconcile_rows: verification_sql.DIFFERING_ROWS,
    verification.reconcile_by_key: verification_sql.DIFFERING_KEYS,
    verification.find_missing_key_ranges: verification_sql.MISSING_KEY_RANGES,
    verification.map_reassigned_ids: verification_sql.REASSIGNED_IDS,
    verification.translate_change_keys: verification_sql.TRANSLATED_CHANGES,
    verification.check_vector_fidelity: verification_sql.VECTOR_DRIFT,
    verification.check_search_parity: verification_sql.NEAREST_PASSAGES,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, data_dir, capsys, written, query):
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_QUERY[query])
    for df in (*written, result):
        df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )

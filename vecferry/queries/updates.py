"""Incremental loads and repairs for a target that earlier runs left incomplete or corrupted."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, PLACEMENT_COLUMNS, SOURCE_KEY_COLUMN
from vecferry.groups import CollectionGroup, collect_collection_names
from vecferry.jobs import repair, sync
from vecferry.jobs.definitions import create_new_collections
from vecferry.jobs.reshape import copy_to_new_collections
from vecferry.operators.keys import top_row_per_key
from vecferry.operators.reconcile import union_sides, side_counts
from vecferry.queries.rehearsal import (
    CHANGES,
    PASSAGE_KEY,
    PASSAGES,
    TARGET_PASSAGES,
    VECTOR,
    WRITTEN_AT,
    contents,
    create_empty_target,
    reopen_store,
    source_snapshot,
)
from vecferry.sources import FolderStore, Snapshot


def upsert_into_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source into the target, and report the action taken for each key."""
    source, target, group = _prepare_partial_copies(spark, data_dir)
    grouped_by_key = union_sides(source.read(group), target.read(group)).groupBy(
        group.row_key
    )
    actions = grouped_by_key.agg(*side_counts()).selectExpr(
        *group.row_key,
        """CASE WHEN n_target = 0 THEN 'inserted' WHEN n_source = 0 THEN 'kept'
            ELSE 'replaced' END AS action""",
    )
    sync.upsert(source, target, group, WRITTEN_AT)
    output_columns = [WRITTEN_AT, "body", VECTOR]
    target_rows = (
        reopen_store(target).read(group).select(*group.row_key, *output_columns)
    )
    latest_rows = top_row_per_key(target_rows, group.row_key, F.col(WRITTEN_AT))
    return latest_rows.join(actions, group.row_key).selectExpr(
        *group.row_key, "action", "n_candidates AS n_rows", *output_columns
    )


def resume_partial_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows whose keys are missing from the target, and report before/after counts."""
    source, target, group = _prepare_partial_copies(spark, data_dir)
    stats_before = contents(target, group.names)
    report = sync.append_missing_keys(source, target, group)
    return _build_update_summary(stats_before, report, target, group).selectExpr(
        *NAME_COLUMNS,
        "rows_before",
        "n_inserted AS rows_appended",
        "rows_after",
        "n_keys",
        "abs_sum",
    )


def copy_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows newer than each target collection's watermark, and report the new watermarks."""
    source, target, group = _prepare_partial_copies(spark, data_dir)
    report = sync.append_newer_rows(source, target, group, WRITTEN_AT)
    return report.join(contents(target, group.names), NAME_COLUMNS).selectExpr(
        *report.columns, "n_rows AS rows_after", "newest AS new_mark"
    )


def delete_vanished_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete target rows whose keys are no longer in the source, and report before/after counts."""
    source, target, group = _prepare_partial_copies(spark, data_dir)
    stats_before = contents(target, group.names)
    report = sync.delete_vanished_keys(source, target, group)
    return _build_update_summary(stats_before, report, target, group).select(
        *NAME_COLUMNS, "rows_before", "n_deleted", "rows_after", "abs_sum"
    )


def remove_double_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove target duplicates beyond those in the source, and report before/after counts."""
    source, target, group = _prepare_partial_copies(spark, data_dir, with_auto_id=True)
    stats_before = contents(target, group.names)
    report = repair.remove_surplus_copies(source, target, group)
    return _build_update_summary(stats_before, report, target, group).selectExpr(
        *NAME_COLUMNS,
        "rows_before",
        "n_deleted AS rows_removed",
        "rows_after",
        "abs_sum",
    )


def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the target collections to match the source, and count the inserts and deletes."""
    source, target, group = _prepare_partial_copies(spark, data_dir, with_auto_id=True)
    stats_before = contents(target, group.names)
    report = repair.repair(source, target, group)
    return _build_update_summary(stats_before, report, target, group).selectExpr(
        *NAME_COLUMNS,
        "rows_before - n_deleted AS n_kept",
        "n_deleted",
        "n_inserted",
        "rows_after",
        "abs_sum",
    )


def restore_partition_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows from the default partition to their source partition, and count per partition."""
    source, target, group = _prepare_partial_copies(spark, data_dir)
    rows_before = target.read(group).withColumn("is_before", F.lit(True))
    repair.restore_partitions(source, target, group)
    rows_after = reopen_store(target).read(group).withColumn("is_before", F.lit(False))
    return (
        rows_before.union(rows_after)
        .groupBy(PLACEMENT_COLUMNS)
        .agg(
            F.expr("count_if(is_before) AS rows_before"),
            F.expr("count_if(NOT is_before) AS rows_after"),
        )
        .selectExpr(
            *PLACEMENT_COLUMNS,
            "rows_before",
            "greatest(rows_after - rows_before, 0) AS moved_in",
            "rows_after",
        )
    )


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all passages, apply the change log, and return all resulting rows."""
    source = source_snapshot(spark, data_dir)
    target, group = prepare_cdc_target(source)
    sync.apply_changes(source.table(CHANGES), target, PASSAGE_KEY, WRITTEN_AT)
    return read_rows_including_new_collections(target, group).select(
        *group.row_key, "tenant", "body", VECTOR, WRITTEN_AT, "change_id"
    )


def replay_changes_with_new_ids(
    spark: SparkSession, data_dir: str, n_runs: int = 3
) -> DataFrame:
    """Copy all passages with new keys, replay the change log in batches, and return all rows."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    passages = source.table(PASSAGES)
    changes = source.table(CHANGES)
    names = collect_collection_names(
        passages.select(NAME_COLUMNS).union(changes.select(NAME_COLUMNS))
    )
    group = CollectionGroup.modelled_on(passages, PASSAGE_KEY, names)
    group = replace(group, collections=tuple(replace(c, auto_id=True) for c in group))
    create_new_collections(target, group)
    target.append(group, passages, new_keys=names)

    epoch_seconds = F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {WRITTEN_AT})"
    )
    start, end = changes.agg(
        F.zeroifnull(F.min(epoch_seconds)), F.zeroifnull(F.max(epoch_seconds))
    ).first()
    batch_id_expr = F.floor((epoch_seconds - start) * n_runs / (end - start + 1))
    for batch_id in range(n_runs):
        batch = changes.where(batch_id_expr == batch_id)
        sync.apply_changes(batch, reopen_store(target), PASSAGE_KEY, WRITTEN_AT)
    key_exprs = f"{SOURCE_KEY_COLUMN} AS old_id", f"{PASSAGE_KEY} AS new_id"
    target_rows = reopen_store(target).read(group, located=True)
    return target_rows.selectExpr(
        *NAME_COLUMNS, *key_exprs, "tenant", "body", VECTOR, WRITTEN_AT
    )


def prepare_cdc_target(source: Snapshot) -> tuple[FolderStore, CollectionGroup]:
    """Create a target with all passages and a ``change_id`` column to track applied changes."""
    target = create_empty_target(source.spark)
    passages = source.table(PASSAGES).withColumn(
        "change_id", F.lit(None).cast("bigint")
    )
    return target, copy_to_new_collections(passages, target, PASSAGE_KEY)


def read_rows_including_new_collections(
    target: FolderStore, group: CollectionGroup
) -> DataFrame:
    """Read the rows of ``group`` and of any collections added to the target since."""
    target = reopen_store(target)
    collections = tuple(target.collections().values())
    return target.read(CollectionGroup(group.key, group.columns, collections))


def _prepare_partial_copies(
    spark: SparkSession, data_dir: str, *, with_auto_id: bool = False
) -> tuple[Snapshot, FolderStore, CollectionGroup]:
    """Return the source, a writable copy of the target's rows, and the collections in both."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    target_names = set(
        copy_to_new_collections(
            source.table(TARGET_PASSAGES), target, PASSAGE_KEY
        ).names
    )
    group = source.group_in(PASSAGES).where(lambda c: with_auto_id or not c.auto_id)
    return source, target, group.where(lambda c: c.name in target_names)


def _build_update_summary(
    stats_before: DataFrame,
    report: DataFrame,
    target: FolderStore,
    group: CollectionGroup,
) -> DataFrame:
    stats_after = contents(target, group.names).withColumnRenamed(
        "n_rows", "rows_after"
    )
    return (
        stats_before.selectExpr(*NAME_COLUMNS, "n_rows AS rows_before")
        .join(report, NAME_COLUMNS)
        .join(stats_after, NAME_COLUMNS)
    )

"""Repair inconsistencies that earlier runs left in a target. All jobs are idempotent."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, SOURCE_KEY_COLUMN
from vecferry.errors import PreflightError
from vecferry.groups import CollectionGroup, collect_collection_names
from vecferry.jobs.sync import build_edit_report, require_stable_keys
from vecferry.jobs.verify import require_matching_fingerprints
from vecferry.operators import edits
from vecferry.operators.reconcile import pair_reassigned_keys
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.sources.base import Source
from vecferry.sources.folder_store import FolderStore


@scratch_scope()
def remove_surplus_copies(
    source: Source, target: FolderStore, group: CollectionGroup
) -> DataFrame:
    """Delete duplicate rows introduced by reruns or retried batches.

    Keeps duplicates that also exist in the source, and one copy of each target-only row.
    """
    edit = edits.delete_excess_duplicates(
        source.read(group), *_read_for_comparison(target, group)
    )
    return build_edit_report(target.spark, target.edit(group, *edit))


@scratch_scope()
def repair(source: Source, target: FolderStore, group: CollectionGroup) -> DataFrame:
    """Reconcile the target collections with the source using the fewest deletes and inserts.

    Matching rows are left unchanged and keep their keys. Afterwards both sides are compared
    again, and ``VerificationError`` is raised if a difference remains.
    """
    edit = edits.compute_diff(source.read(group), *_read_for_comparison(target, group))
    counts = target.edit(group, *edit, new_keys={c.name for c in group if c.auto_id})
    require_matching_fingerprints(source, target, group.names)
    return build_edit_report(target.spark, counts)


@scratch_scope()
def restore_partitions(
    source: Source, target: FolderStore, group: CollectionGroup
) -> DataFrame:
    """Move rows from the target's default partition to their key's partition in the source.

    A row is not moved if its key is missing from the source or is in multiple source partitions.
    """
    require_stable_keys(group, target)
    edit = edits.move_misplaced_rows(
        source.read(group), target.read(group, located=True), group
    )
    return build_edit_report(target.spark, target.edit(group, *edit))


@scratch_scope()
def recover_key_map(
    source: Source, target: FolderStore, group: CollectionGroup
) -> DataFrame:
    """Build a key map for a target with externally assigned keys, so changes can be replayed.

    Rows are matched by content, so the target must equal the source (run ``repair`` if needed) and
    have unique keys. Identical rows may swap source keys, which does not affect change replay.
    """
    require_matching_fingerprints(source, target, group.names)
    key_pairs_df = pair_reassigned_keys(source.read(group), target.read(group), group)
    key_map_df = materialize(
        key_pairs_df.groupBy(*NAME_COLUMNS, F.col("new_id").alias(group.key)).agg(
            F.min("old_id").alias(SOURCE_KEY_COLUMN), F.count("*").alias("_n_rows")
        )
    )
    if ambiguous_names := collect_collection_names(key_map_df.where("_n_rows > 1")):
        raise PreflightError(
            f"{name} has several rows under one key" for name in ambiguous_names
        )
    mapped_df = target.read(group).join(key_map_df, group.row_key, "left")
    return build_edit_report(target.spark, target.edit(group, mapped_df, truncate=True))


def compact(target: FolderStore, group: CollectionGroup) -> DataFrame:
    """Rewrite collections in a single write, purging deleted rows to restore read performance.

    Useful after many edits or micro-batches. Values, assigned keys and key maps are preserved.
    """
    df = target.read(group, located=True)
    return build_edit_report(target.spark, target.edit(group, df, truncate=True))


def _read_for_comparison(
    target: FolderStore, group: CollectionGroup
) -> tuple[DataFrame, CollectionGroup]:
    """Return the target rows and a group indicating which collections have their keys compared.

    Collections with a key map are compared on source keys, or a repair could leave the map stale.
    """
    mapped_names = {c.name for c in group if c.auto_id and target.has_key_map(c.name)}
    definitions = (
        replace(c, auto_id=False) if c.name in mapped_names else c for c in group
    )
    return target.read_by_source_keys(group, mapped_names), replace(
        group, collections=tuple(definitions)
    )

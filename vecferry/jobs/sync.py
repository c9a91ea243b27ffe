"""Incrementally sync collections that already contain rows. Each job is safe to rerun."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA, Name
from vecferry.errors import PreflightError
from vecferry.functions.sql_text import literal, quoted
from vecferry.groups import (
    CollectionGroup,
    collect_by_collection,
    join_collection_values,
    collect_collection_names,
)
from vecferry.jobs.definitions import ensure_collections
from vecferry.operators import edits
from vecferry.operators.reconcile import union_sides, side_counts
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import empty_table, create_local_dataframe
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.sources.base import Source, Target
from vecferry.sources.folder_layout import ROW_ADDRESS_COLUMNS
from vecferry.sources.folder_store import EditCounts, FolderStore

log = logging.getLogger(__name__)

# Change log metadata columns, in addition to the row's own columns and ``change_id``.
CHANGE_LOG_COLUMNS = ("change_kind", "logged_at")

_UNMATCHED_DELETES_TABLE = "untranslated_changes"
_UNMATCHED_DELETES_SCHEMA = f"{NAMES_SCHEMA}, source_key string, change_id bigint"


def build_edit_report(
    spark: SparkSession, counts: Mapping[Name, EditCounts]
) -> DataFrame:
    """Log ``n_deleted`` and ``n_inserted`` per collection and return them as a DataFrame."""
    for name, count in counts.items():
        log.info("Deleted %d and inserted %d rows of %s", *count, name)
    records = ((*name, *count) for name, count in counts.items())
    return create_local_dataframe(
        spark, records, f"{NAMES_SCHEMA}, n_deleted bigint, n_inserted bigint"
    )


def require_stable_keys(group: CollectionGroup, target: Target) -> None:
    """Raise ``PreflightError`` if either store generates keys, as they cannot be join keys."""
    if auto_id_names := [
        c.name for c in group if c.auto_id or target.has_own_keys(c.name)
    ]:
        raise PreflightError(
            f"the keys of {name} differ between stores" for name in auto_id_names
        )


@scratch_scope()
def upsert(
    source: Source, target: FolderStore, group: CollectionGroup, time: str
) -> DataFrame:
    """Upsert the latest source row per key, by ``time``, replacing all target rows with that key.

    Target rows are overwritten even if they are newer. Target-only keys are kept.
    """
    require_stable_keys(group, target)
    edit = edits.upsert(
        source.read(group), target.read(group, located=True), group, time
    )
    return build_edit_report(target.spark, target.edit(group, *edit))


@scratch_scope()
def append_missing_keys(
    source: Source, target: Target, group: CollectionGroup
) -> DataFrame:
    """Append rows whose keys are missing from the target, to finish a copy with no checkpoint."""
    require_stable_keys(group, target)
    edit = edits.insert_missing_keys(source.read(group), target.read(group), group)
    counts = target.append(group, edit.inserts)
    return build_edit_report(
        target.spark, {name: EditCounts(0, n) for name, n in counts.items()}
    )


@scratch_scope()
def delete_vanished_keys(
    source: Source, target: FolderStore, group: CollectionGroup
) -> DataFrame:
    """Delete keys that no longer exist in the source, which appends and upserts do not detect."""
    require_stable_keys(group, target)
    edit = edits.delete_stale_keys(
        source.read(group), target.read(group, located=True), group
    )
    return build_edit_report(target.spark, target.edit(group, *edit))


def append_newer_rows(
    source: Source, target: Target, group: CollectionGroup, time: str
) -> DataFrame:
    """Append rows newer than their target collection's watermark (its maximum ``time``).

    Reports the watermark as ``old_mark``, along with ``rows_appended`` and ``left_behind``, the
    number of older rows whose keys are missing from the target. If there are any, run
    ``append_missing_keys`` as well.
    """
    require_stable_keys(group, target)
    target_df = target.read(group)
    time_type = group.columns[time]
    watermarks = _collect_value_by_collection(
        target_df.groupBy(NAME_COLUMNS).agg(F.max(time).cast("string")).dropna()
    )
    older_df, newer_df = _split_at_watermarks(
        source.read(group), group, time, watermarks
    )
    missing_counts = _collect_value_by_collection(
        union_sides(older_df, target_df)
        .groupBy(group.row_key)
        .agg(*side_counts())
        .where("n_target = 0")
        .groupBy(NAME_COLUMNS)
        .sum("n_source")
    )
    appended_counts = target.append(group, newer_df)
    for name, n_rows in missing_counts.items():
        log.warning(
            "%d older rows of %s are still missing from the target", n_rows, name
        )
    report_df = create_local_dataframe(
        target.spark,
        [
            (*n, watermarks.get(n), appended_counts[n], missing_counts.get(n, 0))
            for n in group.names
        ],
        f"{NAMES_SCHEMA}, old_mark string, rows_appended bigint, left_behind bigint",
    )
    return report_df.withColumn("old_mark", F.col("old_mark").cast(time_type))


@scratch_scope()
def apply_changes(
    changes: DataFrame, target: FolderStore, key: str, time: str
) -> DataFrame:
    """Apply a change log of inserts, upserts and deletes, using only the latest change per key.

    Each change is a full row with a ``change_id`` and a ``change_kind``. Out-of-order and
    duplicate deliveries do not affect the result. Collections with a ``change_id`` column use it
    to record which change produced each row.

    Changes identify rows by source key. If the target generates its own keys, rows are looked up
    in the key map, and each written row gets a new key and a key map entry. Deletes that match no
    row there are quarantined; see ``read_unmatched_deletes``. A collection with generated keys and
    no key map is rejected; use ``repair.recover_key_map`` to build one.
    """
    return apply_last_changes(
        materialize(edits.get_latest_changes(changes, key, time)), target, key
    )


def apply_last_changes(last: DataFrame, target: FolderStore, key: str) -> DataFrame:
    """Apply changes already deduplicated by key, creating any missing target collections."""
    names = collect_collection_names(last)
    rekeyed_names = set(
        filter(target.has_own_keys, target.collections().keys() & names)
    )
    if unmapped_names := sorted(
        name for name in rekeyed_names if not target.has_key_map(name)
    ):
        raise PreflightError(
            f"{name} has keys of its own and no key map" for name in unmapped_names
        )
    ensure_collections(
        target, CollectionGroup.modelled_on(last.drop(*CHANGE_LOG_COLUMNS), key, names)
    )
    counts = {}
    for group in target.groups(names):
        target_df = target.read_by_source_keys(group, rekeyed_names)
        inserts_df, deletes_df = edits.apply_latest_changes(last, target_df, group)
        if rekeyed_group := group.where(
            lambda collection: collection.name in rekeyed_names
        ):
            deletes_df = materialize(
                deletes_df.select(*group.row_key, *ROW_ADDRESS_COLUMNS)
            )
            _quarantine_unmatched_deletes(
                rekeyed_group.own_rows(last), deletes_df, target, group
            )
        counts |= target.edit(group, inserts_df, deletes_df, new_keys=rekeyed_names)
    return build_edit_report(target.spark, counts)


def read_unmatched_deletes(target: FolderStore) -> DataFrame:
    """Read the deletes whose ``source_key`` (stored as a string) matched no target row."""
    if not Folder(target.spark, target.uri).exists(_UNMATCHED_DELETES_TABLE):
        return empty_table(target.spark, _UNMATCHED_DELETES_SCHEMA)
    reader = target.spark.read.schema(_UNMATCHED_DELETES_SCHEMA)
    return reader.parquet(f"{target.uri}/{_UNMATCHED_DELETES_TABLE}").distinct()


def _quarantine_unmatched_deletes(
    changes: DataFrame,
    matched_df: DataFrame,
    target: FolderStore,
    group: CollectionGroup,
) -> None:
    (
        changes.where(F.col("change_kind") == edits.DELETE)
        .join(matched_df.select(group.row_key).distinct(), group.row_key, "left_anti")
        .selectExpr(
            *NAME_COLUMNS, f"string({quoted(group.key)}) AS source_key", "change_id"
        )
        .write.parquet(f"{target.uri}/{_UNMATCHED_DELETES_TABLE}", mode="append")
    )


def _split_at_watermarks(
    df: DataFrame, group: CollectionGroup, time: str, watermarks: Mapping[Name, str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those up to their collection's watermark and those after it or with none."""
    time_type = group.columns[time]
    is_newer = f"(_mark IS NULL OR {quoted(time)} > CAST(_mark AS {time_type}))"
    if watermarks and len(watermarks) == len(group):
        # As a constant, the minimum watermark is pushed down so the scan can skip files of old rows.
        watermark_literals = ", ".join(map(literal, watermarks.values()))
        is_newer += f" AND {quoted(time)} > array_min(CAST(array({watermark_literals}) AS array<{time_type}>))"
    joined_df = join_collection_values(
        df,
        {name: (watermark,) for name, watermark in watermarks.items()},
        "_mark string",
    )
    older_df = joined_df.where(f"({is_newer}) IS NOT TRUE")
    newer_df = joined_df.where(is_newer)
    return older_df.drop("_mark"), newer_df.drop("_mark")


def _collect_value_by_collection(metrics_df: DataFrame) -> dict:
    return {name: row[-1] for name, row in collect_by_collection(metrics_df).items()}

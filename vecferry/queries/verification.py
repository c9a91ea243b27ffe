"""Source-to-target reconciliation checks, from row counts to search results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vecferry.catalog import NAME_COLUMNS, PLACEMENT_COLUMNS, Collection
from vecferry.groups import CollectionGroup
from vecferry.jobs import verify
from vecferry.operators import fidelity, keys, reconcile, search
from vecferry.queries.rehearsal import (
    CHANGES,
    PASSAGE_KEY,
    PASSAGES,
    TARGET_PASSAGES,
    VECTOR,
    source_snapshot,
    target_snapshot,
    value_columns,
)
from vecferry.runtime.scratch import create_scratch_folder
from vecferry.sources import Snapshot


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts per collection, and count mismatched partitions."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    return reconcile.compare_counts(
        source.union_over(lambda df, _: df.select(PLACEMENT_COLUMNS)),
        target.table(TARGET_PASSAGES).select(PLACEMENT_COLUMNS),
        source.collections(),
        target.collections(),
    )


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each copied collection matches its source by comparing fingerprints."""
    source, target, group = _load_copied_collections(spark, data_dir)
    return verify.verify_fingerprints(source, target, group.names)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that are missing, extra, duplicated or changed in the target."""
    source, target, group = _load_copied_collections(spark, data_dir)
    mismatched_rows = reconcile.differing_rows(
        source.read(group), target.read(group), group
    )
    return mismatched_rows.select(
        *group.row_key, *value_columns(group), "n_source", "n_target"
    )


def reconcile_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are missing, extra, changed or duplicated in the target."""
    source, target, group = _load_copied_collections(spark, data_dir, _has_stable_keys)
    return reconcile.differing_keys(source.read(group), target.read(group), group)


def find_missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key ranges missing from the target, to reveal lost batches and interrupted copies."""
    source, target, group = _load_copied_collections(spark, data_dir, _has_stable_keys)
    return reconcile.missing_key_ranges(
        source.read(group), target.read(group), group.key
    )


def map_reassigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source keys to target-generated keys, so that references to the rows can be updated."""
    source, target, group = _load_copied_collections(
        spark, data_dir, lambda collection: collection.auto_id
    )
    return reconcile.pair_reassigned_keys(source.read(group), target.read(group), group)


def translate_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the target key for each logged change to a collection with auto-generated keys."""
    source, target, group = _load_copied_collections(
        spark, data_dir, lambda collection: collection.auto_id
    )
    key_mapping = reconcile.pair_reassigned_keys(
        source.read(group), target.read(group), group
    )
    changes = group.own_rows(source.table(CHANGES))
    return keys.translate_keys(changes, key_mapping, group.key).selectExpr(
        *NAME_COLUMNS,
        "change_id",
        "change_kind",
        f"{group.key} AS old_id",
        "new_id",
        "status",
    )


def check_vector_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many copied vectors differ from the source, and by how much."""
    source, target, group = _load_copied_collections(spark, data_dir, _has_stable_keys)
    return fidelity.vector_drift(source.read(group), target.read(group), group, VECTOR)


def check_search_parity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compare the ``k`` nearest passages for each saved search between source and target."""
    read_table = source_snapshot(spark, data_dir).table
    return search.search_parity(
        read_table(PASSAGES),
        read_table(TARGET_PASSAGES),
        read_table("search_probes"),
        PASSAGE_KEY,
        VECTOR,
        k,
    )


def sample_verify_copy(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate each copied collection's mismatch rate from a sample of its keys."""
    source, target, group = _load_copied_collections(spark, data_dir, _has_stable_keys)
    return verify.verify_sample(
        source, target, group, create_scratch_folder(spark, "verdicts"), fraction
    )


def _has_stable_keys(collection: Collection) -> bool:
    return not collection.auto_id


def _load_copied_collections(
    spark: SparkSession,
    data_dir: str,
    predicate: Callable[[Collection], bool] = lambda _: True,
) -> tuple[Snapshot, Snapshot, CollectionGroup]:
    """Return both stores and their common passage collections that satisfy ``predicate``."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    target_collections = target.collections()
    return (
        source,
        target,
        source.group_in(PASSAGES).where(
            lambda c: c.name in target_collections and predicate(c)
        ),
    )

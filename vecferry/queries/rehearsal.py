"""Helpers that set up stores for the built-in queries and read back their results."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, Name
from vecferry.functions.vectors import abs_sum
from vecferry.groups import (
    CollectionGroup,
    get_data_column_types,
    collect_collection_names,
)
from vecferry.jobs.definitions import ensure_collections
from vecferry.operators.summaries import fill_missing_collections
from vecferry.runtime.scratch import create_scratch_folder
from vecferry.sources import FolderStore, Snapshot

# The snapshot's passage tables, and the columns shared by its row tables.
PASSAGES = "passages"
TARGET_PASSAGES = "target_passages"
CHANGES = "passage_changes"
PASSAGE_KEY = "passage_id"
VECTOR = "embedding"
WRITTEN_AT = "written_at"


def source_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return Snapshot(spark, data_dir)


def target_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return Snapshot(spark, data_dir, "target", row_table=TARGET_PASSAGES)


def create_empty_target(spark: SparkSession) -> FolderStore:
    return FolderStore(spark, create_scratch_folder(spark, "target"))


def create_writable_target(
    spark: SparkSession, data_dir: str, *, with_rows: bool = True
) -> FolderStore:
    """Create a writable copy of the snapshot's target store."""
    snapshot = target_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    target.create_databases(snapshot.databases())
    collections = snapshot.collections()
    if not with_rows:
        ensure_collections(target, collections.values())
        return target

    # Manually defined schemas may not match the data, so use the data's own column types.
    df = snapshot.table(TARGET_PASSAGES)
    populated_collections = {
        name: replace(collections[name], columns=get_data_column_types(df))
        for name in collect_collection_names(df)
        if name in collections
    }
    ensure_collections(target, (collections | populated_collections).values())
    for group in target.groups(populated_collections):
        target.append(group, df)
    return target


def reopen_store(target: FolderStore) -> FolderStore:
    """Reopen the store with only its persisted state, as a new session would."""
    return FolderStore(target.spark, target.uri)


def vector_checksum() -> Column:
    """Return an aggregate summing the absolute values of finite vector elements (0 if none)."""
    return F.zeroifnull(F.sum(abs_sum(VECTOR))).alias("abs_sum")


def contents(target: FolderStore, names: Iterable[Name] | None = None) -> DataFrame:
    """Compute ``n_rows``, ``n_keys``, ``abs_sum`` and ``newest`` per collection from storage."""
    target = reopen_store(target)
    names = list(target.collections() if names is None else names)

    def select_stats_columns(df: DataFrame, group: CollectionGroup) -> DataFrame:
        return df.select(
            *NAME_COLUMNS,
            F.col(group.key).cast("string").alias("key"),
            _column_or_null(group, VECTOR, "array<float>"),
            _column_or_null(group, WRITTEN_AT, "timestamp_ntz"),
        )

    stats = target.union_over(select_stats_columns, names).groupBy(NAME_COLUMNS)
    stats = stats.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("key").alias("n_keys"),
        vector_checksum(),
        F.max(WRITTEN_AT).alias("newest"),
    )
    return fill_missing_collections(names, stats)


def definition_sizes(target: FolderStore) -> DataFrame:
    """Compute ``n_fields``, ``n_aliases`` and ``n_indexes`` per collection from storage."""
    return target.definitions_table().selectExpr(
        *NAME_COLUMNS,
        "bigint(size(field_defs)) AS n_fields",
        "bigint(size(alias_names)) AS n_aliases",
        "bigint(size(index_defs)) AS n_indexes",
    )


def value_columns(group: CollectionGroup) -> list[str]:
    """Return the group's non-key columns, ordered as in the snapshot's row tables."""
    non_key_columns = (column for column in group.columns if column != group.key)
    return sorted(non_key_columns, key=lambda column: column == WRITTEN_AT)


def sorted_entries(column: str) -> Column:
    """Convert a map to an array of entries sorted by key, so that results can be compared."""
    return F.sort_array(F.map_entries(column)).alias(column)


def _column_or_null(group: CollectionGroup, column: str, data_type: str) -> Column:
    has_matching_column = group.columns.get(column) == data_type
    return (
        F.col(column)
        if has_matching_column
        else F.lit(None).cast(data_type).alias(column)
    )

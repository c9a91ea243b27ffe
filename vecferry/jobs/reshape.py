"""Copy jobs that transform rows by changing the schema, reassigning keys or deduplicating.

Each job takes a DataFrame with the placement columns, as returned by a store's ``read``, and
creates the target collections from the output schema. If the source definitions are passed as
``originals``, it preserves settings, dimensions, partitions, aliases and the indexes of all
remaining fields. Each job returns the group that it populated.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import (
    DYNAMIC_COLUMN,
    NAME_COLUMNS,
    SOURCE_KEY_COLUMN,
    Collection,
    Name,
)
from vecferry.groups import (
    CollectionGroup,
    get_data_column_types,
    collect_collection_names,
)
from vecferry.jobs.definitions import create_new_collections
from vecferry.operators import dynamic_fields, keys
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.sources.base import Target
from vecferry.sources.folder_store import FolderStore


def copy_to_new_collections(
    rows: DataFrame, target: Target, key: str, originals: Iterable[Collection] = ()
) -> CollectionGroup:
    """Copy rows unchanged into new collections, one per distinct (database, collection) pair."""
    group = _create_target_collections(
        rows, target, key, collect_collection_names(rows), originals
    )
    target.append(group, rows)
    return group


@scratch_scope()
def copy_with_dense_keys(
    rows: DataFrame,
    target: FolderStore,
    key: str,
    order_by: Sequence[str],
    key_map_dir: str,
    originals: Iterable[Collection] = (),
) -> CollectionGroup:
    """Copy rows with sequential keys starting at 1 in each collection, ordered by ``order_by``.

    The map from ``old_id`` to ``new_id`` is written to ``key_map_dir``, which must not exist.
    """
    rekeyed_df = keys.with_dense_keys(rows, key, order_by)
    group = _create_target_collections(
        rekeyed_df.drop("old_id"),
        target,
        key,
        collect_collection_names(rows),
        originals,
    )
    if get_data_column_types(rows)[key] == group.columns[key]:
        target.edit(
            group,
            rekeyed_df.withColumnRenamed("old_id", SOURCE_KEY_COLUMN),
            clustered=True,
        )
        key_map_df = target.key_map(group)
    else:
        # The stored schema cannot hold a source key whose type differs from the new key's.
        rekeyed_df = materialize(rekeyed_df)
        target.edit(group, rekeyed_df, clustered=True)
        key_map_df = rekeyed_df.select(
            *NAME_COLUMNS, "old_id", F.col(key).alias("new_id")
        )
    key_map_df.write.parquet(key_map_dir)
    return group


def copy_packed(
    rows: DataFrame,
    target: Target,
    key: str,
    columns: Sequence[str],
    quarantine_dir: str,
    originals: Iterable[Collection] = (),
) -> CollectionGroup:
    """Copy into collections that store ``columns`` as dynamic fields instead of declaring them.

    Existing dynamic values that are not JSON objects cannot be migrated. They are written with
    their keys to ``quarantine_dir``, which must not exist.
    """
    packed_df = dynamic_fields.pack_columns(rows, columns)
    dynamic_definitions = (
        replace(original, enable_dynamic=True) for original in originals
    )
    group = _create_target_collections(
        packed_df, target, key, collect_collection_names(rows), dynamic_definitions
    )
    dynamic_fields.find_malformed_rows(rows).select(
        *NAME_COLUMNS, key, DYNAMIC_COLUMN
    ).write.parquet(quarantine_dir)
    target.append(group, packed_df)
    return group


def copy_promoted(
    rows: DataFrame,
    target: Target,
    key: str,
    fields: Mapping[str, str],
    originals: Iterable[Collection] = (),
) -> CollectionGroup:
    """Copy into collections that declare the dynamic ``fields`` (name to type) as columns."""
    return copy_to_new_collections(
        dynamic_fields.promote_fields(rows, fields), target, key, originals
    )


def merge_latest(
    rows: DataFrame,
    target: Target,
    key: str,
    time: str,
    target_db: str,
    originals: Iterable[Collection] = (),
) -> CollectionGroup:
    """Merge collections with the same name into ``target_db``, keeping the latest row per key.

    Adds ``source_db`` (the row's source database) and ``n_candidates`` (the row count for its key).
    Each collection uses the first definition with its name in ``originals``, without aliases,
    which could conflict.
    """
    names = sorted(
        {
            Name(target_db, name.collection_name)
            for name in collect_collection_names(rows)
        }
    )
    latest_df = keys.latest_across_databases(rows, key, time)
    latest_df = latest_df.withColumns(
        {"source_db": F.col("db_name"), "db_name": F.lit(target_db)}
    )
    target_definitions = [
        replace(original, db_name=target_db, alias_names=()) for original in originals
    ]
    group = _create_target_collections(
        latest_df, target, key, names, reversed(target_definitions)
    )
    target.append(group, latest_df)
    return group


def _create_target_collections(
    rows: DataFrame,
    target: Target,
    key: str,
    names: list[Name],
    originals: Iterable[Collection],
) -> CollectionGroup:
    inferred_group = CollectionGroup.modelled_on(rows, key, names)
    originals_by_name = {original.name: original for original in originals}
    definitions = (
        (
            originals_by_name[c.name].with_fields_of(c)
            if c.name in originals_by_name
            else c
        )
        for c in inferred_group
    )
    group = replace(inferred_group, collections=tuple(definitions))
    create_new_collections(target, group)
    return group

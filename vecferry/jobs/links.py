"""Migrate related collections, remapping foreign keys when the target assigns new primary keys."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA, Name
from vecferry.errors import PreflightError
from vecferry.functions.sql_text import quoted
from vecferry.jobs.definitions import create_definitions
from vecferry.plans.moves import Move, RelocatedSource, plan_moves
from vecferry.plans.preflight import preflight
from vecferry.plans.selection import WILDCARD, Selection
from vecferry.runtime.frames import create_local_dataframe, union_or_empty
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.sources import FolderStore, Source

_BROKEN_REFERENCES_SCHEMA = (
    f"{NAMES_SCHEMA}, source_key string, link string, old_value string, reason string"
)


class ForeignKey(NamedTuple):
    """A column of one collection that references the primary key of another."""

    collection: Name
    column: str
    refers_to: Name


@scratch_scope()
def migrate_linked(
    source: Source,
    target: FolderStore,
    links: Sequence[ForeignKey],
    broken_links_dir: str,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    auto_id: Iterable[Name] = (),
) -> DataFrame:
    """Migrate the selected collections, remapping foreign keys to preserve referential integrity.

    Collections get new keys if their definition requires it or they are listed in ``auto_id``.
    They are copied before the collections that reference them, so dependencies must be acyclic.
    A foreign key that matches zero or multiple rows is set to null; its old value is written to
    ``broken_links_dir``, which must not exist. Returns ``rows_copied`` per collection.
    """
    requested_auto_id = set(auto_id)
    moves = [
        _as_auto_id(m) if m.name in requested_auto_id else m
        for m in plan_moves(source, include, skip)
    ]
    auto_id_names = {move.name for move in moves if move.definition.auto_id}
    _validate_foreign_keys(links, moves)
    links = [fk for fk in links if fk.refers_to in auto_id_names]
    copy_order = _sort_by_dependency(links, moves)
    create_definitions(preflight(moves, source, target), target)

    planned_source, key_maps, counts, broken_reference_dfs = (
        RelocatedSource(source, moves),
        {},
        {},
        [],
    )
    for name in copy_order:
        group = target.group([name])
        df = source_df = planned_source.read(group)
        foreign_keys = [fk for fk in links if fk.collection == name]
        for fk in foreign_keys:
            key_map_df = key_maps[fk.refers_to]
            broken_reference_dfs.append(
                _find_broken_references(
                    _join_key_map(source_df, fk, key_map_df), fk, group.key
                )
            )
            df = _join_key_map(df, fk, key_map_df).withColumn(
                fk.column, F.col("_new_key")
            )
            df = df.drop(*key_map_df.columns)
        # A join may shuffle the rows, which matters only when writing to multiple partitions.
        preserves_clustering = (
            not foreign_keys or group.collections[0].num_partitions == 1
        )
        clustered = planned_source.is_clustered(group) and preserves_clustering
        counts |= target.append(group, df, new_keys=auto_id_names, clustered=clustered)
        if any(fk.refers_to == name for fk in links):
            key_maps[name] = _deduplicate_key_map(target.key_map(group))
    union_or_empty(
        target.spark, broken_reference_dfs, _BROKEN_REFERENCES_SCHEMA
    ).write.parquet(broken_links_dir)
    records = ((*name, n_rows) for name, n_rows in counts.items())
    return create_local_dataframe(
        target.spark, records, f"{NAMES_SCHEMA}, rows_copied bigint"
    )


def _as_auto_id(move: Move) -> Move:
    *sources, definition = (
        replace(c, auto_id=True) for c in (*move.sources, move.definition)
    )
    return replace(move, sources=tuple(sources), definition=definition)


def _validate_foreign_keys(links: Sequence[ForeignKey], moves: list[Move]) -> None:
    definitions = {move.name: move.definition for move in moves}
    errors = []
    for child, column, parent in links:
        if child not in definitions or parent not in definitions:
            errors.append(f"the link from {child} to {parent} leaves the selection")
            continue
        if (
            definitions[child].columns.get(column)
            != definitions[parent].columns[definitions[parent].key]
        ):
            errors.append(
                f"{child} has no column {column} that can hold keys of {parent}"
            )
    if errors:
        raise PreflightError(errors)


def _sort_by_dependency(links: Sequence[ForeignKey], moves: list[Move]) -> list[Name]:
    sorter = TopologicalSorter({move.name: () for move in moves})
    for fk in links:
        sorter.add(fk.collection, fk.refers_to)
    try:
        return list(sorter.static_order())
    except CycleError as exc:
        cycle = " -> ".join(map(str, exc.args[1]))
        raise PreflightError([f"the links run in a circle: {cycle}"]) from exc


def _deduplicate_key_map(key_map_df: DataFrame) -> DataFrame:
    """Return one row per old key to avoid join fan-out and skew. Ambiguous keys map to null."""
    unique_new_key = F.when(F.count("*") == 1, F.min("new_id")).alias("_new_key")
    return materialize(
        key_map_df.groupBy(F.col("old_id").alias("_old_key")).agg(unique_new_key)
    )


def _join_key_map(df: DataFrame, fk: ForeignKey, key_map_df: DataFrame) -> DataFrame:
    return df.join(key_map_df, F.expr(f"{quoted(fk.column)} = _old_key"), "left")


def _find_broken_references(
    joined_df: DataFrame, fk: ForeignKey, key: str
) -> DataFrame:
    fk_value = F.col(quoted(fk.column))
    return joined_df.where(fk_value.isNotNull() & F.isnull("_new_key")).select(
        *NAME_COLUMNS,
        F.col(quoted(key)).cast("string").alias("source_key"),
        F.lit(fk.column).alias("link"),
        fk_value.cast("string").alias("old_value"),
        F.when(F.isnull("_old_key"), "unknown").otherwise("ambiguous").alias("reason"),
    )

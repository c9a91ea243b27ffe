"""Create databases, empty collections and index definitions on a target."""

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import replace

from vecferry.catalog import DEFAULT_DB, Collection, Index, Name
from vecferry.errors import PreflightError
from vecferry.groups import CollectionGroup
from vecferry.plans.moves import Move, plan_moves
from vecferry.plans.preflight import Action, Step, missing_databases, preflight
from vecferry.plans.selection import WILDCARD, Selection
from vecferry.sources.base import MarkersByCollection, Source, Target

log = logging.getLogger(__name__)


def create_databases(moves: Iterable[Move], target: Target) -> list[str]:
    """Create missing databases for ``moves`` and return their names. Existing ones are unchanged."""
    missing = missing_databases(moves, target)
    target.create_databases(missing)
    for db_name in missing:
        log.info("Created database %s", db_name)
    return list(missing)


def create_definitions(
    steps: list[Step],
    target: Target,
    *,
    skip_index: bool = False,
    marks: MarkersByCollection | None = None,
) -> None:
    """Create the databases and collections for ``steps``, first dropping collections being replaced."""
    moves = [step.move for step in steps if step.action.defines]
    definitions = [move.definition for move in moves]
    if skip_index:
        definitions = [replace(definition, index_defs=()) for definition in definitions]
    create_databases(moves, target)
    target.drop_collections(
        [step.name for step in steps if step.action is Action.REPLACE]
    )
    target.create_collections(definitions, marks)
    for move in moves:
        log.info("Created collection %s", move.name)


def replicate_definitions(
    source: Source,
    target: Target,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    target_db: str | None = None,
    skip_index: bool = False,
) -> list[Name]:
    """Create an empty copy of each selected collection and return the target names."""
    steps = preflight(plan_moves(source, include, skip, target_db), source, target)
    create_definitions(steps, target, skip_index=skip_index)
    return [step.name for step in steps]


def ensure_collections(
    target: Target, collections: Iterable[Collection], source: Source | None = None
) -> None:
    """Create the collections and their databases if they do not exist in the target.

    New databases inherit their properties from ``source``, if provided.
    """
    existing = target.collections()
    missing = [
        collection for collection in collections if collection.name not in existing
    ]
    missing_dbs = {collection.db_name for collection in missing} - {
        DEFAULT_DB,
        *target.databases(),
    }
    source_db_props = source.databases() if source else {}
    target.create_databases(
        {db_name: source_db_props.get(db_name, {}) for db_name in sorted(missing_dbs)}
    )
    target.create_collections(missing)


def create_new_collections(
    target: Target, group: CollectionGroup, source: Source | None = None
) -> None:
    """Create the group's collections, or raise ``PreflightError`` on any name conflict."""
    name_counts = Counter([*target.collections(), *group.names])
    if conflicts := sorted(name for name, count in name_counts.items() if count > 1):
        raise PreflightError(f"{name} exists in the target" for name in conflicts)
    ensure_collections(target, group, source)


def find_missing_indexes(
    source_collection: Collection, target_collection: Collection
) -> list[Index]:
    """Return the source indexes that match no target index by name or by field."""
    index_names = {index.index_name for index in target_collection.index_defs}
    indexed_fields = {index.field_name for index in target_collection.index_defs}
    return [
        index
        for index in source_collection.index_defs
        if index.index_name not in index_names
        and index.field_name not in indexed_fields
    ]


def add_missing_indexes(source: Source, target: Target) -> dict[Name, list[Index]]:
    """Add and return the missing indexes for collections that exist in both stores.

    Indexes on fields that the target collection does not declare are skipped.
    """
    source_collections = source.collections()
    added_indexes = {}
    for name, target_collection in target.collections().items():
        if name in source_collections:
            target_fields = {field.field_name for field in target_collection.field_defs}
            missing_indexes = find_missing_indexes(
                source_collections[name], target_collection
            )
            added_indexes[name] = [
                index for index in missing_indexes if index.field_name in target_fields
            ]
    target.add_indexes(added_indexes)
    log.info("Added %d index definitions", sum(map(len, added_indexes.values())))
    return added_indexes

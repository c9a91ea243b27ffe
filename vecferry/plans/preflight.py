"""Validate planned moves against the target, collecting all problems before the first write."""

import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum
from typing import Literal, get_args

from vecferry.catalog import DEFAULT_DB, Name, Properties
from vecferry.errors import PreflightError
from vecferry.plans.moves import Move
from vecferry.sources.base import Source, Target

log = logging.getLogger(__name__)

IfExists = Literal["fail", "replace", "resume"]


class Action(str, Enum):
    """The action to take for a target collection. The value is the status the run reports."""

    CREATE = "created"
    REPLACE = "replaced"
    APPEND = "appended"
    RESUME = "resumed"
    DONE_BEFORE = "done_before"
    MISMATCH = "mismatch"

    @property
    def defines(self) -> bool:
        return self in (Action.CREATE, Action.REPLACE)

    @property
    def copies(self) -> bool:
        return self not in (Action.DONE_BEFORE, Action.MISMATCH)


@dataclass(frozen=True)
class Step:
    """A move that passed preflight. ``origin`` identifies it when a later run resumes."""

    move: Move
    action: Action
    origin: str

    @property
    def name(self) -> Name:
        return self.move.name


def preflight(
    moves: list[Move],
    source: Source,
    target: Target,
    *,
    skip_schema: bool = False,
    if_exists: IfExists = "fail",
    merge: bool = False,
    strict: bool = True,
    extent: str = "",
) -> list[Step]:
    """Choose an action for each move, or raise ``PreflightError`` listing every problem.

    ``extent`` describes which rows a run copies and how they are chunked; a run can only be
    resumed with the same extent. See ``migrate`` for the other options.
    """
    if if_exists not in get_args(IfExists):
        raise ValueError(
            f"if_exists must be one of {get_args(IfExists)}, not {if_exists!r}"
        )
    existing = target.collections()
    source_identities = {
        source.identity(s.name) for move in moves for s in move.sources
    }
    steps, problems = [], []
    for move in moves:
        source_names = ", ".join(str(s.name) for s in move.sources)
        origin = f"{source_names} of {source.uri}: {extent}"
        exists = move.name in existing
        action = _choose_action(move, target, origin, exists, skip_schema, if_exists)

        if target.identity(move.name) in source_identities:
            problems.append(f"{move.name} would be copied onto itself")
        elif action is None:
            problems.append(
                f"{move.name} {'exists in' if exists else 'is not in'} the target"
            )
        elif len(move.sources) > 1 and not merge:
            problems.append(f"{source_names} would all become {move.name}")
        elif not move.fits(None if action.defines else existing[move.name]):
            mismatch = f"the fields of {source_names} do not fit {move.name}"
            _reject_or_warn(mismatch, problems, strict)
            action = Action.MISMATCH
        if action is not None:
            steps.append(Step(move, action, origin))

    conflicts = _find_conflicting_aliases(steps, target)
    for alias in sorted(conflicts):
        _reject_or_warn(
            f"alias {alias} is claimed by several collections", problems, strict
        )
    if problems:
        raise PreflightError(problems)
    return [_without_aliases(step, conflicts) for step in steps]


def missing_databases(moves: Iterable[Move], target: Source) -> dict[str, Properties]:
    """Return the databases that must be created on the target, mapped to their properties."""
    existing = {DEFAULT_DB, *target.databases()}
    return {
        move.name.db_name: move.db_props
        for move in moves
        if move.name.db_name not in existing
    }


def _choose_action(
    move: Move,
    target: Target,
    origin: str,
    exists: bool,
    skip_schema: bool,
    if_exists: IfExists,
) -> Action | None:
    """Return the move's action, or None if an existing or missing target collection blocks it."""
    if not exists:
        return None if skip_schema else Action.CREATE
    if if_exists == "resume":
        checkpoint = target.marks(move.name)
        if checkpoint.get("origin") == origin:
            return Action.DONE_BEFORE if checkpoint["complete"] else Action.RESUME
        if not checkpoint.get("complete", True):
            # A different run left a partial write, so appending could duplicate rows.
            return None
    if skip_schema:
        return Action.APPEND
    return Action.REPLACE if if_exists == "replace" else None


def _reject_or_warn(problem: str, problems: list[str], strict: bool) -> None:
    if strict:
        problems.append(problem)
    else:
        log.warning("Left out: %s", problem)


def _find_conflicting_aliases(steps: list[Step], target: Target) -> set[Name]:
    """Find the name conflicts that this run would introduce in a target database.

    Collections and aliases share a namespace. Conflicts that already exist within a single
    source or target database are ignored, since this run does not cause them.
    """
    created = {step.name: step.move for step in steps if step.action.defines}
    owners = [(move.definition, move.sources[0].db_name) for move in created.values()]
    owners += [
        (c, None) for name, c in target.collections().items() if name not in created
    ]
    source_dbs_by_name = defaultdict(set)
    for collection, source_db in owners:
        for identifier in (collection.collection_name, *collection.alias_names):
            source_dbs_by_name[Name(collection.db_name, identifier)].add(source_db)
    return {
        identifier for identifier, dbs in source_dbs_by_name.items() if len(dbs) > 1
    }


def _without_aliases(step: Step, conflicts: set[Name]) -> Step:
    definition = step.move.definition
    aliases = (
        a
        for a in definition.alias_names
        if Name(definition.db_name, a) not in conflicts
    )
    definition = replace(definition, alias_names=tuple(aliases))
    return replace(step, move=replace(step.move, definition=definition))

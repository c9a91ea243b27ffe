"""The migration job: select collections, validate, create definitions, copy rows and report."""

import itertools
import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vecferry.catalog import SOURCE_KEY_COLUMN, Name
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup
from vecferry.jobs.definitions import create_definitions
from vecferry.plans.moves import Redefinition, RelocatedSource, plan_moves
from vecferry.plans.preflight import Action, IfExists, Step, preflight
from vecferry.plans.selection import WILDCARD, Selection
from vecferry.runtime.frames import create_local_dataframe
from vecferry.runtime.threads import DEFAULT_PARALLEL_JOBS, map_concurrently
from vecferry.sources.base import MarkersByCollection, Source, Target

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    db_name string, collection_name string, source_dbs array<string>, status string,
    rows_copied bigint, finished_in int, progress_no bigint, n_collections bigint
"""


def migrate(
    source: Source,
    target: Target,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    target_db: str | None = None,
    redefine: Redefinition | None = None,
    batch_size: int | None = None,
    skip_schema: bool = False,
    skip_index: bool = False,
    if_exists: IfExists = "fail",
    merge: bool = False,
    strict: bool = True,
    keep_keys: bool = False,
    partitions: Sequence[str] | None = None,
    dry_run: bool = False,
    portions: int = 1,
    shuffle: bool = True,
    collections_per_job: int | None = None,
    parallel_jobs: int = DEFAULT_PARALLEL_JOBS,
) -> DataFrame:
    """Copy the definitions and rows of the selected collections from ``source`` to ``target``.

    Nothing is written unless the whole plan passes preflight, and all definitions exist before
    any rows are copied. Rows are not validated or transformed. Collections with the same columns
    share one scan and one write. The first failure stops the run.

    Args:
        include, skip: the collections to include and exclude; see ``plans.selection``.
        target_db: write all collections to this database instead of their original ones.
        redefine: overrides the names, settings, buckets or indexes of each target collection.
        batch_size: maximum rows per server request (1000 by default) or per file.
        skip_schema: create nothing, and append to existing collections with the same fields.
        skip_index: omit index definitions.
        if_exists: how to handle an existing target collection: ``"fail"``; ``"replace"``, which
            drops it first; or ``"resume"``, which accepts collections from an interrupted run of
            the same migration and copies only the remaining data.
        merge: allow collections with the same name to be merged in ``target_db``.
        strict: if false, skip collections with incompatible schemas and conflicting aliases with
            a warning instead of failing the run.
        keep_keys: preserve the keys of ``auto_id`` collections instead of assigning new ones.
        partitions: copy only the rows of these named partitions.
        dry_run: stop after preflight and report what the run would do.
        portions: copy the source files in this many steps. Only one step's rows are shuffled at
            a time or lost on interruption. The files must not change until the run is complete.
        shuffle: if false, write rows as they are read, even if the source is not clustered.
            This avoids network transfer, but each task writes a file per partition.
        collections_per_job: lower values lose less work on interruption, but scan a shared table
            more often.
        parallel_jobs: number of Spark jobs to run concurrently.

    Returns:
        One row per target collection, with its ``status`` (see ``plans.preflight.Action``), the
        ``rows_copied`` by this run and the number of the run that completed it (``finished_in``).
    """
    _require_positive(
        batch_size=batch_size,
        portions=portions,
        collections_per_job=collections_per_job,
        parallel_jobs=parallel_jobs,
    )
    source_portions = source.in_batches(batch_size).in_portions(portions)
    steps = preflight(
        plan_moves(source, include, skip, target_db, redefine),
        source,
        target,
        skip_schema=skip_schema,
        if_exists=if_exists,
        merge=merge,
        strict=strict,
        extent=f"{'all rows' if partitions is None else sorted(partitions)} in {portions} portions",
    )
    moves = [step.move for step in steps if step.action.copies]
    planned_source = RelocatedSource(source, moves, partitions)
    progress = _MigrationProgress(target, steps, portions)
    if dry_run:
        return progress.report(copied={})
    if not skip_schema:
        create_definitions(
            steps, target, skip_index=skip_index, marks=progress.marks_after(0)
        )

    auto_id_names = {
        move.name for move in moves if move.definition.auto_id and not keep_keys
    }
    progress_counter = itertools.count(1)

    def copy_group(group: CollectionGroup) -> Counter[Name]:
        totals = Counter()
        for portion_no, source_portion in enumerate(source_portions, start=1):
            pending_group = progress.lacking(portion_no, group)
            df = RelocatedSource(source_portion, moves, partitions).read(pending_group)
            if keep_keys:
                df = df.selectExpr("*", f"{quoted(group.key)} AS {SOURCE_KEY_COLUMN}")
            counts = target.append(
                pending_group,
                df,
                new_keys=auto_id_names,
                batch_size=batch_size,
                marks=progress.marks_after(portion_no),
                clustered=not shuffle or planned_source.is_clustered(group),
            )
            totals.update(counts)
        for name, n_rows in totals.items():
            log.info(
                "[%d/%d] Copied %d rows to %s",
                next(progress_counter),
                len(moves),
                n_rows,
                name,
            )
        return totals

    jobs = [
        job
        for group in target.groups(planned_source.collections())
        for job in group.chunks(
            collections_per_job or _collections_per_job(planned_source, target, group)
        )
    ]
    results = map_concurrently(target.spark, copy_group, jobs, parallel_jobs)
    rows_copied = {
        name: n_rows for totals in results for name, n_rows in totals.items()
    }
    log.info(
        "Migrated %d collections with %d rows",
        len(rows_copied),
        sum(rows_copied.values()),
    )
    return progress.report(rows_copied)


class _MigrationProgress:
    """Track the progress of earlier runs and build the progress markers for the current run.

    A store commits markers atomically with the rows, so the two are always consistent.
    """

    def __init__(self, target: Target, steps: list[Step], n_portions: int):
        self._spark = target.spark
        self._steps = steps
        self._n_portions = n_portions
        started_names = (
            s.name for s in steps if s.action in (Action.RESUME, Action.DONE_BEFORE)
        )
        markers = {name: target.marks(name) for name in started_names}
        self._portions_done = {
            name: marker["portions_done"] for name, marker in markers.items()
        }
        self._finished_in = {
            n: marker["run_no"] for n, marker in markers.items() if marker["complete"]
        }
        self._run_no = 1 + max(
            (marker["run_no"] for marker in markers.values()), default=0
        )

    def lacking(self, portion_no: int, group: CollectionGroup) -> CollectionGroup:
        return group.where(lambda c: self._portions_done.get(c.name, 0) < portion_no)

    def marks_after(self, portion_no: int) -> MarkersByCollection:
        is_complete = portion_no == self._n_portions
        state = {
            "run_no": self._run_no,
            "portions_done": portion_no,
            "complete": is_complete,
        }
        return {step.name: {"origin": step.origin, **state} for step in self._steps}

    def report(self, copied: Mapping[Name, int]) -> DataFrame:
        records = (
            (
                *step.name,
                [source.db_name for source in step.move.sources],
                step.action.value,
                copied.get(step.name, 0),
                (
                    self._run_no
                    if step.name in copied
                    else self._finished_in.get(step.name)
                ),
                progress_no,
                len(self._steps),
            )
            for progress_no, step in enumerate(self._steps, start=1)
        )
        return create_local_dataframe(self._spark, records, REPORT_SCHEMA)


def _collections_per_job(source: Source, target: Target, group: CollectionGroup) -> int:
    """Return the job size. Unclustered collections share a scan regardless of the target limit."""
    stores = (source, target) if source.is_clustered(group) else (source,)
    return min(store.collections_per_job for store in stores)


def _require_positive(**options: int | None) -> None:
    for option, value in options.items():
        if value is not None and value < 1:
            raise ValueError(f"{option} must be positive, not {value}")

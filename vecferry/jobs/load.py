"""Load migrated collections into memory so that they can be queried."""

import logging

from pyspark.sql import DataFrame

from vecferry.catalog import Name
from vecferry.errors import MemoryBudgetError
from vecferry.jobs.inventory import estimate_memory
from vecferry.plans.moves import plan_moves
from vecferry.plans.selection import WILDCARD, Selection
from vecferry.runtime.frames import create_local_dataframe
from vecferry.runtime.threads import DEFAULT_PARALLEL_JOBS, map_concurrently
from vecferry.sources.base import Source, Target

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    db_name string, collection_name string, status string, loaded_after boolean,
    progress_no bigint, n_collections bigint
"""


def load_collections(
    source: Source,
    target: Target,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    target_db: str | None = None,
    memory_budget: int | None = None,
    parallel_jobs: int = DEFAULT_PARALLEL_JOBS,
) -> DataFrame:
    """Load the target collections populated by a migration with the same selection.

    With a ``memory_budget`` in bytes, nothing is loaded unless the vector and text data of these
    collections plus those already loaded fits within the budget. Indexes are not counted.

    Returns one row per collection, with ``status`` ``loaded``, or ``skipped`` if already loaded.
    If a budget is set, ``needed_bytes`` reports how much of it is in use after loading.
    """
    names = [move.name for move in plan_moves(source, include, skip, target_db)]
    needed_bytes = (
        None
        if memory_budget is None
        else _check_memory_budget(target, names, memory_budget)
    )
    statuses = load_named_collections(target, names, parallel_jobs)
    records = (
        (*name, statuses[name], target.is_loaded(name), progress_no, len(names))
        for progress_no, name in enumerate(names, start=1)
    )
    report_df = create_local_dataframe(target.spark, records, REPORT_SCHEMA)
    return (
        report_df
        if needed_bytes is None
        else report_df.selectExpr("*", f"{needed_bytes}L AS needed_bytes")
    )


def load_named_collections(
    target: Target, names: list[Name], parallel_jobs: int = DEFAULT_PARALLEL_JOBS
) -> dict[Name, str]:
    """Load the named collections and return their statuses. The first failure stops the run."""

    def load_collection(indexed_name: tuple[int, Name]) -> str:
        progress_no, name = indexed_name
        try:
            if target.is_loaded(name):
                log.warning(
                    "[%d/%d] Skipped %s, which is resident",
                    progress_no,
                    len(names),
                    name,
                )
                return "skipped"
            target.load(name)
        except Exception as exc:
            log.error(
                "[%d/%d] Could not load %s: %s", progress_no, len(names), name, exc
            )
            raise
        log.info("[%d/%d] Loaded %s", progress_no, len(names), name)
        return "loaded"

    statuses = map_concurrently(
        target.spark, load_collection, list(enumerate(names, 1)), parallel_jobs
    )
    log.info("%d collections are resident", len(names))
    return dict(zip(names, statuses))


def _check_memory_budget(target: Target, names: list[Name], memory_budget: int) -> int:
    in_memory_names = {*names, *filter(target.is_loaded, target.collections())}
    total_bytes_expr = "coalesce(sum(vector_bytes + text_bytes), 0)"
    needed_bytes = (
        estimate_memory(target, in_memory_names).selectExpr(total_bytes_expr).first()[0]
    )
    if needed_bytes > memory_budget:
        raise MemoryBudgetError(needed_bytes, memory_budget)
    return needed_bytes

"""Single-run cutover: migrate, verify the target, then load the collections that pass."""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Row

from vecferry.catalog import Name
from vecferry.errors import VerificationError
from vecferry.groups import collect_by_collection
from vecferry.jobs.load import load_named_collections
from vecferry.jobs.migrate import migrate
from vecferry.jobs.verify import verify_fingerprints, verify_rows
from vecferry.plans.moves import Redefinition, RelocatedSource, plan_moves
from vecferry.plans.selection import WILDCARD, Selection, select_from_store
from vecferry.runtime.frames import create_local_dataframe
from vecferry.sources.base import Source, Target

REPORT_SCHEMA = """
    db_name string, collection_name string, source_dbs array<string>,
    n_source bigint, n_target bigint, n_missing bigint, n_extra bigint, status string
"""


def cut_over(
    source: Source,
    target: Target,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    report_dir: str,
    target_db: str | None = None,
    redefine: Redefinition | None = None,
    load: bool = True,
    **migrate_options: Any,
) -> DataFrame:
    """Migrate the selected collections, verify them against the source and load those that match.

    The report is appended to ``report_dir`` as Parquet and returned. A mismatched collection gets
    the status ``differs``, is not loaded, and causes a ``VerificationError`` after the report is
    written. Anything skipped by a lenient migration is neither verified nor loaded.
    Verification covers only the copied ``partitions``, and includes keys if ``keep_keys`` is set.
    If ``load`` is false, matching collections get the status ``verified``.
    """
    mapping_options = {"target_db": target_db, "redefine": redefine}
    selected = select_from_store(source, include, skip)
    migration_df = migrate(
        source, target, selected, **mapping_options, **migrate_options
    )
    finished = collect_by_collection(migration_df.where("finished_in IS NOT NULL"))
    moves = {
        m.name: m
        for m in plan_moves(source, selected, **mapping_options)
        if m.name in finished
    }
    if migrate_options.get("keep_keys"):
        for name, move in moves.items():
            moves[name] = replace(
                move, definition=replace(move.definition, auto_id=False)
            )

    relocated_source = RelocatedSource(
        source, moves.values(), migrate_options.get("partitions")
    )
    results = _compare_collections(relocated_source, target, list(moves))
    verified = [
        name for name in moves if results[name].n_missing == results[name].n_extra == 0
    ]
    statuses = (
        load_named_collections(target, verified)
        if load
        else dict.fromkeys(verified, "verified")
    )

    records = (
        {
            **results[name].asDict(),
            "source_dbs": [
                source_collection.db_name for source_collection in move.sources
            ],
            "status": statuses.get(name, "differs"),
        }
        for name, move in moves.items()
    )
    report_df = create_local_dataframe(target.spark, records, REPORT_SCHEMA)
    report_df.write.parquet(report_dir, mode="append")
    if failed := [str(name) for name in moves if name not in statuses]:
        raise VerificationError(f"not loaded, because they differ: {', '.join(failed)}")
    return report_df


def _compare_collections(
    source: Source, target: Target, names: list[Name]
) -> dict[Name, Row]:
    """Compare fingerprints first to avoid a shuffle, falling back to a row-level diff on mismatch."""
    matched_df = verify_fingerprints(source, target, names).where("is_equal")
    results = collect_by_collection(
        matched_df.selectExpr("*", "0L AS n_missing", "0L AS n_extra")
    )
    if mismatched_names := [name for name in names if name not in results]:
        results |= collect_by_collection(verify_rows(source, target, mismatched_names))
    return results

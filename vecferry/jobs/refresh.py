"""Refresh live collections with zero downtime by swapping aliases."""

from dataclasses import replace

from pyspark.sql import DataFrame

from vecferry.catalog import Collection, Name
from vecferry.errors import PreflightError, VerificationError
from vecferry.groups import collect_by_collection
from vecferry.jobs.load import load_named_collections
from vecferry.jobs.migrate import migrate
from vecferry.jobs.verify import verify_fingerprints
from vecferry.plans.moves import RelocatedSource, plan_moves
from vecferry.plans.selection import WILDCARD, Selection, select_from_store
from vecferry.sources import FolderStore, Source


def refresh_with_alias_swap(
    source: Source,
    target: FolderStore,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    suffix: str = "_next",
    old_suffix: str = "",
) -> DataFrame:
    """Stage a new copy of each collection, verify it, and move the old copy's aliases to it.

    The old and new copies use the source name plus ``old_suffix`` and ``suffix``, respectively.
    If the old copy is loaded, the new one is loaded before the swap. All aliases move in one step,
    and the old collections are retained. Copies that fail verification get no aliases, and
    ``VerificationError`` is raised after the others have been swapped.

    Returns the migration report.
    """

    def add_suffix(name: Name, name_suffix: str) -> Name:
        return Name(name.db_name, name.collection_name + name_suffix)

    def build_staging_definition(original: Collection) -> Collection:
        return replace(
            original, collection_name=original.collection_name + suffix, alias_names=()
        )

    selected_names = select_from_store(source, include, skip)
    new_to_old = {
        add_suffix(name, suffix): add_suffix(name, old_suffix)
        for name in selected_names
    }
    if missing_names := sorted(set(new_to_old.values()) - target.collections().keys()):
        raise PreflightError(f"{name} is not in the target" for name in missing_names)
    report_df = migrate(
        source, target, selected_names, redefine=build_staging_definition
    )

    planned_source = RelocatedSource(
        source, plan_moves(source, selected_names, redefine=build_staging_definition)
    )
    verified = collect_by_collection(
        verify_fingerprints(planned_source, target, list(new_to_old)).where("is_equal")
    )
    load_named_collections(
        target, [name for name in verified if target.is_loaded(new_to_old[name])]
    )
    target.move_aliases({new_to_old[name]: name for name in verified})
    if failed_names := sorted(map(str, new_to_old.keys() - verified.keys())):
        raise VerificationError(
            f"no alias was moved to {', '.join(failed_names)}, as they differ"
        )
    return report_df

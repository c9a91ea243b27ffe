"""File-based export and restore, for migrating between stores with no direct connection."""

from pyspark.sql import DataFrame

from vecferry.errors import VerificationError
from vecferry.groups import collect_by_collection
from vecferry.jobs.migrate import migrate
from vecferry.plans.selection import WILDCARD, Selection, select_from_store
from vecferry.sources.base import Source, Target
from vecferry.sources.json_export import JsonExport


def export_json(
    source: Source,
    export_dir: str,
    include: Selection = WILDCARD,
    skip: str = "",
    *,
    compression: str = "none",
) -> JsonExport:
    """Write the selected collections as JSON lines, with their definitions and row counts."""
    names = select_from_store(source, include, skip)
    return JsonExport.write(source, names, export_dir, compression)


def restore_json(export_dir: str, target: Target) -> DataFrame:
    """Restore an export, preserving primary keys, and return the migration report.

    If a collection's restored row count differs from its exported count, it is dropped so that
    it cannot be mistaken for a complete copy, and ``VerificationError`` is raised.
    """
    export = JsonExport(target.spark, export_dir)
    report_df = migrate(export, target, keep_keys=True)
    restored_counts = {
        name: row.rows_copied for name, row in collect_by_collection(report_df).items()
    }
    if mismatches := {
        name: n for name, n in restored_counts.items() if n != export.row_counts[name]
    }:
        target.drop_collections(mismatches)
        details = (
            f"{name} has {n} of {export.row_counts[name]} rows"
            for name, n in mismatches.items()
        )
        raise VerificationError(f"the export is damaged: {'; '.join(details)}")
    return report_df

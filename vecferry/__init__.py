"""Bulk migration of vector collections between stores, on Spark."""

from vecferry.catalog import Collection, Field, Index, Name
from vecferry.errors import (
    MigrationError,
    PreflightError,
    SelectionError,
    StoreError,
    VerificationError,
)
from vecferry.groups import CollectionGroup
from vecferry.jobs.cutover import cut_over
from vecferry.jobs.load import load_collections
from vecferry.jobs.migrate import migrate
from vecferry.sources import (
    ConnectorStore,
    FolderStore,
    JsonExport,
    Snapshot,
    SparkTables,
    TableFolder,
)

__all__ = [
    "Collection",
    "CollectionGroup",
    "ConnectorStore",
    "Field",
    "FolderStore",
    "Index",
    "JsonExport",
    "MigrationError",
    "Name",
    "PreflightError",
    "SelectionError",
    "Snapshot",
    "SparkTables",
    "StoreError",
    "TableFolder",
    "VerificationError",
    "cut_over",
    "load_collections",
    "migrate",
]

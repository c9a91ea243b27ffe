"""Source and target stores for reading and writing collections."""

from vecferry.sources.base import Source, Target
from vecferry.sources.connector import ConnectorStore, ServerAdmin
from vecferry.sources.folder_store import FolderStore
from vecferry.sources.json_export import JsonExport
from vecferry.sources.snapshot import Snapshot
from vecferry.sources.spark_tables import SparkTables
from vecferry.sources.table_folder import TableFolder

__all__ = [
    "ConnectorStore",
    "FolderStore",
    "JsonExport",
    "ServerAdmin",
    "Snapshot",
    "Source",
    "SparkTables",
    "TableFolder",
    "Target",
]

"""Expose a folder of ordinary tables as a store with one collection per table."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vecferry.catalog import DEFAULT_DB, Collection, Name, Properties
from vecferry.groups import (
    CollectionGroup,
    with_placement_columns,
    infer_collection_definition,
)
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import union_or_empty
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.base import FileSource


class TableFolder(FileSource):
    """A source that reads files or folders named ``<table>.<file_format>`` with inferred schemas.

    ``databases`` maps each database to its tables. If omitted, every table in the folder becomes a
    collection in the default database. ``options`` are passed to the Spark reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        databases: Mapping[str, Iterable[str]] | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, str(folder))
        if databases is None:
            file_names = Folder(spark, folder).find(f"*.{file_format}")
            databases = {
                DEFAULT_DB: [
                    name.removesuffix(f".{file_format}") for name in file_names
                ]
            }
        self._names = sorted(
            Name(db, t) for db, tables in databases.items() for t in tables
        )
        self._format = file_format
        self._options = options or {}

    def databases(self) -> dict[str, Properties]:
        return {name.db_name: {} for name in self._names}

    def collections(self) -> dict[Name, Collection]:
        return {
            name: infer_collection_definition(name, table)
            for name, table in self._tables.items()
        }

    def read(self, group: CollectionGroup) -> DataFrame:
        scans = [
            with_placement_columns(name, self._own_files(self._tables[name]))
            for name in group.names
        ]
        return union_or_empty(self.spark, scans, group.schema)

    def is_clustered(self, group: CollectionGroup) -> bool:
        return True

    @cached_property
    def _tables(self) -> dict[Name, DataFrame]:
        def read_table(name: Name) -> DataFrame:
            path = f"{self.uri}/{name.collection_name}.{self._format}"
            return self.spark.read.load(path, self._format, **self._options)

        return dict(
            zip(self._names, map_concurrently(self.spark, read_table, self._names))
        )

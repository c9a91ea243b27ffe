"""A Parquet snapshot of a store, made up of two catalog tables and shared row tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vecferry.catalog import (
    DATABASES_SCHEMA,
    DEFINITIONS_SCHEMA,
    Collection,
    Name,
    Properties,
)
from vecferry.errors import StoreError
from vecferry.functions.sql_text import in_collections
from vecferry.groups import CollectionGroup, collect_by_collection
from vecferry.runtime.frames import collect_metadata, union_or_empty
from vecferry.runtime.threads import run_concurrently
from vecferry.sources.base import FileSource

_MATCH_ALL_PREDICATE = "TRUE"


class Snapshot(FileSource):
    """The store that ``<side>_databases.parquet`` and ``<side>_collections.parquet`` describe.

    A collection's rows are those that carry its two names in the table that its ``row_table``
    column names. For a catalogue without that column, pass ``row_table``; with neither, the
    collection is empty. Definitions are fetched as a run asks for them, so the bound on metadata
    applies to what it selects and not to the whole catalogue.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        side: str = "source",
        row_table: str | None = None,
    ):
        super().__init__(spark, f"{folder}/{side}")
        self._folder = folder
        self._side = side
        self._row_table = row_table
        self._fetched: dict[Name, dict[str, Any]] = {}
        self._matches: dict[str, list[Name]] = {}

    @classmethod
    def write_catalog(
        cls,
        folder: str,
        databases_df: DataFrame,
        definitions_df: DataFrame,
        side: str = "source",
    ) -> Snapshot:
        """Write the two catalog tables, which must not exist yet, and return the snapshot."""
        run_concurrently(
            databases_df.sparkSession,
            lambda: databases_df.write.parquet(f"{folder}/{side}_databases.parquet"),
            lambda: definitions_df.write.parquet(
                f"{folder}/{side}_collections.parquet"
            ),
        )
        return cls(databases_df.sparkSession, folder, side)

    def table(self, table_name: str, schema: str | None = None) -> DataFrame:
        """Read a whole table from the snapshot folder, bypassing the catalog."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self._folder}/{table_name}.parquet")

    def databases_table(self) -> DataFrame:
        return self.table(f"{self._side}_databases", DATABASES_SCHEMA)

    def definitions_table(self) -> DataFrame:
        return self.table(f"{self._side}_collections", DEFINITIONS_SCHEMA)

    def databases(self) -> dict[str, Properties]:
        return self._databases

    def collections(self) -> dict[Name, Collection]:
        return {c.name: c for c in self.describe(self.candidates(_MATCH_ALL_PREDICATE))}

    def candidates(self, condition: str) -> list[Name]:
        condition = (
            _MATCH_ALL_PREDICATE if _MATCH_ALL_PREDICATE in self._matches else condition
        )
        if condition not in self._matches:
            schema = f"{DEFINITIONS_SCHEMA}, row_table string, is_loaded boolean"
            rows = collect_by_collection(
                self.table(f"{self._side}_collections", schema).where(condition)
            )
            self._fetched.update(
                {name: row.asDict(recursive=True) for name, row in rows.items()}
            )
            self._matches[condition] = sorted(rows)
        return self._matches[condition]

    def describe(self, names: Iterable[Name]) -> list[Collection]:
        names = list(names)
        if uncached := [name for name in names if name not in self._fetched]:
            self.candidates(in_collections(uncached))
        if missing := [str(name) for name in uncached if name not in self._fetched]:
            raise StoreError(f"{self.uri} has no collection {', '.join(missing)}")
        return [Collection.from_dict(self._fetched[name]) for name in names]

    def read(self, group: CollectionGroup) -> DataFrame:
        names_by_table = defaultdict(list)
        for collection in self.describe(group.names):
            names_by_table[self._table_of(collection.name)].append(collection.name)
        scans = [
            self._own_files(self.table(table_name, group.schema)).where(
                in_collections(names)
            )
            for table_name, names in names_by_table.items()
            if table_name
        ]
        return union_or_empty(self.spark, scans, group.schema)

    def group_in(self, row_table: str) -> CollectionGroup:
        """Return the group of collections whose rows are stored in ``row_table``."""
        if names := [
            n
            for n in self.candidates(_MATCH_ALL_PREDICATE)
            if self._table_of(n) == row_table
        ]:
            return self.group(names)
        rows = self.table(row_table)
        return CollectionGroup.modelled_on(rows, rows.columns[0], [])

    def loaded_names(self) -> list[Name]:
        """Return the names of the collections that were loaded when the snapshot was taken."""
        return [
            name
            for name in self.candidates(_MATCH_ALL_PREDICATE)
            if self._fetched[name]["is_loaded"]
        ]

    def _table_of(self, name: Name) -> str:
        return self._fetched[name]["row_table"] or self._row_table

    @cached_property
    def _databases(self) -> dict[str, Properties]:
        rows = collect_metadata(self.databases_table(), "databases")
        return {db_name: props or {} for db_name, props in rows}

"""Collections stored as tables in the Spark session's catalog, queryable with plain SQL."""

import hashlib
import json
import re
import uuid
from collections.abc import Container, Iterable, Mapping
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vecferry.catalog import (
    NAME_COLUMNS,
    PARTITION_COLUMN,
    Collection,
    Index,
    Name,
    Properties,
)
from vecferry.errors import StoreError
from vecferry.functions.sql_text import to_schema_ddl, literal, quoted
from vecferry.groups import (
    CollectionGroup,
    with_placement_columns,
    infer_collection_definition,
)
from vecferry.operators.keys import with_unused_keys
from vecferry.operators.layout import storage_partition
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import collect_metadata, union_or_empty
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.base import MarkersByCollection, Target
from vecferry.sources.folder_layout import STORED_IN
from vecferry.sources.separate_writes import append_each, write_and_count

# Definitions are stored in comments because Spark redacts properties that mention a URL or token.
_COMMENT_TAG = "vecferry:"


class SparkTables(Target):
    """A store backed by the catalog databases whose names start with ``prefix``.

    Each collection is a table partitioned by its named partitions or buckets. Aliases are views,
    and loading runs ``CACHE TABLE``. Tables created by other tools are treated as plain collections,
    so an existing warehouse can also be a source. If ``location`` is set, new tables are created
    as external tables under that folder; otherwise they are managed tables.
    """

    collections_per_job = 1

    def __init__(
        self,
        spark: SparkSession,
        prefix: str = "",
        location: str | None = None,
        table_format: str = "parquet",
    ):
        self._prefix = prefix.lower()
        self._catalog_name = spark.catalog.currentCatalog()
        super().__init__(spark, f"{self._catalog_name}.{self._prefix}*")
        self._location = location
        self._format = table_format

    def table_name(self, name: Name) -> str:
        """Return the qualified SQL identifier of a collection or alias."""
        return f"{self._namespace(name.db_name)}.{quoted(_to_catalog_identifier(name.collection_name))}"

    def identity(self, name: Name) -> tuple:
        """Identify the underlying table, which stores with overlapping prefixes can share."""
        return self._catalog_name, self.table_name(name)

    def databases(self) -> dict[str, Properties]:
        return self._databases

    def collections(self) -> dict[Name, Collection]:
        return dict(sorted(self._collections.items()))

    def read(self, group: CollectionGroup) -> DataFrame:
        scans = [
            with_placement_columns(name, self._table(name)).selectExpr(
                *map(quoted, group.row_columns)
            )
            for name in group.names
        ]
        return union_or_empty(self.spark, scans, group.schema)

    def is_clustered(self, group: CollectionGroup) -> bool:
        return True

    def create_databases(self, databases: Mapping[str, Properties]) -> None:
        for db_name, props in databases.items():
            self.spark.sql(
                f"""CREATE DATABASE {self._namespace(db_name)} {self._new_location(db_name)}
                COMMENT {_encode_metadata_comment({"db_name": db_name, "props": props})}"""
            )
            self._databases[db_name] = props

    def create_collections(
        self,
        collections: Iterable[Collection],
        marks: MarkersByCollection | None = None,
    ) -> None:
        collections = list(collections)
        # Callers assume the default database exists, but it may be missing when a prefix is set.
        missing_dbs = {
            collection.db_name for collection in collections
        } - self._databases.keys()
        self.create_databases({db_name: {} for db_name in missing_dbs})
        for collection in collections:
            columns = {
                **collection.columns,
                PARTITION_COLUMN: "string",
                STORED_IN: "string",
            }
            self.spark.sql(
                f"""CREATE TABLE {self.table_name(collection.name)} ({to_schema_ddl(columns)})
                USING {self._format} PARTITIONED BY ({STORED_IN})
                {self._new_location(collection.collection_name)}
                COMMENT {_encode_metadata_comment(collection.to_dict())}"""
            )
            self._collections[collection.name] = collection
        for collection in collections:
            for view in self._views(collection):
                self.spark.sql(
                    f"CREATE VIEW {view} AS TABLE {self.table_name(collection.name)}"
                )

    def drop_collections(self, names: Iterable[Name]) -> None:
        """Drop external tables, keeping their files. Reject managed tables to avoid data loss."""
        collections = self.describe(names)
        for table in (self.table_name(collection.name) for collection in collections):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise StoreError(
                    f"dropping {table} would delete its files; drop it yourself"
                )
        for collection in collections:
            for view in self._views(collection):
                self.spark.sql(f"DROP VIEW IF EXISTS {view}")
            self.spark.sql(f"DROP TABLE {self.table_name(collection.name)}")
            del self._collections[collection.name]

    def add_indexes(self, indexes: Mapping[Name, Iterable[Index]]) -> None:
        for old in self.describe(
            name for name, new_indexes in indexes.items() if new_indexes
        ):
            new = replace(old, index_defs=(*old.index_defs, *indexes[old.name]))
            comment = _encode_metadata_comment(new.to_dict())
            self.spark.sql(f"COMMENT ON TABLE {self.table_name(new.name)} IS {comment}")
            self._collections[new.name] = new

    def append(
        self,
        group: CollectionGroup,
        rows: DataFrame,
        *,
        new_keys: Container[Name] = (),
        batch_size: int | None = None,
        marks: MarkersByCollection | None = None,
        clustered: bool = False,
    ) -> dict[Name, int]:
        """See ``Target.append``. Each batch is a file; ``batch_size`` persists as a table option."""

        def insert_rows(collection: Collection, df: DataFrame) -> int:
            name = collection.name
            table = self.table_name(collection.name)
            if batch_size:
                file_size_option = f"maxRecordsPerFile = {batch_size}"
                self.spark.sql(
                    f"ALTER TABLE {table} SET SERDEPROPERTIES ({file_size_option})"
                )
                self.spark.catalog.refreshTable(table)
            if name in new_keys:
                key_bounds = {name: self._highest_key(collection)}
                df = with_unused_keys(
                    df, CollectionGroup.of(collection), key_bounds, self.read
                )
            # insertInto resolves columns by position, so reorder them to match the table.
            df = df.selectExpr(*map(quoted, self._table(name).columns))
            return write_and_count(df, lambda writer: writer.insertInto(table))

        stored_group = replace(group, collections=tuple(self.describe(group.names)))
        rows = stored_group.with_generated_values(rows).withColumn(
            STORED_IN, storage_partition(stored_group)
        )
        if not clustered:
            rows = rows.hint("rebalance", *NAME_COLUMNS, STORED_IN)
        return append_each(stored_group, rows, insert_rows)

    def is_loaded(self, name: Name) -> bool:
        self.describe([name])
        return self.spark.catalog.isCached(self.table_name(name))

    def load(self, name: Name) -> None:
        self.spark.sql(f"CACHE TABLE {self.table_name(name)}")

    def _table(self, name: Name) -> DataFrame:
        return self.spark.table(self.table_name(name))

    def _namespace(self, db_name: str) -> str:
        return quoted(self._prefix + _to_catalog_identifier(db_name))

    def _views(self, collection: Collection) -> list[str]:
        aliases = (Name(collection.db_name, alias) for alias in collection.alias_names)
        return [
            self.table_name(alias)
            for alias in aliases
            if alias not in self._collections
        ]

    def _new_location(self, name: str) -> str:
        """Return a LOCATION clause for a new folder, so a dropped table's files are never reused."""
        if not self._location:
            return ""
        folder = Folder(
            self.spark,
            f"{self._location}/{_to_catalog_identifier(name)}-{uuid.uuid4().hex[:12]}",
        )
        folder.create()
        return f"LOCATION {literal(folder.uri)}"

    def _highest_key(self, collection: Collection) -> int:
        if collection.columns[collection.key] != "bigint":
            return 0
        max_key_expr = f"greatest(max({quoted(collection.key)}), 0)"
        return self._table(collection.name).selectExpr(max_key_expr).first()[0]

    def _listed(self, statement: str, column: str) -> set[str]:
        rows = collect_metadata(self.spark.sql(statement), "databases or tables")
        return {row[column] for row in rows if not row.asDict().get("isTemporary")}

    @cached_property
    def _databases(self) -> dict[str, Properties]:
        databases = {}
        for namespace in self._listed("SHOW DATABASES", "namespace"):
            if (unquoted := namespace.strip("`")).startswith(self._prefix):
                metadata = _parse_metadata_comment(
                    self.spark.catalog.getDatabase(namespace).description
                )
                db_name = unquoted.removeprefix(self._prefix)
                # Ignore a name that was recorded under a different prefix.
                if (
                    "db_name" in metadata
                    and _to_catalog_identifier(metadata["db_name"]) == db_name
                ):
                    db_name = metadata["db_name"]
                databases[db_name] = metadata.get("props", {})
        return databases

    @cached_property
    def _collections(self) -> dict[Name, Collection]:
        def describe_table(name: Name) -> Collection:
            metadata = _parse_metadata_comment(
                self.spark.catalog.getTable(self.table_name(name)).description
            )
            if metadata:
                return Collection.from_dict(metadata | {"db_name": name.db_name})
            return infer_collection_definition(name, self._table(name))

        names = []
        for db_name in self._databases:
            namespace = self._namespace(db_name)
            tables = self._listed(f"SHOW TABLES IN {namespace}", "tableName")
            views = self._listed(f"SHOW VIEWS IN {namespace}", "viewName")
            names += [Name(db_name, table) for table in tables - views]
        return {c.name: c for c in map_concurrently(self.spark, describe_table, names)}


def _to_catalog_identifier(name: str) -> str:
    """Sanitize a name for the case-insensitive catalog. Altered names get a hash to stay unique."""
    sanitized = re.sub(r"(?a)\W", "_", name).lower()
    if name and sanitized == name:
        return name
    return f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"


def _encode_metadata_comment(metadata: Mapping[str, Any]) -> str:
    return literal(_COMMENT_TAG + json.dumps(metadata))


def _parse_metadata_comment(comment: str | None) -> dict[str, Any]:
    is_tagged = comment is not None and comment.startswith(_COMMENT_TAG)
    return json.loads(comment.removeprefix(_COMMENT_TAG)) if is_tagged else {}

"""Read from and write to a live vector database server through its Spark connector."""

import copy
import posixpath
from collections.abc import Container, Iterable, Mapping
from string import Template
from typing import Any, Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from vecferry.catalog import NAME_COLUMNS, Collection, Index, Name, Properties
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup, with_placement_columns
from vecferry.runtime.frames import union_or_empty
from vecferry.sources.base import MarkersByCollection, Target
from vecferry.sources.separate_writes import append_each, write_and_count

# Default number of rows per server request.
DEFAULT_BATCH_SIZE = 1000

# Aliases for localhost, and default ports that may be omitted from a URI.
_LOOPBACK_HOSTS = ("localhost", "127.0.0.1", "::1", "0.0.0.0")
_DEFAULT_PORTS = (80, 443)


class ServerAdmin(Protocol):
    """Catalog operations that Spark connectors lack. Implement these with the server's client."""

    def databases(self) -> Mapping[str, Properties]:
        """Return each database's properties."""

    def collections(self) -> Iterable[Collection]:
        """List all collections, with ``columns`` matching the connector's read and write schema."""

    def create_database(self, db_name: str, props: Properties) -> None:
        """Create a database."""

    def create_collection(self, collection: Collection) -> None:
        """Create a collection with its partitions, aliases and indexes."""

    def drop_collection(self, name: Name) -> None:
        """Drop a collection."""

    def create_index(self, name: Name, index: Index) -> None:
        """Add an index to a collection."""

    def is_loaded(self, name: Name) -> bool:
        """Return whether a collection is loaded."""

    def load(self, name: Name) -> None:
        """Load a collection, blocking until it is ready for queries."""


class ConnectorStore(Target):
    """A store for the server at ``uri``. Executors transfer rows directly, bypassing ``admin``.

    ``data_source`` is the format name of an installed connector. It receives the options ``uri``,
    ``token``, ``database``, ``collection`` and ``batchsize``, plus any extra ``options``, whose
    values may reference those five, as in ``{"url": "$uri", "dbtable": "$database.$collection"}``.
    Connectors are not partition-aware, so rows are assigned to the default partition on both read
    and write, and requests to copy specific partitions are rejected.

    ``max_writers`` caps the tasks per write so that a large cluster cannot overload the server.
    Depending on the connector, task retries may write duplicate rows. Verify the copy afterwards.
    """

    collections_per_job = 1
    knows_partitions = False
    keeps_loaded = True

    def __init__(
        self,
        spark: SparkSession,
        data_source: str,
        uri: str,
        token: str,
        admin: ServerAdmin,
        options: Mapping[str, str] | None = None,
        max_writers: int | None = None,
    ):
        super().__init__(spark, uri)
        self._data_source = data_source
        self._admin = admin
        self._options = {"uri": uri, "token": token, "batchsize": DEFAULT_BATCH_SIZE}
        self._further_options = options or {}
        self._max_writers = max_writers
        self._known: dict[Name, Collection] | None = None

    def databases(self) -> Mapping[str, Properties]:
        return self._admin.databases()

    def collections(self) -> dict[Name, Collection]:
        if self._known is None:
            definitions = sorted(
                self._admin.collections(), key=lambda collection: collection.name
            )
            self._known = {collection.name: collection for collection in definitions}
        return self._known

    def identity(self, name: Name) -> tuple:
        return _normalize_endpoint(self.uri), name

    def in_batches(self, batch_size: int | None) -> "ConnectorStore":
        store = copy.copy(self)
        store._options = self._options | (
            {"batchsize": batch_size} if batch_size else {}
        )
        return store

    def read(self, group: CollectionGroup) -> DataFrame:
        scans = []
        for name in group.names:
            df = self.spark.read.load(
                format=self._data_source, **self._options_for(name)
            )
            scans.append(
                with_placement_columns(name, df.selectExpr(*map(quoted, group.columns)))
            )
        return union_or_empty(self.spark, scans, group.schema)

    def is_clustered(self, group: CollectionGroup) -> bool:
        return not any(collection.partition_key for collection in group)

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
        """See ``Target.append``. ``batch_size`` limits the rows per request."""

        def write_collection(collection: Collection, df: DataFrame) -> int:
            excluded = {
                *collection.generated,
                group.key if collection.name in new_keys else None,
            }
            write_columns = (
                column for column in group.columns if column not in excluded
            )
            options = self.in_batches(batch_size)._options_for(collection.name)
            if self._max_writers:
                df = df.coalesce(self._max_writers)
            return write_and_count(
                df.selectExpr(*map(quoted, write_columns)),
                lambda writer: writer.save(
                    format=self._data_source, mode="append", **options
                ),
            )

        if len(group) > 1 and not clustered:
            rows = rows.hint("rebalance", *NAME_COLUMNS)
        return append_each(group, rows, write_collection)

    def create_databases(self, databases: Mapping[str, Properties]) -> None:
        for db_name, props in databases.items():
            self._admin.create_database(db_name, props)

    def create_collections(
        self,
        collections: Iterable[Collection],
        marks: MarkersByCollection | None = None,
    ) -> None:
        self._known = None
        for collection in collections:
            self._admin.create_collection(collection)

    def drop_collections(self, names: Iterable[Name]) -> None:
        self._known = None
        for name in names:
            self._admin.drop_collection(name)

    def add_indexes(self, indexes: Mapping[Name, Iterable[Index]]) -> None:
        self._known = None
        for name, new_indexes in indexes.items():
            for index in new_indexes:
                self._admin.create_index(name, index)

    def is_loaded(self, name: Name) -> bool:
        return self._admin.is_loaded(name)

    def load(self, name: Name) -> None:
        self._admin.load(name)

    def _options_for(self, name: Name) -> dict[str, Any]:
        base = self._options | {
            "database": name.db_name,
            "collection": name.collection_name,
        }
        extra_options = self._further_options.items()
        return base | {
            key: Template(value).safe_substitute(base) for key, value in extra_options
        }


def _normalize_endpoint(uri: str) -> tuple:
    """Return (host, port, path), ignoring the scheme, host case, credentials and extra slashes."""
    parsed_uri = urlsplit("//" + uri.strip().split("://", 1)[-1])
    try:
        port = None if parsed_uri.port in _DEFAULT_PORTS else parsed_uri.port
    except ValueError:
        port = parsed_uri.netloc.lower()
    host = (parsed_uri.hostname or "").rstrip(".")
    path = posixpath.normpath("/" + unquote(parsed_uri.path).lstrip("/"))
    return _LOOPBACK_HOSTS[0] if host in _LOOPBACK_HOSTS else host, port, path

"""Abstract base classes for source and target stores."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import (
    DATABASES_SCHEMA,
    DEFINITIONS_SCHEMA,
    DYNAMIC_COLUMN,
    PARTITION_COLUMN,
    Collection,
    Index,
    Name,
    Properties,
)
from vecferry.errors import StoreError
from vecferry.groups import CollectionGroup, group_by_schema
from vecferry.runtime.frames import create_local_dataframe, union_all

# Markers that a job stores per collection, for example to track progress. Values are JSON.
MarkersByCollection = Mapping[Name, Mapping[str, Any]]

# Placeholder that lets an operator derive its output schema when there are no collections.
_EMPTY_GROUP = CollectionGroup("id", {"id": "bigint", DYNAMIC_COLUMN: "string"})


class Source(ABC):
    """A store that supports reading collection definitions and rows."""

    # Maximum number of collections processed in a single Spark job.
    collections_per_job = 1000

    # Whether reads preserve each row's partition name.
    knows_partitions = True

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    @abstractmethod
    def databases(self) -> Mapping[str, Properties]:
        """Return each database's properties. The default database exists even if not listed."""

    @abstractmethod
    def collections(self) -> Mapping[Name, Collection]:
        """Return the collection definitions, keyed by name."""

    @abstractmethod
    def read(self, group: CollectionGroup) -> DataFrame:
        """Read all collections in the group into a DataFrame with ``group.schema``."""

    def read_partitions(
        self, group: CollectionGroup, partitions: Sequence[str]
    ) -> DataFrame:
        """Like ``read``, but filtered to the given partition names."""
        return self.read(group).where(F.col(PARTITION_COLUMN).isin(list(partitions)))

    def candidates(self, condition: str) -> Iterable[Name]:
        """Return a superset of the (database, collection) names that match a SQL predicate."""
        return self.collections()

    def identity(self, name: Name) -> tuple:
        """Return a key that identifies the physical collection, however it is accessed."""
        return self.uri, name

    def in_batches(self, batch_size: int | None) -> "Source":
        """Return a source that reads ``batch_size`` rows per request. A no-op for file sources."""
        return self

    def in_portions(self, n_portions: int) -> list["Source"]:
        """Split this source into ``n_portions`` disjoint sources that together cover all rows."""
        if n_portions > 1:
            raise StoreError(f"{self.uri} cannot be read in portions")
        return [self]

    def is_clustered(self, group: CollectionGroup) -> bool:
        """Return whether each ``read`` task covers few partitions, so a copy needs no shuffle."""
        return False

    def describe(self, names: Iterable[Name]) -> list[Collection]:
        names, definitions = list(names), self.collections()
        if missing := [str(name) for name in names if name not in definitions]:
            raise StoreError(f"{self.uri} has no collection {', '.join(missing)}")
        return [definitions[name] for name in names]

    def group(self, names: Iterable[Name]) -> CollectionGroup:
        """Build a group from the named collections, which must share a schema."""
        return CollectionGroup.of(*self.describe(names))

    def groups(self, names: Iterable[Name] | None = None) -> list[CollectionGroup]:
        """Group the named collections by schema. Defaults to all collections."""
        return group_by_schema(
            self.describe(self.collections() if names is None else names)
        )

    def union_over(
        self,
        operator: Callable[[DataFrame, CollectionGroup], DataFrame],
        names: Iterable[Name] | None = None,
        **read_options: Any,
    ) -> DataFrame:
        """Apply ``operator`` to the rows of each group and union the results."""
        groups = self.groups(names) or [_EMPTY_GROUP]
        return union_all(
            operator(self.read(group, **read_options), group) for group in groups
        )

    def databases_table(self) -> DataFrame:
        return create_local_dataframe(
            self.spark, self.databases().items(), DATABASES_SCHEMA
        )

    def definitions_table(self) -> DataFrame:
        """Return one row per collection definition. Empty arrays and maps may be null."""
        records = (collection.to_dict() for collection in self.collections().values())
        return create_local_dataframe(self.spark, records, DEFINITIONS_SCHEMA)


class FileSource(Source):
    """A file-based source. Subclasses must filter their scans with ``_own_files``."""

    _file_condition: str | None = None

    def in_portions(self, n_portions: int) -> list[Source]:
        """Split the source by file path hash. Spark prunes other portions' files unopened."""
        if n_portions == 1:
            return [self]
        portions = [copy.copy(self) for _ in range(n_portions)]
        for i, portion in enumerate(portions):
            portion._file_condition = (
                f"pmod(xxhash64(_metadata.file_path), {n_portions}) = {i}"
            )
        return portions

    def _own_files(self, scan: DataFrame) -> DataFrame:
        return scan.where(self._file_condition) if self._file_condition else scan


class Target(Source):
    """A store that supports creating, writing and loading collections."""

    # Whether collections remain loaded after the Spark session ends.
    keeps_loaded = False

    @abstractmethod
    def create_databases(self, databases: Mapping[str, Properties]) -> None:
        """Create databases with the given properties."""

    @abstractmethod
    def create_collections(
        self,
        collections: Iterable[Collection],
        marks: MarkersByCollection | None = None,
    ) -> None:
        """Create empty collections with their partitions, aliases and index definitions."""

    @abstractmethod
    def drop_collections(self, names: Iterable[Name]) -> None:
        """Drop collections, including their definitions and rows."""

    @abstractmethod
    def add_indexes(self, indexes: Mapping[Name, Iterable[Index]]) -> None:
        """Add index definitions to existing collections."""

    @abstractmethod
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
        """Append each row to its collection in ``group``, matching columns by name.

        Collections in ``new_keys`` replace incoming primary keys with unused ones. Incoming
        values for generated fields are always ignored. Each batch written to the store has at most
        ``batch_size`` rows. Set ``clustered`` if the rows are already clustered by partition.
        Returns the row count per collection, computed during the write.
        """

    def has_own_keys(self, name: Name) -> bool:
        """Return whether the collection's primary keys may differ from the source keys."""
        return self.describe([name])[0].auto_id

    def marks(self, name: Name) -> Mapping[str, Any]:
        """Return the markers committed when the collection was created or appended to.

        Stores that cannot commit markers atomically with the rows do not persist them.
        """
        raise StoreError(
            f"{self.uri} keeps no record of progress; replace {name} instead"
        )

    @abstractmethod
    def is_loaded(self, name: Name) -> bool:
        """Return whether the collection is loaded and ready for queries."""

    @abstractmethod
    def load(self, name: Name) -> None:
        """Load the collection, blocking until it is ready for queries."""

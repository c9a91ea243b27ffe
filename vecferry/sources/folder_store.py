"""A writable store backed by Parquet folders on a Hadoop file system."""

import hashlib
import re
import threading
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vecferry.catalog import (
    DEFAULT_DB,
    NAME_COLUMNS,
    PARTITION_COLUMN,
    SOURCE_KEY_COLUMN,
    Collection,
    Index,
    Name,
    Properties,
)
from vecferry.errors import StoreError
from vecferry.functions.sql_text import case_by_collection, quoted, type_name
from vecferry.groups import CollectionGroup
from vecferry.operators.layout import partition_folder
from vecferry.operators.sieve import bloom_anti_join
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import union_all, union_or_empty
from vecferry.runtime.threads import run_concurrently
from vecferry.sources import folder_layout as layout
from vecferry.sources.base import FileSource, MarkersByCollection, Target
from vecferry.sources.folder_catalog import Contents, Entry, FolderCatalog
from vecferry.sources.folder_layout import WriteStatsByCollection

# Maximum number of deleted row addresses that a read broadcasts to the executors.
MAX_BROADCAST_DELETIONS = 1_000_000


class EditCounts(NamedTuple):
    n_deleted: int
    n_inserted: int


class FolderStore(FileSource, Target):
    """A Parquet store at ``root``, which does not have to exist yet.

    Storage is append-only. Inserts are written to a new folder per collection, and deletes are
    written as lists of row addresses. Both take effect once committed to the catalog. As a result,
    a failed job leaves the store unchanged, the cost of an edit is proportional to the affected
    rows, and a DataFrame returned by ``read`` is a point-in-time snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)
        super().__init__(spark, self._folder.uri)
        self._rows_root = f"{self.uri}/rows"
        self._deletions_root = f"{self.uri}/deletions"
        self._catalog = FolderCatalog(self._folder)
        self._write_locks: dict[Name, threading.Lock] = {}

    def describe(self, names: Iterable[Name]) -> list[Collection]:
        return [self._entry(name).definition for name in names]

    def databases(self) -> Mapping[str, Properties]:
        return self._catalog.contents.databases

    def collections(self) -> dict[Name, Collection]:
        entries = self._catalog.contents.entries
        return {name: entries[name].definition for name in sorted(entries)}

    def identity(self, name: Name) -> tuple:
        return self._folder.resolved_uri, name

    def marks(self, name: Name) -> Mapping[str, Any]:
        return self._entry(name).marks

    def resolve_alias(self, db_name: str, alias_name: str) -> Name:
        """Return the name of the collection that an alias points to."""
        if name := self._catalog.contents.aliases.get(Name(db_name, alias_name)):
            return name
        raise StoreError(f"{self.uri} has no alias {db_name}.{alias_name}")

    def move_aliases(self, replacements: Mapping[Name, Name]) -> None:
        """Atomically move each collection's aliases to its replacement in the same database."""
        with self._catalog.change() as draft:
            for old, new in (self.describe(pair) for pair in replacements.items()):
                if old.db_name != new.db_name:
                    raise StoreError(
                        f"the aliases of {old.name} cannot leave their database"
                    )
                aliases = (*new.alias_names, *old.alias_names)
                draft.update(old.name, definition=replace(old, alias_names=()))
                draft.update(new.name, definition=replace(new, alias_names=aliases))

    def has_own_keys(self, name: Name) -> bool:
        return super().has_own_keys(name) or self._entry(name).has_new_keys

    def has_key_map(self, name: Name) -> bool:
        """Return whether every row in the collection has a recorded source key."""
        return not self._entry(name).lacks_source_keys

    def key_map(self, group: CollectionGroup) -> DataFrame:
        """Return each row's key as ``new_id`` and its source key, if any, as ``old_id``.

        The source key is stored in the row itself, so the mapping is always in sync with the data.
        """
        key_exprs = f"{SOURCE_KEY_COLUMN} AS old_id", f"{quoted(group.key)} AS new_id"
        return self.read(group, located=True).selectExpr(*NAME_COLUMNS, *key_exprs)

    def read_by_source_keys(
        self, group: CollectionGroup, mapped_names: Iterable[Name]
    ) -> DataFrame:
        """Read with ``located=True``, using source keys for the collections in ``mapped_names``."""
        key_expr = case_by_collection(
            dict.fromkeys(mapped_names, SOURCE_KEY_COLUMN), quoted(group.key)
        )
        return self.read(group, located=True).withColumn(group.key, F.expr(key_expr))

    def create_databases(self, databases: Mapping[str, Properties]) -> None:
        with self._catalog.change() as draft:
            if existing := sorted(databases.keys() & draft.databases.keys()):
                raise StoreError(
                    f"{self.uri} already has the database {', '.join(existing)}"
                )
            draft.databases.update(databases)

    def create_collections(
        self,
        collections: Iterable[Collection],
        marks: MarkersByCollection | None = None,
    ) -> None:
        with self._catalog.change() as draft:
            for collection in collections:
                name = collection.name
                if name in draft.entries:
                    raise StoreError(f"{self.uri} already has the collection {name}")
                if name.db_name != DEFAULT_DB and name.db_name not in draft.databases:
                    raise StoreError(f"{self.uri} has no database {name.db_name}")
                draft.entries[name] = Entry(
                    collection, marks=(marks or {}).get(name, {})
                )

    def drop_collections(self, names: Iterable[Name]) -> None:
        """Drop collections. Their files are retained and reported by ``unused_folders``."""
        with self._catalog.change() as draft:
            for name in names:
                if self.is_loaded(name):
                    self.spark.catalog.dropTempView(self.view_name(name))
                del draft.entries[name]

    def add_indexes(self, indexes: Mapping[Name, Iterable[Index]]) -> None:
        with self._catalog.change() as draft:
            for name, new_indexes in indexes.items():
                old = self._entry(name).definition
                draft.update(
                    name,
                    definition=replace(old, index_defs=(*old.index_defs, *new_indexes)),
                )

    def read(
        self,
        group: CollectionGroup,
        *,
        partitions: Iterable[str] | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Read the rows of all collections in the group.

        ``partitions`` prunes the scan to the folders of the given named partitions or buckets.
        ``located`` adds each row's source key, address, partition folder and file.
        """
        non_empty = [entry for entry in self._entries(group) if entry.writes]
        # Scan these separately so that only collections with deleted rows need the anti join.
        entry_groups = [e for e in non_empty if e.deletions], [
            e for e in non_empty if not e.deletions
        ]
        scans = [self._scan(group, entries) for entries in entry_groups if entries]
        rows = union_or_empty(self.spark, scans, layout.schema_with_location(group))
        if partitions is not None:
            folders = [partition_folder(F.lit(name)) for name in partitions]
            rows = rows.where(F.col(layout.STORED_IN).isin(folders))
        return rows if located else rows.drop(*layout.LOCATION)

    def read_partitions(
        self, group: CollectionGroup, partitions: Sequence[str]
    ) -> DataFrame:
        """Read the given partitions, using partition pruning except for bucketed collections."""
        partitioned_df = self.read(
            group.where(lambda c: not c.partition_key), partitions=partitions
        )
        bucketed_df = self.read(group.where(lambda c: c.partition_key))
        return union_all([partitioned_df, bucketed_df]).where(
            F.col(PARTITION_COLUMN).isin(list(partitions))
        )

    def is_clustered(self, group: CollectionGroup) -> bool:
        return _can_broadcast_deletions(self._entries(group))

    def table(self, name: Name) -> DataFrame:
        """Read one collection by name or alias, using the cache if it is loaded."""
        contents = self._catalog.contents
        name = name if name in contents.entries else contents.aliases.get(name, name)
        if self.is_loaded(name):
            return self.spark.table(self.view_name(name))
        return self.read(self.group([name]))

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
        """See ``Target.append``. Each batch is a file, sized by Spark if ``batch_size`` is unset."""
        counts = self.edit(
            group,
            rows,
            new_keys=new_keys,
            batch_size=batch_size,
            marks=marks,
            clustered=clustered,
        )
        return {name: count.n_inserted for name, count in counts.items()}

    def edit(
        self,
        group: CollectionGroup,
        inserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        *,
        new_keys: Container[Name] = (),
        batch_size: int | None = None,
        marks: MarkersByCollection | None = None,
        clustered: bool = False,
        truncate: bool = False,
    ) -> dict[Name, EditCounts]:
        """Insert rows, delete rows and store ``marks`` in a single atomic commit.

        ``deletes`` holds collection names and row addresses from ``read(located=True)``, and
        ``truncate`` deletes all existing rows. Inserts whose keys were already reassigned may
        include ``SOURCE_KEY_COLUMN``. See ``append`` for the other options.
        """
        entries = self._entries(group)
        if not entries:
            return {}
        if inserts is not None:
            inserts = _select_validated_columns(inserts, group)
        stored_group = replace(
            group, collections=tuple(entry.definition for entry in entries)
        )

        with self._writing_to(group.names):
            write_inserts = partial(
                layout.write_rows,
                self._rows_root,
                key_bounds={
                    n: self._entry(n).key_bound for n in group.names if n in new_keys
                },
                read_stored=self.read,
                batch_size=batch_size,
                clustered=clustered,
            )
            write_deletes = partial(layout.write_addresses, self._deletions_root)
            insert_stats, delete_stats = run_concurrently(
                self.spark,
                lambda: self._in_jobs(write_inserts, stored_group, inserts),
                lambda: self._in_jobs(write_deletes, stored_group, deletes),
            )
            self._commit(
                group, insert_stats, delete_stats, marks=marks or {}, truncate=truncate
            )

        counts = {
            n: EditCounts(_size(delete_stats.get(n)), _size(insert_stats.get(n)))
            for n in group.names
        }
        for name, count in counts.items():
            if (truncate or any(count)) and self.is_loaded(name):
                self._cache(name, "CACHE LAZY TABLE")
        return counts

    def unused_folders(self) -> list[str]:
        """Folders that no collection needs, left by failed runs, drops, compactions and commits.

        The store never removes them. It is safe to do so while nothing else uses the store.
        """
        entries = self._catalog.contents.entries.items()
        referenced = {
            f"rows/{layout.get_write_path(name, w)}"
            for name, e in entries
            for w in e.writes
        }
        referenced |= {
            f"deletions/{deletion}"
            for _, entry in entries
            for deletion in entry.deletions
        }
        folders = self._folder.find(
            f"rows/*/{layout.LABEL_COLUMN}=*"
        ) + self._folder.find("deletions/*")
        folders += self._catalog.earlier_pages()
        return [
            f"{self.uri}/{folder}" for folder in folders if folder not in referenced
        ]

    def view_name(self, name: Name) -> str:
        """Return the name of the temporary view that exposes a loaded collection to SQL."""
        digest = hashlib.sha256(
            f"{self.uri}/{layout.label(name)}".encode()
        ).hexdigest()[:8]
        return re.sub(r"(?a)\W", "_", f"{name}_{digest}")

    def is_loaded(self, name: Name) -> bool:
        """Return whether the collection is cached. The cache lasts only for the Spark session."""
        spark_catalog = self.spark.catalog
        view = self.view_name(self._entry(name).definition.name)
        return spark_catalog.tableExists(view) and spark_catalog.isCached(view)

    def load(self, name: Name) -> None:
        self._cache(name, "CACHE TABLE")

    def _cache(self, name: Name, statement: str) -> None:
        view = self.view_name(name)
        self.read(self.group([name])).createOrReplaceTempView(view)
        self.spark.sql(f"{statement} {quoted(view)}")

    @contextmanager
    def _writing_to(self, names: list[Name]) -> Iterator[None]:
        """Lock these collections to avoid key collisions. Others can be written concurrently."""
        with ExitStack() as locks:
            for name in sorted(set(names)):
                locks.enter_context(
                    self._write_locks.setdefault(name, threading.Lock())
                )
            yield

    def _entry(self, name: Name) -> Entry:
        if entry := self._catalog.contents.entries.get(name):
            return entry
        raise StoreError(f"{self.uri} has no collection {name}")

    def _entries(self, group: CollectionGroup) -> list[Entry]:
        entries = [self._entry(name) for name in group.names]
        for definition in (entry.definition for entry in entries):
            if (definition.key, definition.columns) != (group.key, group.columns):
                raise StoreError(
                    f"{definition.name} is stored with other columns or another key"
                )
        return entries

    def _scan(self, group: CollectionGroup, entries: list[Entry]) -> DataFrame:
        folders = [
            layout.get_write_path(e.definition.name, w)
            for e in entries
            for w in e.writes
        ]
        rows = self._own_files(
            layout.read_rows(self.spark, self._rows_root, group, folders)
        )
        deletion_paths = sorted(
            {f"{self._deletions_root}/{d}" for e in entries for d in e.deletions}
        )
        if not deletion_paths:
            return rows
        deleted_df = layout.read_row_addresses(
            self.spark, deletion_paths, [e.definition.name for e in entries]
        )
        if not _can_broadcast_deletions(entries):
            return bloom_anti_join(rows, deleted_df)
        return rows.join(
            F.broadcast(deleted_df), layout.ROW_ADDRESS_COLUMNS, "left_anti"
        ).select(rows["*"])

    def _in_jobs(
        self,
        write_chunk: Callable[[CollectionGroup, DataFrame], WriteStatsByCollection],
        group: CollectionGroup,
        rows: DataFrame | None,
    ) -> WriteStatsByCollection:
        stats = {}
        if rows is not None:
            for chunk in group.chunks(self.collections_per_job):
                stats |= write_chunk(chunk, chunk.own_rows(rows))
        return stats

    def _commit(
        self,
        group: CollectionGroup,
        insert_stats: WriteStatsByCollection,
        delete_stats: WriteStatsByCollection,
        *,
        marks: MarkersByCollection,
        truncate: bool,
    ) -> None:
        with self._catalog.change() as draft:
            for name in group.names:
                if truncate:
                    draft.update(name, writes=[], deletions=[], n_deleted=0)
                    draft.update(name, lacks_source_keys=False)
                _record_edit(
                    draft, name, insert_stats.get(name), delete_stats.get(name), marks
                )


def _can_broadcast_deletions(entries: list[Entry]) -> bool:
    return sum(entry.n_deleted for entry in entries) <= MAX_BROADCAST_DELETIONS


def _select_validated_columns(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Validate and select the columns to write. Parquet type drift would only fail on read."""
    actual_types = {column.name: type_name(column.dataType) for column in rows.schema}
    for column in StructType.fromDDL(group.schema):
        if (actual := actual_types.get(column.name, "missing")) != (
            expected := type_name(column.dataType)
        ):
            raise StoreError(
                f"column {column.name} should be {expected} but is {actual}"
            )
    source_key = SOURCE_KEY_COLUMN if SOURCE_KEY_COLUMN in actual_types else "NULL"
    source_key = (
        f"try_cast({source_key} AS {group.columns[group.key]}) AS {SOURCE_KEY_COLUMN}"
    )
    return rows.selectExpr(*map(quoted, group.row_columns), source_key)


def _size(stats: layout.WriteStats | None) -> int:
    return stats.n_rows if stats else 0


def _record_edit(
    draft: Contents,
    name: Name,
    insert_stats: layout.WriteStats | None,
    delete_stats: layout.WriteStats | None,
    marks: MarkersByCollection,
) -> None:
    entry = draft.entries[name]
    draft.update(name, marks={**entry.marks, **marks.get(name, {})})
    if _size(delete_stats):
        deletions = [*entry.deletions, delete_stats.write_id]
        draft.update(
            name, deletions=deletions, n_deleted=entry.n_deleted + delete_stats.n_rows
        )
    if _size(insert_stats):
        draft.update(
            name,
            definition=entry.definition.with_partitions(insert_stats.partition_names),
            writes=[*entry.writes, insert_stats.write_id],
            key_bound=max(entry.key_bound, insert_stats.key_bound),
            has_new_keys=entry.has_new_keys or insert_stats.has_new_keys,
            lacks_source_keys=entry.lacks_source_keys or insert_stats.lacks_source_keys,
        )

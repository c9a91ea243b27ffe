"""Groups of collections that are read, validated and written as a single DataFrame.

A job over many collections runs one Spark plan per group rather than one per collection.
Per-collection settings, such as vector dimensions, are supplied through a ``CASE`` expression or a
broadcast table. Joins never shuffle rows by collection name, which is a heavily skewed key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vecferry.catalog import (
    DEFAULT_PARTITION,
    DYNAMIC_COLUMN,
    NAME_COLUMNS,
    NAMES_SCHEMA,
    PLACEMENT_COLUMNS,
    Collection,
    Field,
    Name,
)
from vecferry.errors import StoreError
from vecferry.functions.sql_text import (
    in_collections,
    case_by_collection,
    to_schema_ddl,
    literal,
    quoted,
    type_name,
)
from vecferry.runtime.frames import collect_metadata, create_local_dataframe


@dataclass(frozen=True)
class CollectionGroup:
    """A possibly empty group of collections that share the same columns and primary key column."""

    key: str
    columns: Mapping[str, str]
    collections: tuple[Collection, ...] = ()

    def __iter__(self) -> Iterator[Collection]:
        return iter(self.collections)

    def __len__(self) -> int:
        return len(self.collections)

    @classmethod
    def of(cls, first: Collection, *others: Collection) -> CollectionGroup:
        if mismatched_names := [str(c.name) for c in others if c.shape != first.shape]:
            raise ValueError(
                f"the columns of {', '.join(mismatched_names)} differ from {first.name}'s"
            )
        return cls(first.key, first.columns, (first, *others))

    @classmethod
    def modelled_on(
        cls, df: DataFrame, key: str, names: Iterable[Name]
    ) -> CollectionGroup:
        """Build a group of the named collections with default settings and the data columns of ``df``."""
        column_types = get_data_column_types(df)
        fields = tuple(
            Field(
                column, data_type, is_primary=column == key, is_nullable=column != key
            )
            for column, data_type in column_types.items()
            if column != DYNAMIC_COLUMN
        )
        collections = (
            Collection(
                *name,
                fields,
                enable_dynamic=DYNAMIC_COLUMN in column_types,
                columns=column_types,
            )
            for name in names
        )
        return cls(key, column_types, tuple(collections))

    @property
    def names(self) -> list[Name]:
        return [collection.name for collection in self]

    @property
    def row_key(self) -> list[str]:
        """The composite key across the group: database name, collection name and primary key."""
        return [*NAME_COLUMNS, self.key]

    @property
    def row_columns(self) -> dict[str, str]:
        """The placement and data columns, mapped to their types."""
        return {**dict.fromkeys(PLACEMENT_COLUMNS, "string"), **self.columns}

    @property
    def schema(self) -> str:
        return to_schema_ddl(self.row_columns)

    def where(self, predicate: Callable[[Collection], bool]) -> CollectionGroup:
        return replace(self, collections=tuple(filter(predicate, self)))

    def chunks(self, size: int) -> list[CollectionGroup]:
        offsets = range(0, len(self), size)
        return [
            replace(self, collections=self.collections[i : i + size]) for i in offsets
        ]

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this group's collections. The predicate is pushed down to the file scan."""
        return df.where(in_collections(self.names))

    def with_generated_values(self, df: DataFrame) -> DataFrame:
        """Compute generated columns using the expressions defined by each row's collection."""
        exprs_by_column = defaultdict(dict)
        for collection in self:
            for column, expr in collection.generated.items():
                exprs_by_column[column][
                    collection.name
                ] = f"CAST(({expr}) AS {self.columns[column]})"
        generated = {
            c: F.expr(case_by_collection(exprs, quoted(c)))
            for c, exprs in exprs_by_column.items()
        }
        return df.withColumns(generated) if generated else df


def group_by_schema(collections: Iterable[Collection]) -> list[CollectionGroup]:
    """Group collections by schema, producing as few groups as possible."""
    collections_by_schema = defaultdict(list)
    for collection in collections:
        collections_by_schema[collection.shape].append(collection)
    return [CollectionGroup.of(*members) for members in collections_by_schema.values()]


def get_data_column_types(df: DataFrame) -> dict[str, str]:
    """Map each column of ``df`` to its type, excluding the placement columns."""
    return {
        f.name: type_name(f.dataType)
        for f in df.schema
        if f.name not in PLACEMENT_COLUMNS
    }


def join_collection_values(
    df: DataFrame, values_by_name: Mapping[Name, tuple], schema: str
) -> DataFrame:
    """Left join per-collection values as the columns in ``schema``. Unmatched rows get nulls.

    The broadcast table has one row per collection, so the metadata size limit applies to it.
    """
    records = ((*name, *values) for name, values in values_by_name.items())
    lookup_df = create_local_dataframe(
        df.sparkSession, records, f"{NAMES_SCHEMA}, {schema}"
    )
    return df.join(F.broadcast(lookup_df), NAME_COLUMNS, "left")


def collect_by_collection(df: DataFrame) -> dict[Name, Row]:
    """Collect a DataFrame with one row per collection into a dict keyed by collection name."""
    rows = collect_metadata(df, "collections")
    return {Name(row.db_name, row.collection_name): row for row in rows}


def collect_collection_names(df: DataFrame) -> list[Name]:
    """Return the sorted, distinct collection names in ``df``, for tables without a catalog."""
    return sorted(collect_by_collection(df.select(*NAME_COLUMNS).distinct()))


def infer_collection_definition(name: Name, df: DataFrame) -> Collection:
    """Infer a collection definition from a table's schema, without settings, partitions or indexes."""
    if reserved := [
        column for column in df.columns if column.lower() in PLACEMENT_COLUMNS
    ]:
        raise StoreError(f"{name} uses the reserved column names {', '.join(reserved)}")
    column_types = get_data_column_types(df)
    return Collection(
        *name,
        tuple(Field(*column) for column in column_types.items()),
        columns=column_types,
    )


def with_placement_columns(name: Name, df: DataFrame) -> DataFrame:
    """Add any missing placement columns, using the given collection and the default partition."""
    defaults = zip(PLACEMENT_COLUMNS, (*name, DEFAULT_PARTITION))
    placement_exprs = (
        f"{literal(value)} AS {c}" for c, value in defaults if c not in df.columns
    )
    return df.selectExpr(*placement_exprs, "*")

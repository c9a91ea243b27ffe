"""Collection definitions: fields, settings, partitions, aliases and indexes.

Rows are represented as DataFrames that begin with three placement columns (``db_name``,
``collection_name``, ``partition_name``), followed by the collection's data columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any, NamedTuple

# Every store has a default database, and every collection has a default partition.
DEFAULT_DB = "default"
DEFAULT_PARTITION = "_default"

# With a partition key, the partitions are buckets named _default_0, _default_1 and so on.
BUCKET_PREFIX = f"{DEFAULT_PARTITION}_"

NAME_COLUMNS = ["db_name", "collection_name"]
NAMES_SCHEMA = "db_name string, collection_name string"
PARTITION_COLUMN = "partition_name"
PLACEMENT_COLUMNS = [*NAME_COLUMNS, PARTITION_COLUMN]

# Stores a row's undeclared (dynamic) fields as a single JSON object.
DYNAMIC_COLUMN = "extra"

# Stores the original source key of a row whose key was reassigned.
SOURCE_KEY_COLUMN = "_source_key"

DATABASES_SCHEMA = "db_name string, props map<string,string>"

DEFINITIONS_SCHEMA = """
    db_name string, collection_name string, description string,
    auto_id boolean, enable_dynamic boolean, consistency string,
    num_shards int, num_partitions int, props map<string,string>,
    field_defs array<struct<field_name:string, data_type:string, is_primary:boolean,
        is_partition_key:boolean, is_nullable:boolean, dim:int, max_length:int>>,
    partition_names array<string>, alias_names array<string>,
    index_defs array<struct<index_name:string, field_name:string, index_type:string,
        metric:string, params:map<string,string>>>
"""

Properties = Mapping[str, str | None]


class Name(NamedTuple):
    """The case-sensitive identifier of a collection within a store."""

    db_name: str
    collection_name: str

    def __str__(self) -> str:
        return f"{self.db_name}.{self.collection_name}"


@dataclass(frozen=True)
class Field:
    """A field declared in a collection's schema.

    ``data_type`` is a Spark type name, ``dim`` is the vector dimension (in bits for binary
    vectors) and ``max_length`` is the maximum string length in UTF-8 bytes.
    """

    field_name: str
    data_type: str
    is_primary: bool = False
    is_partition_key: bool = False
    is_nullable: bool = True
    dim: int | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class Index:
    """An index definition, passed to the target unchanged and never interpreted."""

    index_name: str
    field_name: str
    index_type: str | None = None
    metric: str | None = None
    params: Properties = field(default_factory=dict)


@dataclass(frozen=True)
class Collection:
    """A collection definition.

    ``columns`` maps each data column's name to its type, and defaults to the declared fields
    plus the dynamic column. With a partition key, ``num_partitions`` is the number of buckets
    across which the key's values are distributed.
    ``generated`` maps each store-generated field to its Spark SQL expression.
    """

    db_name: str
    collection_name: str
    field_defs: tuple[Field, ...]
    description: str | None = None
    auto_id: bool = False
    enable_dynamic: bool = False
    consistency: str = "BOUNDED"
    num_shards: int = 1
    num_partitions: int = 1
    props: Properties = field(default_factory=dict)
    partition_names: tuple[str, ...] = (DEFAULT_PARTITION,)
    alias_names: tuple[str, ...] = ()
    index_defs: tuple[Index, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.columns:
            column_types = {f.field_name: f.data_type for f in self.field_defs}
            column_types.setdefault(DYNAMIC_COLUMN, "string")
            object.__setattr__(self, "columns", column_types)

    @property
    def name(self) -> Name:
        return Name(self.db_name, self.collection_name)

    @property
    def key(self) -> str:
        """The primary key, or the first column if ``columns`` contains no primary key field."""
        primary_keys = (f.field_name for f in self.field_defs if f.is_primary)
        return next(
            name for name in (*primary_keys, *self.columns) if name in self.columns
        )

    @property
    def partition_key(self) -> str | None:
        return next((f.field_name for f in self.field_defs if f.is_partition_key), None)

    @property
    def layout(self) -> tuple[str, int] | None:
        """The partition key and bucket count, if any. Equal layouts partition rows identically."""
        return (self.partition_key, self.num_partitions) if self.partition_key else None

    @property
    def shape(self) -> tuple:
        """The key and column schema. Collections with equal shapes can share a DataFrame."""
        return self.key, tuple(sorted(self.columns.items()))

    @property
    def signature(self) -> frozenset:
        """The name, type and dimension of each field, for comparing schemas."""
        return frozenset((f.field_name, f.data_type, f.dim) for f in self.field_defs)

    @property
    def store_made(self) -> frozenset[str]:
        """The store-generated columns, whose values can differ between source and target."""
        return frozenset([*self.generated, *([self.key] if self.auto_id else [])])

    def with_generated(self, expressions: Mapping[str, str]) -> Collection:
        """Return a copy with generation expressions for the given declared, non-key fields."""
        allowed_fields = {f.field_name for f in self.field_defs} - {self.key}
        if invalid_fields := sorted(expressions.keys() - allowed_fields):
            raise ValueError(f"{self.name} cannot generate {', '.join(invalid_fields)}")
        return replace(self, generated={**self.generated, **expressions})

    def with_fields_of(self, other: Collection) -> Collection:
        """Return a copy with the fields of ``other``, preserving the metadata of shared fields."""
        shared_fields = {
            f.field_name: replace(f, is_primary=f.field_name == other.key)
            for f in self.field_defs
            if other.columns.get(f.field_name) == f.data_type
        }
        updated = replace(
            self,
            field_defs=tuple(
                shared_fields.get(f.field_name, f) for f in other.field_defs
            ),
            columns=other.columns,
            index_defs=tuple(
                index for index in self.index_defs if index.field_name in shared_fields
            ),
            generated={
                name: expr
                for name, expr in self.generated.items()
                if name in shared_fields
            },
        )
        if updated.partition_key == self.partition_key:
            return updated
        return replace(updated, num_partitions=1, partition_names=(DEFAULT_PARTITION,))

    def with_partitions(self, partition_names: Iterable[str]) -> Collection:
        """Return a copy with the named partitions added. No-op if there is a partition key."""
        merged_names = tuple(dict.fromkeys([*self.partition_names, *partition_names]))
        if self.partition_key or merged_names == self.partition_names:
            return self
        return replace(
            self, partition_names=merged_names, num_partitions=len(merged_names)
        )

    def with_partition_key(self, field_name: str, n_buckets: int) -> Collection:
        """Return a copy bucketed by ``field_name``, replacing existing partitions or buckets."""
        if n_buckets < 1 or field_name not in (f.field_name for f in self.field_defs):
            raise ValueError(
                f"{self.name} cannot have {n_buckets} buckets by {field_name}"
            )
        updated_fields = (
            replace(f, is_partition_key=f.field_name == field_name)
            for f in self.field_defs
        )
        return replace(
            self,
            field_defs=tuple(updated_fields),
            num_partitions=n_buckets,
            partition_names=tuple(f"{BUCKET_PREFIX}{i}" for i in range(n_buckets)),
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, record: Mapping[str, Any]) -> Collection:
        """Parse a catalog record. Null lists and maps become empty; unknown keys are ignored."""
        known_values = {f.name: record[f.name] for f in fields(cls) if f.name in record}
        indexes = record.get("index_defs") or ()
        nested_values = {
            "field_defs": tuple(Field(**f) for f in record["field_defs"]),
            "props": record.get("props") or {},
            "partition_names": tuple(record.get("partition_names") or ()),
            "alias_names": tuple(record.get("alias_names") or ()),
            "index_defs": tuple(
                Index(**i | {"params": i.get("params") or {}}) for i in indexes
            ),
        }
        return cls(**known_values | nested_values)

"""Map selected source collections to target collections."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from vecferry.catalog import NAME_COLUMNS, Collection, Name, Properties
from vecferry.errors import PreflightError
from vecferry.functions.sql_text import case_by_collection, literal, quoted
from vecferry.groups import CollectionGroup
from vecferry.plans.selection import TRIM_CHARS, WILDCARD, Selection, select_from_store
from vecferry.runtime.frames import union_or_empty
from vecferry.sources.base import Source

# Maps a source definition to a target definition, changing names, settings, buckets or indexes.
Redefinition = Callable[[Collection], Collection]


@dataclass(frozen=True)
class Move:
    """A target collection and the source collections to copy into it."""

    sources: tuple[Collection, ...]
    definition: Collection
    db_props: Properties

    @property
    def name(self) -> Name:
        return self.definition.name

    def fits(self, existing: Collection | None = None) -> bool:
        """Check that all source schemas are compatible with each other and any existing target.

        With ``auto_id`` the key field must also match, or generated keys would overwrite a
        different field.
        """
        target = existing or self.definition
        return all(
            source.signature == target.signature
            and source.columns.items() <= target.columns.items()
            and source.auto_id == self.definition.auto_id
            and (source.key == target.key or not source.auto_id)
            for source in self.sources
        )


def plan_moves(
    source: Source,
    include: Selection = WILDCARD,
    skip: str = "",
    target_db: str | None = None,
    redefine: Redefinition | None = None,
) -> list[Move]:
    """Resolve a selection against the source catalog and map it to target names.

    Collections keep their database unless ``target_db`` overrides it, in which case no database
    properties are inherited. Collections with the same target name are grouped into one move.
    """
    target_db = (target_db or "").strip(TRIM_CHARS)
    db_props = {} if target_db else source.databases()
    sources = defaultdict(list)
    target_defs = defaultdict(list)
    for source_def in source.describe(select_from_store(source, include, skip)):
        target_def = redefine(source_def) if redefine else source_def
        target_def = replace(target_def, db_name=target_db or target_def.db_name)
        sources[target_def.name].append(source_def)
        target_defs[target_def.name].append(target_def)
    return [
        Move(
            tuple(sources[name]),
            _merge_definitions(target_defs[name]),
            db_props.get(name.db_name, {}),
        )
        for name in sources
    ]


def _merge_definitions(definitions: list[Collection]) -> Collection:
    """Return the first definition, extended with the partitions and aliases of the others."""
    aliases = dict.fromkeys(alias for d in definitions for alias in d.alias_names)
    return replace(definitions[0], alias_names=tuple(aliases)).with_partitions(
        name for d in definitions if not d.partition_key for name in d.partition_names
    )


class RelocatedSource(Source):
    """A view of the selected source data under its target names, i.e. the expected target state.

    Jobs that compare or synchronize two stores match collections by name. Pass them this view
    when the data was copied to another database or limited to certain ``partitions``. Fields
    generated by the target are null in this view.
    """

    def __init__(
        self,
        source: Source,
        moves: Iterable[Move],
        partitions: Sequence[str] | None = None,
    ):
        if partitions is not None and not source.knows_partitions:
            raise PreflightError(
                [f"{source.uri} does not tell which partition a row is in"]
            )
        super().__init__(source.spark, source.uri)
        self.collections_per_job = source.collections_per_job
        self.knows_partitions = source.knows_partitions
        self._source = source
        self._partitions = partitions
        self._moves = {move.name: move for move in moves}

    def databases(self) -> dict[str, Properties]:
        return {name.db_name: move.db_props for name, move in self._moves.items()}

    def collections(self) -> dict[Name, Collection]:
        return {name: move.definition for name, move in self._moves.items()}

    def identity(self, name: Name) -> tuple:
        return self._source.identity(self._moves[name].sources[0].name)

    def is_clustered(self, group: CollectionGroup) -> bool:
        same_layout = all(
            s.layout == c.layout for c in group for s in self._moves[c.name].sources
        )
        source_groups = self._source.groups(self._landing(group))
        return same_layout and all(map(self._source.is_clustered, source_groups))

    def read(self, group: CollectionGroup) -> DataFrame:
        name_mapping = self._landing(group)
        name_exprs = {
            column: _target_name_sql(column, name_mapping) for column in NAME_COLUMNS
        }
        null_overrides = defaultdict(dict)
        for source_name, target_name in name_mapping.items():
            for column in self._moves[target_name].definition.generated:
                null_overrides[column][source_name] = "NULL"
        scans = []
        for source_group in self._source.groups(name_mapping):
            exprs = {
                c: case_by_collection(null_overrides[c], quoted(c))
                for c in source_group.row_columns
            }
            exprs |= name_exprs
            columns = (
                f"{exprs.get(column, f'CAST(NULL AS {data_type})')} AS {quoted(column)}"
                for column, data_type in group.row_columns.items()
            )
            scans.append(self._scan(source_group).selectExpr(*columns))
        return union_or_empty(self.spark, scans, group.schema)

    def _scan(self, source_group: CollectionGroup) -> DataFrame:
        if self._partitions is None:
            return self._source.read(source_group)
        return self._source.read_partitions(source_group, self._partitions)

    def _landing(self, group: CollectionGroup) -> dict[Name, Name]:
        return {s.name: name for name in group.names for s in self._moves[name].sources}


def _target_name_sql(column: str, name_mapping: dict[Name, Name]) -> str:
    """Build the SQL expression that maps a row's database or collection name to its target name."""
    idx = NAME_COLUMNS.index(column)
    renames = {
        old: literal(new[idx])
        for old, new in name_mapping.items()
        if old[idx] != new[idx]
    }
    return case_by_collection(renames, column)

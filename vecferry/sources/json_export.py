"""JSON Lines exports for moving collections between stores with no direct connection."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from vecferry.catalog import Collection, Name, Properties
from vecferry.errors import StoreError
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import count_by_name, empty_table, parse_observed_counts
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.base import FileSource, Source
from vecferry.sources.folder_layout import LABEL_COLUMN, label, label_column

_MANIFEST_FILE = "manifest.json"

# Spark's default formats would truncate timestamps to milliseconds.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class JsonExport(FileSource):
    """An export with one folder per collection and a manifest of definitions and row counts.

    The manifest is written last, so an interrupted export cannot be opened.
    """

    def __init__(self, spark: SparkSession, folder: str):
        export_dir = Folder(spark, folder)
        super().__init__(spark, export_dir.uri)
        if not export_dir.exists(_MANIFEST_FILE):
            raise StoreError(f"{self.uri} holds no complete export")
        manifest = export_dir.read_json(_MANIFEST_FILE)
        self._databases = manifest["databases"]
        self._collections: dict[Name, Collection] = {}
        self.row_counts: dict[Name, int] = {}
        for record in manifest["collections"]:
            collection = Collection.from_dict(record)
            self._collections[collection.name] = collection
            self.row_counts[collection.name] = record["n_rows"]

    @classmethod
    def write(
        cls,
        source: Source,
        names: Iterable[Name],
        folder: str,
        compression: str = "none",
    ) -> JsonExport:
        """Export the named collections, keys included, to a folder that must be new or empty."""
        spark = source.spark
        collections = source.describe(names)
        export_dir = Folder(spark, folder)
        if export_dir.find("*"):
            raise StoreError(f"{export_dir.uri} is not empty")
        counts: dict[Name, int] = {}

        def export_group(group: CollectionGroup) -> None:
            for chunk in group.chunks(source.collections_per_job):
                counts.update(
                    _write_json_lines(
                        source.read(chunk), chunk, export_dir.uri, compression
                    )
                )

        map_concurrently(
            spark, export_group, source.groups(c.name for c in collections)
        )
        databases = source.databases()
        manifest = {
            "databases": {c.db_name: databases.get(c.db_name, {}) for c in collections},
            "collections": [
                c.to_dict() | {"n_rows": counts[c.name]} for c in collections
            ],
        }
        export_dir.publish_json(_MANIFEST_FILE, manifest)
        return cls(spark, folder)

    def databases(self) -> dict[str, Properties]:
        return self._databases

    def collections(self) -> dict[Name, Collection]:
        return self._collections

    def read(self, group: CollectionGroup) -> DataFrame:
        """Read the exported rows. A record that does not match the exported schema fails the job."""
        non_empty = [c for c in self.describe(group.names) if self.row_counts[c.name]]
        if not non_empty:
            return empty_table(self.spark, group.schema)
        paths = [
            f"{self.uri}/{_schema_folder_name(c)}/{LABEL_COLUMN}={label(c.name)}"
            for c in non_empty
        ]
        schema = _with_string_map_keys(StructType.fromDDL(group.schema))
        json_df = self.spark.read.options(**_TIME_FORMATS).json(
            paths, schema, mode="FAILFAST"
        )
        casts = (
            f"CAST({quoted(c)} AS {t}) AS {quoted(c)}"
            for c, t in group.row_columns.items()
        )
        return self._own_files(json_df).selectExpr(*casts)


def _write_json_lines(
    rows: DataFrame, group: CollectionGroup, root: str, compression: str
) -> dict[Name, int]:
    observation = Observation()
    (
        rows.withColumn(LABEL_COLUMN, label_column(group))
        .observe(observation, count_by_name(F.col(LABEL_COLUMN)).alias("counts"))
        .write.partitionBy(LABEL_COLUMN)
        .options(compression=compression, **_TIME_FORMATS)
        .json(f"{root}/{_schema_folder_name(group.collections[0])}", mode="append")
    )
    counts = parse_observed_counts(observation.get["counts"], "collections")
    return {name: counts[label(name)] for name in group.names}


def _schema_folder_name(collection: Collection) -> str:
    """Hash the schema into a folder name, so matching collections share one partitioned write."""
    return hashlib.sha256(repr(collection.shape).encode()).hexdigest()[:12]


def _with_string_map_keys(data_type: DataType) -> DataType:
    """Recursively change map key types (e.g. in sparse vectors) to string, as JSON requires."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_map_keys(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_map_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_map_keys(f.dataType)) for f in data_type]
        )
    return data_type

"""Prepare a table-backed catalog of any size using distributed joins.

Each job reads catalog tables, writes the updated target catalog to a new ``output_dir`` and
returns it as a ``Snapshot``. Nothing is collected to the driver. ``jobs.definitions`` applies the
same rules through the API of a store that will receive rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import DATABASES_SCHEMA, DEFAULT_DB, NAME_COLUMNS
from vecferry.runtime.frames import empty_table
from vecferry.sources import Snapshot, Source


def create_databases(source: Source, target: Source, output_dir: str) -> Snapshot:
    """Add missing databases required by the source collections, copying their source properties."""
    databases_df = _add_missing_databases(target.databases_table(), source)
    return _write_target_catalog(output_dir, databases_df, target.definitions_table())


def replicate_catalog(source: Source, output_dir: str) -> Snapshot:
    """Create a target catalog with an empty copy of every source collection."""
    databases_df = _add_missing_databases(
        empty_table(source.spark, DATABASES_SCHEMA), source
    )
    return _write_target_catalog(output_dir, databases_df, source.definitions_table())


def add_indexes(source: Source, target: Source, output_dir: str) -> Snapshot:
    """Add source indexes on declared target fields, unless the field is indexed or the name is in use."""
    source_indexes_df = source.definitions_table().select(
        *NAME_COLUMNS, F.col("index_defs").alias("offered")
    )
    missing_indexes = """filter(offered, new -> array_contains(field_defs.field_name, new.field_name)
        AND NOT array_contains(index_defs.field_name, new.field_name)
        AND NOT array_contains(index_defs.index_name, new.index_name))"""
    updated_df = (
        _fill_null_containers(target.definitions_table())
        .join(source_indexes_df, NAME_COLUMNS, "left")
        .withColumn(
            "index_defs",
            F.expr(f"concat(index_defs, coalesce({missing_indexes}, array()))"),
        )
    )
    return _write_target_catalog(
        output_dir, target.databases_table(), updated_df.drop("offered")
    )


def _add_missing_databases(databases_df: DataFrame, source: Source) -> DataFrame:
    required_df = (
        source.definitions_table()
        .select("db_name")
        .where(F.col("db_name") != DEFAULT_DB)
    )
    missing_df = required_df.distinct().join(databases_df, "db_name", "left_anti")
    return databases_df.unionByName(
        missing_df.join(source.databases_table(), "db_name", "left")
    )


def _fill_null_containers(definitions_df: DataFrame) -> DataFrame:
    """Replace null arrays and maps with empty ones, as every store does."""
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("alias_names", "index_defs")
    }
    array_columns["index_defs"] = F.transform(
        array_columns["index_defs"],
        lambda index: index.withField(
            "params", F.coalesce(index.params, F.create_map())
        ),
    )
    return definitions_df.withColumns(
        {**array_columns, "props": F.coalesce("props", F.create_map())}
    )


def _write_target_catalog(
    output_dir: str, databases_df: DataFrame, definitions_df: DataFrame
) -> Snapshot:
    databases_df = databases_df.withColumn("props", F.coalesce("props", F.create_map()))
    return Snapshot.write_catalog(
        output_dir, databases_df, _fill_null_containers(definitions_df), "target"
    )

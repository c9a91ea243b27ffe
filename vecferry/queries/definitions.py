"""Migrate databases, collections, indexes and aliases to a target store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import DEFAULT_PARTITION, NAME_COLUMNS, NAMES_SCHEMA, Name
from vecferry.groups import with_placement_columns
from vecferry.jobs import catalogs
from vecferry.jobs.load import load_named_collections
from vecferry.jobs.migrate import migrate
from vecferry.jobs.refresh import refresh_with_alias_swap
from vecferry.operators.summaries import fill_missing_collections
from vecferry.plans.audits import definition_differences
from vecferry.queries.rehearsal import (
    VECTOR,
    WRITTEN_AT,
    create_empty_target,
    reopen_store,
    sorted_entries,
    source_snapshot,
    target_snapshot,
    vector_checksum,
    create_writable_target,
)
from vecferry.runtime.frames import empty_table, create_local_dataframe, union_all
from vecferry.runtime.scratch import create_scratch_folder
from vecferry.sources import FolderStore


def create_missing_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the databases required for a full migration and list all target databases."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    updated_target = catalogs.create_databases(
        source, target, create_scratch_folder(spark, "catalog")
    )
    before_df = target.databases_table().select("db_name", F.lit(True).alias("existed"))
    databases_df = updated_target.databases_table().join(before_df, "db_name", "left")
    return databases_df.select(
        "db_name", F.isnull("existed").alias("created"), sorted_entries("props")
    )


def replicate_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty replica of every collection and return the stored definitions."""
    replica = catalogs.replicate_catalog(
        source_snapshot(spark, data_dir), create_scratch_folder(spark, "catalog")
    )
    partition_key = F.expr(
        "get(filter(field_defs, f -> f.is_partition_key), 0).field_name"
    )
    named_partitions = F.array_remove("partition_names", DEFAULT_PARTITION)
    return replica.definitions_table().select(
        *NAME_COLUMNS,
        "description",
        "auto_id",
        "enable_dynamic",
        "consistency",
        "num_shards",
        "field_defs",
        sorted_entries("props"),
        partition_key.alias("partition_key"),
        F.when(partition_key.isNotNull(), F.col("num_partitions")).alias(
            "key_partitions"
        ),
        F.sort_array(named_partitions).alias("created_partitions"),
        F.sort_array("alias_names").alias("alias_names"),
        F.sort_array("index_defs.index_name").alias("index_names"),
    )


def add_missing_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing index definitions to the target and list all target indexes."""
    source = source_snapshot(spark, data_dir)
    target = target_snapshot(spark, data_dir)
    updated_target = catalogs.add_indexes(
        source, target, create_scratch_folder(spark, "catalog")
    )
    before_df = target.definitions_table().selectExpr(
        *NAME_COLUMNS, "explode(index_defs.index_name) AS index_name", "false AS added"
    )
    indexes_df = updated_target.definitions_table().select(
        *NAME_COLUMNS, F.inline("index_defs")
    )
    return (
        indexes_df.withColumn("params", sorted_entries("params"))
        .join(before_df, [*NAME_COLUMNS, "index_name"], "left")
        .fillna(True, "added")
    )


def verify_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff source and target fields, settings, properties, partitions, aliases and indexes."""
    stores = source_snapshot(spark, data_dir), target_snapshot(spark, data_dir)
    return definition_differences(*(store.definitions_table() for store in stores))


def read_through_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate aliased collections and query each one on the target by alias."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    migrate(
        source,
        target,
        [name for name, c in source.collections().items() if c.alias_names],
    )
    return _read_contents_by_alias(target)


def recopy_and_switch_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh aliased target collections and query each alias before and after the swap."""
    source = source_snapshot(spark, data_dir)
    target = create_writable_target(spark, data_dir)
    aliased = {
        name
        for name, collection in target.collections().items()
        if collection.alias_names
    }
    names_to_refresh = sorted(aliased & source.collections().keys())
    load_named_collections(
        target,
        [n for n in target_snapshot(spark, data_dir).loaded_names() if n in aliased],
    )
    before_df = _read_contents_by_alias(target).selectExpr(
        "db_name",
        "alias_name",
        "collection_name AS old_collection",
        "n_rows AS rows_before",
    )
    refresh_with_alias_swap(source, target, names_to_refresh)
    return before_df.join(
        _read_contents_by_alias(target), ["db_name", "alias_name"]
    ).selectExpr(
        "db_name",
        "alias_name",
        "old_collection",
        "collection_name AS new_collection",
        "rows_before",
        "n_rows AS rows_after",
        "abs_sum",
    )


def _read_contents_by_alias(target: FolderStore) -> DataFrame:
    """Reopen the store and return the resolved collection and summary statistics per alias."""
    spark, target = target.spark, reopen_store(target)
    aliases = [
        Name(c.db_name, a) for c in target.collections().values() for a in c.alias_names
    ]
    empty_df = empty_table(spark, f"{VECTOR} array<float>, {WRITTEN_AT} timestamp_ntz")
    tables = [
        with_placement_columns(alias, target.table(alias).to(empty_df.schema))
        for alias in aliases
    ]
    stats_df = (
        union_all(tables or [with_placement_columns(Name("", ""), empty_df)])
        .groupBy(NAME_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            vector_checksum(),
            F.max(WRITTEN_AT).alias("newest"),
        )
    )
    resolved = [
        (*alias, target.resolve_alias(*alias).collection_name) for alias in aliases
    ]
    return (
        create_local_dataframe(spark, resolved, f"{NAMES_SCHEMA}, stands_for string")
        .join(fill_missing_collections(aliases, stats_df), NAME_COLUMNS)
        .toDF("db_name", "alias_name", "collection_name", "n_rows", "abs_sum", "newest")
    )

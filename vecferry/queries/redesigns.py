"""Migrations that also apply schema and layout changes a store cannot make in place."""

from collections import Counter
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, Collection
from vecferry.jobs.definitions import create_databases
from vecferry.jobs.intake import copy_with_schema_mapping
from vecferry.jobs.migrate import migrate
from vecferry.jobs.split import ROUTES_SCHEMA, copy_splitting_hot_values
from vecferry.operators.summaries import fill_missing_collections
from vecferry.plans.moves import plan_moves
from vecferry.queries.rehearsal import (
    PASSAGES,
    contents,
    create_empty_target,
    reopen_store,
    source_snapshot,
    vector_checksum,
    create_writable_target,
)
from vecferry.runtime.frames import union_or_empty
from vecferry.runtime.threads import map_concurrently
from vecferry.sources.folder_layout import STORED_IN


def flatten_with_renames(
    spark: SparkSession, data_dir: str, target_db: str = "flat"
) -> DataFrame:
    """Migrate into one database, renaming conflicting names and aliases to ``<db>_<name>``."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    name_counts = Counter(
        name
        for c in source.collections().values()
        for name in {c.collection_name, *c.alias_names}
    )

    def prefix_conflicting_names(collection: Collection) -> Collection:
        name, *aliases = (
            (
                f"{collection.db_name}_{old_name}"
                if name_counts[old_name] > 1
                else old_name
            )
            for old_name in (collection.collection_name, *collection.alias_names)
        )
        return replace(collection, collection_name=name, alias_names=tuple(aliases))

    report = migrate(
        source, target, target_db=target_db, redefine=prefix_conflicting_names
    )
    return (
        report.join(contents(target), NAME_COLUMNS)
        .join(reopen_store(target).definitions_table(), NAME_COLUMNS)
        .selectExpr(
            "collection_name",
            "source_dbs[0] AS source_db",
            "sort_array(alias_names) AS alias_names",
            "n_rows",
            "abs_sum",
        )
    )


def change_partition_key(
    spark: SparkSession, data_dir: str, field_name: str = "tenant", n_buckets: int = 4
) -> DataFrame:
    """Copy all passage collections bucketed by a field, and count values that span buckets."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in(PASSAGES)

    def apply_partition_key(collection: Collection) -> Collection:
        return collection.with_partition_key(field_name, n_buckets)

    migrate(source, target, group.names, redefine=apply_partition_key)
    stats = (
        reopen_store(target)
        .read(group, located=True)
        .groupBy(*NAME_COLUMNS, field_name)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(STORED_IN).alias("n_homes"),
            vector_checksum(),
        )
        .groupBy(NAME_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.expr("count_if(n_homes > 1) AS n_torn_values"),
            F.sum("abs_sum").alias("abs_sum"),
        )
    )
    partition_counts = target.definitions_table().select(
        *NAME_COLUMNS, "num_partitions"
    )
    return partition_counts.join(
        fill_missing_collections(group.names, stats), NAME_COLUMNS
    )


def split_hot_tenants(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Copy collections with a partition key, splitting each hot key into its own collection."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    partitioned_names = [
        name
        for name, collection in source.collections().items()
        if collection.partition_key
    ]
    # Create the databases first, because groups that run concurrently may share one.
    create_databases(plan_moves(source, partitioned_names), target)
    split_group = partial(copy_splitting_hot_values, source, target, share=share)
    routes = map_concurrently(spark, split_group, source.groups(partitioned_names))
    destinations = union_or_empty(spark, routes, ROUTES_SCHEMA).selectExpr(
        "db_name",
        "moved_to AS collection_name",
        "collection_name AS split_from",
        "key_value",
    )
    stats = contents(target).join(destinations, NAME_COLUMNS, "left")
    return stats.select(*NAME_COLUMNS, "split_from", "key_value", "n_rows", "abs_sum")


def adapt_to_differing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load target collections whose schema differs from the source's, and count rows by outcome."""
    source = source_snapshot(spark, data_dir)
    target = create_writable_target(spark, data_dir, with_rows=False)
    source_collections = source.collections()
    mismatched_names = [
        name
        for name, collection in target.collections().items()
        if name in source_collections
        and collection.signature != source_collections[name].signature
    ]
    quarantined_rows = copy_with_schema_mapping(
        source, target, mismatched_names, f"{target.uri}/quarantine"
    )
    copied_rows = reopen_store(target).union_over(
        lambda df, _: df.select(NAME_COLUMNS), mismatched_names
    )
    return (
        copied_rows.unionByName(quarantined_rows, allowMissingColumns=True)
        .groupBy(*NAME_COLUMNS, F.expr("coalesce(reason, 'copied') AS outcome"))
        .agg(F.count("*").alias("n_rows"))
    )

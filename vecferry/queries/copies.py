"""Copy queries that show how values, keys, partitions and batches are written to the target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, PARTITION_COLUMN, PLACEMENT_COLUMNS
from vecferry.functions.sql_text import in_collections, case_by_collection, literal
from vecferry.functions.vectors import hashed_word_counts
from vecferry.groups import CollectionGroup
from vecferry.jobs import reshape
from vecferry.jobs.export import export_json, restore_json
from vecferry.jobs.migrate import migrate
from vecferry.operators.layout import (
    bucket_number,
    partition_folder,
    partition_key_text,
)
from vecferry.operators.summaries import fill_missing_collections
from vecferry.queries.rehearsal import (
    PASSAGE_KEY,
    PASSAGES,
    VECTOR,
    WRITTEN_AT,
    contents,
    create_empty_target,
    reopen_store,
    sorted_entries,
    source_snapshot,
    value_columns,
    vector_checksum,
)
from vecferry.runtime.scratch import create_scratch_folder
from vecferry.sources.folder_layout import FILE_COLUMN, STORED_IN


def copy_collection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the passage collections that do not use ``auto_id`` and return all target rows."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in(PASSAGES).where(lambda collection: not collection.auto_id)
    migrate(source, target, group.names)
    return (
        reopen_store(target)
        .read(group)
        .select(*PLACEMENT_COLUMNS, group.key, *value_columns(group))
    )


def copy_all_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listings, which cover nearly every field type, and return all target rows."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in("listings")
    migrate(source, target, group.names, keep_keys=True)
    map_columns = [
        column for column, dtype in group.columns.items() if dtype.startswith("map")
    ]
    target_df = (
        reopen_store(target)
        .read(group)
        .select(*PLACEMENT_COLUMNS, group.key, *value_columns(group))
    )
    return target_df.withColumns({c: sorted_entries(c) for c in map_columns})


def copy_with_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the images. ``kept_id`` is the source key, or null if the target generated a new one."""
    source, target = source_snapshot(spark, data_dir), create_empty_target(spark)
    group = source.group_in("images")
    migrate(source, target, group.names)
    target = reopen_store(target)
    is_key_preserved = F.expr(
        in_collections(c.name for c in target.describe(group.names) if not c.auto_id)
    )
    preserved_id = F.when(is_key_preserved, F.col(group.key)).alias("kept_id")
    return target.read(group).select(
        *group.row_key, preserved_id, PARTITION_COLUMN, *value_columns(group)
    )


def copy_without_generated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the listings to a target that generates their sparse vectors from the title field."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in("listings")
    field_exprs = {"sparse_terms": hashed_word_counts("title")}
    migrate(
        source,
        target,
        group.names,
        redefine=lambda c: c.with_generated(field_exprs),
        keep_keys=True,
    )
    target_df = reopen_store(target).read(group)
    return target_df.select(
        *NAME_COLUMNS,
        "sku",
        "title",
        sorted_entries("sparse_terms"),
        VECTOR,
        WRITTEN_AT,
    )


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all passages with keys 1, 2, 3... in write order and return the old-to-new key map."""
    passages = source_snapshot(spark, data_dir).table(PASSAGES)
    target = create_empty_target(spark)
    key_map_dir = f"{target.uri}/key_map"
    order_by = [WRITTEN_AT, PASSAGE_KEY]
    group = reshape.copy_with_dense_keys(
        passages, target, PASSAGE_KEY, order_by, key_map_dir
    )
    target_df = (
        reopen_store(target).read(group).withColumnRenamed(PASSAGE_KEY, "new_id")
    )
    return target_df.join(
        spark.read.parquet(key_map_dir), [*NAME_COLUMNS, "new_id"]
    ).select(*NAME_COLUMNS, "new_id", "old_id", WRITTEN_AT)


def copy_in_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 1000
) -> DataFrame:
    """Copy all collections in files of at most ``batch_size`` rows and return batch statistics."""
    target = create_empty_target(spark)
    migrate(source_snapshot(spark, data_dir), target, batch_size=batch_size)
    target = reopen_store(target)
    batch_stats = (
        target.union_over(
            lambda df, _: df.select(*NAME_COLUMNS, FILE_COLUMN), located=True
        )
        .groupBy(*NAME_COLUMNS, FILE_COLUMN)
        .agg(F.count("*").alias("size"))
        .groupBy(NAME_COLUMNS)
        .agg(
            F.sum("size").alias("batched_rows"),
            F.count_if(F.col("size") > batch_size).alias("n_oversized"),
            F.count("*").alias("n_batches"),
            F.max("size").alias("largest_batch"),
        )
    )
    totals = contents(target).select(*NAME_COLUMNS, "n_rows", "abs_sum")
    return totals.join(
        fill_missing_collections(target.collections(), batch_stats), NAME_COLUMNS
    )


def layout_by_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the collections that have a partition key and return the bucket of each key value."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    migrate(
        source,
        target,
        [name for name, c in source.collections().items() if c.partition_key],
    )

    def select_bucket_columns(df: DataFrame, group: CollectionGroup) -> DataFrame:
        num_partitions_sql = case_by_collection(
            {c.name: literal(c.num_partitions) for c in group}, "int(NULL)"
        )
        return df.select(
            *NAME_COLUMNS,
            partition_key_text(group).alias("key_value"),
            F.expr(num_partitions_sql).alias("num_partitions"),
            bucket_number(F.col(STORED_IN)).alias("bucket"),
        )

    return (
        reopen_store(target)
        .union_over(select_bucket_columns, located=True)
        .groupBy(*NAME_COLUMNS, "key_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("bucket").alias("n_buckets"),
            F.max("num_partitions").alias("num_partitions"),
            F.min("bucket").alias("bucket"),
        )
    )


def copy_named_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the collections without a partition key and return per-partition statistics."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    migrate(
        source,
        target,
        [n for n, c in source.collections().items() if not c.partition_key],
    )
    target = reopen_store(target)
    partition_stats = (
        target.union_over(
            lambda df, _: df.select(*NAME_COLUMNS, STORED_IN, VECTOR), located=True
        )
        .groupBy(*NAME_COLUMNS, STORED_IN)
        .agg(F.count("*").alias("n_rows"), vector_checksum())
    )
    source_partitions = _partitions(source.definitions_table()).withColumn(
        "declared", F.lit(True)
    )
    return (
        _partitions(target.definitions_table())
        .join(source_partitions, PLACEMENT_COLUMNS, "left")
        .withColumn(STORED_IN, partition_folder(F.col(PARTITION_COLUMN)))
        .join(partition_stats, [*NAME_COLUMNS, STORED_IN], "left")
        .drop(STORED_IN)
        .fillna({"declared": False, "n_rows": 0, "abs_sum": 0})
    )


def copy_listed_partitions(
    spark: SparkSession,
    data_dir: str,
    partitions: Sequence[str] = ("01", "open", "2025"),
) -> DataFrame:
    """Copy only the given partitions of the passage collections and return their rows."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in(PASSAGES).where(lambda collection: not collection.auto_id)
    migrate(source, target, group.names, partitions=partitions)
    target_df = reopen_store(target).read(group)
    return target_df.select(
        *PLACEMENT_COLUMNS, PASSAGE_KEY, "tenant", "body", VECTOR, WRITTEN_AT
    )


def export_restore_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the images as JSON Lines, restore them from the files alone and return all rows."""
    source = source_snapshot(spark, data_dir)
    target = create_empty_target(spark)
    group = source.group_in("images")
    export_dir = create_scratch_folder(spark, "export")
    export_json(source, export_dir, group.names)
    restore_json(export_dir, target)
    return (
        reopen_store(target)
        .read(group)
        .select(*group.row_key, PARTITION_COLUMN, *value_columns(group))
    )


def merge_keep_latest(
    spark: SparkSession, data_dir: str, target_db: str = "combined"
) -> DataFrame:
    """Merge listing collections that share a name, keeping the latest row for each key."""
    listings = source_snapshot(spark, data_dir).table("listings")
    target = create_empty_target(spark)
    group = reshape.merge_latest(listings, target, "sku", WRITTEN_AT, target_db)
    target_df = reopen_store(target).read(group)
    return target_df.select(
        "collection_name",
        "sku",
        "source_db",
        WRITTEN_AT,
        "n_candidates",
        "title",
        "price",
        VECTOR,
    )


def _partitions(definitions: DataFrame) -> DataFrame:
    return definitions.select(
        *NAME_COLUMNS, F.explode("partition_names").alias(PARTITION_COLUMN)
    )

"""Profile the source before a migration: sizes, invalid rows, duplicate keys and hot keys."""

from pyspark.sql import DataFrame, SparkSession

from vecferry.jobs import inventory
from vecferry.operators import keys, summaries
from vecferry.queries.rehearsal import (
    PASSAGE_KEY,
    PASSAGES,
    VECTOR,
    WRITTEN_AT,
    source_snapshot,
)


def count_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per collection, with totals per database and for the store."""
    return inventory.count_with_totals(source_snapshot(spark, data_dir))


def estimate_load_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each collection's vector and text bytes and its share of the total."""
    return inventory.estimate_memory(source_snapshot(spark, data_dir))


def check_row_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a strict target would reject, by collection, field and validation rule."""
    return inventory.count_violations(source_snapshot(spark, data_dir))


def find_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple rows, which a target enforcing unique keys would deduplicate."""
    return source_snapshot(spark, data_dir).union_over(
        lambda df, group: keys.find_duplicate_keys(df, group.key, VECTOR, WRITTEN_AT)
    )


def find_merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passage keys that would collide in a merge and report whether their rows match."""
    passages_df = source_snapshot(spark, data_dir).table(PASSAGES)
    content_columns = ["tenant", "doc_ref", "body", "tags", VECTOR]
    return keys.find_cross_database_keys(
        passages_df, PASSAGE_KEY, content_columns, WRITTEN_AT
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's exact row count and approximate distinct key count."""
    return inventory.estimate_keys(source_snapshot(spark, data_dir))


def approx_row_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passage size quantiles per collection to help choose a batch size."""
    return summaries.row_size_quantiles(
        source_snapshot(spark, data_dir).table(PASSAGES)
    )


def approx_hot_partition_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find partition key values that account for at least ``share`` of their collection's rows."""
    return inventory.find_hot_partition_keys(source_snapshot(spark, data_dir), share)

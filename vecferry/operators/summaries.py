"""Per-collection statistics: row counts, memory requirements and sketch-based estimates."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA, Name
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup, get_data_column_types
from vecferry.operators.layout import partition_key_text
from vecferry.runtime.frames import create_local_dataframe

# SQL templates for a value's size in bytes, keyed by data type. {} is the column placeholder.
_VECTOR_BYTES = {
    "array<float>": "4L * array_size({})",
    "map<int,float>": "8L * array_size(map_keys({}))",
    "binary": "octet_length({})",
}
_TEXT_BYTES = {"string": "octet_length({})"}
_TEXT_LIST_BYTES = {"array<string>": "octet_length(array_join({}, ''))"}


def fill_missing_collections(
    names: Iterable[Name], stats_df: DataFrame, keep_null: Iterable[str] = ()
) -> DataFrame:
    """Return one row of statistics per name, filling numeric nulls with 0 except in ``keep_null``.

    ``stats_df`` must have at most one row per collection, which bounds the broadcast size.
    """
    collections_df = create_local_dataframe(stats_df.sparkSession, names, NAMES_SCHEMA)
    fill_columns = sorted(set(stats_df.columns) - set(keep_null))
    return collections_df.join(F.broadcast(stats_df), NAME_COLUMNS, "left").fillna(
        0, fill_columns
    )


def row_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(NAME_COLUMNS).agg(F.count("*").alias("n_rows"))


def count_rollup(counts_df: DataFrame, databases_df: DataFrame) -> DataFrame:
    """Roll up collection counts to database and store totals, including empty databases."""
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'collection' WHEN 1 THEN 'database' ELSE 'total' END"
    return (
        counts_df.unionByName(databases_df.select("db_name"), allowMissingColumns=True)
        .rollup(NAME_COLUMNS)
        .agg(
            F.expr(grain_sql).alias("grain"),
            F.count("n_rows").alias("n_collections"),
            F.expr("count_if(n_rows = 0) AS n_empty"),
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        )
        .where("grain != 'collection' OR n_collections > 0")
        .select("grain", *NAME_COLUMNS, "n_collections", "n_empty", "n_rows")
        .fillna("*")
    )


def compute_row_sizes(rows: DataFrame) -> DataFrame:
    """Compute the size in bytes of each row's vectors (dense, sparse and binary) and strings."""
    return rows.select(
        *NAME_COLUMNS,
        _bytes(rows, _VECTOR_BYTES).alias("vector_bytes"),
        _bytes(rows, _TEXT_BYTES).alias("text_bytes"),
    )


def compute_collection_sizes(
    row_sizes_df: DataFrame, names: Iterable[Name]
) -> DataFrame:
    """Sum the output of ``compute_row_sizes`` per collection and add its share of total bytes."""
    totals_df = row_sizes_df.groupBy(NAME_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.sum("vector_bytes").alias("vector_bytes"),
        F.sum("text_bytes").alias("text_bytes"),
    )
    size = F.expr("vector_bytes + text_bytes")
    # The unpartitioned window is safe because there is only one row per collection.
    share = F.try_divide(size, F.sum(size).over(Window.partitionBy()))
    return fill_missing_collections(names, totals_df).withColumn("share", share)


def row_size_quantiles(
    rows: DataFrame, percentiles: Iterable[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each collection's maximum row size and approximate quantiles (0.05% rank error)."""
    percentiles = list(percentiles)
    size = _bytes(rows, _VECTOR_BYTES | _TEXT_BYTES | _TEXT_LIST_BYTES)
    stats_df = rows.groupBy(NAME_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.max(size).alias("max_bytes"),
        F.percentile_approx(size, [p / 100 for p in percentiles], accuracy=2000).alias(
            "quantiles"
        ),
    )
    percentile_columns = {
        f"p{p}_bytes": F.get("quantiles", i) for i, p in enumerate(percentiles)
    }
    return stats_df.withColumns(percentile_columns).drop("quantiles")


def distinct_key_estimates(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Count rows and estimate distinct keys per collection (HyperLogLog, 0.6% standard error)."""
    # Hash the keys first because the sketch supports few types and ignores empty strings.
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(group.key), lgConfigK=15)
    )
    n_rows = F.count("*")
    return rows.groupBy(NAME_COLUMNS).agg(
        n_rows.alias("n_rows"), F.least(estimate, n_rows).alias("approx_keys")
    )


def hot_partition_keys(
    rows: DataFrame, group: CollectionGroup, share: float = 0.01
) -> DataFrame:
    """Find the partition key values that account for at least ``share`` of a collection's rows.

    Builds a frequent-items sketch per collection in one pass, avoiding a shuffle by value. The
    count error is below ``0.1 * share`` of the rows. Every hot value is reported, and no value
    below ``0.8 * share`` is.
    """
    max_reported = int(2 / share)
    max_tracked = int(40 / share)
    top_values = F.expr(f"approx_top_k(key_value, {max_reported}, {max_tracked})")
    return (
        rows.withColumn("key_value", partition_key_text(group))
        .groupBy(NAME_COLUMNS)
        .agg(F.count("*").alias("collection_rows"), top_values.alias("top"))
        .selectExpr("*", "inline(top) AS (key_value, approx_rows)")
        .where(F.col("approx_rows") >= F.col("collection_rows") * share * 0.9)
        .select(*NAME_COLUMNS, "key_value", "collection_rows", "approx_rows")
    )


def frequent_values(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Return exact counts for non-null values found in at least ``share`` of a collection's rows.

    ``rows`` is read from a store, so the broadcast totals are bounded by the size of its catalog.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    totals_df = row_counts(rows).withColumnRenamed("n_rows", "n_all")
    return (
        rows.where(F.isnotnull(column))
        .groupBy(*NAME_COLUMNS, column)
        .agg(F.count("*").alias("n_rows"))
        .join(F.broadcast(totals_df), NAME_COLUMNS)
        .where(F.col("n_rows") >= F.col("n_all") * share)
        .drop("n_all")
    )


def _bytes(rows: DataFrame, size_templates: Mapping[str, str]) -> Column:
    size_exprs = (
        f"coalesce({size_templates[data_type].format(quoted(column))}, 0)"
        for column, data_type in get_data_column_types(rows).items()
        if data_type in size_templates
    )
    return F.expr(" + ".join(["0L", *size_exprs]))

"""Measure drift between source vectors and their copies in the target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS
from vecferry.functions import vectors
from vecferry.groups import CollectionGroup
from vecferry.operators.keys import group_with_new_shuffle
from vecferry.operators.reconcile import union_sides, side_counts
from vecferry.operators.sieve import bloom_filter_rows
from vecferry.operators.summaries import fill_missing_collections
from vecferry.runtime.scratch import materialize


def vector_drift(
    source: DataFrame, target: DataFrame, group: CollectionGroup, vector_column: str
) -> DataFrame:
    """Compute vector drift metrics per collection for keys with exactly one row on each side.

    A pair is unusable if either vector is null, empty or non-finite, or if their lengths differ.
    Other pairs are classified as identical or changed by hash, so only changed vectors are
    shuffled to compute the maximum absolute difference and the mean Euclidean distance.
    """
    combined = union_sides(source, target)
    classified_pairs = materialize(
        _classify_vector_pairs(combined, group, vector_column)
    )
    changed_keys = classified_pairs.where("verdict = 'changed'").select(group.row_key)
    changed_rows = bloom_filter_rows(combined, changed_keys).join(
        changed_keys, group.row_key, "left_semi"
    )
    drifts = (
        group_with_new_shuffle(changed_rows, group.row_key)
        .agg(F.min(vector_column).alias("one"), F.max(vector_column).alias("other"))
        .select("_key.*", vectors.abs_differences("one", "other").alias("gaps"))
        .select(
            *NAME_COLUMNS,
            F.array_max("gaps").alias("gap"),
            vectors.norm("gaps").alias("distance"),
        )
    )
    status_counts = (
        F.expr(f"sum(IF(verdict = '{status}', n, 0)) AS n_{status}")
        for status in ("unusable", "identical", "changed")
    )
    metrics = (
        classified_pairs.unionByName(drifts, allowMissingColumns=True)
        .groupBy(NAME_COLUMNS)
        .agg(
            F.sum("n").alias("n_pairs"),
            *status_counts,
            F.max("gap").alias("max_abs_diff"),
            F.avg("distance").alias("mean_distance"),
        )
    )
    return fill_missing_collections(
        group.names, metrics, keep_null=["max_abs_diff", "mean_distance"]
    )


def _classify_vector_pairs(
    df: DataFrame, group: CollectionGroup, vector_column: str
) -> DataFrame:
    """Return the pair count ``n`` per ``verdict``, keeping one row per key for changed pairs."""
    status_sql = """CASE WHEN NOT usable OR lengths != 0 THEN 'unusable'
        WHEN hashes = 0 THEN 'identical' ELSE 'changed' END"""
    return (
        df.groupBy(group.row_key)
        .agg(
            *side_counts(),
            F.bool_and(vectors.is_valid_vector(vector_column)).alias("usable"),
            F.bit_xor(F.array_size(vector_column)).alias("lengths"),
            F.bit_xor(F.xxhash64(vector_column)).alias("hashes"),
        )
        .where("n_source = 1 AND n_target = 1")
        .withColumn("verdict", F.expr(status_sql))
        .withColumn(group.key, F.when(F.expr("verdict = 'changed'"), F.col(group.key)))
        .groupBy(*group.row_key, "verdict")
        .agg(F.count("*").alias("n"))
    )

"""Verify that a target matches its source. Collections are matched by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, PLACEMENT_COLUMNS, Name
from vecferry.errors import VerificationError
from vecferry.functions.sql_text import in_collections
from vecferry.groups import CollectionGroup, collect_by_collection
from vecferry.operators import reconcile
from vecferry.operators.summaries import fill_missing_collections
from vecferry.plans import audits
from vecferry.sources.base import Source


def verify_definitions(source: Source, target: Source, names: list[Name]) -> DataFrame:
    """Report differences in fields, settings, properties, partitions, aliases and indexes."""
    definition_dfs = (
        store.definitions_table().where(in_collections(names))
        for store in (source, target)
    )
    return audits.definition_differences(*definition_dfs)


def verify_counts(source: Source, target: Source, names: list[Name]) -> DataFrame:
    """Compare row counts by collection and partition without reading data columns.

    Includes collections that do not exist in the target yet.
    """
    copied_names = sorted(target.collections().keys() & names)
    return reconcile.compare_counts(
        source.union_over(lambda df, _: df.select(PLACEMENT_COLUMNS), names),
        target.union_over(lambda df, _: df.select(PLACEMENT_COLUMNS), copied_names),
        names,
        copied_names,
    )


def verify_fingerprints(source: Source, target: Source, names: list[Name]) -> DataFrame:
    """Compare fingerprints per collection, with one scan per side and no shuffle of rows."""
    source_digests_df = source.union_over(reconcile.content_digests, names)
    # The source definitions determine whether keys are included in the digests on both sides.
    target_digests_df = source.union_over(
        lambda _, group: reconcile.content_digests(target.read(group), group), names
    )
    return reconcile.compare_fingerprints(
        reconcile.compute_fingerprints(source_digests_df, names),
        reconcile.compute_fingerprints(target_digests_df, names),
    )


def verify_rows(source: Source, target: Source, names: list[Name]) -> DataFrame:
    """Count the missing and extra rows in each target collection."""
    differences_df = source.union_over(
        lambda df, group: reconcile.count_differences(df, target.read(group), group),
        names,
    )
    return fill_missing_collections(names, differences_df)


def require_matching_fingerprints(
    source: Source, target: Source, names: list[Name]
) -> None:
    """Raise ``VerificationError`` if any collection's source and target fingerprints differ."""
    mismatched_df = verify_fingerprints(source, target, names).where("NOT is_equal")
    if failed_names := sorted(map(str, collect_by_collection(mismatched_df))):
        raise VerificationError(
            f"the target differs from the source in {', '.join(failed_names)}"
        )


def verify_sample(
    source: Source,
    target: Source,
    group: CollectionGroup,
    results_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each collection's mismatch rate from a deterministic sample of its keys.

    The sampled keys and their results are written to ``results_dir``, which must not exist.
    """
    source_df = source.read(group)
    results_df = reconcile.compare_sampled_keys(
        source_df, target.read(group), group, fraction, seed
    )
    results_df.write.parquet(results_dir)
    saved_results_df = source.spark.read.schema(results_df.schema).parquet(results_dir)
    metrics_df = (
        source_df.select(group.row_key)
        .unionByName(saved_results_df, allowMissingColumns=True)
        .groupBy(NAME_COLUMNS)
        .agg(
            F.count_distinct(group.key).alias("n_keys"),
            F.count("is_bad").alias("n_sampled"),
            F.count_if("is_bad").alias("n_bad"),
        )
    )
    mismatch_rate = F.try_divide("n_bad", "n_sampled")
    return fill_missing_collections(group.names, metrics_df).withColumn(
        "bad_share", mismatch_rate
    )

"""Inventory jobs that report collection sizes and potential data problems in a store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from vecferry.catalog import DYNAMIC_COLUMN, NAME_COLUMNS, Name
from vecferry.operators import conformity, dynamic_fields, reconcile, summaries
from vecferry.sources.base import Source


def count_rows(store: Source) -> DataFrame:
    """Return ``n_rows`` per collection, including empty ones. Reads only the two name columns."""
    names_df = store.union_over(lambda df, _: df.select(NAME_COLUMNS))
    return summaries.fill_missing_collections(
        store.collections(), summaries.row_counts(names_df)
    )


def count_with_totals(store: Source) -> DataFrame:
    """Roll up collection and row counts at the collection, database and store levels."""
    return summaries.count_rollup(count_rows(store), store.databases_table())


def estimate_memory(store: Source, names: Iterable[Name] | None = None) -> DataFrame:
    """Estimate vector and text bytes of the named collections (default: all) to size a target."""
    names = list(store.collections() if names is None else names)
    row_sizes_df = store.union_over(
        lambda df, _: summaries.compute_row_sizes(df), names
    )
    return summaries.compute_collection_sizes(row_sizes_df, names)


def estimate_keys(store: Source) -> DataFrame:
    """Estimate distinct keys per collection, i.e. the rows a target with unique keys would keep."""
    estimates_df = store.union_over(summaries.distinct_key_estimates)
    return summaries.fill_missing_collections(store.collections(), estimates_df)


def find_hot_partition_keys(store: Source, share: float = 0.01) -> DataFrame:
    """Find partition key values that are frequent enough to skew a collection's buckets."""
    partitioned_names = [
        name
        for name, collection in store.collections().items()
        if collection.partition_key
    ]
    return store.union_over(
        lambda df, group: summaries.hot_partition_keys(df, group, share),
        partitioned_names,
    )


def take_fingerprints(store: Source) -> DataFrame:
    """Compute a content fingerprint per collection that is comparable across clusters."""
    digests_df = store.union_over(reconcile.content_digests)
    return reconcile.compute_fingerprints(digests_df, store.collections())


def count_violations(store: Source) -> DataFrame:
    """Count the rows that violate each constraint of their collection's definition."""
    return store.union_over(conformity.count_violations)


def profile_dynamic_fields(store: Source) -> DataFrame:
    """Report the names, types and frequencies of each collection's dynamic fields."""
    names = [
        name for name, c in store.collections().items() if DYNAMIC_COLUMN in c.columns
    ]
    dynamic_df = store.union_over(
        lambda df, _: df.select(*NAME_COLUMNS, DYNAMIC_COLUMN), names
    )
    return dynamic_fields.profile_fields(dynamic_df)

"""Compute the rows to insert into and delete from a target collection.

``target`` is always read with row addresses, so individual duplicates can be deleted by address.
Each operator first aggregates both sides to one narrow row per key or content digest and
materializes the result. Full rows are then joined to a deduplicated table of known size, so Spark
can broadcast it if it is small, or otherwise split skewed join keys. Rows that carry vectors are
prefiltered with a Bloom filter, so the join shuffles little more than the matching rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import DEFAULT_PARTITION, NAME_COLUMNS, PARTITION_COLUMN
from vecferry.functions.digests import digest
from vecferry.functions.sql_text import quoted
from vecferry.groups import CollectionGroup
from vecferry.operators.keys import top_row_per_key
from vecferry.operators.ranking import take_per_group
from vecferry.operators.reconcile import (
    CONTENT_KEY,
    union_sides,
    side_counts,
    with_digest,
)
from vecferry.operators.sieve import bloom_filter_rows
from vecferry.runtime.scratch import materialize
from vecferry.runtime.threads import run_concurrently
from vecferry.sources.folder_layout import ROW_ADDRESS_COLUMNS

DELETE = "delete"


class Edit(NamedTuple):
    inserts: DataFrame | None = None
    deletes: DataFrame | None = None


def upsert(
    source: DataFrame, target: DataFrame, group: CollectionGroup, time: str
) -> Edit:
    """Replace all target rows for each source key with the latest source row for that key.

    Keys with a single identical row on both sides are skipped, so rerunning an upsert costs only
    two scans plus the work on the changed rows.
    """
    combined = union_sides(source, _select_row_columns(target, group))
    hashed = combined.withColumn(
        "_digest", digest(combined, [PARTITION_COLUMN, *group.columns])
    )
    # The XOR of exactly two hashes is zero only if they are equal.
    digests_differ = F.expr(
        "bit_xor(_digest.high) != 0 OR bit_xor(_digest.low) != 0 AS differ"
    )
    changed_keys = materialize(
        hashed.groupBy(group.row_key)
        .agg(*side_counts(), digests_differ)
        .where("n_source > 1 OR n_source = 1 AND (n_target != 1 OR differ)")
        .select(group.row_key)
    )
    latest = top_row_per_key(
        _filter_by_keys(bloom_filter_rows(source, changed_keys), changed_keys),
        group.row_key,
        F.struct(time),
    )
    return Edit(latest, _filter_by_keys(target, changed_keys))


def insert_missing_keys(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> Edit:
    """Insert all source rows whose key is missing from the target."""
    missing_keys = _find_unmatched_keys(source, target, group)
    return Edit(
        inserts=_filter_by_keys(bloom_filter_rows(source, missing_keys), missing_keys)
    )


def delete_stale_keys(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> Edit:
    """Delete all target rows whose key is missing from the source."""
    return Edit(
        deletes=_filter_by_keys(target, _find_unmatched_keys(target, source, group))
    )


def delete_excess_duplicates(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> Edit:
    """Delete duplicates in excess of the source count, always keeping at least one copy."""
    addresses = _row_addresses(target, group)
    excess_counts = materialize(
        _count_by_content(with_digest(source, group), addresses)
        .withColumn("quota", F.expr("n_target - greatest(n_source, 1)"))
        .where("quota > 0")
    )
    return Edit(deletes=_take_per_content(addresses, excess_counts))


def compute_diff(source: DataFrame, target: DataFrame, group: CollectionGroup) -> Edit:
    """Return the minimal inserts and deletes to match the source, including duplicate counts."""
    hashed_source = with_digest(source, group)
    addresses = _row_addresses(target, group)
    mismatches = materialize(
        _count_by_content(hashed_source, addresses).where("n_source != n_target")
    )
    mismatches = mismatches.withColumn("quota", F.expr("abs(n_source - n_target)"))
    missing = mismatches.where("n_source > n_target")
    inserts, deletes = run_concurrently(
        source.sparkSession,
        lambda: _take_per_content(
            bloom_filter_rows(hashed_source, missing.select(CONTENT_KEY)), missing
        ),
        lambda: _take_per_content(addresses, mismatches.where("n_source < n_target")),
    )
    return Edit(inserts, deletes)


def move_misplaced_rows(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> Edit:
    """Move rows from the default partition to their key's source partition, if it is unique."""
    source_partitions = materialize(
        source.select(*group.row_key, PARTITION_COLUMN)
        .groupBy(group.row_key)
        .agg(
            F.min(PARTITION_COLUMN).alias("home"),
            F.max(PARTITION_COLUMN).alias("other_home"),
        )
        .where(
            (F.col("home") == F.col("other_home"))
            & (F.col("home") != DEFAULT_PARTITION)
        )
    )
    misplaced = target.where(F.col(PARTITION_COLUMN) == DEFAULT_PARTITION).join(
        source_partitions, group.row_key
    )
    return Edit(misplaced.withColumn(PARTITION_COLUMN, F.col("home")), misplaced)


def get_latest_changes(changes: DataFrame, key: str, time: str) -> DataFrame:
    """Return the latest change per key by ``time``, then ``change_id``, ignoring arrival order."""
    return top_row_per_key(
        changes, [*NAME_COLUMNS, key], F.struct(time, "change_id")
    ).drop("n_candidates")


def apply_latest_changes(
    latest_changes: DataFrame, target: DataFrame, group: CollectionGroup
) -> Edit:
    """Replace or delete all target rows for each key in the output of ``get_latest_changes``."""
    upserts = latest_changes.where(F.col("change_kind") != DELETE)
    return Edit(upserts, _filter_by_keys(target, latest_changes.select(group.row_key)))


def _select_row_columns(target: DataFrame, group: CollectionGroup) -> DataFrame:
    return target.selectExpr(*map(quoted, group.row_columns))


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns, "left_semi")


def _find_unmatched_keys(
    left: DataFrame, right: DataFrame, group: CollectionGroup
) -> DataFrame:
    """Return keys found only in ``left``. An anti join could not split skewed keys in ``right``."""
    return materialize(
        union_sides(left.select(group.row_key), right.select(group.row_key))
        .groupBy(group.row_key)
        .agg(F.bool_and("in_source").alias("is_unshared"))
        .where("is_unshared")
        .select(group.row_key)
    )


def _row_addresses(target: DataFrame, group: CollectionGroup) -> DataFrame:
    """Materialize each row's content key and address so that the target is scanned only once."""
    return materialize(
        with_digest(target, group).select(*CONTENT_KEY, *ROW_ADDRESS_COLUMNS)
    )


def _count_by_content(source: DataFrame, target: DataFrame) -> DataFrame:
    content_keys = union_sides(source.select(CONTENT_KEY), target.select(CONTENT_KEY))
    return content_keys.groupBy(CONTENT_KEY).agg(*side_counts())


def _take_per_content(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Take ``quota`` arbitrary rows for each content key in ``quotas``."""
    return take_per_group(df.join(quotas, CONTENT_KEY), CONTENT_KEY, "quota")

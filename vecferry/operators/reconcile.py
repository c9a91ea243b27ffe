"""Source-to-target data reconciliation.

Two rows have the same *content* if they match on all columns except the partition, generated
fields and, where the store assigns keys (``auto_id``), the primary key. Duplicates are always
counted.

Source and target are unioned and aggregated rather than joined row by row. Heavily duplicated
keys and rows are therefore aggregated map-side, and only keys and digests are shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA, PARTITION_COLUMN, Name
from vecferry.functions.digests import column_hash, digest, sum_hashes
from vecferry.functions.sql_text import in_collections, quoted
from vecferry.groups import CollectionGroup
from vecferry.operators.keys import group_with_new_shuffle
from vecferry.operators.ranking import number_rows, running_total
from vecferry.operators.sieve import bloom_filter_rows
from vecferry.operators.summaries import fill_missing_collections
from vecferry.runtime.frames import create_local_dataframe
from vecferry.runtime.scratch import materialize

CONTENT_KEY = [*NAME_COLUMNS, "_digest"]


def union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union the source and target rows, adding an ``in_source`` flag."""
    return source.withColumn("in_source", F.lit(True)).unionByName(
        target.withColumn("in_source", F.lit(False))
    )


def side_counts() -> list[Column]:
    """Return the ``n_source`` and ``n_target`` aggregates for the output of ``union_sides``."""
    return [
        F.expr("count_if(in_source) AS n_source"),
        F.expr("count_if(NOT in_source) AS n_target"),
    ]


def with_digest(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Add ``_digest``, a hash of each row's content."""
    columns = sorted(group.columns)
    content_digest = digest(rows, columns)
    for excluded_columns in dict.fromkeys(c.store_made for c in group if c.store_made):
        condition = F.expr(
            in_collections(c.name for c in group if c.store_made == excluded_columns)
        )
        partial_digest = digest(
            rows, (column for column in columns if column not in excluded_columns)
        )
        content_digest = F.when(condition, partial_digest).otherwise(content_digest)
    return rows.withColumn("_digest", content_digest)


def content_digests(rows: DataFrame, group: CollectionGroup) -> DataFrame:
    """Select each row's name columns and digest, giving the same schema for every group."""
    return with_digest(rows, group).select(CONTENT_KEY)


def count_by_content(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> DataFrame:
    """Count source and target rows per collection and content digest."""
    return (
        with_digest(union_sides(source, target), group)
        .groupBy(CONTENT_KEY)
        .agg(*side_counts())
    )


def compare_counts(
    source: DataFrame,
    target: DataFrame,
    source_names: Iterable[Name],
    target_names: Iterable[Name],
) -> DataFrame:
    """Compare row counts and count mismatched partitions for each collection in either catalog.

    A side's row count is null if the collection is missing from its catalog.
    """
    source_names, target_names = set(source_names), set(target_names)
    collections_df = create_local_dataframe(
        source.sparkSession,
        [
            (*name, name in source_names, name in target_names)
            for name in source_names | target_names
        ],
        f"{NAMES_SCHEMA}, source_has boolean, target_has boolean",
    )
    totals_df = (
        union_sides(source, target)
        .groupBy(*NAME_COLUMNS, PARTITION_COLUMN)
        .agg(*side_counts())
        .groupBy(NAME_COLUMNS)
        .agg(
            F.sum("n_source").alias("n_source"),
            F.sum("n_target").alias("n_target"),
            F.expr("count_if(n_source != n_target) AS n_off"),
        )
    )
    return (
        collections_df.join(totals_df, NAME_COLUMNS, "left")
        .fillna(0)
        .selectExpr(
            *NAME_COLUMNS,
            "IF(source_has, n_source, NULL) AS n_source",
            "IF(target_has, n_target, NULL) AS n_target",
            """CASE WHEN NOT target_has THEN 'not_migrated' WHEN NOT source_has THEN 'target_only'
                WHEN n_target < n_source THEN 'short' WHEN n_target > n_source THEN 'surplus'
                ELSE 'equal' END AS status""",
            "IF(source_has AND target_has, n_off, NULL) AS n_partitions_off",
        )
    )


def compute_fingerprints(digests_df: DataFrame, names: Iterable[Name]) -> DataFrame:
    """Compute ``n_rows`` and a ``fingerprint`` per named collection from its ``content_digests``.

    The fingerprint is derived from sums of the digests, so it needs a single scan and no
    row-level shuffle, and is comparable across clusters.
    """
    sums_df = digests_df.groupBy(NAME_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        sum_hashes(F.col("_digest.high")).alias("high"),
        sum_hashes(F.col("_digest.low")).alias("low"),
    )
    fingerprint = F.sha2(F.concat_ws(":", "n_rows", "high", "low"), 256).alias(
        "fingerprint"
    )
    return fill_missing_collections(names, sums_df).select(
        *NAME_COLUMNS, "n_rows", fingerprint
    )


def compare_fingerprints(
    source_fingerprints_df: DataFrame, target_fingerprints_df: DataFrame
) -> DataFrame:
    """Compare the ``compute_fingerprints`` output of two stores for each source collection."""
    source = source_fingerprints_df.toDF(*NAME_COLUMNS, "n_source", "source_print")
    target = target_fingerprints_df.toDF(*NAME_COLUMNS, "n_target", "target_print")
    return source.join(target, NAME_COLUMNS, "left").selectExpr(
        *NAME_COLUMNS,
        "n_source",
        "n_target",
        "source_print",
        "target_print",
        "source_print <=> target_print AS is_equal",
    )


def count_differences(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> DataFrame:
    """Count each side's rows and the target's missing and extra rows per non-empty collection."""
    return (
        count_by_content(source, target, group)
        .groupBy(NAME_COLUMNS)
        .agg(
            F.sum("n_source").alias("n_source"),
            F.sum("n_target").alias("n_target"),
            F.expr("sum(greatest(n_source - n_target, 0)) AS n_missing"),
            F.expr("sum(greatest(n_target - n_source, 0)) AS n_extra"),
        )
    )


def differing_rows(
    source: DataFrame,
    target: DataFrame,
    group: CollectionGroup,
    *,
    by_value: bool = False,
) -> DataFrame:
    """Return one row per distinct content whose ``n_source`` and ``n_target`` counts differ.

    Digests are compared first, and full rows are fetched only for mismatches. With ``by_value``,
    the column values are shuffled and compared directly, which does not support map columns.
    """
    is_auto_id = F.expr(in_collections(c.name for c in group if c.auto_id))
    columns = [*NAME_COLUMNS, *map(quoted, group.columns)]
    combined_df = union_sides(source, target).withColumn(
        group.key, F.when(~is_auto_id, F.col(group.key))
    )
    if by_value:
        return (
            combined_df.groupBy(columns)
            .agg(*side_counts())
            .where("n_source != n_target")
        )
    diff_df = materialize(
        count_by_content(source, target, group).where("n_source != n_target")
    )
    diff_rows_df = bloom_filter_rows(
        with_digest(combined_df, group), diff_df.select(CONTENT_KEY)
    ).join(diff_df, CONTENT_KEY)
    example_row = F.first(F.struct(*columns, "n_source", "n_target")).alias("_example")
    return (
        group_with_new_shuffle(diff_rows_df, CONTENT_KEY)
        .agg(example_row)
        .select("_example.*")
    )


def differing_keys(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> DataFrame:
    """Return the keys whose source and target rows differ in any column, including the partition.

    ``status`` is ``missing``, ``extra``, ``changed`` (one row on each side) or ``repeated``.
    For ``changed`` keys, ``changed_columns`` lists the columns that differ.
    """
    combined_df = union_sides(source, target)
    columns = sorted({PARTITION_COLUMN, *group.columns} - {group.key})
    hash_columns = {column: f"_hash_{i}" for i, column in enumerate(columns)}
    # With exactly two hashes, the XOR is zero only if they are equal.
    changed_columns = (
        F.when(F.expr(f"bit_xor({hash_columns[c]}) != 0"), c) for c in columns
    )
    return (
        combined_df.withColumns(
            {
                name: column_hash(combined_df, column)
                for column, name in hash_columns.items()
            }
        )
        .groupBy(group.row_key)
        .agg(
            *side_counts(),
            _sides_differ(F.xxhash64(*hash_columns.values())).alias("differs"),
            F.array_compact(F.array(*changed_columns)).alias("changed"),
        )
        .where("differs OR n_source != n_target")
        .selectExpr(
            *map(quoted, group.row_key),
            """CASE WHEN n_target = 0 THEN 'missing' WHEN n_source = 0 THEN 'extra'
                WHEN n_source + n_target = 2 THEN 'changed' ELSE 'repeated' END AS status""",
            "n_source",
            "n_target",
            "IF(n_source = 1 AND n_target = 1, changed, array()) AS changed_columns",
        )
    )


def missing_key_ranges(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Group the source keys missing from the target into ranges that contain no copied key."""
    keys_df = (
        union_sides(source, target)
        .groupBy(*NAME_COLUMNS, key)
        .agg(*side_counts())
        .where("n_source > 0")
        .withColumn("arrived", F.expr("int(n_target > 0)"))
    )
    # Gaps and islands: missing keys preceded by the same number of copied keys form one range.
    return (
        running_total(keys_df, NAME_COLUMNS, [key], "arrived")
        .where("arrived = 0")
        .groupBy(*NAME_COLUMNS, "running_total")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("n_keys"),
            F.sum("n_source").alias("n_rows"),
        )
        .drop("running_total")
    )


def pair_reassigned_keys(
    source: DataFrame, target: DataFrame, group: CollectionGroup
) -> DataFrame:
    """Reconstruct the old-to-new key mapping for collections with store-assigned keys.

    Rows with the same content are paired in key order. ``status`` is ``matched`` (exactly one row
    with that content on each side), ``ambiguous``, ``source_only`` or ``target_only``.
    """
    combined_df = with_digest(union_sides(source, target), group)
    # Materialize first because sorting scans its input twice and the rows are wide.
    keys_df = materialize(
        combined_df.select(*CONTENT_KEY, "in_source", F.col(group.key).alias("id"))
    )
    return (
        number_rows(keys_df, [*CONTENT_KEY, "in_source"], ["id"])
        .groupBy(*CONTENT_KEY, "row_no")
        .agg(
            *side_counts(),
            F.expr("max(IF(in_source, id, NULL)) AS old_id"),
            F.expr("max(IF(in_source, NULL, id)) AS new_id"),
            F.max("group_size").alias("most_copies"),
        )
        .selectExpr(
            *NAME_COLUMNS,
            "old_id",
            "new_id",
            """CASE WHEN n_target = 0 THEN 'source_only' WHEN n_source = 0 THEN 'target_only'
                WHEN most_copies = 1 THEN 'matched' ELSE 'ambiguous' END AS status""",
        )
    )


def compare_sampled_keys(
    source: DataFrame,
    target: DataFrame,
    group: CollectionGroup,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of the source keys, flagging content mismatches in ``is_bad``.

    Sampling is by key hash, so both sides select the same keys on every run. It is applied
    before any content is hashed or shuffled.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group.row_key), 32)
    sample_df = union_sides(source, target).where(sampling_hash < int(fraction * 2**32))
    return (
        with_digest(sample_df, group)
        .groupBy(group.row_key)
        .agg(*side_counts(), _sides_differ(F.col("_digest.high")).alias("differs"))
        .where("n_source > 0")
        .select(*group.row_key, F.expr("differs OR n_source != n_target AS is_bad"))
    )


def _sides_differ(row_hash: Column) -> Column:
    """Return an aggregate over ``union_sides`` that is true if the sides' hash sums differ."""
    signed_hash = F.shiftright(row_hash, 1) * F.expr("IF(in_source, 1, -1)")
    return sum_hashes(signed_hash) != 0

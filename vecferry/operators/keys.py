"""Primary key operations: key generation, duplicate detection and deduplication."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vecferry.catalog import NAME_COLUMNS, Name
from vecferry.errors import StoreError
from vecferry.functions.digests import digest
from vecferry.functions.sql_text import case_by_collection, quoted
from vecferry.groups import (
    CollectionGroup,
    collect_by_collection,
    join_collection_values,
)
from vecferry.operators.ranking import number_rows, number_wide_rows
from vecferry.runtime.scratch import materialize

MAX_KEY = 2**63 - 1

# A max key below this threshold leaves enough headroom for each write task to use its own ID range.
KEY_HEADROOM_THRESHOLD = 2**62


def with_unused_keys(
    df: DataFrame,
    group: CollectionGroup,
    key_bounds: Mapping[Name, int],
    read_stored: Callable[[CollectionGroup], DataFrame],
) -> DataFrame:
    """Assign unused primary keys to the rows of the collections in ``key_bounds``.

    ``key_bounds`` holds an upper bound on each collection's existing keys. Generating keys above
    it requires no shuffle or coordination between tasks. If a collection has keys near the bigint
    limit, as happens with random keys, new keys are allocated from the largest gap in its
    existing keys instead.
    """
    key_type = group.columns[group.key]
    old_key = quoted(group.key)
    if not key_bounds:
        return df
    if key_type == "string":
        new_key_sql = case_by_collection(dict.fromkeys(key_bounds, "uuid()"), old_key)
        return df.withColumn(group.key, F.expr(new_key_sql))
    if key_type != "bigint":
        raise StoreError(
            f"keys can be assigned to bigint and string fields, not to {key_type}"
        )

    if low_headroom := group.where(
        lambda c: key_bounds.get(c.name, 0) >= KEY_HEADROOM_THRESHOLD
    ):
        nested_df = df.select(*NAME_COLUMNS, F.struct("*").alias("row"))
        numbered_df = number_rows(nested_df, NAME_COLUMNS, few_groups=True)
        key_bounds = {
            **key_bounds,
            **_find_largest_gap_starts(
                read_stored(low_headroom), low_headroom, numbered_df
            ),
        }
        df = numbered_df.selectExpr("row.*", "row_no AS _count")
    else:
        df = df.withColumn("_count", F.monotonically_increasing_id() + 1)
    if len(set(key_bounds.values())) == 1:
        df = df.withColumn("_base", F.expr(case_by_collection(key_bounds)))
    else:
        df = join_collection_values(
            df, {name: (base,) for name, base in key_bounds.items()}, "_base bigint"
        )
    df = df.withColumn(group.key, F.expr(f"coalesce(_base + _count, {old_key})"))
    return df.drop("_base", "_count")


def _find_largest_gap_starts(
    existing_df: DataFrame, group: CollectionGroup, new_df: DataFrame
) -> dict[Name, int]:
    """Return the key preceding each collection's largest range of unused positive keys.

    Raises ``StoreError`` if that range is too small for the collection's rows in ``new_df``.
    """
    key = F.col(quoted(group.key))
    zero_keys_df = new_df.select(NAME_COLUMNS).distinct().withColumn("key", F.lit(0))
    next_used_key = F.lead("low").over(Window.partitionBy(NAME_COLUMNS).orderBy("low"))
    gaps_df = (
        group.own_rows(
            existing_df.where(key > 0)
            .select(*NAME_COLUMNS, key.alias("key"))
            .union(zero_keys_df)
        )
        .groupBy(*NAME_COLUMNS, F.shiftright("key", 48))
        .agg(F.min("key").alias("low"), F.max("key").alias("start"))
        .withColumn(
            "width", F.coalesce(next_used_key - 1, F.lit(MAX_KEY)) - F.col("start")
        )
        .groupBy(NAME_COLUMNS)
        .agg(F.max(F.struct("width", "start")).alias("gap"))
    )
    gaps = collect_by_collection(
        gaps_df.join(
            new_df.groupBy(NAME_COLUMNS).agg(F.count("*").alias("n_rows")), NAME_COLUMNS
        )
    )
    if exhausted_names := [
        str(name) for name, row in gaps.items() if row.n_rows > row.gap.width
    ]:
        raise StoreError(
            f"no gap in the keys of {', '.join(exhausted_names)} fits; write in portions"
        )
    return {name: row.gap.start for name, row in gaps.items()}


def with_dense_keys(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Assign consecutive keys from 1 in each collection, keeping the old key in ``old_id``.

    Ties in ``order_by`` are broken by content hash, so the result does not depend on input order
    or partitioning. The order is nondeterministic only for ties too large for a single task.
    """
    numbered_df = number_wide_rows(
        df, NAME_COLUMNS, order_by, digest(df, df.columns)["high"]
    )
    rekeyed_df = numbered_df.withColumns({"old_id": F.col(key), key: F.col("row_no")})
    return rekeyed_df.select(*map(quoted, df.columns), "old_id")


def translate_keys(
    references_df: DataFrame, key_pairs_df: DataFrame, key: str
) -> DataFrame:
    """Look up ``new_id`` for each old ``key`` in the output of ``reconcile.pair_reassigned_keys``.

    ``status`` is either ``translated`` or the reason ``new_id`` is null: ``unknown`` (the key is
    not in the source), ``not_copied``, or ``ambiguous`` (its rows map to multiple new keys or
    have the same content as rows with other keys).
    """
    status_sql = """CASE WHEN count(new_id) = 0 THEN 'not_copied'
        WHEN count(*) = 1 AND every(status = 'matched') THEN 'translated' ELSE 'ambiguous' END"""
    # Aggregate to one row per old key to avoid join fan-out and skew from hot keys.
    lookup_df = materialize(
        key_pairs_df.where("old_id IS NOT NULL")
        .groupBy(*NAME_COLUMNS, F.col("old_id").alias(key))
        .agg(F.max("new_id").alias("new_id"), F.expr(status_sql).alias("status"))
        .withColumn("new_id", F.expr("IF(status = 'translated', new_id, NULL)"))
    )
    return references_df.join(lookup_df, [*NAME_COLUMNS, key], "left").fillna(
        "unknown", "status"
    )


def group_with_new_shuffle(df: DataFrame, key_columns: Sequence[str]) -> GroupedData:
    """Group by ``key_columns``, wrapped in a ``_key`` struct, forcing a separate shuffle.

    A plain ``groupBy`` would reuse the shuffle of an upstream join on the same columns. That
    prevents Spark's skew join optimization, sending all rows of a hot key to one task. The hash
    comes first because it sorts faster than the low-cardinality name columns.
    """
    columns = [quoted(column) for column in key_columns]
    return df.groupBy(
        F.xxhash64(*columns).alias("_hash"), F.struct(*columns).alias("_key")
    )


def top_row_per_key(
    df: DataFrame, key_columns: Sequence[str], rank: Column, *, lowest: bool = False
) -> DataFrame:
    """Return the row with the highest (or lowest) ``rank`` per key, adding ``n_candidates``.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_struct = F.struct(
        *(quoted(column) for column in df.columns if column not in key_columns)
    )
    top_row = F.min_by(value_struct, rank) if lowest else F.max_by(value_struct, rank)
    return (
        group_with_new_shuffle(df, key_columns)
        .agg(top_row.alias("_best"), F.count("*").alias("n_candidates"))
        .select("_key.*", "_best.*", "n_candidates")
    )


def latest_across_databases(df: DataFrame, key: str, time: str) -> DataFrame:
    """Return the latest row per collection name and key, breaking ties by ascending ``db_name``."""
    age = F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {quoted(time)}")
    rank = F.struct(age.isNull(), age, "db_name")
    return top_row_per_key(df, ["collection_name", key], rank, lowest=True)


def find_duplicate_keys(
    df: DataFrame, key: str, vector_column: str, time: str
) -> DataFrame:
    """Return the duplicate keys in each collection, with their row and distinct vector counts."""
    return (
        df.groupBy(*NAME_COLUMNS, key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(digest(df, [vector_column])).alias("n_vectors"),
            F.min(time).alias("first_written"),
            F.max(time).alias("last_written"),
        )
        .where("n_rows > 1")
        .withColumn(key, F.col(key).cast("string"))
        .withColumnRenamed(key, "key_text")
    )


def find_cross_database_keys(
    df: DataFrame, key: str, content_columns: Sequence[str], time: str
) -> DataFrame:
    """Return the keys that appear under the same collection name in multiple databases.

    ``n_variants`` counts the distinct values of ``content_columns``; 1 means identical copies.
    """
    return (
        df.groupBy("collection_name", key)
        .agg(
            F.sort_array(F.collect_set("db_name")).alias("source_dbs"),
            F.count("*").alias("n_rows"),
            F.count_distinct(digest(df, content_columns)).alias("n_variants"),
            F.max(time).alias("newest"),
        )
        .where("size(source_dbs) > 1")
    )

"""Skew-resistant row numbering and running totals within groups.

A window function sends an entire group to one task, and a single collection or heavily
duplicated row can account for much of the data. These operators split the rows into
partition-sized slices and process each independently. Only one summary row per slice and group
goes through a group-wide window.
"""

from collections.abc import Callable, Sequence
from operator import le, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecferry.functions.sql_text import literal, type_name
from vecferry.runtime.scratch import materialize
from vecferry.runtime.settings import shuffle_partitions

_SLICE_KEY = ["_group", "_slice"]
_SAMPLES_PER_SLICE = 20


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_size``.

    Ties in ``order_by`` are broken arbitrarily. With ``few_groups``, the summary rows are
    materialized first so that Spark sees they are small and can avoid reshuffling the input.
    """
    sliced_df = _partition_into_slices(df, partition_by, order_by)
    slice_stats_df = sliced_df.groupBy(_SLICE_KEY).agg(
        F.count("*").alias("n"), F.min("_position").alias("start")
    )
    offsets_df = slice_stats_df.select(
        *_SLICE_KEY,
        (_sum_preceding_slices("n") - F.col("start") + 1).alias("_shift"),
        F.sum("n").over(Window.partitionBy("_group")).alias("group_size"),
    )
    return (
        sliced_df.join(
            materialize(offsets_df) if few_groups else offsets_df, _SLICE_KEY
        )
        .withColumn("row_no", F.expr("_position + _shift"))
        .drop(*_SLICE_KEY, "_position", "_shift")
    )


def number_wide_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    tiebreaker: Column,
) -> DataFrame:
    """Add ``row_no`` like ``number_rows``, shuffling the rows once without materializing them.

    Slices and their sizes are computed from the grouping and ordering columns only, then
    broadcast. There are a few per shuffle partition and group, so groups must be low-cardinality,
    such as collections. ``df`` must return the same rows on every read, as stored files do;
    a mismatch raises an error.
    """
    sliced_df = _assign_range_slices(df, [*partition_by, *order_by])
    sliced_df = sliced_df.withColumn("_group", F.struct(*partition_by))
    slice_sizes_df = sliced_df.groupBy(_SLICE_KEY).agg(F.count("*").alias("_size"))
    offsets_df = F.broadcast(
        slice_sizes_df.withColumn("_before", _sum_preceding_slices("_size"))
    )
    slice_window = Window.partitionBy(_SLICE_KEY)
    mismatch_error = F.raise_error(F.lit("the rows changed while they were numbered"))
    row_no = F.when(F.expr("_seen = _size"), F.expr("_before + _place")).otherwise(
        mismatch_error
    )
    return (
        sliced_df.withColumn(
            "_place", F.row_number().over(slice_window.orderBy(*order_by, tiebreaker))
        )
        .withColumn("_seen", F.count("*").over(slice_window))
        .join(offsets_df, _SLICE_KEY, "left")
        .withColumn("row_no", row_no)
        .drop(*_SLICE_KEY, "_place", "_seen", "_size", "_before")
    )


def take_per_group(
    df: DataFrame, partition_by: Sequence[str], limit_column: str
) -> DataFrame:
    """Return arbitrary rows from each group, up to the limit in ``limit_column``.

    The limit must be constant within a group. Only groups over their limit produce summary rows,
    so there are usually few enough to broadcast, which avoids shuffling the input.
    """
    sliced_df = _partition_into_slices(df, partition_by, ())
    cutoffs_df = materialize(
        sliced_df.groupBy(*_SLICE_KEY, limit_column)
        .agg(F.count("*").alias("n"), F.min("_position").alias("start"))
        .withColumn(
            "_cut", F.col("start") + F.col(limit_column) - _sum_preceding_slices("n")
        )
        .where("_cut < start + n")
        .select(*_SLICE_KEY, "_cut")
    )
    return (
        sliced_df.join(cutoffs_df, _SLICE_KEY, "left")
        .where("_cut IS NULL OR _position < _cut")
        .drop(*_SLICE_KEY, "_position", "_cut")
    )


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of a non-null ``value_column`` in each group."""
    sliced_df = _partition_into_slices(df, partition_by, order_by)
    slice_totals_df = sliced_df.groupBy(_SLICE_KEY).agg(F.sum(value_column).alias("n"))
    offsets_df = slice_totals_df.select(
        *_SLICE_KEY, _sum_preceding_slices("n").alias("_carried")
    )
    slice_running_total = F.sum(value_column).over(
        Window.partitionBy(_SLICE_KEY).orderBy("_position")
    )
    return (
        sliced_df.join(offsets_df, _SLICE_KEY)
        .withColumn("running_total", F.col("_carried") + slice_running_total)
        .drop(*_SLICE_KEY, "_position", "_carried")
    )


def _partition_into_slices(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Tag each row with its group, its slice and its consecutive position within the slice.

    The result is materialized because it is read twice and the slice boundaries come from a
    random sample.
    """
    if order_by:
        # Salt with the input partition ID so that even identical rows spread across slices.
        # Unlike a random salt, it is stable across task retries.
        df = df.withColumn("_slice", F.spark_partition_id())
        df = df.repartitionByRange(*partition_by, *order_by, "_slice")
    materialized_df = materialize(
        df.sortWithinPartitions(*partition_by, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    return materialized_df.withColumn("_group", F.struct(*partition_by))


def _assign_range_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_slice``, an ID that increases at and after each range bound sampled from ``columns``.

    Rows equal to multiple bounds are spread across that many slices by input partition ID.
    """
    n_slices = shuffle_partitions(df.sparkSession)
    sort_keys_df = df.select(*columns)
    sample_df = sort_keys_df.sample(
        min(_SAMPLES_PER_SLICE * n_slices / max(sort_keys_df.count(), 1), 1.0), seed=0
    )
    string_values = F.array(*(F.col(column).cast("string") for column in columns))
    sampled_rows = (
        sample_df.repartition(1)
        .sortWithinPartitions(*columns)
        .select(string_values)
        .collect()
    )
    bounds = [
        values for (values,) in sampled_rows[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    bounds_sql = ", ".join(
        f"struct({', '.join(map(literal, values))})" for values in bounds
    )
    sorted_bounds = F.sort_array(
        F.expr(f"CAST(array({bounds_sql}) AS array<{type_name(sort_keys_df.schema)}>)")
    )
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def count_bounds(compare: Callable[[Column, Column], Column]) -> Column:
        def bisect(acc: Column, step: Column) -> Column:
            bound = F.get(sorted_bounds, acc + step - 1)
            return F.when(compare(bound, F.struct(*columns)), acc + step).otherwise(acc)

        return F.aggregate(steps, F.lit(0), bisect)

    salt = F.spark_partition_id() % F.greatest(F.expr("_not_above - _below"), F.lit(1))
    sliced_df = df.withColumns(
        {"_below": count_bounds(lt), "_not_above": count_bounds(le)}
    )
    sliced_df = sliced_df.withColumn("_slice", F.expr("_below + _not_above") + salt)
    return sliced_df.drop("_below", "_not_above")


def _sum_preceding_slices(value_column: str) -> Column:
    return F.sum(value_column).over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col(value_column)

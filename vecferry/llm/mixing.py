"""Mix sources to target weights using Efraimidis-Spirakis sampling, entirely in Spark SQL.

Each source first contributes as many complete epochs as fit its target. To fill the remainder,
each document gets an exponentially distributed key divided by its quality weight. Selecting
documents in key order gives weighted sampling without replacement, and a running total of their
sizes determines the cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.llm.tables import broadcast_if_small, small_footprint
from vecferry.operators.ranking import running_total
from vecferry.runtime.scratch import materialize, stored_result


def compute_source_targets(
    sized: DataFrame, weights: DataFrame, *, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Compute each source's target size from documents with ``source`` and ``size`` columns.

    Returns ``source``, ``source_size`` and ``target``. A budget of ``share`` times the total size
    is allocated in proportion to ``weight`` in ``weights``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight until no
    source exceeds its cap or all are capped.

    A null source is treated like any other. Sources without a positive weight get a target of 0.
    Duplicate weight entries for a source are summed.
    """
    source_sizes = sized.groupBy("source").agg(
        F.sum(_non_negative_size()).alias("source_size")
    )
    source_weights = weights.groupBy(F.col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    sources = source_sizes.join(
        source_weights, F.col("source").eqNullSafe(F.col("listed")), "left"
    )

    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources = materialize(
        sources.withColumns({"weight": weight, "cap": cap}).drop("listed")
    )
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * _solve_fill_rate(sources, share)
    )
    return sources.select("source", "source_size", target.alias("target"))


@small_footprint
@stored_result
def mix_sources(
    sized: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0
) -> DataFrame:
    """Compute how many times to sample each (``doc_id``, ``source``, ``size``, ``quality``) row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (see
    ``compute_source_targets``), ``copies``, ``taken`` (copies times size) and the sampling
    ``key``. Documents are never split, so a source can miss its target by up to half a document.
    Results are deterministic regardless of partitioning. ``sized`` is scanned several times, so
    materialize it if its sizes are expensive to compute.

    Null or negative sizes count as 0, and those documents are not sampled. Null quality defaults
    to 1; documents with quality <= 0 sort last. Rows with duplicate or null IDs are separate
    documents that share a random number; ties are broken by ID, then size. Empty input returns an
    empty DataFrame.
    """
    targets = compute_source_targets(sized, weights, share=share, max_epochs=max_epochs)
    targets = broadcast_if_small(targets.withColumnRenamed("source", "target_source"))
    keyed = sized.select(
        "doc_id",
        "source",
        _non_negative_size().alias("size"),
        _sampling_key(seed).alias("key"),
    )
    cumulative_sizes = running_total(
        keyed, ["source"], ["key", "doc_id", "size"], "size"
    )

    size, epochs = F.col("size"), _complete_epochs()
    is_sampled = F.col("running_total") - size / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = F.when(size > 0, epochs + is_sampled.cast("long")).otherwise(0)
    return cumulative_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * size).alias("taken"),
        "key",
    )


def replicate_by_epoch(docs: DataFrame, mix: DataFrame, *, seed: int = 0) -> DataFrame:
    """Emit each (``doc_id``, ``source``, ``quality``) row once per ``epoch`` that samples it.

    ``mix`` is the output of ``mix_sources`` with the same seed, and ``docs`` holds its documents
    of positive size, with their text or any other columns. No document-level join is needed: each
    source's sample is a prefix in key order, so each row's key is recomputed and compared with
    the source's cutoff.

    Rows with the same source, quality and ID (including null) all get the copy count of the first
    such row. An existing ``epoch`` column is overwritten. Empty input returns an empty DataFrame.
    """
    epochs = _complete_epochs()
    cutoff = F.max(F.when(F.col("copies") > epochs, F.struct("key", "doc_id")))
    quotas = mix.groupBy("source").agg(
        F.max(epochs).alias("epochs"), cutoff.alias("last")
    )
    quotas = broadcast_if_small(quotas.withColumnRenamed("source", "quota_source"))

    sort_key = F.struct(_sampling_key(seed).alias("key"), "doc_id").alias("place")
    copies = F.col("epochs") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)
    epoch_numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))
    return (
        docs.drop("epoch")
        .select("source", sort_key, F.struct("*").alias("row"))
        .join(quotas, F.col("source").eqNullSafe(F.col("quota_source")))
        .select("row.*", F.explode(epoch_numbers).alias("epoch"))
    )


def _solve_fill_rate(sources: DataFrame, share: float) -> float:
    """Solve for the target size per unit of ``weight`` for sources below their ``cap``.

    Each iteration redistributes the budget left over by capped sources. This is Newton's method,
    so it converges quickly, and each iteration is a single aggregation, so it scales to as many
    sources as documents. Weights are summed as decimals to make the result order-independent.
    """
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= F.col("cap")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_rate = (
            (share * total_size - capped_size) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _complete_epochs() -> Column:
    return F.floor(F.try_divide("target", "source_size"))


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _sampling_key(seed: int) -> Column:
    """Return an exponentially distributed key with ``quality`` as its rate.

    Uses a hash instead of ``rand`` so that keys stay the same when a task is retried.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)
    quality = F.coalesce(F.col("quality").cast("double"), F.lit(1.0))
    return F.when(quality > 0, -F.log((bits + 0.5) / 2.0**52) / quality).otherwise(
        float("inf")
    )

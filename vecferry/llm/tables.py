"""Helpers to materialize intermediate results and join without shuffling text where possible."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.runtime.scratch import materialize
from vecferry.runtime.settings import session_settings

# Row limit for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

# Composite key that identifies rows across a shuffle, even when ids are null or duplicated.
ROW_KEY = ["key_id", "key_version"]

_MAX_ID = 2**63 - 1
_SMALL_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def small_footprint(operator: Callable) -> Callable:
    """Decorate a DataFrame operator to delete each step's shuffle files when the step ends.

    Spark otherwise keeps them until garbage collection, so a multi-step operator would need disk
    space for all steps at once. This is safe because later steps read materialized tables.
    Arrow batches passed to Python are also kept small, since they live outside the executor heap.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        with session_settings(df.sparkSession, _SMALL_FOOTPRINT_CONF):
            return operator(df, *args, **kwargs)

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it fits ``MAX_BROADCAST_ROWS``.

    Larger tables fall back to a shuffle join, where Spark can split skewed keys.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def with_row_key(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Select ``doc_id``, ``content_columns`` and ``ROW_KEY`` (id, nulls last, and content hash)."""
    return docs.select(
        "doc_id",
        *content_columns,
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("key_id"),
        F.hash(*content_columns).alias("key_version"),
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``, keeping all columns."""
    rejected_ids = broadcast_if_small(
        rejected.select(F.col("doc_id").alias("rejected_id"))
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )

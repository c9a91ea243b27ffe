"""Shared streaming helpers for reading file streams and processing micro-batches."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vecferry.runtime.settings import session_settings

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def use_rocksdb_state_store(
    spark: SparkSession, n_partitions: int | None
) -> AbstractContextManager:
    """Return a context in which new queries use a RocksDB state store with ``n_partitions``.

    State is kept off-heap, and each micro-batch checkpoints only its changes. ``n_partitions``
    defaults to the session's shuffle partitions, which suit batch jobs but produce one state file
    per partition per micro-batch. Both settings are fixed for the lifetime of a checkpoint.
    """
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}
    )
    return session_settings(spark, _ROCKSDB_CONF | partition_conf)


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` per micro-batch, checkpointed under ``state_dir``.

    ``every`` is a trigger interval such as ``"1 minute"``. If unset, the query processes the
    available data and stops. The last batch is replayed after a failure, so ``process_batch`` must
    be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )

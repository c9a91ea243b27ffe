"""Hourly volume and lag metrics for a change stream, used to pick a low-traffic cutover window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vecferry.catalog import NAME_COLUMNS, NAMES_SCHEMA
from vecferry.functions.sql_text import quoted
from vecferry.operators.edits import DELETE
from vecferry.operators.keys import top_row_per_key
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import empty_table
from vecferry.streaming.batches import run_batches, use_rocksdb_state_store

_METRICS_DIR = "figures"
_METRICS_SCHEMA = """
    db_name string, collection_name string, hour_start timestamp_ntz, n_changes bigint,
    n_deletes bigint, n_late bigint, max_lag_us bigint, batch_id bigint
"""


def lag_input_schema(time: str) -> str:
    """Return the DDL schema of the input columns required by ``compute_hourly_lag``."""
    timestamp_fields = f"{quoted(time)} timestamp_ntz, logged_at timestamp_ntz"
    return f"{NAMES_SCHEMA}, change_id bigint, change_kind string, {timestamp_fields}"


def compute_hourly_lag(
    changes: DataFrame, time: str, late_after_seconds: int = 60
) -> DataFrame:
    """Compute change, delete and late counts and max lag per collection and hour of ``time``.

    Lag is ``logged_at`` minus ``time``, both without time zone. ``changes`` may be a batch or
    streaming DataFrame and is deduplicated by ``change_id``. No watermark is set because it would
    drop the late-arriving changes being measured, so the state store retains one ID per change.
    """
    ts = quoted(time)
    hour = f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"
    lag = f"bigint(CAST(logged_at - {ts} AS decimal(20,6)) * 1000000)"
    return (
        changes.selectExpr(
            *NAME_COLUMNS,
            "change_id",
            "change_kind",
            f"{hour} AS hour_start",
            f"{lag} AS lag_us",
        )
        .dropDuplicates(["change_id"])
        .groupBy(*NAME_COLUMNS, "hour_start")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(F.col("change_kind") == DELETE).alias("n_deletes"),
            F.count_if(F.col("lag_us") > late_after_seconds * 1_000_000).alias(
                "n_late"
            ),
            F.max("lag_us").alias("max_lag_us"),
        )
    )


def start_lag_monitor(
    changes: DataFrame,
    time: str,
    state_dir: str,
    late_after_seconds: int = 60,
    every: str | None = None,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Stream ``compute_hourly_lag`` updates to a table under ``state_dir``; see ``read_lag``.

    ``n_partitions`` sets the number of RocksDB state partitions. About one per core is enough.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        versioned_df.write.parquet(f"{state_dir}/{_METRICS_DIR}", mode="append")

    metrics_df = compute_hourly_lag(changes, time, late_after_seconds)
    with use_rocksdb_state_store(changes.sparkSession, n_partitions):
        return run_batches(
            metrics_df, write_batch, state_dir, every, output_mode="update"
        )


def read_lag(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the latest lag metrics for each collection and hour.

    Batches store totals rather than increments, so replaying a batch does not double-count.
    """
    if Folder(spark, state_dir).exists(_METRICS_DIR):
        history_df = spark.read.schema(_METRICS_SCHEMA).parquet(
            f"{state_dir}/{_METRICS_DIR}"
        )
    else:
        history_df = empty_table(spark, _METRICS_SCHEMA)
    latest_df = top_row_per_key(
        history_df, [*NAME_COLUMNS, "hour_start"], F.col("batch_id")
    )
    return latest_df.drop("batch_id", "n_candidates")

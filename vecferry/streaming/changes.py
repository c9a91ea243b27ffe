"""Apply a change data capture (CDC) stream to a target, handling late and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vecferry.catalog import NAME_COLUMNS
from vecferry.functions.sql_text import to_schema_ddl, quoted, type_name
from vecferry.groups import CollectionGroup
from vecferry.jobs.sync import apply_last_changes
from vecferry.runtime.files import Folder
from vecferry.runtime.frames import empty_table
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.sources.folder_store import FolderStore
from vecferry.streaming.batches import run_batches, use_rocksdb_state_store

_APPLIED_COLUMNS_FILE = "applied_columns.json"


def change_schema(group: CollectionGroup) -> str:
    """Return the DDL schema required of a change stream for the group's collections."""
    return to_schema_ddl(
        group.row_columns | {"change_id": "bigint", "change_kind": "string"}
    )


def start_cdc_stream(
    changes_df: DataFrame,
    target: FolderStore,
    key: str,
    time: str,
    state_dir: str,
    every: str | None = None,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of ``changes_df`` into the target, with ``apply_changes`` semantics.

    A RocksDB state store with ``n_partitions`` partitions holds the latest change per key,
    including deletes. Each batch looks up only its own keys and applies their latest changes, so a
    stale event can never revert an update or restore a deleted row, however late it arrives.
    Replaying the last batch after a restart simply reapplies the same changes.

    Each batch scans the keys of the affected collections and writes only the changed rows.
    """
    key_columns = [*NAME_COLUMNS, key]
    state_folder = Folder(target.spark, state_dir)
    if not state_folder.exists(_APPLIED_COLUMNS_FILE):
        applied_fields = (
            changes_df.schema[column] for column in (*key_columns, time, "change_id")
        )
        state_folder.publish_json(
            _APPLIED_COLUMNS_FILE,
            {column.name: type_name(column.dataType) for column in applied_fields},
        )

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_last_changes(materialize(batch_df), target, key)

    sort_key = F.struct(time, "change_id")
    payload_columns = (
        quoted(c)
        for c in changes_df.columns
        if c not in (*key_columns, time, "change_id")
    )
    latest_df = (
        changes_df.groupBy(key_columns)
        .agg(
            F.max(sort_key).alias("_rank"),
            F.max_by(F.struct(*payload_columns), sort_key).alias("_others"),
        )
        .select(*key_columns, "_rank.*", "_others.*")
    )
    with use_rocksdb_state_store(changes_df.sparkSession, n_partitions):
        return run_batches(
            latest_df, merge_batch, state_dir, every, output_mode="update"
        )


def read_applied_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the event time and ``change_id`` of the latest change applied to each key."""
    state_folder = Folder(spark, state_dir)
    if not state_folder.find("checkpoint/commits/[0-9]*"):
        return empty_table(
            spark, to_schema_ddl(state_folder.read_json(_APPLIED_COLUMNS_FILE))
        )
    state_df = spark.read.load(f"{state_dir}/checkpoint", format="statestore")
    return state_df.select("key.*", "value.max.*")

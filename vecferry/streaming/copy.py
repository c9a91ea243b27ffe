"""Append streaming rows to their collections with exactly-once semantics."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vecferry.groups import CollectionGroup
from vecferry.runtime.files import Folder
from vecferry.sources.folder_store import FolderStore
from vecferry.streaming.batches import run_batches

log = logging.getLogger(__name__)

_STREAM_ID_FILE = "checkpoint/stream_id.json"


def start_copy(
    rows: DataFrame,
    target: FolderStore,
    group: CollectionGroup,
    state_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of rows to the collections in ``group``, which must exist in the target.

    Rows for other collections are ignored, and ``auto_id`` collections assign new keys. Each
    micro-batch ID is committed together with its rows, so a batch replayed after a restart is
    detected and skipped.
    """
    marker_key = f"stream:{_stream_id(Folder(target.spark, state_dir))}"
    auto_id_names = {collection.name for collection in group if collection.auto_id}

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending = group.where(
            lambda c: target.marks(c.name).get(marker_key, -1) < batch_id
        )
        commit_markers = {name: {marker_key: batch_id} for name in pending.names}
        row_counts = target.append(
            pending, batch_df, new_keys=auto_id_names, marks=commit_markers
        )
        log.info("Batch %d appended %d rows", batch_id, sum(row_counts.values()))

    return run_batches(rows, append_batch, state_dir, every)


def _stream_id(state_folder: Folder) -> str:
    """Get or create the stream ID. Like batch IDs, it resets when the checkpoint is deleted."""
    if not state_folder.exists(_STREAM_ID_FILE):
        state_folder.publish_json(_STREAM_ID_FILE, uuid.uuid4().hex)
    return state_folder.read_json(_STREAM_ID_FILE)

"""Exact substring deduplication using super-k-mer partitioning.

As in k-mer counters (Deorowicz et al., 2015), each run of windows is shuffled as one string to
its minimiser's bucket. This co-locates all occurrences of a window, so a sort finds the first.
The shuffle is about three times the text size, compressed, rather than the text size times the
window width.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.llm import super_kmers
from vecferry.llm.arrays import split_batches
from vecferry.llm.packets import PACKET_SCHEMA
from vecferry.llm.tables import ROW_KEY, small_footprint, with_row_key
from vecferry.llm.words import Words
from vecferry.runtime.scratch import materialize, scratch_scope
from vecferry.runtime.settings import shuffle_partitions

# A bucket is overloaded when its load exceeds this multiple of the mean.
_OVERLOAD_FACTOR = 2
# Above this limit, buckets share flags. False positives add shuffle bytes but don't affect results.
_MAX_FLAGS = 1 << 25
_BUCKETS_PER_TASK = 4
_BLOCK_BYTES = 4 << 20


@small_footprint
def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove the words of every window that duplicates an earlier window.

    ``docs`` needs ``doc_id`` and ``text`` columns. Earlier means in a document with a smaller id,
    or at a lower offset in the same document. Windows are taken from the original input and
    compared word for word. Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining
    ``text``, in which retained words keep their trailing whitespace. There is one bucket per
    ``bucket_bytes`` of text, which bounds task memory.

    A null text has no words and stays null. Null ids sort last. Identical rows count as one
    document and get the same result; different texts with the same id are ordered by hash.
    Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = with_row_key(docs, "text")
    texts = keyed_docs.drop("doc_id")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = shuffle_partitions(docs.sparkSession)
    n_buckets = max(_BUCKETS_PER_TASK * n_tasks, text_bytes // bucket_bytes)
    build_packets = partial(
        super_kmers.cut_and_route,
        width=window_words,
        n_buckets=n_buckets,
        is_overloaded=_flag_hot_buckets(texts.select("text"), window_words, n_buckets),
    )
    repeats = materialize(
        texts.mapInArrow(build_packets, PACKET_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(super_kmers.find_repeats, width=window_words),
            super_kmers.REPEAT_SCHEMA,
        )
        .withColumn("end", F.col("start") + F.col("n_windows") + window_words - 1)
        .groupBy(ROW_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )
    return (
        keyed_docs.join(repeats, ROW_KEY, "left")
        .select(F.col("doc_id").cast("long"), "text", "repeats")
        .mapInArrow(
            _remove_repeats, "doc_id long, n_words long, n_removed long, text string"
        )
    )


@scratch_scope()
def _flag_hot_buckets(
    texts: DataFrame, window_words: int, n_buckets: int
) -> np.ndarray:
    """Return a boolean mask of the buckets that a frequent minimiser would overload."""
    estimate_loads = partial(
        super_kmers.bucket_loads, width=window_words, n_buckets=n_buckets
    )
    loads = texts.mapInArrow(estimate_loads, super_kmers.LOAD_SCHEMA)
    loads = materialize(loads.groupBy("route").agg(F.sum("n_bytes").alias("n_bytes")))
    mean_load = (loads.agg(F.sum("n_bytes")).first()[0] or 0) / n_buckets
    is_overloaded = np.zeros(min(n_buckets, _MAX_FLAGS), bool)
    hot_buckets = loads.where(F.col("n_bytes") > _OVERLOAD_FACTOR * mean_load)
    flag_idx = hot_buckets.select(F.col("route") % len(is_overloaded)).distinct()
    is_overloaded[flag_idx.toArrow().column(0).to_numpy()] = True
    return is_overloaded


def _remove_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        texts, repeats = block["text"], block["repeats"]
        words = Words(texts)
        word_offsets = words.firsts[pc.list_parent_indices(repeats).to_numpy()]
        start_counts, end_counts = (
            np.bincount(
                bound.to_numpy() + word_offsets, minlength=len(words.starts) + 1
            )
            for bound in repeats.flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        removed_before = np.append(0, np.cumsum(is_removed))
        remaining = words.without(is_removed).cast(texts.type, safe=False)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(
                    removed_before[words.firsts], append=removed_before[-1]
                ),
                "text": pc.if_else(texts.is_valid(), remaining, texts),
            }
        )

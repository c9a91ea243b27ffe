"""Task-side operations that split texts into super-k-mers and find the repeats in each bucket.

A window's minimiser is the minimum hash over its short word n-grams, so identical windows have
the same minimiser. Consecutive windows usually share a minimiser, and each such run is stored as
one string (a super-k-mer) in which each word appears once instead of once per window.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecferry.llm import arrays
from vecferry.llm.packets import (
    group_by_route,
    pack,
    to_packet_batch,
    iter_rows,
    unpack,
)
from vecferry.llm.words import Words

LOAD_SCHEMA = "route long, n_bytes long"
REPEAT_SCHEMA = "key_id long, key_version int, start int, n_windows int"

_MINIMISER_WORDS = 4
_BLOCK_BYTES = 4 << 20
_HELD_BYTES = 32 << 20
# A run has these columns plus ``text``, which is empty if all its windows are known repeats.
_POSITION_COLUMNS = ["key_id", "key_version", "start"]
_NUMERIC_COLUMNS = [*_POSITION_COLUMNS, "n_windows"]


class _Windows:
    """Sliding windows over a block of texts, with each one's source row, first word and bytes."""

    def __init__(self, texts: pa.Array, width: int):
        self.width, self.words = width, Words(texts)
        self.word_hashes = self.words.hashes()
        counts = np.maximum(self.words.counts - width + 1, 0)
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self.firsts = arrays.concat_ranges(self.words.firsts, counts)

    def minimisers(self, n_words: int) -> np.ndarray:
        n_words = min(n_words, self.width)
        hashes = arrays.rolling_hashes(self.word_hashes, n_words)
        return arrays.sliding_reduce(hashes, self.width - n_words + 1, np.minimum)[
            self.firsts
        ]

    def offsets(self, windows: np.ndarray) -> np.ndarray:
        """Return the word offset of each given window within its text."""
        return (self.firsts[windows] - self.words.firsts[self.owners[windows]]).astype(
            np.int32
        )

    def strings(self, windows: np.ndarray, n_windows: np.ndarray | int) -> pa.Array:
        """Return the text of each run of windows, with a single space after every word."""
        data, byte_offsets = self.words.spaced()
        starts = self.firsts[windows]
        bounds = zip(
            byte_offsets[starts].tolist(),
            byte_offsets[starts + n_windows + self.width - 1].tolist(),
        )
        return pa.array(
            (data[a:b] for a, b in bounds), pa.large_binary(), size=len(starts)
        )


def bucket_loads(
    batches: Iterable[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Estimate the bytes that would be shuffled to each bucket, as ``LOAD_SCHEMA`` rows."""
    for block in arrays.split_batches(batches, "text", _BLOCK_BYTES):
        windows = _Windows(block["text"], width)
        minimisers = windows.minimisers(_MINIMISER_WORDS)
        starts, lengths = arrays.find_runs(minimisers, windows.owners)
        word_idx = windows.firsts[starts]
        sizes = (
            windows.words.ends[word_idx + lengths + width - 2]
            - windows.words.starts[word_idx]
        )
        routes, n_bytes = arrays.sum_by_key(
            _bucket(minimisers[starts], n_buckets), sizes
        )
        yield pa.record_batch({"route": routes, "n_bytes": n_bytes})


def cut_and_route(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_buckets: int,
    is_overloaded: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Split texts into super-k-mers and yield them as packets, bucketed by minimiser.

    To reduce skew, windows in an overloaded bucket are routed individually by their own hash.
    Bucket indices beyond the length of ``is_overloaded`` wrap around and share earlier flags.
    """
    for block in arrays.split_batches(batches, "text", _BLOCK_BYTES):
        windows = _Windows(block["text"], width)
        minimisers = windows.minimisers(_MINIMISER_WORDS)
        if is_overloaded.any():
            is_rerouted = is_overloaded.take(
                _bucket(minimisers, n_buckets), mode="wrap"
            )
            minimisers = np.where(is_rerouted, windows.minimisers(width), minimisers)
        starts, lengths = arrays.find_runs(minimisers, windows.owners)
        runs = pa.table(
            {
                "key_id": block["key_id"].take(windows.owners[starts]),
                "key_version": block["key_version"].take(windows.owners[starts]),
                "start": windows.offsets(starts),
                "n_windows": lengths.astype(np.int32),
                "text": windows.strings(starts, lengths),
                "route": _bucket(minimisers[starts], n_buckets),
            }
        )
        yield to_packet_batch(_pack_runs(_deduplicate_texts(runs), n_buckets))


def find_repeats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that have an earlier occurrence, as ``REPEAT_SCHEMA`` rows.

    The input packets must be sorted by bucket.
    """
    for _, packets in groupby(iter_rows(batches, "route", "packet"), itemgetter(0)):
        buffered, free_bytes = [], _HELD_BYTES
        for _, packet in packets:
            buffered.append(_unpack_runs(packet))
            free_bytes -= buffered[-1].nbytes
            if free_bytes < 0:
                repeats, pending = _split_known_repeats(
                    _deduplicate_texts(pa.concat_tables(buffered))
                )
                yield from repeats.to_batches()
                buffered = [pending]
                free_bytes = max(_HELD_BYTES, pending.nbytes)
        repeats, pending = _split_known_repeats(
            _deduplicate_texts(pa.concat_tables(buffered))
        )
        yield from repeats.to_batches()
        yield _find_repeated_windows(pending, width)


def _find_repeated_windows(runs: pa.Table, width: int) -> pa.RecordBatch:
    """Find repeats by sorting on hash to skip unique windows, then comparing the rest exactly."""
    windows = _Windows(runs["text"].combine_chunks(), width)
    hashes = windows.minimisers(width)
    hash_order = np.argsort(hashes)
    _, counts = arrays.find_runs(hashes[hash_order])
    candidates = np.sort(hash_order[np.repeat(counts > 1, counts)])
    rows = windows.owners[candidates]
    ids, versions, starts = (
        runs[column].to_numpy()[rows] for column in _POSITION_COLUMNS
    )
    starts = starts + windows.offsets(candidates)
    repeats = np.flatnonzero(
        _has_earlier_occurrence(windows.strings(candidates, 1), [ids, versions, starts])
    )
    run_starts, lengths = arrays.find_runs(
        rows[repeats], candidates[repeats] - np.arange(len(repeats))
    )
    positions = [column[repeats[run_starts]] for column in (ids, versions, starts)]
    return pa.record_batch([*positions, lengths.astype(np.int32)], _NUMERIC_COLUMNS)


def _has_earlier_occurrence(
    strings: pa.Array, positions: list[np.ndarray]
) -> np.ndarray:
    """Return a boolean mask of the strings with an exact duplicate at an earlier position."""
    codes = strings.dictionary_encode().indices.to_numpy()
    duplicates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    order = duplicates[
        np.lexsort([column[duplicates] for column in (*reversed(positions), codes)])
    ]
    starts, counts = arrays.find_runs(codes[order])
    earliest = np.repeat(order[starts], counts)
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[order] = np.any(
        [column[order] != column[earliest] for column in positions], axis=0
    )
    return is_repeat


def _deduplicate_texts(runs: pa.Table) -> pa.Table:
    """Clear the text of super-k-mers that duplicate an earlier one, as all their windows repeat."""
    texts = runs["text"].combine_chunks()
    is_repeat = _has_earlier_occurrence(
        texts, [runs[column].to_numpy() for column in _POSITION_COLUMNS]
    )
    texts = pc.if_else(is_repeat, pa.scalar(b"", pa.large_binary()), texts)
    return runs.set_column(runs.column_names.index("text"), "text", texts)


def _split_known_repeats(runs: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_repeat = pc.binary_length(runs["text"]).to_numpy() == 0
    return runs.select(_NUMERIC_COLUMNS).filter(
        is_repeat
    ).combine_chunks(), runs.filter(~is_repeat)


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (arrays.splitmix64(hashes) % n_buckets).view(np.int64)


def _pack_runs(runs: pa.Table, n_buckets: int) -> Iterator[tuple[int, bytes]]:
    """Serialize runs into one packet per bucket.

    Known repeats need no further comparison, so they are distributed by document id.
    """
    numeric_columns = [runs[column].to_numpy() for column in _NUMERIC_COLUMNS]
    texts = runs["text"].combine_chunks()
    sizes = pc.binary_length(texts).to_numpy().astype(np.int32)
    doc_routes = _bucket(runs["key_id"].to_numpy().view(np.uint64), n_buckets)
    for route, rows in group_by_route(
        np.where(sizes > 0, runs["route"].to_numpy(), doc_routes)
    ):
        data = np.frombuffer(texts.take(rows).buffers()[2], np.uint8, sizes[rows].sum())
        yield route, pack(
            *(column[rows] for column in numeric_columns), sizes[rows], data
        )


def _unpack_runs(packet: bytes) -> pa.Table:
    *numeric_columns, sizes, data = unpack(packet)
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data)]
    texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
    return pa.table([*numeric_columns, texts], [*_NUMERIC_COLUMNS, "text"])

"""Task-side operations on word shingle sets: MinHash sketches and exact Jaccard comparison."""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecferry.llm.arrays import (
    split_batches,
    find_runs,
    splitmix64,
    rolling_hashes,
    sum_by_key,
)
from vecferry.llm.packets import (
    group_by_route,
    pack,
    to_packet_batch,
    iter_rows,
    unpack,
)
from vecferry.llm.words import Words

# A sketch has one token per hash function: a two-byte fingerprint of the minimum hash.
SKETCH_TOKENS, TOKEN_BYTES = 128, 2

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_id binary, sketch binary"
SET_SCHEMA = "doc_id long, checksum long, shingles binary"
UNIQUE_COUNT_SCHEMA = "doc_id long, checksum long, n_unique long"
LINK_SCHEMA = "doc_id long, root long"

_BLOCK_BYTES = 2 << 20
_SHINGLES_PER_BATCH = 2048
_LINKS_PER_BATCH = 10_000
_MULTIPLIERS = (
    splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a ``SKETCH_SCHEMA`` row per document. ``set_id`` uniquely identifies a shingle set."""
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        sets = list(_shingle_sets(block["text"], width))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_id": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "sketch": [_minhash_sketch(shingles) for shingles in sets],
            }
        )


def set_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's full set of 64-bit shingle hashes as a ``SET_SCHEMA`` row.

    Input rows are deduplicated within each block.
    """
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        deduped = (
            pa.table(block)
            .group_by(["doc_id", "text"], use_threads=False)
            .aggregate([])
        )
        ids, texts = (deduped[column].combine_chunks() for column in ("doc_id", "text"))
        sets = list(_shingle_sets(texts, width))
        yield pa.record_batch(
            {
                "doc_id": ids,
                "checksum": [shingles.view(np.int64).sum() for shingles in sets],
                "shingles": [shingles.tobytes() for shingles in sets],
            }
        )


def holder_packets(
    batches: Iterable[pa.RecordBatch], n_routes: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the distinct shingles of each ``SET_SCHEMA`` block into packets.

    Each shingle carries the key of the first set that contains it and a flag for whether other
    sets in the block contain it too.
    """
    for block in split_batches(batches, "shingles", 4 * _BLOCK_BYTES):
        sets = [
            np.frombuffer(data, np.uint64) for data in block["shingles"].to_pylist()
        ]
        shingles, first_idx, counts = np.unique(
            np.hstack(sets), return_index=True, return_counts=True
        )
        set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[first_idx]
        ids, checksums = (
            block[column].to_numpy()[set_idx] for column in ("doc_id", "checksum")
        )
        yield to_packet_batch(
            (route, pack(shingles[rows], ids[rows], checksums[rows], counts[rows] > 1))
            for route, rows in group_by_route(shingles % n_routes)
        )


def unique_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the shingles exclusive to each set, per route, as ``UNIQUE_COUNT_SCHEMA`` rows."""
    for _, rows in groupby(iter_rows(batches, "route", "packet"), itemgetter(0)):
        shingles, ids, checksums, is_shared = map(
            np.hstack, zip(*(unpack(p) for _, p in rows))
        )
        _, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        unique_idx = first_idx[(counts == 1) & ~is_shared[first_idx]]
        unique_idx = unique_idx[np.lexsort([checksums[unique_idx], ids[unique_idx]])]
        starts, n_unique = find_runs(ids[unique_idx], checksums[unique_idx])
        set_keys = [column[unique_idx[starts]] for column in (ids, checksums)]
        yield pa.record_batch([*set_keys, n_unique], ["doc_id", "checksum", "n_unique"])


def link_batches(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs of sets within each ``tile`` and yield ``LINK_SCHEMA`` edges.

    Only edges from a document to the root of its connected component are emitted.
    """
    link_type = pa.struct([("doc_id", pa.int64()), ("root", pa.int64())])
    links: set[tuple[int, int]] = set()
    for _, rows in groupby(
        iter_rows(batches, "tile", "doc_id", "shingles"), itemgetter(0)
    ):
        _, ids, sets = zip(*sorted(set(rows)))
        roots = _component_roots(
            _find_similar_pairs([np.frombuffer(s, np.uint64) for s in sets], threshold)
        )
        links.update(
            (doc_id, ids[root])
            for doc_id, root in zip(ids, roots)
            if doc_id != ids[root]
        )
        if len(links) >= _LINKS_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(list(links), link_type))
            links.clear()
    yield pa.RecordBatch.from_struct_array(pa.array(list(links), link_type))


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words has a single shingle covering all of them.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, width)
    for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
        if count < width:
            yield rolling_hashes(hashes[start : start + count], count) + count
        else:
            yield sum_by_key(shingles[start : start + count - width + 1])[0]


def _minhash_sketch(shingles: np.ndarray) -> bytes:
    min_hashes = np.full(SKETCH_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        values = (shingles[start : start + _SHINGLES_PER_BATCH] >> 32).astype(np.uint32)
        np.minimum(
            min_hashes,
            np.multiply.outer(_MULTIPLIERS, values).min(axis=1),
            out=min_hashes,
        )
    return splitmix64(min_hashes.astype(np.uint64)).astype(np.uint16).tobytes()


def _find_similar_pairs(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed as incidence matrix products over the shared shingles.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    _, doc_freqs = find_runs(shingles[order])
    set_idx = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.searchsorted(
        columns, np.arange(0, len(doc_freqs), _SHINGLES_PER_BATCH)
    )
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_idx[start:end], columns[start:end] - columns[start]] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    union = np.add.outer(sizes, sizes) - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. The diagonal must be true."""
    roots = np.arange(len(adjacency))
    while (
        min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ).sum() < roots.sum():
        roots = min_roots[min_roots]
    return roots

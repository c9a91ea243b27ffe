"""Distributed latent semantic analysis (LSA) of passages.

Each passage is a row of term IDs. Tasks multiply their passages by a tall-and-skinny matrix with
one row per term. Only partial sums of that shape are aggregated, so memory use does not grow
with the corpus.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vecferry.llm.arrays import find_runs
from vecferry.llm.packets import group_by_route, iter_rows
from vecferry.runtime.settings import shuffle_partitions

# IDs below FIRST_TERM are reserved for end-of-text padding and out-of-vocabulary words.
PADDING, OTHER_WORD, FIRST_TERM = 0, 1, 2

_OVERSAMPLING = 8
# Number of partial sums merged at each node of the tree aggregation.
_FAN_IN = 8


def sum_over_rows(
    df: DataFrame,
    map_batches: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Map each partition to arrays of ``size`` elements and return their flattened total."""

    def sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
        total = np.zeros(size)
        for array in arrays:
            total += array.ravel()
        return total

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (total := sum_arrays(map_batches(batches))).any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum_arrays(
            np.frombuffer(part) for (part,) in iter_rows(batches, "total")
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = df.mapInArrow(sum_partition, "total binary")
    n_partitions = max(shuffle_partitions(df.sparkSession), 2)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            merge_partial_sums, "total binary"
        )
    return sum_arrays(np.frombuffer(row.total) for row in partial_sums.collect())


def passage_frequencies(passages: np.ndarray, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. Index ``PADDING`` holds the total passage count."""
    sorted_terms = np.sort(passages, axis=1)
    is_first = np.diff(sorted_terms, axis=1, prepend=PADDING) != 0
    counts = np.bincount(
        sorted_terms[is_first & (sorted_terms >= FIRST_TERM)], minlength=n_terms
    )
    counts[PADDING] = len(passages)
    return counts


def compute_idf(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF weights. Out-of-vocabulary words get the maximum weight."""
    weights = np.log((1 + counts[PADDING]) / (1 + counts)) + 1
    weights[PADDING] = 0
    return weights.astype(np.float32)


def project(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors of each passage."""
    is_term = passages >= FIRST_TERM
    return _segment_sums(term_vectors, passages[is_term], is_term.sum(axis=1))


def gram_product(
    passages: np.ndarray, idf: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix``, where each row of A is a passage's unit TF-IDF vector."""
    squared_norms = _squared_norms(passages, idf)
    projections = (
        project(passages, idf[:, None] * matrix) / np.maximum(squared_norms, 1)[:, None]
    )
    rows, columns = np.nonzero(passages >= FIRST_TERM)
    terms = passages[rows, columns]
    rows_by_term = rows[np.argsort(terms, kind="stable")]
    return idf[:, None] * _segment_sums(
        projections, rows_by_term, np.bincount(terms, minlength=len(idf))
    )


def projection_norms(
    passages: np.ndarray, idf: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Compute the column norms of ``A @ directions``. A single aligned passage gives norm 1."""
    squares = project(passages, idf[:, None] * directions) ** 2
    return np.sqrt((1 / np.maximum(_squared_norms(passages, idf), 1)) @ squares)


def randomized_svd(
    gram_multiply: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    n_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the top right singular vectors and values of A from products ``A.T @ A @ X``.

    Uses randomly initialised subspace iteration, followed by a Nystrom step that needs no extra
    product (Halko, Martinsson and Tropp, 2011). Each product is one pass over A.
    """
    sketch = np.random.default_rng(0).standard_normal((n_columns, rank + _OVERSAMPLING))
    for _ in range(n_passes):
        basis = np.linalg.qr(sketch).Q
        sketch = gram_multiply(basis.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return vectors[:, :rank].astype(np.float32), values[:rank]


def _segment_sums(
    vectors: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``vectors[indices]`` over consecutive segments, batching segments of equal length."""
    sums = np.zeros((len(lengths), vectors.shape[1]), np.float32)
    starts = np.cumsum(lengths) - lengths
    for length, segments in group_by_route(lengths):
        segment_indices = indices[np.arange(length)[:, None] + starts[segments]]
        sums[segments] = vectors.take(segment_indices, axis=0).sum(axis=0)
    return sums


def _squared_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute each passage's squared TF-IDF norm, treating out-of-vocabulary words as distinct."""
    terms = np.sort(passages, axis=1).ravel()
    rows = np.repeat(np.arange(len(passages)), passages.shape[1])
    starts, counts = find_runs(terms, rows)
    squares = (
        np.where(terms[starts] == OTHER_WORD, counts, counts**2)
        * idf[terms[starts]] ** 2
    )
    return np.bincount(rows[starts], squares, len(passages)).astype(np.float32)

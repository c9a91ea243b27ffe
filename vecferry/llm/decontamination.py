"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval.

1. Encode texts as passages of term IDs, materialized once at a fraction of the original size.
2. Fit a latent space by randomized SVD of the TF-IDF matrix of all passages. The benchmark gets
   the same total weight as the corpus; otherwise its rare words would not be represented.
3. Compare overlapping corpus passages with benchmark passages by cosine similarity. Components
   shared by many benchmark passages are down-weighted because they are not discriminative.
4. Accept a candidate if the longest common subsequence covers most of the benchmark passage, or
   if it meets a lower overlap threshold and the item's answer appears nearby.

No text is shuffled. A large benchmark is searched in slices, each with its own latent space.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vecferry.llm.arrays import split_batches
from vecferry.llm.benchmark_items import MAX_QUERY_WORDS, BenchmarkItems
from vecferry.llm.latent import (
    PADDING,
    gram_product,
    compute_idf,
    passage_frequencies,
    project,
    randomized_svd,
    projection_norms,
    sum_over_rows,
)
from vecferry.llm.tables import small_footprint
from vecferry.runtime.frames import union_all
from vecferry.runtime.scratch import materialize, stored_result

PASSAGE_WORDS = 32

# A match needs at least this many words in common, or every word of a shorter query.
_MIN_COMMON_WORDS = 11
_STRIDE = PASSAGE_WORDS // 2
_TEXT_BLOCK_BYTES = 2 << 20
_TERM_BLOCK_BYTES = 256 << 10
_COSINES_AT_ONCE = 1 << 20
_CANDIDATES_AT_ONCE = 4096
# Queries per latent dimension. The resulting rank is clipped to the configured range.
_QUERIES_PER_DIMENSION = 8
# Cap the damping: items from one template share most of their words and must still match on them.
_MAX_DAMPING = 4
# Splits on word boundaries so that very long items are distributed across slices.
_ITEM_CHUNK_PATTERN = r"(?s).{1,16000}\S{0,200}(?:.{0,500}\z)?"
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Latent space rank limits, number of SVD passes and match thresholds.

    ``min_cosine`` applies to a query of the same length as a passage. Shorter or longer queries
    cannot reach the same similarity, so their threshold is scaled down accordingly.
    ``min_item_words`` excludes items short enough to match by chance.
    """

    min_rank: int = 128
    max_rank: int = 320
    passes: int = 2
    min_item_words: int = 8
    min_cosine: float = 0.5
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5


@small_footprint
def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    answer: str | None = None,
    search: SearchConfig = SearchConfig(),
    slice_bytes: int = 512 << 10,
) -> DataFrame:
    """Find documents (``doc_id``, ``text``) that contain benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the maximum ``cosine`` and ``overlap`` (the fraction of an
    item's passage found in order in the document) and ``has_answer``. ``answer`` names the
    benchmark's answer column; items with no answer use their final words instead. Matching ignores
    case and punctuation. Tasks receive about ``slice_bytes`` of the benchmark at a time; increase
    ``search.max_rank`` along with it, or the latent space cannot distinguish the items.

    Null or empty texts and items shorter than ``min_item_words`` never match. Matches are merged
    for rows with the same ID, including null. The result is empty if either input is empty.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    chunks = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(_ITEM_CHUNK_PATTERN), 0
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.explode(chunks).alias("text"),
        (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[0]
        or 0
    )
    n_slices = total_bytes // slice_bytes + 1
    slice_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices))
    slices = (items.where(slice_id == i).toArrow() for i in range(n_slices))
    matches = union_all(
        _search_benchmark_slice(docs, item_slice, search) for item_slice in slices
    )
    max_exprs = (
        F.max(column).alias(column) for column in ("cosine", "overlap", "has_answer")
    )
    return matches.groupBy("doc_id", "item_id").agg(*max_exprs)


@stored_result
def _search_benchmark_slice(
    docs: DataFrame, benchmark: pa.Table, search: SearchConfig
) -> DataFrame:
    items = BenchmarkItems(benchmark, search.min_item_words)
    if not items.item_ids:
        return docs.sparkSession.createDataFrame(_MATCHES_SCHEMA.empty_table())
    encoded_docs = materialize(
        docs.mapInArrow(partial(_encode_batches, items), "doc_id long, terms binary")
    )
    term_vectors = _fit_term_vectors(encoded_docs.select("terms"), items, search)
    match_fn = partial(_match_batches, items, term_vectors, search)
    return encoded_docs.mapInArrow(match_fn, from_arrow_schema(_MATCHES_SCHEMA))


def _encode_batches(
    items: BenchmarkItems, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "text", _TEXT_BLOCK_BYTES):
        terms = items.encode(block["text"], PASSAGE_WORDS)
        yield pa.record_batch({"doc_id": block["doc_id"], "terms": terms})


def _fit_term_vectors(
    encoded_docs: DataFrame, items: BenchmarkItems, search: SearchConfig
) -> np.ndarray:
    """Fit a latent vector for each term. A passage's embedding is the sum of its term vectors."""

    def sum_over_corpus(map_fn, size: int) -> np.ndarray:
        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for block in split_batches(batches, "terms", _TERM_BLOCK_BYTES):
                yield map_fn(_terms(block, items)[0].reshape(-1, PASSAGE_WORDS))

        return sum_over_rows(encoded_docs, map_batches, size)

    counts = sum_over_corpus(
        partial(passage_frequencies, n_terms=items.n_terms), items.n_terms
    )
    idf = compute_idf(counts)
    n_passages = max(counts[PADDING], 1)

    def multiply(matrix: np.ndarray) -> np.ndarray:
        product_fn = partial(gram_product, idf=idf, matrix=matrix)
        corpus_product = sum_over_corpus(product_fn, matrix.size).reshape(matrix.shape)
        return corpus_product / n_passages + product_fn(items.passages) / len(
            items.passages
        )

    rank = np.clip(
        len(items.passages) // _QUERIES_PER_DIMENSION, search.min_rank, search.max_rank
    )
    vectors, _ = randomized_svd(multiply, items.n_terms, rank, search.passes)
    damping = projection_norms(np.unique(items.passages, axis=0), idf, vectors)
    return idf[:, None] * vectors / damping.clip(1, _MAX_DAMPING)


def _terms(
    block: pa.RecordBatch, items: BenchmarkItems
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term IDs and the document offsets, including the final end offset."""
    buffers = block["terms"].to_pylist()
    doc_offsets = np.cumsum([0, *map(len, buffers)]) // items.dtype.itemsize
    return np.frombuffer(b"".join(buffers), items.dtype), doc_offsets


def _match_batches(
    items: BenchmarkItems,
    term_vectors: np.ndarray,
    search: SearchConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_vectors = _normalize_rows(project(items.passages, term_vectors))
    length_ratios = np.minimum(items.lengths, PASSAGE_WORDS) / np.maximum(
        items.lengths, PASSAGE_WORDS
    )
    thresholds = search.min_cosine * np.sqrt(length_ratios, dtype=np.float32)
    for block in split_batches(batches, "terms", _TERM_BLOCK_BYTES):
        terms, doc_offsets = _terms(block, items)
        doc_ids, matches = block["doc_id"].to_pylist(), []
        for candidates in _generate_candidates(
            terms, doc_offsets, term_vectors, query_vectors, thresholds
        ):
            verified = _verify_candidates(
                terms, doc_offsets, *candidates, items, search
            )
            matches += [(doc_ids[doc_index], *match) for doc_index, *match in verified]
        yield pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCHES_SCHEMA))
        )


def _generate_candidates(
    terms: np.ndarray,
    doc_offsets: np.ndarray,
    term_vectors: np.ndarray,
    query_vectors: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (passage start, query ID, cosine) that meet the cosine threshold."""
    half_vectors = project(terms.reshape(-1, _STRIDE), term_vectors)
    passage_vectors = half_vectors.copy()
    passage_vectors[:-1] += half_vectors[1:]
    last_half_indices = doc_offsets[doc_offsets > 0] // _STRIDE - 1
    passage_vectors[last_half_indices] = half_vectors[last_half_indices]
    batch_size = _COSINES_AT_ONCE // len(query_vectors) + 1
    for offset in range(0, len(passage_vectors), batch_size):
        cosines = (
            query_vectors
            @ _normalize_rows(passage_vectors[offset : offset + batch_size]).T
        )
        hits = np.flatnonzero(cosines >= thresholds[:, None])
        for start in range(0, len(hits), _CANDIDATES_AT_ONCE):
            query_ids, passage_indices = np.divmod(
                hits[start : start + _CANDIDATES_AT_ONCE], cosines.shape[1]
            )
            yield (offset + passage_indices) * _STRIDE, query_ids, cosines[
                query_ids, passage_indices
            ]


def _verify_candidates(
    terms: np.ndarray,
    doc_offsets: np.ndarray,
    passage_starts: np.ndarray,
    query_ids: np.ndarray,
    cosines: np.ndarray,
    items: BenchmarkItems,
    search: SearchConfig,
) -> Iterator[tuple]:
    """Verify each candidate against its passage, extended by the query length on both sides."""
    doc_indices = np.searchsorted(doc_offsets, passage_starts, "right") - 1
    lengths = items.lengths[query_ids]
    starts = np.maximum(passage_starts - lengths, doc_offsets[doc_indices])
    ends = np.minimum(
        passage_starts + PASSAGE_WORDS + lengths, doc_offsets[doc_indices + 1]
    )
    positions = np.arange((ends - starts).max())[:, None]
    regions = np.where(
        positions < ends - starts, terms.take(starts + positions, mode="clip"), PADDING
    )
    min_overlap = min(search.min_overlap, search.min_overlap_with_answer)
    min_lcs_lengths = np.maximum(
        np.minimum(lengths, _MIN_COMMON_WORDS), min_overlap * lengths
    )
    shortlist = np.flatnonzero(
        items.common_length_bounds(query_ids, regions) >= min_lcs_lengths
    )
    for i, lcs_length in zip(
        shortlist, items.common_lengths(query_ids[shortlist], regions[:, shortlist])
    ):
        context = terms[
            starts[i] : min(ends[i] + MAX_QUERY_WORDS, doc_offsets[doc_indices[i] + 1])
        ]
        overlap = lcs_length / lengths[i]
        has_answer = items.has_answer(query_ids[i], context)
        if lcs_length >= min_lcs_lengths[i] and (
            has_answer or overlap >= search.min_overlap
        ):
            cosine = round(float(cosines[i]), 3)
            yield doc_indices[i], items.item_ids[
                query_ids[i]
            ], cosine, overlap, has_answer


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-12))[:, None]

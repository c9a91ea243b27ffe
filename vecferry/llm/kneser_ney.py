"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998), with sharded counts.

P(w | u, v) needs the counts of trigrams that begin with u, v and of bigrams that begin with v.
Sharding by the middle word v co-locates these counts, so scoring a trigram takes a single join.
A frequent v is salted by u across several shards, and v's bigrams are replicated to each of them.

The vocabulary is never truncated. Only the unigram counts of a bounded number of frequent words
are collected and broadcast. A rare word's count is stored in its own shard and in the shards of
the bigrams that end with it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.llm import arrays
from vecferry.llm.ngrams import (
    CODE_BITS,
    IS_RARE,
    compress_ngrams,
    decompress_ngrams,
    ngram_keys,
    last_bigram,
    token_indices,
    count_ngrams,
)
from vecferry.llm.packets import (
    PACKET_SCHEMA,
    group_by_route,
    pack,
    to_packet_batch,
    iter_rows,
    unpack,
)
from vecferry.llm.tables import small_footprint
from vecferry.llm.vocabulary import (
    BLOCK_BYTES,
    TrigramEncoder,
    Vocabulary,
    build_vocabulary,
    language_key,
)
from vecferry.runtime.scratch import materialize

_COUNTS_SCHEMA = f"{PACKET_SCHEMA}, order int"
_MIN_SHARDS = 32
_MERGE_THRESHOLD = 500_000
# Discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Discounts are estimated from the counts-of-counts for 1 to 4; higher counts share this class.
_MAX_COUNT_CLASS = 5
# Statistic kind for continuation counts. Kinds 1 to 3 are counts-of-counts by order and language.
_CONTINUATION_COUNT_STAT = 0


class ShardPartitioner:
    """Assign n-grams to shards, salting frequent words to fill about a quarter of each shard."""

    def __init__(self, vocabulary: Vocabulary, n_shards: int):
        relative_frequency = vocabulary.frequency / max(
            vocabulary.frequency.sum(dtype=np.float64), 1
        )
        self._n_shards = n_shards
        self._spread = (
            np.ceil(4 * n_shards * relative_frequency)
            .astype(np.int64)
            .clip(1, n_shards)
        )
        self._first = np.cumsum(self._spread) - self._spread

    def of_trigrams(self, trigrams: np.ndarray) -> np.ndarray:
        v, u, _ = trigrams
        first_shard, fanout = self._of_words(v)
        return (first_shard + (u ^ u >> CODE_BITS) % fanout) % self._n_shards

    def of_bigrams(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shard IDs of all bigrams and the number of shards per bigram."""
        first_shard, fanout = self._of_words(bigrams[0])
        return arrays.concat_ranges(first_shard, fanout) % self._n_shards, fanout

    def for_summing(self, bigrams: np.ndarray) -> np.ndarray:
        """Hash-partition bigrams, routing those that end with a rare word to that word's shard."""
        hashes = (arrays.splitmix64(ngram_keys(bigrams).view(np.uint64)) >> 1).view(
            np.int64
        )
        return (
            np.where(bigrams[1] >= IS_RARE, bigrams[1] >> CODE_BITS, hashes)
            % self._n_shards
        )

    def _of_words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_rare = tokens >= IS_RARE
        indices = token_indices(tokens)
        first_shard = np.where(is_rare, tokens >> CODE_BITS, self._first[indices])
        return first_shard, np.where(is_rare, 1, self._spread[indices])


@dataclass(frozen=True)
class LanguageModel:
    """Per-language trigram models trained on the trusted text.

    ``counts`` has one packet per shard (``route``) and ``order``, holding raw counts for trigrams
    and continuation counts (distinct preceding words) for bigrams and rare words. ``total`` is
    their sum. ``left_neighbours`` holds the continuation counts of frequent words. ``class_sizes``
    holds the counts-of-counts per order and language: how many n-grams have count 0, 1 and so on.
    """

    counts: DataFrame
    n_shards: int
    vocabulary: Broadcast
    left_neighbours: Broadcast
    class_sizes: dict[int, np.ndarray]


class ShardModel:
    """One shard of a ``LanguageModel``, loaded from its count packets."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        continuation_counts: np.ndarray,
        class_sizes: dict[int, np.ndarray],
    ):
        self._language_of = vocabulary.language_of
        self._left_neighbours = continuation_counts
        self._discounts = {
            order: _discounts(sizes) for order, sizes in class_sizes.items()
        }
        discount_mass = (
            class_sizes[1]
            * self._discounts[1][:, np.minimum(np.arange(_MAX_COUNT_CLASS + 1), 3)]
        )
        self._even_share = discount_mass.sum(axis=1) / (class_sizes[1].sum(axis=1) + 1)
        self._n_bigrams = class_sizes[2].sum(axis=1)
        self._rare_words = np.empty((2, 0), np.int64)
        self._levels: dict[int, _NgramTable] = {}

    def load(self, order: int, packet: bytes) -> None:
        ngrams, counts = _unpack_counts(packet, order)
        if order == 1:
            self._rare_words = np.stack([ngram_keys(ngrams), counts])
        else:
            self._levels[order] = _NgramTable(
                ngrams, counts, self._discount(ngrams, counts)
            )

    def surprisals(self, trigrams: np.ndarray) -> np.ndarray:
        """Return per-trigram terms that sum to a text's negative log probability.

        When an unseen bigram ends with a rare word, this shard lacks the word's unigram
        probability. In that case it is only a multiplicative factor, so it is always divided out
        and reapplied with the next trigram, which has it as the middle word and goes to its shard.
        """
        v, _, w = trigrams
        probabilities = unigram_probs = self._unigrams(w)
        for order, ngrams in ((2, last_bigram(trigrams)), (3, trigrams)):
            if order in self._levels:
                probabilities = self._levels[order].interpolate(ngrams, probabilities)
        deferred_factors = np.where(w >= IS_RARE, unigram_probs, 1)
        restored_factors = np.where(v >= IS_RARE, self._unigrams(v), 1)
        return np.log(deferred_factors / (probabilities * restored_factors))

    def _unigrams(self, tokens: np.ndarray) -> np.ndarray:
        """Return unigram probabilities interpolated with the uniform distribution."""
        languages = self._language_of[token_indices(tokens)]
        counts = self._left_neighbours[token_indices(tokens)]
        rare_indices = np.flatnonzero(tokens >= IS_RARE)
        counts[rare_indices] = arrays.lookup_sorted(
            *self._rare_words, ngram_keys(tokens[None, rare_indices])
        )
        discounted = counts - self._discount(tokens[None], counts)
        return (discounted + self._even_share[languages]) / self._n_bigrams[languages]

    def _discount(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        languages = self._language_of[token_indices(ngrams[-1])]
        return self._discounts[len(ngrams)][languages, np.minimum(counts, 3)]


class _NgramTable:
    """Lookup table for one shard's bigrams or trigrams. The input must be sorted by key."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        self._keys = ngram_keys(ngrams)
        self._contexts, context_indices = np.unique(
            ngram_keys(ngrams[:-1]), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        self._discounted = (counts - discounts) / totals[context_indices]
        self._set_aside = np.bincount(context_indices, discounts) / totals

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return interpolated probabilities, backing off to the lower order for unseen contexts."""
        weights = arrays.lookup_sorted(
            self._contexts, self._set_aside, ngram_keys(ngrams[:-1]), 1.0
        )
        return (
            arrays.lookup_sorted(self._keys, self._discounted, ngram_keys(ngrams))
            + weights * lower_order_probs
        )


@small_footprint
def train_language_model(
    trusted: DataFrame, *, frequent_words: int = 500_000, shard_tokens: int = 1_500_000
) -> LanguageModel:
    """Train a model per ``lang``. Each ``text`` is one sequence; null is treated as empty.

    At most ``frequent_words`` words are broadcast and given compact IDs, which does not affect the
    results. Duplicate rows are counted each time, null is treated as a language of its own, and
    empty input produces a model with no languages.
    """
    texts = trusted.select(language_key(), "text")
    vocabulary = build_vocabulary(texts, frequent_words)
    n_shards = max(_MIN_SHARDS, math.ceil(vocabulary.frequency.sum() / shard_tokens))
    sc = trusted.sparkSession.sparkContext
    shared = sc.broadcast(tuple(vocabulary))

    trigrams = _aggregate_counts(
        texts.mapInArrow(partial(_count_trigrams, shared, n_shards), _COUNTS_SCHEMA)
    )
    # Aggregate before replicating to avoid an all-to-all shuffle among a frequent word's shards.
    bigrams = _aggregate_counts(
        trigrams.mapInArrow(partial(_count_bigrams, shared, n_shards), _COUNTS_SCHEMA)
    )
    replicas = _aggregate_counts(
        bigrams.mapInArrow(
            partial(_replicate_lower_orders, shared, n_shards), _COUNTS_SCHEMA
        )
    )
    statistics = (
        trigrams.union(bigrams)
        .mapInArrow(partial(_compute_statistics, shared), "kind long, key long, n long")
        .groupBy("kind", "key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    kinds, keys, totals = (column.to_numpy() for column in statistics.columns)

    def get_statistic(kind: int, size: int) -> np.ndarray:
        return np.bincount(keys[kinds == kind], totals[kinds == kind], size).astype(
            np.int64
        )

    continuation_counts = get_statistic(
        _CONTINUATION_COUNT_STAT, len(vocabulary.frequency)
    )
    n_classes = len(vocabulary.languages) * (_MAX_COUNT_CLASS + 1)
    class_sizes = {order: get_statistic(order, n_classes) for order in (1, 2, 3)}
    frequent_classes = _count_classes(vocabulary.language_of, continuation_counts)[
        continuation_counts > 0
    ]
    class_sizes[1] += np.bincount(frequent_classes, minlength=n_classes)
    sizes_by_language = {
        order: sizes.reshape(-1, _MAX_COUNT_CLASS + 1)
        for order, sizes in class_sizes.items()
    }
    counts = trigrams.union(replicas)
    return LanguageModel(
        counts, n_shards, shared, sc.broadcast(continuation_counts), sizes_by_language
    )


def _count_trigrams(
    shared: Broadcast, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(*shared.value)
    encoder = TrigramEncoder(vocabulary)
    partitioner = ShardPartitioner(vocabulary, n_shards)
    for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
        trigrams, counts = count_ngrams(encoder.trigrams(block)[0])
        yield _build_count_packets(
            group_by_route(partitioner.of_trigrams(trigrams)), trigrams, counts
        )


def _count_bigrams(
    shared: Broadcast, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute continuation counts: the number of distinct trigrams ending with each bigram."""
    partitioner = ShardPartitioner(Vocabulary(*shared.value), n_shards)
    for (packet,) in iter_rows(batches, "packet"):
        bigrams, counts = count_ngrams(last_bigram(_unpack_counts(packet, 3)[0]))
        yield _build_count_packets(
            group_by_route(partitioner.for_summing(bigrams)), bigrams, counts
        )


def _replicate_lower_orders(
    shared: Broadcast, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate bigrams to all their shards.

    The counts of their rare final words are sent once to each of these and to the source shard.
    """
    partitioner = ShardPartitioner(Vocabulary(*shared.value), n_shards)
    for source_route, packet in iter_rows(batches, "route", "packet"):
        bigrams, counts = _unpack_counts(packet, 2)
        routes, n_replicas = partitioner.of_bigrams(bigrams)
        source_indices = np.repeat(np.arange(len(counts)), n_replicas)
        assignments = [
            (route, source_indices[indices])
            for route, indices in group_by_route(routes)
        ]
        yield _build_count_packets(assignments, bigrams, counts)

        rare_words, continuation_counts = _count_rare_continuations(bigrams)
        word_indices = np.searchsorted(ngram_keys(rare_words), ngram_keys(bigrams[1:]))
        is_rare, indices_by_route = bigrams[1] >= IS_RARE, dict(assignments) | {
            source_route: np.arange(len(counts))
        }
        word_assignments = (
            (route, np.unique(word_indices[idx[is_rare[idx]]]))
            for route, idx in indices_by_route.items()
        )
        yield _build_count_packets(word_assignments, rare_words, continuation_counts)


def _count_rare_continuations(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigrams' rare final words as unigrams, with their continuation counts."""
    return count_ngrams(bigrams[1:, bigrams[1] >= IS_RARE])


def _aggregate_counts(packets: DataFrame) -> DataFrame:
    by_shard = packets.repartition("route").sortWithinPartitions("route", "order")
    return materialize(
        by_shard.mapInArrow(_sum_shard_counts, f"{_COUNTS_SCHEMA}, total long")
    )


def _sum_shard_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list) -> tuple[np.ndarray, np.ndarray]:
        return count_ngrams(*map(np.hstack, zip(*partial_counts)))

    packets = iter_rows(batches, "route", "order", "packet")
    for (route, order), rows in groupby(packets, itemgetter(0, 1)):
        partial_counts, n_unmerged = [], 0
        for *_, packet in rows:
            partial_counts.append(_unpack_counts(packet, order))
            n_unmerged += len(partial_counts[-1][1])
            if n_unmerged > _MERGE_THRESHOLD:
                partial_counts, n_unmerged = [merge_counts(partial_counts)], 0
        ngrams, counts = merge_counts(partial_counts)
        shard_batch = _build_count_packets(
            [(route, np.arange(len(counts)))], ngrams, counts
        )
        yield shard_batch.append_column("total", pa.array([counts.sum()]))


def _compute_statistics(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_histogram(kind: int, values: np.ndarray) -> pa.RecordBatch:
        keys, totals = arrays.sum_by_key(values)
        return pa.record_batch(
            {"kind": np.full(len(keys), kind), "key": keys, "n": totals}
        )

    def compute_class_sizes(ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return build_histogram(
            len(ngrams),
            _count_classes(token_languages[token_indices(ngrams[-1])], counts),
        )

    token_languages = Vocabulary(*shared.value).language_of
    for order, packet in iter_rows(batches, "order", "packet"):
        ngrams, counts = _unpack_counts(packet, order)
        if order == 2:
            yield build_histogram(
                _CONTINUATION_COUNT_STAT, ngrams[1, ngrams[1] < IS_RARE]
            )
            yield compute_class_sizes(*_count_rare_continuations(ngrams))
        yield compute_class_sizes(ngrams, counts)


def _count_classes(languages: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return languages.astype(np.int64) * (_MAX_COUNT_CLASS + 1) + np.minimum(
        counts, _MAX_COUNT_CLASS
    )


def _discounts(n: np.ndarray) -> np.ndarray:
    """Estimate per-language discounts for counts 0, 1, 2 and 3+ from the counts-of-counts ``n``."""
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        y = n[:, [1]] / (n[:, [1]] + 2 * n[:, [2]])
        estimates = counts - (counts + 1) * y * n[:, counts + 1] / n[:, counts]
    is_valid = ((estimates > 0) & (estimates <= counts)).all(axis=1, keepdims=True)
    return np.where(is_valid, np.pad(estimates, ((0, 0), (1, 0))), _FALLBACK_DISCOUNTS)


def _build_count_packets(
    assignments: Iterable[tuple[int, np.ndarray]],
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``_COUNTS_SCHEMA`` batch from (route, n-gram indices) pairs."""
    packets = to_packet_batch(
        (route, _pack_counts(ngrams.take(indices, axis=1), counts[indices]))
        for route, indices in assignments
        if len(indices)
    )
    return packets.append_column(
        "order", pa.array([len(ngrams)] * len(packets), pa.int32())
    )


def _pack_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    codes, hashes = compress_ngrams(ngrams)
    return pack(
        np.diff(codes, prepend=0),
        hashes,
        counts.astype(np.min_scalar_type(counts.max())),
    )


def _unpack_counts(packet: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    deltas, hashes, counts = unpack(packet)
    return decompress_ngrams(np.cumsum(deltas), hashes, order), counts.astype(np.int64)

"""Score and filter documents by perplexity under a language model trained on trusted text.

Each document's trigrams are serialized and shuffled to the shards that hold their counts. Each
shard returns a partial sum of log probabilities per document, which is aggregated into the total.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.llm import arrays, ngrams
from vecferry.llm.kneser_ney import (
    LanguageModel,
    ShardModel,
    ShardPartitioner,
    train_language_model,
)
from vecferry.llm.packets import (
    PACKET_SCHEMA,
    group_by_route,
    pack,
    to_packet_batch,
    iter_rows,
    unpack,
)
from vecferry.llm.tables import (
    ROW_KEY,
    broadcast_if_small,
    small_footprint,
    with_row_key,
)
from vecferry.llm.vocabulary import (
    BLOCK_BYTES,
    TrigramEncoder,
    Vocabulary,
    language_key,
)
from vecferry.runtime.frames import union_all
from vecferry.runtime.scratch import materialize, stored_result
from vecferry.runtime.settings import shuffle_partitions

# Fixed-point scale for surprisal. Summing integers makes the result independent of summation order.
_UNITS_PER_NAT = 2**24
# Log perplexities are rounded to this many decimals before computing quantiles.
_QUANTILE_DECIMALS = 3
# Sort key that places request packets after count packets, which use their n-gram order (1 to 3).
_REQUEST = 4


@small_footprint
@stored_result
def score_perplexity(
    docs: DataFrame, model: LanguageModel, *, portions: int = 4
) -> DataFrame:
    """Compute the perplexity of each row of ``doc_id``, ``lang`` and ``text``.

    Returns ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity``. Tokens are the words plus an
    end-of-text marker. Out-of-vocabulary words have a count of 0, so they get only the uniform
    probability mass. Documents are scored in ``portions`` sequential passes, which reduces shuffle
    disk usage without affecting the result.

    Null text is scored as empty text. ``n_tokens`` and ``perplexity`` are null for languages
    missing from the model. Duplicate rows and rows with null ids are each scored. Empty input
    returns an empty result.
    """
    keyed_docs = with_row_key(docs, "lang", "text")
    portion_id = F.pmod(F.xxhash64("key_id"), F.lit(portions))
    surprisals = union_all(
        materialize(_compute_surprisals(keyed_docs.where(portion_id == portion), model))
        for portion in range(portions)
    )
    metadata = materialize(keyed_docs.drop("text"))
    # Duplicate rows share a key, so the totals for that key include every copy.
    scores = surprisals.join(metadata.groupBy(ROW_KEY).count(), ROW_KEY).select(
        *ROW_KEY,
        F.expr("n_tokens div count").alias("n_tokens"),
        F.exp(F.col("surprisal") / F.col("n_tokens") / _UNITS_PER_NAT).alias(
            "perplexity"
        ),
    )
    return metadata.join(materialize(scores), ROW_KEY, "left").drop(*ROW_KEY)


@stored_result
def held_out_perplexity(
    docs: DataFrame, trusted: DataFrame, *, folds: int = 2
) -> DataFrame:
    """Run ``score_perplexity`` out of fold, for a corpus that contains its own ``trusted`` text.

    A model overestimates the likelihood of its training texts and their duplicates. To avoid this
    leakage, texts are hashed into ``folds``, each scored by a model trained on the other folds.
    """
    fold_id = F.pmod(F.xxhash64("text"), F.lit(folds))

    @stored_result
    def score_fold(fold: int) -> DataFrame:
        model = train_language_model(trusted.where(fold_id != fold))
        return score_perplexity(docs.where(fold_id == fold), model, portions=2)

    return union_all(map(score_fold, range(folds)))


def apply_perplexity_cutoff(scores: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Apply a per-language cutoff to rows of ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity``.

    Adds ``cutoff``, the given quantile of the language's perplexities, and ``kept``, which is true
    at or below the cutoff. Perplexities are bucketed at 0.1% relative precision to bound each
    task's shuffle output, and ties are kept or rejected together. Null perplexities are kept.
    """
    log_perplexity = F.round(F.log("perplexity"), _QUANTILE_DECIMALS)
    scores = scores.select("doc_id", "lang", "n_tokens", "perplexity", language_key())
    scores = scores.withColumn("level", log_perplexity)
    log_cutoff = F.expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY level) AS last_level"
    )
    is_kept = F.expr("coalesce(level <= last_level, TRUE)")
    return (
        scores.join(
            broadcast_if_small(scores.groupBy("language").agg(log_cutoff)), "language"
        )
        .withColumns({"cutoff": F.exp("last_level"), "kept": is_kept})
        .drop("language", "level", "last_level")
    )


def _compute_surprisals(keyed_docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Join documents to n-gram counts and sum the surprisal per row key.

    To mitigate skew, each hot shard is replicated across several salted routes (lanes).
    """
    hot_shards = _find_hot_shards(model)
    request_fn = partial(_build_requests, model.vocabulary, model.n_shards, hot_shards)
    requests = keyed_docs.select(*ROW_KEY, language_key(), "text").mapInArrow(
        request_fn, PACKET_SCHEMA
    )
    score_fn = partial(
        _answers, model.vocabulary, model.left_neighbours, model.class_sizes
    )
    routes = F.expr(
        "coalesce(sequence(first_lane, first_lane + n_lanes - 1), array(route))"
    )
    return (
        model.counts.join(
            F.broadcast(keyed_docs.sparkSession.createDataFrame(hot_shards)),
            "route",
            "left",
        )
        .withColumn("route", F.explode(routes))
        .select("route", "packet", "order")
        .union(requests.withColumn("order", F.lit(_REQUEST)))
        .repartition("route")
        .sortWithinPartitions("route", "order")
        .mapInArrow(
            score_fn, "key_id long, key_version int, n_tokens long, surprisal long"
        )
        .groupBy(ROW_KEY)
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("surprisal").alias("surprisal"))
    )


def _find_hot_shards(model: LanguageModel) -> pa.Table:
    """Find shards with several tasks' worth of tokens. There are fewer such shards than tasks."""
    n_tokens = float(
        Vocabulary(*model.vocabulary.value).frequency.sum(dtype=np.float64)
    )
    tasks_per_token = shuffle_partitions(model.counts.sparkSession) / max(n_tokens, 1)
    n_replicas = F.floor(F.col("total") * tasks_per_token).alias("n_lanes")
    shards = model.counts.where("order = 3").select("route", n_replicas)
    hot_shards = shards.where("n_lanes > 1").toArrow().sort_by("route")
    first_routes = np.cumsum(
        np.append(model.n_shards, hot_shards["n_lanes"].to_numpy())
    )[:-1]
    return hot_shards.append_column("first_lane", pa.array(first_routes))


def _build_requests(
    shared: Broadcast, n_shards: int, busy: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(*shared.value)
    encoder = TrigramEncoder(vocabulary)
    partitioner = ShardPartitioner(vocabulary, n_shards)
    hot_shard_ids, n_replicas, first_routes = (
        column.to_numpy() for column in busy.columns
    )
    for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
        ids, versions = (block[column].to_numpy() for column in ROW_KEY)
        trigrams, rows = encoder.trigrams(block)
        shard_ids = partitioner.of_trigrams(trigrams)
        salts = arrays.splitmix64(ids.view(np.uint64)).view(np.int64)[rows]
        routes = arrays.lookup_sorted(
            hot_shard_ids, first_routes, shard_ids, default=shard_ids
        )
        routes += salts % arrays.lookup_sorted(
            hot_shard_ids, n_replicas, shard_ids, default=1
        )
        packets = []
        for route, indices in group_by_route(routes):
            doc_rows, counts = arrays.sum_by_key(rows[indices])
            compressed = ngrams.compress_ngrams(trigrams.take(indices, axis=1))
            packets.append(
                (route, pack(ids[doc_rows], versions[doc_rows], counts, *compressed))
            )
        yield to_packet_batch(packets)


def _answers(
    shared: Broadcast,
    left_neighbours: Broadcast,
    class_sizes: dict[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(*shared.value)
    for _, route_rows in groupby(
        iter_rows(batches, "route", "order", "packet"), itemgetter(0)
    ):
        shard = ShardModel(vocabulary, left_neighbours.value, class_sizes)
        for _, order, packet in route_rows:
            if order == _REQUEST:
                yield _score_request(shard, packet)
            else:
                shard.load(order, packet)


def _score_request(shard: ShardModel, request: bytes) -> pa.RecordBatch:
    ids, versions, counts, codes, hashes = unpack(request)
    trigrams, inverse = ngrams.distinct(ngrams.decompress_ngrams(codes, hashes, 3))
    scaled_surprisals = np.rint(shard.surprisals(trigrams) * _UNITS_PER_NAT).astype(
        np.int64
    )
    sums = np.add.reduceat(scaled_surprisals[inverse], np.cumsum(counts) - counts)
    return pa.record_batch(
        [ids, versions, counts, sums], [*ROW_KEY, "n_tokens", "surprisal"]
    )

"""Find near duplicates with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each distinct shingle set is routed through multiple independent trees. A node samples a few
positions of the MinHash sketch and assigns documents to children by the tokens at those positions,
so similar documents tend to share a node. Small nodes are compared exhaustively on full shingle
sets; larger nodes are split again. The number of trees is derived from the target recall.

Splitting alone would never shrink a large cluster of near duplicates, so top-level nodes are first
compared in chunks, which links most of a cluster in linear time. Documents with too many unique
shingles to reach the threshold, such as templated pages, are then pruned. After that, a node counts
as small if few of its members are outside its largest connected component, and only those are
compared with the rest. Candidate pairs are generated only within a task, in tiles of bounded size.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecferry.llm import shingles
from vecferry.llm.components import connected_components
from vecferry.llm.packets import PACKET_SCHEMA
from vecferry.llm.shingles import SKETCH_TOKENS, TOKEN_BYTES
from vecferry.llm.tables import broadcast_if_small, small_footprint
from vecferry.runtime.frames import union_all
from vecferry.runtime.scratch import materialize, stored_result

# Branching factor, sketch tokens hashed per branch, and depth limit. At the maximum depth every
# node is compared exhaustively, using as many tiles as needed.
_BRANCHES = 3
_TOKENS_PER_BRANCH = 3
_MAX_DEPTH = 4
# Capacity of one tile slot in shingles. Larger documents occupy multiple slots.
_SHINGLES_PER_SLOT = 2000
# Target data volume, in slots, per shuffle route when counting shingles.
_SLOTS_PER_ROUTE = 1000


@small_footprint
@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    tile_size: int = 256,
) -> DataFrame:
    """Group (``doc_id``, ``text``) rows into connected components of near duplicates.

    Two texts are linked if the Jaccard similarity of their shingle sets, after ASCII lowercasing,
    is at least ``threshold``. A pair exactly at the threshold is found with probability ``recall``;
    pairs below it are never linked directly. Returns one row per input row, with ``doc_id``,
    ``n_shingles``, ``component_id`` (the component's minimum ID) and ``kept`` (whether ``doc_id``
    equals ``component_id``).

    Text with fewer than ``shingle_words`` words forms a single shingle. Null text and text without
    words are never linked. Rows with a null ID are never linked and always kept. Duplicate rows get
    the same result. Different texts with the same ID are linked, unless a smaller ID has the same
    shingle set as one of them. Empty input returns an empty DataFrame.
    """
    n_trees = trees_for_recall(threshold, recall)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    compute_sketches = partial(shingles.sketch_batches, width=shingle_words)
    sketches = materialize(docs.mapInArrow(compute_sketches, shingles.SKETCH_SCHEMA))
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    distinct_sketches = materialize(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_id", "sketch", n_slots.alias("size"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    nodes = _drop_singleton_nodes(
        _expand_to_children(distinct_sketches.withColumn("node", F.lit(0)), n_trees)
    )
    candidates = docs.join(
        broadcast_if_small(nodes.select("doc_id").distinct()), "doc_id", "semi"
    )
    compute_shingle_sets = partial(shingles.set_batches, width=shingle_words)
    shingle_sets = materialize(
        candidates.mapInArrow(compute_shingle_sets, shingles.SET_SCHEMA)
    )
    roots = _link_similar_documents(
        nodes,
        distinct_sketches,
        shingle_sets,
        Fraction(threshold).limit_denominator(10**6),
        tile_size,
    )

    components = distinct_sketches.join(roots, "doc_id", "left").select(
        "set_id", F.coalesce("root", "doc_id").alias("root")
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return sketches.join(materialize(components), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of trees that achieves ``recall`` for a pair at the threshold.

    A pair is found if it shares a node down to the maximum depth in at least one tree. All trees
    use the same sketch, so the miss probability is averaged over the number of matching tokens.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
        )

    def miss_probability(n_matches: int, n_trees: int) -> float:
        p_collision = (n_matches / SKETCH_TOKENS) ** _TOKENS_PER_BRANCH
        p_survival = 1.0
        for _ in range(_MAX_DEPTH - 1):
            p_survival = 1 - (1 - p_collision * p_survival) ** _BRANCHES
        p_match_pattern = threshold**n_matches * (1 - threshold) ** (
            SKETCH_TOKENS - n_matches
        )
        return (
            math.comb(SKETCH_TOKENS, n_matches)
            * p_match_pattern
            * (1 - p_collision * p_survival) ** n_trees
        )

    match_counts = range(SKETCH_TOKENS + 1)
    return next(
        n
        for n in count(1)
        if sum(miss_probability(k, n) for k in match_counts) <= 1 - recall
    )


def _link_similar_documents(
    nodes: DataFrame,
    distinct_sketches: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    tile_size: int,
) -> DataFrame:
    """Link similar members of the top-level nodes and return their ``doc_id`` and ``root``."""
    pools = _pool_by_anchor(nodes.withColumn("is_open", F.lit(False)), tile_size)
    roots = connected_components(
        _compare_within_tiles(_build_anchor_tiles(pools), shingle_sets, threshold)
    )
    pending_members = materialize(
        nodes.join(pools.where("n_pieces > 1 AND doc_id = anchor"), "anchor", "semi")
        .join(roots, "doc_id", "left")
        .select("node", "doc_id", "size", F.coalesce("root", "doc_id").alias("root"))
    )
    if pending_members.isEmpty():
        return roots
    leaves = _split_large_nodes(
        _prune_by_similarity_bound(pending_members, shingle_sets, threshold),
        distinct_sketches,
        tile_size,
    )
    edges = _compare_within_tiles(
        _build_pairwise_tiles(_pool_by_anchor(leaves, tile_size)),
        shingle_sets,
        threshold,
    )
    return connected_components(roots.union(edges))


def _expand_to_children(members: DataFrame, n_branches: int) -> DataFrame:
    """Emit each member once per branch, setting ``node`` to a child hashed from its ``sketch``."""

    def sample_token(token_index: int) -> Column:
        position = F.pmod(
            F.xxhash64("node", "branch", F.lit(token_index)), F.lit(SKETCH_TOKENS)
        )
        return F.substring("sketch", position * TOKEN_BYTES + 1, TOKEN_BYTES)

    child_id = F.xxhash64(
        "node", "branch", *map(sample_token, range(_TOKENS_PER_BRANCH))
    )
    branches = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(n_branches)))
    )
    return branches.withColumn("node", child_id).drop("branch", "sketch")


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop single-member nodes and add each remaining node's minimum ``doc_id`` as ``anchor``."""
    node_stats = members.groupBy("node").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("n")
    )
    multi_member_nodes = broadcast_if_small(node_stats.where("n > 1").drop("n"))
    return materialize(
        members.join(multi_member_nodes, "node").select(
            "node", "anchor", "doc_id", "size"
        )
    )


def _prune_by_similarity_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members whose Jaccard upper bound within their node is below the threshold.

    No true match is lost: a set can overlap another only in its non-unique shingles, and the
    other set is at least as large as the smallest set in the node.
    """
    member_docs = broadcast_if_small(members.select("doc_id", "size").distinct())
    n_routes = member_docs.agg(F.sum("size")).first()[0] // _SLOTS_PER_ROUTE + 1
    shingle_sets = shingle_sets.join(member_docs, "doc_id", "semi")
    set_sizes = shingle_sets.selectExpr(
        "doc_id", "checksum", "length(shingles) div 8 AS n"
    )
    shingle_stats = materialize(
        shingle_sets.mapInArrow(
            partial(shingles.holder_packets, n_routes=n_routes), PACKET_SCHEMA
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(shingles.unique_counts, shingles.UNIQUE_COUNT_SCHEMA)
        .unionByName(set_sizes, allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id", "checksum")
        .agg(F.max("n").alias("n"), F.zeroifnull(F.sum("n_unique")).alias("n_unique"))
        .groupBy("doc_id")
        .agg(F.min("n").alias("n"), F.expr("max(n - n_unique) AS n_shared"))
    )
    member_stats = members.join(shingle_stats, "doc_id")
    min_set_sizes = materialize(
        member_stats.groupBy("node").agg(F.min("n").alias("smallest"))
    )
    min_union_size = F.expr("n + greatest(smallest - n_shared, 0)")
    can_reach_threshold = (
        F.col("n_shared") * threshold.denominator
        >= min_union_size * threshold.numerator
    )
    return (
        member_stats.join(min_set_sizes, "node")
        .where(can_reach_threshold)
        .select(members.columns)
    )


def _split_large_nodes(
    members: DataFrame, distinct_sketches: DataFrame, tile_size: int
) -> DataFrame:
    """Split nodes until they are small or at the maximum depth, and return the leaf members.

    ``is_open`` flags members outside their node's largest connected component.
    """
    leaves = []
    for depth in range(1, _MAX_DEPTH + 1):
        members = materialize(members)
        node_stats = materialize(
            members.groupBy("node", "root")
            .agg(F.sum("size").alias("size"), F.min("doc_id").alias("anchor"))
            .groupBy("node")
            .agg(
                F.min("anchor").alias("anchor"),
                F.max(F.struct("size", "root")).root.alias("largest"),
                (F.sum("size") - F.max("size")).alias("outside"),
            )
            .where("outside > 0")
        )
        flagged_members = members.join(node_stats, "node").withColumn(
            "is_open", F.expr("root != largest")
        )
        is_leaf = (F.col("outside") <= tile_size) | F.lit(depth == _MAX_DEPTH)
        leaves.append(
            flagged_members.where(is_leaf).select("anchor", "doc_id", "size", "is_open")
        )
        if node_stats.where(~is_leaf).isEmpty():
            break
        to_split = flagged_members.where(~is_leaf).select(members.columns)
        members = _expand_to_children(
            to_split.join(distinct_sketches.select("doc_id", "sketch"), "doc_id"),
            _BRANCHES,
        )
    return union_all(leaves)


def _pool_by_anchor(members: DataFrame, tile_size: int) -> DataFrame:
    """Merge nodes that share an anchor, since different trees mostly group the same documents.

    Adds the number of tile-sized chunks needed for the whole pool (``n_pieces``) and for its
    ``is_open`` members (``n_open_pieces``).
    """
    pooled = materialize(
        members.groupBy("anchor", "doc_id").agg(
            F.max("size").alias("size"), F.bool_or("is_open").alias("is_open")
        )
    )
    chunk_counts = pooled.groupBy("anchor").agg(
        F.ceil(F.sum("size") / tile_size).alias("n_pieces"),
        F.ceil(F.sum(F.when(F.col("is_open"), F.col("size"))) / tile_size).alias(
            "n_open_pieces"
        ),
    )
    return pooled.join(materialize(chunk_counts), "anchor")


def _build_anchor_tiles(pools: DataFrame) -> DataFrame:
    """Build one tile per chunk of a pool, replicating the anchor into each tile."""
    chunks = F.when(F.expr("doc_id = anchor"), _all_chunks("n_pieces")).otherwise(
        _assigned_chunk("n_pieces")
    )
    exploded = pools.withColumn("piece", F.explode(chunks))
    return exploded.select("doc_id", F.xxhash64("anchor", "piece").alias("tile"))


def _build_pairwise_tiles(pools: DataFrame) -> DataFrame:
    """Build one tile for each pairing of a pool's chunks with its ``is_open`` chunks."""

    def assign_tiles(
        members: DataFrame, chunks: Column, open_chunks: Column
    ) -> DataFrame:
        exploded = members.withColumn("i", F.explode(chunks)).withColumn(
            "j", F.explode(open_chunks)
        )
        return exploded.select("doc_id", F.xxhash64("anchor", "i", "j").alias("tile"))

    member_tiles = assign_tiles(
        pools, _assigned_chunk("n_pieces"), _all_chunks("n_open_pieces")
    )
    open_member_tiles = assign_tiles(
        pools.where("is_open"),
        _all_chunks("n_pieces"),
        _assigned_chunk("n_open_pieces"),
    )
    return member_tiles.union(open_member_tiles)


def _assigned_chunk(n_chunks_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("doc_id"), n_chunks_col))


def _all_chunks(n_chunks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_chunks_col) - 1)


def _compare_within_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    tiled_sets = shingle_sets.join(broadcast_if_small(tiles), "doc_id")
    by_tile = tiled_sets.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(
        partial(shingles.link_batches, threshold=threshold), shingles.LINK_SCHEMA
    )

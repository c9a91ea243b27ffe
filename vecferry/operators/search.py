"""Exact nearest-neighbour search for verifying that source and target return the same results."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import islice

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vecferry.catalog import Name
from vecferry.functions import vectors
from vecferry.functions.sql_text import in_collections, quoted, type_name
from vecferry.groups import join_collection_values
from vecferry.operators import scoring
from vecferry.runtime.frames import union_all
from vecferry.runtime.scratch import materialize

# Maximum number of probes sent to the executors at once. Additional probes require extra scans.
PROBES_PER_SCAN = 1000

cloudpickle.register_pickle_by_value(scoring)


def search_parity(
    source: DataFrame,
    target: DataFrame,
    probes_df: DataFrame,
    key: str,
    vector_column: str,
    k: int = 10,
) -> DataFrame:
    """Return each probe's ``k`` nearest keys per side, flagging shared keys in ``on_both``."""
    nearest_df = nearest_keys(
        {"source": source, "target": target}, probes_df, key, vector_column, k
    )
    n_sides = F.count("*").over(Window.partitionBy("probe_id", key))
    return nearest_df.withColumn("on_both", n_sides == 2)


def nearest_keys(
    sides: Mapping[str, DataFrame],
    probes_df: DataFrame,
    key: str,
    vector_column: str,
    k: int = 10,
    probes_per_scan: int = PROBES_PER_SCAN,
) -> DataFrame:
    """Run every probe against each side, returning ``probe_id, side, place, <key>, score``.

    A probe has a ``probe_id``, database and collection names, a ``query_vector`` and a ``metric``:
    ``IP``, ``COSINE`` or ``L2`` (squared distance). It searches the finite vectors in its
    collection that match the query's dimension. Results are deduplicated by key, keeping the best
    score, and ties are broken by the smaller key. Probes with an unsupported metric or an invalid
    vector return no results.
    """
    is_valid = F.col("metric").isin(*scoring.METRICS) & vectors.is_valid_vector(
        "query_vector"
    )
    candidate_dfs = []
    for page in _paginate_probes(probes_df.where(is_valid), probes_per_scan):
        scored_df = union_all(
            _score_candidates(df, page, key, vector_column, k).withColumn(
                "side", F.lit(side)
            )
            for side, df in sides.items()
        )
        candidate_dfs.append(
            materialize(scored_df) if len(page) == probes_per_scan else scored_df
        )
    rank_window = Window.partitionBy("probe_id", "side").orderBy("cost", "key")
    return (
        union_all(candidate_dfs)
        .groupBy("probe_id", "side", "key")
        .agg(F.min("cost").alias("cost"), F.min_by("score", "cost").alias("score"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select("probe_id", "side", "place", F.col("key").alias(key), "score")
    )


def _paginate_probes(probes_df: DataFrame, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of ``page_size`` probes. The last page is always shorter and may be empty."""
    probe_iter = probes_df.toLocalIterator()
    while True:
        page = list(islice(probe_iter, page_size))
        yield page
        if len(page) < page_size:
            return


def _score_candidates(
    df: DataFrame, probes: list[Row], key: str, vector_column: str, k: int
) -> DataFrame:
    # A lane groups the rows that share a collection and vector dimension.
    lane_ids: dict[Name, dict[int, int]] = defaultdict(dict)
    probes_by_lane: dict[int, list[scoring.Probe]] = {}
    for probe in probes:
        lane_id_by_dim = lane_ids[Name(probe.db_name, probe.collection_name)]
        lane_id = lane_id_by_dim.setdefault(
            len(probe.query_vector), len(probes_by_lane)
        )
        query = np.array(probe.query_vector)
        probes_by_lane.setdefault(lane_id, []).append(
            (probe.probe_id, probe.metric, query)
        )

    key_type = type_name(df.schema[key].dataType)
    searchable_df = df.where(in_collections(lane_ids)).where(
        vectors.is_valid_vector(vector_column)
    )
    return (
        join_collection_values(
            searchable_df,
            {name: (ids,) for name, ids in lane_ids.items()},
            "_lanes map<int,int>",
        )
        .selectExpr(
            f"_lanes[array_size({quoted(vector_column)})] AS lane",
            f"{quoted(key)} AS key",
            f"{quoted(vector_column)} AS vector",
        )
        .where("lane IS NOT NULL")
        .mapInArrow(
            partial(scoring.best_in_batches, lanes=probes_by_lane, k=k),
            f"probe_id bigint, key {key_type}, cost double, score double",
        )
    )

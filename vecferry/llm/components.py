"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so adjacency lists are never collected in one place.
The number of iterations grows logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecferry.runtime.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``root``, the smallest ID in its connected component.
    The input is an edge list with the same two columns. Root nodes have no output row.
    """
    edges = materialize(_orient_edges(input_edges, "doc_id", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _orient_edges(edges: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Direct each edge from the larger ID to the smaller and drop self-loops."""
    directed = edges.select(
        F.greatest(left_col, right_col).alias("doc_id"),
        F.least(left_col, right_col).alias("root"),
    )
    return directed.where("doc_id != root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "doc_id")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.where("points = 1 AND n > 1").count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("doc_id").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("doc_id", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("doc_id", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    rewired_edges = _orient_edges(
        edges.join(min_neighbours, "doc_id"), "root", "lowest"
    )
    return rewired_edges.union(_orient_edges(min_neighbours, "doc_id", "lowest"))

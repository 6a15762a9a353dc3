"""Graph algorithms over edge tables.

Neighbours are always aggregated with `min`, never collected into a list, so even a hub with a third of all
edges is combined map-side like any other node. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected edges (`src`, `dst`).

    The component label is an arbitrary member node. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): each node picks the lowest-hash node among
    itself and its neighbours, and the graph is contracted onto those representatives. It shrinks by a
    constant factor each time, so even a long chain takes only O(log n) iterations. The first iteration
    orders by node ID instead, which immediately resolves any star whose hub has the lowest ID.
    """
    graph = materialize(_symmetrize_edges(edges))
    contractions = []
    while True:
        representatives = materialize(
            _choose_representatives(graph, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted_edges = _relabel(
            _relabel(graph, "src", representatives), "dst", representatives
        )
        graph = materialize(
            contracted_edges.filter(F.col("src") != F.col("dst")).distinct()
        )
        if graph.isEmpty():
            break

    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "leader", labels)
    return labels.select("node", F.col("leader").alias("component"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the shortest path to every `node` reachable from `sources` over directed edges (`src`, `dst`, `cost`).

    Costs must be non-negative integers. Returns `total_cost`, the fewest `hops` at that cost, and the
    lowest `previous` node on such a path. Each iteration relaxes only the outgoing edges of the frontier
    (nodes whose distance just improved), and the search ends when the frontier is empty.
    """
    zero = F.lit(0)
    paths = sources.select(
        "node",
        zero.cast("bigint").alias("total_cost"),
        zero.alias("hops"),
        F.lit(None).cast(sources.schema["node"].dataType).alias("previous"),
    )
    frontier, hops = paths, 0
    while not frontier.isEmpty():
        hops += 1
        candidate_paths = edges.join(frontier, F.col("src") == F.col("node")).select(
            F.col("dst").alias("node"),
            (F.col("total_cost") + F.col("cost")).alias("total_cost"),
            (F.col("hops") + 1).alias("hops"),
            F.col("src").alias("previous"),
        )
        best_path = F.min(F.struct("total_cost", "hops", "previous")).alias("best")
        paths = materialize(
            paths.unionByName(candidate_paths)
            .groupBy("node")
            .agg(best_path)
            .select("node", "best.*")
        )
        frontier = paths.filter(F.col("hops") == hops)
    return paths


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(forward, backward))).distinct()


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint: str):
        priority = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(endpoint).alias("node"))

    representative = F.min(F.least(build_candidate("src"), build_candidate("dst")))[
        "node"
    ]
    return graph.groupBy(F.col("src").alias("node")).agg(representative.alias("leader"))


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmatched nodes unchanged."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("replacement")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("replacement", column))
        .drop("replacement")
    )

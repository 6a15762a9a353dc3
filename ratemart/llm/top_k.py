"""Exact top-k search by a Voronoi kNN join (Lu et al., "Efficient processing of k nearest neighbor joins", 2012).

Vectors are projected onto the unit sphere so that the highest inner product is the shortest distance. Queries and
candidates are partitioned into cells by nearest pivot. Per-cell statistics bound the distance to the k-th neighbour
of any query in a cell, and a candidate is replicated only to the cell groups whose search radii cover it. Each
group is scored block by block in exact integer arithmetic, and the per-block top-k results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.tokens import RaggedArray
from ratemart.session import materialize
from ratemart.sources.storage import ship_package

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
# Well above the rounding error of the distances, so the bounds may over-replicate but never miss a candidate.
_DISTANCE_TOLERANCE = 1e-5


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Convert each component x to the integer floor(scale * x), or null if x is null or not finite."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    max_pivots: int = 1024,
    sample_size: int = 10_000,
    block_queries: int = 512,
    block_candidates: int = 4096,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`. A query never matches its own id, and ties go to the
    lower id. For each input, up to `max_pivots` pivots are fitted on up to `sample_size` vectors; they affect the
    amount of replication but never the result. Each task compares about `block_queries` queries with
    `block_candidates` candidates, so even a cell skewed by duplicate vectors is split across blocks.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the minimum vector.
    Short vectors are zero-padded, scores beyond 64 bits saturate, and other columns are ignored.
    """
    blocks = replicate_to_blocks(
        queries, candidates, k, max_pivots, sample_size, block_queries, block_candidates
    )

    def score_block(block: pa.Table) -> pa.Table:
        return _top_k_in_block(block, k)

    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        blocks.groupBy("group", "query_block", "candidate_block")
        .applyInArrow(score_block, _SCORES_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(score_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def replicate_to_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int,
    sample_size: int,
    block_queries: int,
    block_candidates: int,
) -> DataFrame:
    """Replicate each vector to its blocks (`group`, `query_block`, `candidate_block`), with an `is_query` flag."""
    ship_package(queries.sparkSession)
    points = materialize(
        _prepare_vectors(queries, True).unionByName(_prepare_vectors(candidates, False))
    )
    is_query = F.col("is_query")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_queries, n_candidates, width, max_squared_norm = points.agg(
        F.count_if(is_query),
        F.count_if(~is_query),
        F.max(F.size("vector")),
        F.max(F.when(~is_query, squared_norm)),
    ).first()
    if not n_queries or not n_candidates:
        return points.limit(0).withColumns(
            dict.fromkeys(("group", "query_block", "candidate_block"), F.col("vec_id"))
        )

    query_proj = _SphereProjection(width, None)
    candidate_proj = _SphereProjection(width, math.sqrt(max_squared_norm) or 1.0)
    query_cells = _VoronoiCells.of(
        points.filter(is_query), n_queries, query_proj, max_pivots, sample_size
    )
    candidate_cells = _VoronoiCells.of(
        points.filter(~is_query), n_candidates, candidate_proj, max_pivots, sample_size
    )

    pivot_distances = _distances(query_cells.pivots, candidate_cells.pivots)
    search_radii = _search_radii(query_cells, candidate_cells, pivot_distances, k)
    cell_to_group = _group_cells(query_cells, block_queries)
    in_group = cell_to_group == np.arange(cell_to_group.max() + 1)[:, None]
    cells_in_range = in_group @ (
        pivot_distances - candidate_cells.radii <= search_radii[:, None]
    )
    n_query_blocks = _lookup_by_group(
        np.ceil(in_group @ query_cells.counts / block_queries)
    )
    n_candidate_blocks = _lookup_by_group(
        np.ceil(cells_in_range @ candidate_cells.counts / block_candidates)
    )
    query_pivots = query_cells.pivots
    membership = in_group.T.astype(np.float32)

    @F.arrow_udf("array<long>")
    def find_target_groups(vectors: pa.Array) -> pa.Array:
        in_range = (
            _distances(candidate_proj.lift(vectors), query_pivots) <= search_radii
        )
        is_target = in_range.astype(np.float32) @ membership > 0
        return RaggedArray.from_lengths(
            np.nonzero(is_target)[1].copy(), is_target.sum(axis=1)
        ).to_arrow()

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n_blocks)

    def explode_blocks(n_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_blocks - 1))

    replicated_queries = (
        query_cells.rows.withColumn("group", F.lit(cell_to_group)[F.col("cell")])
        .withColumn("query_block", hash_to_block(n_query_blocks))
        .withColumn("candidate_block", explode_blocks(n_candidate_blocks))
    )
    replicated_candidates = (
        candidate_cells.rows.withColumn(
            "group", F.explode(find_target_groups("vector"))
        )
        .withColumn("query_block", explode_blocks(n_query_blocks))
        .withColumn("candidate_block", hash_to_block(n_candidate_blocks))
    )
    return replicated_queries.unionByName(replicated_candidates).drop(
        "cell", "distance"
    )


@dataclass(frozen=True)
class _SphereProjection:
    """Divides candidates by the maximum norm (`longest`) and adds a dimension that brings them to unit length.

    Queries, for which `longest` is None, are only normalised.
    """

    width: int
    longest: float | None

    def lift(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(float)
        norms = np.linalg.norm(points, axis=1)
        if self.longest is None:
            return points / np.maximum(norms, 1)[:, None]
        points /= self.longest
        points[:, -1] = np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0))
        return points


@dataclass(frozen=True)
class _VoronoiCells:
    """A Voronoi partition: `rows` with their `cell` and `distance` to its pivot, plus each cell's count and radius."""

    rows: DataFrame
    pivots: np.ndarray
    counts: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(
        cls,
        points: DataFrame,
        n_points: int,
        projection: _SphereProjection,
        max_pivots: int,
        sample_size: int,
    ) -> _VoronoiCells:
        sample_hash = F.xxhash64(F.lit("pivots"), "vec_id")
        prefiltered = points.filter(
            sample_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / n_points
        )
        sample = projection.lift(
            prefiltered.orderBy(sample_hash).limit(sample_size).toArrow()["vector"]
        )
        pivots = _k_means(sample, min(max_pivots, math.isqrt(n_points)))

        @F.arrow_udf("cell long, distance double")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            distances = _distances(projection.lift(vectors), pivots)
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
            )

        rows = materialize(
            points.withColumn("nearest", assign_cell("vector")).select(
                *points.columns, "nearest.*"
            )
        )
        counts = np.zeros(len(pivots), np.int64)
        radii = np.full(len(pivots), -np.inf)
        for cell, count, radius in (
            rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            counts[cell], radii[cell] = count, radius
        return cls(rows, pivots, counts, radii)


def _prepare_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long")).agg(
        F.min("vector").cast("array<long>").alias("vector")
    )
    return deduplicated.withColumn("is_query", F.lit(is_query))


def _k_means(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = sample[:n_clusters].copy()
    for _ in range(5):
        labels = _distances(sample, centroids).argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = sample[labels == label].mean(axis=0)
    return centroids


def _search_radii(
    query_cells: _VoronoiCells,
    candidate_cells: _VoronoiCells,
    pivot_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a radius around each query cell's pivot that contains the top-k candidates of all its queries.

    The triangle inequality bounds the distance from the pivot to k + 1 candidates, one of which may be the query
    itself. A query is at most one cell radius further from those candidates, and at most one closer to any other.
    """
    distance_window = Window.partitionBy("cell").orderBy("distance")
    ranked = candidate_cells.rows.select(
        "cell", "distance", F.row_number().over(distance_window).alias("rank")
    )
    nearest = ranked.filter(F.col("rank") <= k + 1).toArrow()
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    kth = min(k, len(cells) - 1)
    upper_bounds = np.array(
        [np.partition(row[cells] + distances, kth)[kth] for row in pivot_distances]
    )
    return upper_bounds + 2 * query_cells.radii + _DISTANCE_TOLERANCE


def _group_cells(query_cells: _VoronoiCells, block_queries: int) -> np.ndarray:
    """Greedily group neighbouring cells, which share most of their candidates, until they fill a query block."""
    cell_to_group = np.where(query_cells.counts > 0, -1, 0)
    distances = _distances(query_cells.pivots, query_cells.pivots)
    group = 0
    while len(unassigned := np.flatnonzero(cell_to_group < 0)):
        neighbours = unassigned[np.argsort(distances[unassigned[0], unassigned])]
        n_cells = max(
            1,
            np.searchsorted(
                np.cumsum(query_cells.counts[neighbours]), block_queries, side="right"
            ),
        )
        cell_to_group[neighbours[:n_cells]], group = group, group + 1
    return cell_to_group


def _lookup_by_group(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int64))[F.col("group")]


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["vector"])
    is_query = block["is_query"].to_numpy()
    query_ids = ids[is_query]
    candidate_ids = ids[~is_query]
    scores = _exact_products(vectors[is_query], vectors[~is_query])

    # Keep k + 1 candidates in case one is the query itself, breaking ties by lowest id.
    keep = np.ones(scores.shape, bool)
    if len(candidate_ids) > k + 1:
        threshold = np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
        above = scores > threshold
        tied = scores == threshold
        keep = above | tied & (
            tied.cumsum(axis=1, dtype=np.int32)
            <= k + 1 - above.sum(axis=1, keepdims=True)
        )
    rows, columns = np.nonzero(keep & (query_ids[:, None] != candidate_ids))
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": candidate_ids[columns],
            "score": scores[rows, columns],
        }
    )


def _exact_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using faster float64 arithmetic when no partial sum can exceed 2^53."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if (
        np.linalg.norm(left, axis=1).max(initial=0)
        * np.linalg.norm(right, axis=1).max(initial=0)
        < 2.0**52
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    rows = RaggedArray.from_arrow(vectors)
    matrix = np.zeros((len(rows), rows.lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = points @ (-2 * pivots.T)
    squared += (points**2).sum(axis=1)[:, None]
    squared += (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)

"""Chosen Path candidate search (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).

Each set is embedded as 64 MinHash tokens. A bucket is split by sampling an average of 1/threshold token positions:
sets that share a sampled token go to the same child bucket. Small buckets are compared by brute force on their
sketches. A large bucket of mutually similar sets would never shrink, so it is emitted directly as a candidate group.
Runs are repeated until the target recall is met for a pair at the threshold, given the depth actually reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.corpus import join_aggregate
from ratemart.llm.shingles import component_roots, min_hashes
from ratemart.llm.tokens import RaggedArray, mix64
from ratemart.session import materialize

SKETCH_SCHEMA = "set_id long, size long, tokens binary, bits long"

_SKETCH_TOKENS = 64
_TYPICAL_DEPTH = 3


def build_sketches(sets: RaggedArray) -> pa.StructArray:
    """Build a sketch per set: a content-based id (null if empty), size, MinHash tokens and a 1-bit hash of each token."""
    tokens = min_hashes(sets, _SKETCH_TOKENS)
    bits = (
        np.packbits((mix64(tokens.astype(np.uint64)) & 1).astype(bool), axis=1)
        .view(np.int64)
        .ravel()
    )
    set_ids = pa.array(
        mix64(sets.reduce(np.add)).view(np.int64), mask=sets.lengths == 0
    )
    packed = pa.array([row.tobytes() for row in tokens], pa.binary())
    return pa.StructArray.from_arrays(
        [set_ids, sets.lengths, packed, bits], ["set_id", "size", "tokens", "bits"]
    )


def candidate_groups(
    sketches: DataFrame, threshold: float, recall: float, max_bucket_size: int
) -> DataFrame:
    """Find groups of potentially similar sets.

    Returns one row per `group` and `set_id`, with the group's minimum id as `leader`. Two sets with a similarity of
    at least `threshold` share a group with a probability of at least `recall`.
    """
    sketches = sketches.select("set_id", "tokens", "bits")
    min_matches = min_agreement(threshold, recall)
    leaves, runs, depth = [], 0, _TYPICAL_DEPTH
    while runs < (required_runs := runs_needed(threshold, recall, depth)):
        roots = sketches.withColumn(
            "path", F.explode(F.sequence(F.lit(runs), F.lit(required_runs - 1)))
        )
        levels = list(
            _split_recursively(roots, sketches, threshold, min_matches, max_bucket_size)
        )
        leaves += levels
        runs = required_runs
        depth = max(depth, len(levels))

    leaf_members = reduce(DataFrame.unionByName, leaves)
    similar_buckets = leaf_members.filter(
        F.col("leader").isNotNull()
    ).withColumnRenamed("path", "group")
    small_buckets = leaf_members.filter(F.col("leader").isNull()).join(
        sketches, "set_id"
    )
    return _brute_force(small_buckets, min_matches).unionByName(similar_buckets)


def min_agreement(threshold: float, recall: float) -> int:
    """Return the minimum number of tokens that must match between two sketches.

    For a pair at the threshold, this cutoff uses up to a fifth of the allowed false negative rate.
    """
    return int(
        np.searchsorted(
            np.cumsum(_agreement_probabilities(threshold)), (1 - recall) / 5
        )
    )


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the minimum runs for a pair at the threshold to survive `depth` splits with probability `recall`."""
    match_fraction = np.arange(_SKETCH_TOKENS + 1) / _SKETCH_TOKENS
    num_children, extra_child_prob = divmod(1 / threshold, 1)
    survival = (
        np.arange(_SKETCH_TOKENS + 1) >= min_agreement(threshold, recall)
    ).astype(float)
    for _ in range(depth):
        child_survival = match_fraction * survival
        survival = 1 - (1 - child_survival) ** num_children * (
            1 - extra_child_prob * child_survival
        )
    return next(
        runs
        for runs in count(1)
        if _agreement_probabilities(threshold) @ (1 - survival) ** runs <= 1 - recall
    )


def _agreement_probabilities(similarity: float) -> np.ndarray:
    return np.array(
        [
            math.comb(_SKETCH_TOKENS, n)
            * similarity**n
            * (1 - similarity) ** (_SKETCH_TOKENS - n)
            for n in range(_SKETCH_TOKENS + 1)
        ]
    )


def _split_recursively(
    nodes: DataFrame,
    sketches: DataFrame,
    threshold: float,
    min_matches: int,
    max_bucket_size: int,
) -> Iterator[DataFrame]:
    """Yield the members of the leaf buckets at each level. `leader` is set only for large buckets."""
    while True:
        members = _split(nodes, threshold)
        sizes = members.groupBy("path").count().filter(F.col("count") > 1)
        buckets = materialize(join_aggregate(members, sizes, ["path"]))
        small = buckets.filter(F.col("count") <= max_bucket_size).selectExpr(
            "path", "set_id", "bigint(NULL) AS leader"
        )
        large = buckets.filter(F.col("count") > max_bucket_size)
        if large.isEmpty():
            yield small
            return

        large = large.join(sketches, "set_id")
        labeled = materialize(
            join_aggregate(
                large, _filter_similar_buckets(large, min_matches), ["path"], "left"
            )
        )
        yield small.unionByName(
            labeled.filter(F.col("leader").isNotNull()).select(small.columns)
        )
        nodes = labeled.filter(F.col("leader").isNull())
        if nodes.isEmpty():
            return


def _split(nodes: DataFrame, threshold: float) -> DataFrame:
    """Extend each `path` with the tokens at its sampled positions. The positions depend only on the path."""
    num_children = F.floor(
        1 / threshold + F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    )
    position = F.pmod(F.xxhash64("path", "child"), F.lit(_SKETCH_TOKENS)).cast("int")
    path = F.xxhash64(
        "path", "child", F.substring("tokens", 4 * position + 1, F.lit(4))
    )
    return nodes.withColumn(
        "child", F.explode(F.sequence(F.lit(1), num_children))
    ).select(path.alias("path"), "set_id")


def _filter_similar_buckets(members: DataFrame, min_matches: int) -> DataFrame:
    """Return buckets whose mean pairwise agreement, estimated from the bias of each bit, is at least `min_matches`."""
    agreement_sql = " + ".join(
        f"pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)"
        for bit in range(_SKETCH_TOKENS)
    )
    buckets = members.groupBy("path").agg(
        F.expr(agreement_sql).alias("mean"), F.min("set_id").alias("leader")
    )
    return buckets.filter(F.col("mean") >= min_matches).drop("mean")


def _brute_force(members: DataFrame, min_matches: int) -> DataFrame:
    """Compare sketches pairwise within each small bucket, returning connected components rather than pairs."""

    @F.arrow_udf("array<array<long>>")
    def find_similar_groups(buckets: pa.Array) -> pa.Array:
        entries = buckets.flatten()
        sizes = buckets.value_lengths().to_numpy()
        packed = b"".join(entries.field("tokens").to_numpy(zero_copy_only=False))
        tokens = RaggedArray.from_lengths(
            np.frombuffer(packed, np.uint32).reshape(-1, _SKETCH_TOKENS), sizes
        )
        set_ids = tokens.with_values(entries.field("set_id").to_numpy())
        components = [
            _connected_groups(*bucket, min_matches) for bucket in zip(set_ids, tokens)
        ]
        return pa.array(components, pa.list_(pa.list_(pa.int64())))

    buckets = members.groupBy("path").agg(
        F.collect_list(F.struct("set_id", "tokens")).alias("bucket")
    )
    groups = buckets.select(
        F.explode(find_similar_groups("bucket")).alias("ids")
    ).distinct()
    labeled = groups.withColumns(
        {"group": F.xxhash64("ids"), "leader": F.col("ids")[0]}
    )
    return labeled.select("group", F.explode("ids").alias("set_id"), "leader")


def _connected_groups(
    set_ids: np.ndarray, tokens: np.ndarray, min_matches: int
) -> list[list[int]]:
    blocks = (
        tokens[start : start + 32, None] == tokens
        for start in range(0, len(tokens), 32)
    )
    roots = component_roots(
        np.concatenate(
            [block.sum(axis=2, dtype=np.uint8) >= min_matches for block in blocks]
        )
    )
    return [
        sorted(set_ids[roots == root].tolist())
        for root in np.flatnonzero(np.bincount(roots) > 1)
    ]

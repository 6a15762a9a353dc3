"""Near-duplicate detection using a Jaccard self-join on word shingles.

Identical shingle sets are deduplicated before the join. Chosen Path search generates candidate groups, and exact
similarities are computed in tiles of bounded size. Each tile returns link counts and a spanning forest instead of
pairs, so a large cluster of near duplicates produces few rows and is spread over many tasks. Members close to the
cluster's consensus set are linked by the triangle inequality, without pairwise comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.functions.text import quoted
from ratemart.llm.chosen_path import SKETCH_SCHEMA, candidate_groups, build_sketches
from ratemart.llm.corpus import (
    document_key,
    join_aggregate,
    map_texts,
    unique_column_name,
)
from ratemart.llm.shingles import component_roots, intersection_sizes, shingle_sets
from ratemart.llm.tokens import RaggedArray
from ratemart.operators.graph import connected_components
from ratemart.session import materialize


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 1024,
    block_sets: int = 1024,
    block_shingles: int = 2**20,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row with its `doc`, its `n_links` to other rows, and the `class_size` and
    `representative` (lowest `doc`) of its connected component. Links have no false positives. A pair at the
    threshold is found with probability `recall`, and more similar pairs with higher probability.

    Buckets of up to `bucket_limit` sets are compared by brute force. Each side of a tile holds about `block_sets`
    sets or `block_shingles` shingles. These limits bound memory use and never drop candidates.

    Case and punctuation are ignored, and a text shorter than a shingle counts as one shingle. A text that is null
    or has no words has no links and forms its own class. Duplicate rows count as copies of each other, null ids
    sort last, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    sketch = map_texts(
        docs.sparkSession,
        lambda texts: build_sketches(shingle_sets(texts, shingle_words)),
        SKETCH_SCHEMA,
    )
    doc_sketches = materialize(
        docs.select(document_key(), sketch.alias("sketch")).select("doc", "sketch.*")
    )
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "tokens", "bits")]
    sets = doc_sketches.dropna(subset="set_id").groupBy("set_id")
    sets = materialize(
        sets.agg(F.min("doc").alias("doc"), F.count("*").alias("copies"), *sketch_aggs)
    )

    groups = materialize(candidate_groups(sets, threshold, recall, bucket_limit))
    candidates = materialize(_build_candidates(groups, sets, docs, shingle_words))
    set_blocks = materialize(
        _assign_blocks(
            _mark_cores(candidates, threshold, block_sets), block_sets, block_shingles
        )
    )
    tiles = candidates.join(_blocks_to_compare(groups, set_blocks), "set_id")
    links = materialize(
        _compare_tiles(tiles, threshold).unionByName(_core_links(set_blocks))
    )

    return doc_sketches.join(_assign_classes(sets, links), "set_id", "left").select(
        "doc",
        F.coalesce("representative", "doc").alias("representative"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one representative row per class from `near_duplicate_classes`, with its columns unchanged.

    If the representative has several rows, keep the one whose non-text columns sort first when serialized as JSON.
    """
    key = unique_column_name(docs.columns, "doc")
    classes = near_duplicate_classes(docs, **options)
    duplicates = classes.filter(F.col("doc") != F.col("representative")).select(
        F.col("doc").alias(key)
    )
    first_row = F.min_by(
        F.struct("*"), F.to_json(F.struct(*map(quoted, docs.drop("text").columns)))
    ).alias("row")
    return (
        docs.groupBy(document_key().alias(key))
        .agg(first_row)
        .join(duplicates, key, "left_anti")
        .select("row.*")
    )


def _build_candidates(
    groups: DataFrame, sets: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each candidate set with its `shingles` and `home`, a partition key shared by most of its matches.

    Recomputing shingles for the candidates is cheaper than storing them for every document.
    """

    def compute_signed_shingles(texts: pa.Array) -> pa.Array:
        hashes = shingle_sets(texts, shingle_words)
        return hashes.with_values(hashes.values.view(np.int64)).to_arrow()

    keyed_sets = (
        groups.groupBy("set_id").agg(F.min("leader").alias("home")).join(sets, "set_id")
    )
    texts = (
        docs.select(document_key(), "text")
        .join(keyed_sets, "doc")
        .dropDuplicates(["set_id"])
    )
    shingles = map_texts(docs.sparkSession, compute_signed_shingles, "array<long>")
    return texts.select("set_id", "copies", "size", "home", shingles.alias("shingles"))


def _mark_cores(candidates: DataFrame, threshold: float, block_sets: int) -> DataFrame:
    """Flag sets near the consensus of an oversized `home` partition as `in_core` and give them a separate `home`.

    A partition is oversized if it has more than `block_sets` sets. Its consensus contains the shingles found in a
    majority of its sets, so it is less than twice their mean size. Jaccard distance is a metric, so any two sets
    within half the maximum distance of the consensus are linked.
    """
    metadata = candidates.drop("shingles")
    oversized = (
        candidates.groupBy("home")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > block_sets)
    )
    if (oversized := materialize(oversized)).isEmpty():
        return metadata.withColumn("in_core", F.lit(False))

    exploded = candidates.join(oversized, "home").select(
        "home", "members", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        exploded.groupBy(exploded.columns)
        .count()
        .filter(2 * F.col("count") > F.col("members"))
    )
    consensus = majority_shingles.groupBy("home").agg(
        F.collect_list("shingle").alias("consensus")
    )
    similarity = F.size(F.array_intersect("shingles", "consensus")) / F.size(
        F.array_union("shingles", "consensus")
    )
    core_sets = join_aggregate(candidates, consensus, ["home"]).filter(
        similarity > (1 + threshold) / 2 + 1e-12
    )
    flagged = metadata.join(
        core_sets.select("set_id", F.lit(True).alias("in_core")), "set_id", "left"
    ).fillna(False)
    return materialize(flagged.withColumn("home", F.xxhash64("home", "in_core")))


def _core_links(set_blocks: DataFrame) -> DataFrame:
    core_sets = set_blocks.filter("in_core")
    cores = core_sets.groupBy("home").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all_copies")
    )
    return join_aggregate(core_sets, cores, ["home"]).selectExpr(
        "set_id", "root", "all_copies - copies AS links"
    )


def _assign_blocks(sets: DataFrame, block_sets: int, block_shingles: int) -> DataFrame:
    """Compute the number of `blocks` per `home` partition and assign each set to one `block`."""
    load = F.sum(F.greatest(F.col("size") * block_sets, F.lit(block_shingles))) / (
        block_sets * block_shingles
    )
    block_counts = sets.groupBy("home").agg(F.ceil(load).alias("blocks"))
    return join_aggregate(sets, block_counts, ["home"]).withColumn(
        "block", F.xxhash64("home", F.pmod("set_id", "blocks"))
    )


def _blocks_to_compare(groups: DataFrame, set_blocks: DataFrame) -> DataFrame:
    """Pair each set's `block` with every `other` block it must be compared against, including its own."""
    members = materialize(
        groups.join(set_blocks, "set_id").drop("leader", "copies", "size")
    )
    group_partitions = members.select(
        "group", F.col("home").alias("visited"), "blocks"
    ).distinct()
    return (
        members.drop("blocks")
        .join(group_partitions, "group")
        .filter(~F.col("in_core") | (F.col("visited") != F.col("home")))
        .select("set_id", "block", "visited", "blocks")
        .distinct()
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("set_id", "block", F.xxhash64("visited", "number").alias("other"))
    )


def _compare_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Return each linked set's matching row count (`links`) and lowest connected set id (`root`) per tile.

    A tile is a pair of blocks, so two sets are compared in at most one tile and no link is counted twice.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        sets = RaggedArray.from_arrow(tile["shingles"])
        set_ids = tile["set_id"].to_numpy()
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block.as_py()) for block in key
        )
        overlap = intersection_sizes(sets, left, right)
        adjacency = np.zeros((len(sets), len(sets)), bool)
        adjacency[np.ix_(left, right)] = (
            overlap / (sets.lengths[left, None] + sets.lengths[right] - overlap)
            >= threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        links = adjacency @ tile["copies"].to_numpy()
        return pa.table(
            {
                "set_id": set_ids,
                "root": set_ids[component_roots(adjacency)],
                "links": links,
            }
        ).filter(links > 0)

    tiles = members.groupBy(F.least("block", "other"), F.greatest("block", "other"))
    return tiles.applyInArrow(compare_tile, "set_id long, root long, links long")


def _assign_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.col("set_id").alias("src"), F.col("root").alias("dst"))
    labelled = (
        sets.select("set_id", "doc", "copies")
        .join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "set_id"),
            "set_id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    )
    labelled = materialize(labelled.filter(F.col("n_links") > 0))
    classes = labelled.groupBy("component").agg(
        F.min("doc").alias("representative"), F.sum("copies").alias("class_size")
    )
    return join_aggregate(labelled, classes, ["component"]).select(
        "set_id", "representative", "class_size", "n_links"
    )

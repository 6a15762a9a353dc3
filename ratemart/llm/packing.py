"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Documents are split only when they exceed the sequence length (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are hash-partitioned into shards of bounded size to avoid skew from a hot source or
cluster. Each shard is packed independently, longest piece first.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.corpus import document_key
from ratemart.session import materialize
from ratemart.sources.storage import ship_package

_WORD = r"\S+"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    source_limit: int = 2,
    tokens: Column | None = None,
    cluster: Column | None = None,
    pieces_per_shard: int = 2048,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Pack documents into bins of `capacity` tokens and return one row per document piece.

    A piece covers `n_tokens` tokens from `token_start` in the document (`doc_id`, `text_hash`) and is placed at
    `bin_offset` in `bin_id`. Each bin holds at most one piece per duplicate `cluster` and at most `source_limit`
    pieces per `source`. `tokens` is the document length and defaults to the whitespace-delimited word count.
    `cluster` identifies a group of duplicates and defaults to the text hash. Alternatively, pass the output of
    `near_duplicate_classes` as `classes` to use each class as a cluster, keyed by its representative's text hash.

    A null source or cluster never conflicts. A document with no tokens, including null text, gets one row with a
    null bin. Rows with the same document, source and cluster are deduplicated, and null ids are packed normally.
    Ties are broken by lowest id and oldest bin. Other columns are ignored.
    """
    if min(capacity, source_limit, pieces_per_shard) < 1:
        raise ValueError("capacity, source_limit and pieces_per_shard must be positive")
    if cluster is not None and classes is not None:
        raise ValueError("give either cluster or classes")
    tokens = F.regexp_count("text", F.lit(_WORD)) if tokens is None else tokens
    cluster = F.xxhash64("text") if cluster is None else cluster
    pieces = materialize(_split_to_capacity(docs, tokens, cluster, classes, capacity))
    n_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in ("doc_id", "text_hash", "source")),
        ]
        shard = shard.drop_columns("shard").sort_by(
            [*sort_keys, ("cluster", "ascending"), ("piece", "ascending")]
        )
        sizes = shard["n_tokens"].to_pylist()
        sources = _encode_bitmasks(shard["source"])
        clusters = _encode_bitmasks(shard["cluster"])
        bin_indices, offsets = zip(
            *best_fit(sizes, sources, clusters, capacity, source_limit)
        )
        bin_ids = [
            None if bin_index is None else bin_index * n_shards + key[0].as_py()
            for bin_index in bin_indices
        ]
        placements = shard.append_column("bin_id", pa.array(bin_ids, pa.int64()))
        return placements.append_column("bin_offset", pa.array(offsets, pa.int64()))

    ship_package(docs.sparkSession)
    schema = f"{pieces.schema.toDDL()}, bin_id long, bin_offset long".replace(
        " NOT NULL", ""
    )
    sharded = pieces.withColumn(
        "shard",
        F.pmod(F.xxhash64("doc_id", "text_hash", "source", "piece"), F.lit(n_shards)),
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def packed_sequences(
    placements: DataFrame, docs: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build one sequence per `bin_id`, with its ordered `tokens` and the `doc_ids` and `offsets` of its pieces.

    `tokens` is the array whose length was used for packing and defaults to the document's words.
    """
    tokens = F.regexp_extract_all("text", F.lit(_WORD), 0) if tokens is None else tokens
    assigned = placements.filter(F.col("bin_id").isNotNull())
    spans = assigned.groupBy(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash").alias("doc")
    ).agg(
        F.collect_list(
            F.struct("bin_id", "bin_offset", "token_start", "n_tokens")
        ).alias("cuts")
    )
    doc_tokens = docs.select(document_key(), tokens.alias("tokens")).dropDuplicates(
        ["doc"]
    )

    def attach_tokens(span: Column) -> Column:
        positions = F.sequence(
            span["token_start"], span["token_start"] + span["n_tokens"] - 1
        )
        return span.withField(
            "tokens", F.transform(positions, lambda position: F.col("tokens")[position])
        )

    piece_tokens = doc_tokens.join(spans, "doc").select(
        "doc.doc_id", F.inline(F.transform("cuts", attach_tokens))
    )
    pieces = F.sort_array(F.collect_list(F.struct("bin_offset", "doc_id", "tokens")))
    return piece_tokens.groupBy("bin_id").agg(
        F.flatten(pieces["tokens"]).alias("tokens"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["bin_offset"].alias("offsets"),
    )


@dataclass(slots=True)
class _Bin:
    """Conflict bitmaps for a bin. Bit s of `sources[k]` is set once it holds more than k pieces of source s."""

    sources: list[int]
    clusters: int = 0

    def add(self, source: int, cluster: int) -> None:
        self.clusters |= cluster
        level = next(
            level for level, bitmap in enumerate(self.sources) if not bitmap & source
        )
        self.sources[level] |= source


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    source_limit: int,
) -> Iterator[tuple[int | None, int | None]]:
    """Yield each item's bin index and offset in input order. Sources and clusters are one-bit masks, or 0 for none.

    Open bins are sorted by remaining capacity. The search starts at the first bin that fits the item and scans
    forward until the bitmaps show no conflict.
    """
    open_bins: list[tuple[int, int, _Bin]] = []
    n_bins = 0
    for size, source, cluster in zip(sizes, sources, clusters):
        if not size:
            yield None, None
            continue
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_index, target_bin = open_bins[i]
            if not (target_bin.sources[-1] & source or target_bin.clusters & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_index = n_bins
            target_bin = _Bin([0] * source_limit)
            n_bins += 1
        target_bin.add(source, cluster)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index, target_bin))
        yield bin_index, capacity - remaining


def _split_to_capacity(
    docs: DataFrame,
    tokens: Column,
    cluster: Column,
    classes: DataFrame | None,
    capacity: int,
) -> DataFrame:
    length = F.greatest(tokens.cast("long"), F.lit(0)).alias("length")
    items = docs.select(
        document_key(), "source", cluster.alias("cluster"), length
    ).distinct()
    if classes is not None:
        class_hashes = classes.select(
            "doc", F.col("representative.text_hash").alias("class_hash")
        ).distinct()
        items = items.join(class_hashes, "doc", "left").withColumn(
            "cluster", F.coalesce("class_hash", "cluster")
        )
    starts = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(F.col("length") - 1, F.lit(0)),
        F.lit(capacity),
    )
    return items.select("*", F.posexplode(starts).alias("piece", "token_start")).select(
        "doc.doc_id",
        "doc.text_hash",
        "source",
        "cluster",
        "piece",
        "token_start",
        F.least(F.col("length") - F.col("token_start"), F.lit(capacity)).alias(
            "n_tokens"
        ),
    )


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Assign a unique bit to each distinct value in a shard, so the bitmaps have no collisions."""
    codes = values.combine_chunks().dictionary_encode().indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]

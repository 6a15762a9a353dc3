"""Suffix array construction by distributed prefix doubling, and repeat detection using LCP intervals.

The input holds multiple sequences, one row per symbol. `position` orders all symbols and is consecutive within a
sequence, which spans `start` (inclusive) to `end` (exclusive). Suffixes never cross sequence boundaries.

Only DataFrame functions are used. Suffixes with a common prefix are grouped by aggregations and joins, never in a
list or window, so even a heavily skewed prefix benefits from map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.corpus import join_aggregate
from ratemart.session import materialize


def sort_suffixes(symbols: DataFrame, symbol_cols: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per doubling pass, where level k ranks each suffix by its first 2^k symbols.

    Suffixes with the same `rank` form an LCP interval of that depth, and `first` is its earliest position. Ranks
    follow suffix order but aren't consecutive. A sequence is excluded from later passes once a pass covers its full
    length, so a few long sequences don't cause the others to be reprocessed.
    """
    levels = [_rank_by(symbols, symbol_cols)]
    max_length = symbols.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    sequence_window = Window.partitionBy("start").orderBy("position")
    while (depth := 2 ** (len(levels) - 1)) < max_length:
        unfinished = levels[-1].filter(F.col("end") - F.col("start") > depth)
        sort_keys = {
            "head": F.col("rank"),
            "tail": F.coalesce(F.lead("rank", depth).over(sequence_window), F.lit(-1)),
        }
        levels.append(_rank_by(unfinished.withColumns(sort_keys), list(sort_keys)))
    return levels


def suffix_array(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the `position` of every suffix in lexicographic order. Equal suffixes are adjacent."""
    ranks = F.sort_array(F.collect_list(F.struct("depth", "rank"))).alias("ranks")
    return (
        _union_levels(levels)
        .groupBy("position")
        .agg(ranks)
        .orderBy("ranks", "position")
        .select("position")
    )


def longest_earlier_matches(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the `length` and earliest `source` of the longest earlier match for each `position`.

    The match is the deepest LCP interval in which the suffix isn't the earliest; positions without one are omitted.
    Prefix doubling gives its length to within a factor of two. The length is then refined by traversing the levels
    in reverse, halving the step each time (Apostolico et al., "Parallel construction of a suffix tree", 1988).
    """
    suffix_length = F.col("end") - F.col("position")
    repeats = _union_levels(levels).filter(
        (F.col("first") < F.col("position")) & (F.col("depth") < 2 * suffix_length)
    )
    matches = materialize(
        repeats.groupBy("position", "end").agg(
            F.max_by("first", "depth").alias("source"), F.max("depth").alias("length")
        )
    )
    is_extendable = (F.col("length") > 1) & (F.col("length") < suffix_length)
    depth = matches.filter(is_extendable).agg(F.max("length")).first()[0] or 0

    extended = matches.limit(0)
    while depth > 1:
        extended = extended.unionByName(
            matches.filter(is_extendable & (F.col("length") == depth))
        )
        depth //= 2
        extended = materialize(
            _extend_matches(extended, levels[depth.bit_length() - 1], depth)
        )

    # The first of several equal suffixes may itself be a prefix of a longer suffix that starts even earlier.
    earlier_sources = extended.select(
        F.col("position").alias("source"), "length", F.col("source").alias("earlier")
    )
    resolved = (
        matches.filter(~is_extendable)
        .withColumn("length", F.least("length", suffix_length))
        .join(earlier_sources, ["source", "length"], "left")
        .select("position", F.coalesce("earlier", "source").alias("source"), "length")
    )
    return resolved.unionByName(extended.drop("end"))


def _rank_by(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    suffixes = suffixes.select("position", "start", "end", *keys)
    intervals = suffixes.groupBy(*keys).agg(F.min("position").alias("first"))
    ranked = intervals.orderBy(*keys).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    return materialize(suffixes.join(ranked, list(keys)).drop(*keys))


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    tagged = (
        level.withColumn("depth", F.lit(2**index).cast("long"))
        for index, level in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, tagged)


def _extend_matches(matches: DataFrame, level: DataFrame, step: int) -> DataFrame:
    """Extend each match by `step` symbols if an earlier suffix in its interval continues with the same symbols."""
    match_suffix = F.struct(F.col("position"), F.col("end"))
    source_suffix = F.struct(
        F.col("source").alias("position"), F.lit(None).cast("long").alias("end")
    )
    suffixes = matches.select(
        "source", "length", F.inline(F.array(match_suffix, source_suffix))
    )

    ranks = level.select(F.col("position").alias("ahead"), "start", "rank")
    same_sequence = F.col("start") <= F.col("position")
    suffixes = suffixes.join(
        ranks,
        (F.col("ahead") == F.col("position") + F.col("length")) & same_sequence,
        "left",
    )
    suffixes = suffixes.select(
        "position",
        "end",
        "source",
        "length",
        F.coalesce("rank", F.lit(-1)).alias("rank"),
    )

    child_keys = ["source", "length", "rank"]
    first_positions = suffixes.groupBy(*child_keys).agg(
        F.min("position").alias("first")
    )
    should_extend = (F.col("rank") >= 0) & (F.col("first") < F.col("position"))
    return (
        join_aggregate(suffixes, first_positions, child_keys)
        .filter(F.col("position") != F.col("source"))
        .select(
            "position",
            "end",
            F.when(should_extend, F.col("first"))
            .otherwise(F.col("source"))
            .alias("source"),
            (F.col("length") + should_extend.cast("long") * step).alias("length"),
        )
    )

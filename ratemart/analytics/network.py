"""Graph analysis of the route network, with centers as nodes and damage and volume as edge attributes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.functions.rates import rate_per_100k, rounded_quotient
from ratemart.operators.graph import connected_components, shortest_paths
from ratemart.operators.totals import LINK_KEYS, sum_by
from ratemart.session import materialize

# Edge costs are damage per ten million parcels. This scale is precise enough to use integers, which sum exactly.
EDGE_COST_SCALE = 10_000_000


def route_direction_gap(route_days: DataFrame) -> DataFrame:
    """Compare damage rates in both directions between each pair of centers.

    Road conditions affect both directions, so a rate gap suggests a problem at the `worse_sender`'s loading dock.
    """
    is_a_to_b = F.col("center") < F.col("dest_center")

    def aggregate_direction(condition: Column, suffix: str) -> list[Column]:
        damaged = F.sum(F.when(condition, F.col("damaged")))
        unloaded = F.sum(F.when(condition, F.col("unloaded")))
        rate = rate_per_100k(damaged, unloaded)
        return [
            damaged.alias(f"damaged_{suffix}"),
            unloaded.alias(f"unloaded_{suffix}"),
            rate.alias(f"rate_{suffix}"),
        ]

    rate_gap = F.col("rate_ab") - F.col("rate_ba")
    return (
        _exclude_self_loops(route_days)
        .groupBy(
            F.least(*LINK_KEYS).alias("center_a"),
            F.greatest(*LINK_KEYS).alias("center_b"),
        )
        .agg(
            *aggregate_direction(is_a_to_b, "ab"),
            *aggregate_direction(~is_a_to_b, "ba"),
        )
        .dropna(subset=["unloaded_ab", "unloaded_ba"])
        .withColumn(
            "worse_sender",
            F.when(rate_gap > 0, F.col("center_a")).when(
                rate_gap < 0, F.col("center_b")
            ),
        )
    )


def damage_hotspot_groups(
    route_days: DataFrame,
    min_damaged: int = 10,
    rate_multiple: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Group centers into connected components of hotspot links, so related hotspots can be addressed together.

    A hotspot link has at least `min_damaged` reports and at least `rate_multiple` times the network's damage rate.
    """
    links = materialize(sum_by(route_days, *LINK_KEYS))
    network_totals = sum_by(links).fillna(0).first()
    damaged, unloaded = (
        F.col(name).cast("decimal(19,0)") for name in ("damaged", "unloaded")
    )
    meets_rate_threshold = damaged * (
        network_totals.unloaded * rate_multiple.denominator
    ) >= unloaded * (network_totals.damaged * rate_multiple.numerator)
    hotspot_links = _exclude_self_loops(links).filter(
        (F.col("damaged") >= min_damaged) & meets_rate_threshold
    )

    members = connected_components(_as_edges(hotspot_links)).withColumnRenamed(
        "node", "center"
    )
    members = materialize(
        members.join(sum_by(hotspot_links, "center"), "center", "left")
    )
    groups = members.groupBy("component").agg(
        F.min("center").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("damaged").alias("group_damaged"),
    )
    return (
        members.select("center", "component")
        .join(groups, "component")
        .drop("component")
    )


def safest_paths(route_days: DataFrame) -> DataFrame:
    """Find the shortest paths, weighted by damage rate, from the center with the highest out-degree."""
    cost = rounded_quotient(F.col("damaged"), F.col("unloaded"), EDGE_COST_SCALE)
    edges = materialize(
        _as_edges(sum_by(_exclude_self_loops(route_days), *LINK_KEYS)).select(
            "src", "dst", cost.alias("cost")
        )
    )
    source_node = (
        edges.groupBy(F.col("src").alias("node"))
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    return shortest_paths(edges, source_node).withColumnsRenamed(
        {"node": "center", "previous": "previous_center"}
    )


def _exclude_self_loops(links: DataFrame) -> DataFrame:
    return links.filter(F.col("center") != F.col("dest_center"))


def _as_edges(links: DataFrame) -> DataFrame:
    return links.withColumnsRenamed({"center": "src", "dest_center": "dst"})

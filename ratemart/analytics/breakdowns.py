"""Damage breakdowns by network level, parcel attributes and route."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import DAMAGE_ATTRIBUTES
from ratemart.functions.dates import month_start
from ratemart.functions.rates import share_pct
from ratemart.operators.cleaning import in_known_provinces
from ratemart.operators.marts import with_damage_rate
from ratemart.operators.ranking import with_preceding_sums
from ratemart.operators.totals import feed_totals
from ratemart.session import materialize


def network_rate_rollup(
    damage_detail: DataFrame, volume_detail: DataFrame
) -> DataFrame:
    """Roll up monthly rates by center, province and network. Unlike the marts, include undamaged routes' volume."""
    damage, volume = (
        in_known_provinces(df).withColumn("month_start", month_start("biz_date"))
        for df in (damage_detail, volume_detail)
    )
    keys = ["month_start", "province", "center"]
    level = F.when(F.grouping("province") == 1, "network").when(
        F.grouping("center") == 1, "province"
    )
    totals = (
        feed_totals(damage, volume, *keys)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.otherwise("center").alias("rollup_level"),
            F.sum("damaged").alias("damaged"),
            F.zeroifnull(F.sum("unloaded")).alias("unloaded"),
        )
    )
    return with_damage_rate(
        totals.select(
            "month_start", "rollup_level", "province", "center", "damaged", "unloaded"
        )
    )


def damage_mix_cube(damage_detail: DataFrame) -> DataFrame:
    """Build a per-province damage cube over severity, bagging, product type and repacking.

    `rolled_up` is a bitmask of the rolled-up attributes (8, 4, 2 and 1 in that order), which distinguishes
    subtotals from null values. Reports are pre-aggregated, so only the counts are expanded into the 16 grouping sets.
    """
    counts = materialize(
        in_known_provinces(damage_detail)
        .groupBy("province", *DAMAGE_ATTRIBUTES)
        .count()
    )
    sizes = range(len(DAMAGE_ATTRIBUTES) + 1)
    grouping_sets = [
        ["province", *subset]
        for size in sizes
        for subset in combinations(DAMAGE_ATTRIBUTES, size)
    ]
    cube = counts.groupingSets(grouping_sets, "province", *DAMAGE_ATTRIBUTES).agg(
        F.grouping_id().cast("int").alias("rolled_up"), F.sum("count").alias("damaged")
    )
    totals = counts.groupBy("province").agg(F.sum("count").alias("total"))
    share = share_pct(F.col("damaged"), F.col("total")).alias("share_pct")
    return cube.join(totals, "province").select(
        "province", "rolled_up", *DAMAGE_ATTRIBUTES, "damaged", share
    )


def damage_pareto(damage_detail: DataFrame) -> DataFrame:
    """Rank all routes by damage count, add a running total, and flag those that account for the first 80%."""
    route_counts = (
        in_known_provinces(damage_detail)
        .groupBy("route")
        .agg(F.count("*").alias("damaged"))
    )
    ranked = with_preceding_sums(
        route_counts,
        [F.desc("damaged"), F.asc("route")],
        {"routes_before": F.lit(1), "damaged_before": F.col("damaged")},
    )
    running_total = F.col("damaged_before") + F.col("damaged")
    return ranked.withColumn("total", ranked.agg(F.sum("damaged")).scalar()).select(
        "route",
        "damaged",
        (F.col("routes_before") + 1).alias("route_rank"),
        running_total.alias("running_damaged"),
        share_pct(running_total, F.col("total")).alias("running_pct"),
        (F.col("damaged_before") * 100 < F.col("total") * 80).alias("in_top_80"),
    )

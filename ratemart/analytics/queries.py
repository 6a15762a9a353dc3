"""Entry points that run the analytics queries on a directory of raw Parquet feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemart.analytics import breakdowns, network, parcels, sketches, trends
from ratemart.feeds import read_complaints, read_damage, read_feeds
from ratemart.functions.dates import ALL_DATES
from ratemart.operators.cleaning import clean_damage, clean_feeds
from ratemart.operators.marts import build_center_mart, join_raw_feeds, build_route_mart
from ratemart.operators.totals import route_day_totals
from ratemart.warehouse import Warehouse


def center_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day and month-to-date damage rates per center."""
    return trends.center_rate_trends(*clean_feeds(read_feeds(spark, data_dir)))


def route_calendar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per route, with day-on-day and week-on-week rate changes."""
    return trends.route_calendar_change(*clean_feeds(read_feeds(spark, data_dir)))


def worsening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive damage rate increases per center."""
    return trends.worsening_streaks(
        build_center_mart(join_raw_feeds(read_feeds(spark, data_dir)))
    )


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect route-days with anomalously high damage given the route's recent rate and that day's volume."""
    return trends.rate_spikes(route_day_totals(read_feeds(spark, data_dir)))


def rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each center's month-on-month rate change into route rate and route mix effects."""
    return trends.rate_change_attribution(route_day_totals(read_feeds(spark, data_dir)))


def network_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly damage rates over total volume for each center, each province and the whole network."""
    return breakdowns.network_rate_rollup(*clean_feeds(read_feeds(spark, data_dir)))


def damage_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-province damage cube over severity, bagging, product type and repacking."""
    return breakdowns.damage_mix_cube(clean_damage(read_damage(spark, data_dir)))


def damage_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by damage count and flag those that account for the first 80%."""
    return breakdowns.damage_pareto(clean_damage(read_damage(spark, data_dir)))


def repeat_damage_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels reported damaged on multiple legs, with the route where damage was first reported."""
    return parcels.repeat_damage_trails(read_damage(spark, data_dir))


def complaints_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute customer complaints and claims to the route where the parcel was last reported damaged."""
    return parcels.complaints_by_route(
        read_complaints(spark, data_dir), read_damage(spark, data_dir)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of damaged parcels, stratified by province and severity."""
    return parcels.audit_sample(read_damage(spark, data_dir))


def route_direction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare damage rates in both directions between each pair of centers."""
    return network.route_direction_gap(route_day_totals(read_feeds(spark, data_dir)))


def damage_hotspot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group centers that are connected by high-damage routes."""
    return network.damage_hotspot_groups(route_day_totals(read_feeds(spark, data_dir)))


def safest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-damage path from the center with the highest out-degree to every reachable center."""
    return network.safest_paths(route_day_totals(read_feeds(spark, data_dir)))


def approx_distinct_parcels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily parcel sketches and use them to estimate distinct damaged parcels over the trailing 28 days."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace_dates(
        sketches.PARCEL_SKETCHES,
        sketches.parcel_sketches(read_damage(spark, data_dir)),
        ALL_DATES,
    )
    return sketches.trailing_distinct_parcels(warehouse.read(sketches.PARCEL_SKETCHES))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of route-day damage rates per province and month."""
    return sketches.rate_quantiles(
        build_route_mart(join_raw_feeds(read_feeds(spark, data_dir)))
    )


def approx_heavy_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter centers in each product type's damage reports."""
    return sketches.heavy_centers(read_damage(spark, data_dir))

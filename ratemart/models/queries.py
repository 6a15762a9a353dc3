"""Entry points that fit models on a directory of raw Parquet feeds. Those with a `cutoff` train only on earlier data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemart.feeds import read_damage, read_feeds, read_volume
from ratemart.models import forecast, level_shifts, route_clusters, route_risk, severity
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.operators.totals import route_day_totals

TRAINING_CUTOFF = date(2024, 2, 19)
FORECAST_CUTOFF = date(2024, 2, 26)


def smoothed_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink route rates towards the network rate using empirical Bayes, so routes can be ranked fairly."""
    return route_risk.smoothed_route_rates(
        route_day_totals(read_feeds(spark, data_dir))
    )


def sender_receiver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of sending and receiving centers on route damage."""
    return route_risk.sender_receiver_effects(
        route_day_totals(read_feeds(spark, data_dir))
    )


def predict_route_damage(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual damage for each route-day on or after `cutoff`."""
    return route_risk.predict_route_damage(
        route_day_totals(read_feeds(spark, data_dir)), cutoff
    )


def rate_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained level shifts in each route's damage rate."""
    return level_shifts.rate_level_shifts(route_day_totals(read_feeds(spark, data_dir)))


def impute_severity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict severity for reports that are unlabelled or were loaded on or after `cutoff`."""
    return severity.impute_severity(read_damage(spark, data_dir), cutoff)


def forecast_center_volume(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each center's daily volume for the week starting at `cutoff`."""
    return forecast.forecast_center_volume(
        clean_volume(read_volume(spark, data_dir)), cutoff
    )


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by damage profile."""
    return route_clusters.cluster_routes(clean_damage(read_damage(spark, data_dir)))

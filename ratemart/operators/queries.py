"""Reporting queries over the summaries and marts, computed from a directory of raw Parquet feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemart.feeds import read_damage, read_feeds
from ratemart.operators import marts, ranking, reports
from ratemart.operators.cleaning import clean_damage
from ratemart.operators.summaries import ROUTE_DAY_KEYS, route_daily
from ratemart.session import materialize


def sort_by_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily route summary sorted by date ascending, then damage count descending."""
    summary = route_daily(clean_damage(read_damage(spark, data_dir)))
    return ranking.sort_by_damage(
        materialize(summary.select(*ROUTE_DAY_KEYS, "damaged"))
    )


def sort_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full route mart sorted by date descending, then damage rate descending with nulls first."""
    return ranking.sort_by_rate(
        _materialize_route_mart(spark, data_dir, "unloaded", "damage_rate")
    )


def top_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten routes by damage rate, with the change in each rate."""
    mart = _materialize_route_mart(
        spark, data_dir, "unloaded", "damaged", "damage_rate", "change_pct"
    )
    return ranking.top_rates_daily(mart).select(
        "biz_date", "rate_rank", *mart.columns[1:]
    )


def monthly_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide route report grouped by calendar month, so each total covers a single month."""
    return reports.monthly_route_report(
        _materialize_route_mart(spark, data_dir, "unloaded", "damaged", "damage_rate")
    )


def _materialize_route_mart(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Materialize the route mart to avoid recomputing it from the feeds, since these queries read it twice."""
    return materialize(
        marts.build_route_mart(
            marts.join_raw_feeds(read_feeds(spark, data_dir))
        ).select(*ROUTE_DAY_KEYS, *measures)
    )

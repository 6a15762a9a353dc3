"""Standalone jobs that build each warehouse table from a directory of raw Parquet feeds.

Each job writes its table to the given warehouse, or to a new scratch warehouse, and returns the stored rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemart.feeds import read_damage, read_feeds, read_table, read_volume
from ratemart.functions.dates import ALL_DATES, select_dates
from ratemart.operators import cleaning, marts, reports, summaries
from ratemart.plans import replay, stages, volume
from ratemart.warehouse import Warehouse


def clean_damage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the damage detail for all dates: select business columns, label missing values and derive the route."""
    return _write_by_date(
        warehouse, stages.DAMAGE_DETAIL, _damage_detail(spark, data_dir)
    )


def clean_volume(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the volume detail for all dates."""
    return _write_by_date(
        warehouse,
        stages.VOLUME_DETAIL,
        cleaning.clean_volume(read_volume(spark, data_dir)),
    )


def append_volume_strict(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = date(2024, 3, 1),
) -> DataFrame:
    """Run the append-only volume job as a full load, then as the daily run for `as_of`, which duplicates one day."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for dates in (ALL_DATES, select_dates(as_of=as_of)):
        volume.append_volume_strict(warehouse, read_volume(spark, data_dir), dates)
    return warehouse.read_dated(stages.VOLUME_DETAIL)


def route_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count damaged and loose parcels per day and route."""
    return _publish(
        warehouse,
        stages.ROUTE_DAILY,
        summaries.route_daily(_damage_detail(spark, data_dir)),
    )


def center_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count damaged and loose parcels per day and center."""
    return _publish(
        warehouse,
        stages.CENTER_DAILY,
        summaries.center_daily(_damage_detail(spark, data_dir)),
    )


def route_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute damage per 100,000 unloaded parcels by route and day, with the change from the previous observation."""
    return _publish(
        warehouse,
        stages.ROUTE_RATE,
        marts.build_route_mart(marts.join_raw_feeds(read_feeds(spark, data_dir))),
    )


def center_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute damage per 100,000 unloaded parcels by center and day, with the change from the previous observation."""
    return _publish(
        warehouse,
        stages.CENTER_RATE,
        marts.build_center_mart(marts.join_raw_feeds(read_feeds(spark, data_dir))),
    )


def route_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the route mart and the wide route report, and return the report unpivoted to one row per cell."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace_table(
        stages.ROUTE_REPORT,
        reports.route_report(route_rate(spark, data_dir, warehouse)),
    )
    return reports.unpivot_report(warehouse.read(stages.ROUTE_REPORT))


def center_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the center mart and the wide center report, and return the report unpivoted to one row per cell."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace_table(
        stages.CENTER_REPORT,
        reports.center_report(center_rate(spark, data_dir, warehouse)),
    )
    return reports.unpivot_report(warehouse.read(stages.CENTER_REPORT))


def replay_refresh_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the logged refresh requests and return the counts of stored and missed detail rows per date."""
    requests_df = read_table(spark, data_dir, "refresh_requests")
    return replay.replay_refresh_requests(
        warehouse or Warehouse.scratch(spark), read_feeds(spark, data_dir), requests_df
    )


def _damage_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_damage(read_damage(spark, data_dir))


def _write_by_date(warehouse: Warehouse | None, table: str, df: DataFrame) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(df.sparkSession)
    warehouse.replace_dates(table, df, ALL_DATES)
    return warehouse.read_dated(table)


def _publish(warehouse: Warehouse | None, table: str, df: DataFrame) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(df.sparkSession)
    warehouse.publish({table: df})
    return warehouse.read(table)

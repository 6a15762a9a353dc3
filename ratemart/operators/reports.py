"""Pivot marts into wide reports: period totals followed by one damage-rate column per date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.functions.dates import month_start
from ratemart.functions.rates import mean_rate, period_rate
from ratemart.functions.text import quoted

PERIOD_COLUMNS = ("period_unloaded", "period_damaged", "period_rate")
DAYS_OF_MONTH = tuple(f"day_{day:02d}" for day in range(1, 32))

_PIVOT_MAX_VALUES_SETTING = "spark.sql.pivotMaxValues"


def report_dates(mart: DataFrame) -> list[str]:
    """Return the mart's distinct dates as ascending YYYY-MM-DD strings, used as the report's column names."""
    max_pivot_values = int(mart.sparkSession.conf.get(_PIVOT_MAX_VALUES_SETTING))
    dates = sorted(
        day.isoformat() for day in mart.agg(F.collect_set("biz_date")).first()[0]
    )
    if len(dates) > max_pivot_values:
        raise ValueError(
            f"{len(dates)} dates don't fit in one report: narrow the period or raise {_PIVOT_MAX_VALUES_SETTING}"
        )
    return dates


def period_totals(mart: DataFrame, *keys: str) -> DataFrame:
    """Compute total volume, total damage and their rate per key across all dates. Null volume counts as 0."""
    return (
        mart.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("unloaded")).alias("period_unloaded"),
            F.sum("damaged").alias("period_damaged"),
        )
        .withColumn(
            "period_rate",
            period_rate(F.col("period_damaged"), F.col("period_unloaded")),
        )
    )


def pivot_daily_rate(
    mart: DataFrame, keys: Sequence[str], heading: Column, headings: Sequence[str]
) -> DataFrame:
    """Pivot the mean rate per key into one column for each of `headings`, ignoring rows with a null key or rate."""
    mean_rates = (
        mart.dropna(subset=[*keys, "damage_rate"])
        .groupBy(*keys, heading.alias("heading"))
        .agg(mean_rate(F.col("damage_rate")).alias("cell"))
    )
    return (
        mean_rates.groupBy(*keys).pivot("heading", list(headings)).agg(F.first("cell"))
    )


def route_report(route_mart: DataFrame) -> DataFrame:
    """Build the wide route report. Totals are grouped by route string across all provinces."""
    heading = F.col("biz_date").cast("string")
    return _build_wide_report(
        route_mart,
        ["province", "center", "route"],
        ["route"],
        heading,
        report_dates(route_mart),
    )


def center_report(center_mart: DataFrame) -> DataFrame:
    """Build the wide center report. Totals are grouped by center across all provinces."""
    heading = F.col("biz_date").cast("string")
    return _build_wide_report(
        center_mart,
        ["province", "center"],
        ["center"],
        heading,
        report_dates(center_mart),
    )


def monthly_route_report(route_mart: DataFrame) -> DataFrame:
    """Build the route report per calendar month, with monthly totals and a fixed set of 31 day columns."""
    return _build_wide_report(
        route_mart.withColumn("month_start", month_start("biz_date")),
        keys=["month_start", "province", "center", "route"],
        total_keys=["month_start", "route"],
        heading=F.date_format("biz_date", "'day_'dd"),
        headings=DAYS_OF_MONTH,
    )


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a wide report to one row per key and date, for consumers that need a fixed schema."""
    first_date_index = report.columns.index(PERIOD_COLUMNS[-1]) + 1
    id_columns = report.columns[:first_date_index]
    date_columns = report.columns[first_date_index:]
    rates = F.array(*map(quoted, date_columns)).cast("array<double>")
    return report.select(
        *id_columns, F.posexplode(rates).alias("place", "damage_rate")
    ).select(
        *id_columns,
        F.lit(date_columns).cast("array<string>")[F.col("place")].alias("report_date"),
        (F.col("place") + 1).alias("date_position"),
        "damage_rate",
    )


def _build_wide_report(
    mart: DataFrame,
    keys: list[str],
    total_keys: list[str],
    heading: Column,
    headings: Sequence[str],
) -> DataFrame:
    rates = pivot_daily_rate(mart, keys, heading, headings)
    report = rates.join(period_totals(mart, *total_keys), total_keys, "left")
    return report.select(*keys, *PERIOD_COLUMNS, *map(quoted, headings))

"""Pipeline stages from the raw tables to the reports. Each reads the stored output of the previous stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ratemart.feeds import RawFeeds
from ratemart.functions.dates import DateRange, select_dates
from ratemart.operators import marts, reports, summaries
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.session import cached, run_concurrently
from ratemart.warehouse import Warehouse

DAMAGE_DETAIL = "damage_detail"
VOLUME_DETAIL = "volume_detail"
ROUTE_DAILY = "route_daily"
CENTER_DAILY = "center_daily"
ROUTE_RATE = "route_rate"
CENTER_RATE = "center_rate"
ROUTE_REPORT = "route_report"
CENTER_REPORT = "center_report"

TABLES = (
    DAMAGE_DETAIL,
    VOLUME_DETAIL,
    ROUTE_DAILY,
    CENTER_DAILY,
    ROUTE_RATE,
    CENTER_RATE,
    ROUTE_REPORT,
    CENTER_REPORT,
)


def refresh_damage_detail(
    warehouse: Warehouse, raw_damage: DataFrame, dates: DateRange
) -> None:
    """Rebuild the damage detail for `dates` only. Selected dates with no raw rows are cleared."""
    warehouse.replace_dates(DAMAGE_DETAIL, clean_damage(raw_damage, dates), dates)


def refresh_volume_detail(
    warehouse: Warehouse, raw_volume: DataFrame, dates: DateRange
) -> None:
    """Rebuild the volume detail for `dates` only. Selected dates with no raw rows are cleared."""
    warehouse.replace_dates(VOLUME_DETAIL, clean_volume(raw_volume, dates), dates)


def backfill_detail(
    warehouse: Warehouse,
    raw: RawFeeds,
    start: date | None = None,
    end: date | None = None,
    *,
    as_of: date | None = None,
    days: int = 1,
) -> None:
    """Backfill both detail tables to reflect late-arriving and retracted rows, with one write per table.

    Without `start`, rebuilds the date `days` before `as_of`; with only `start`, that date; with `start` and
    `end`, the inclusive range. A reversed range selects no dates.
    """
    dates = select_dates(start, end, as_of=as_of, days=days)
    run_concurrently(
        warehouse.spark,
        lambda: refresh_damage_detail(warehouse, raw.damage, dates),
        lambda: refresh_volume_detail(warehouse, raw.volume, dates),
    )


def refresh_summaries(warehouse: Warehouse) -> DataFrame:
    """Rebuild both daily summaries from one scan of the damage detail and return their control totals."""
    with cached(summaries.route_daily(warehouse.read(DAMAGE_DETAIL))) as route_daily_df:
        warehouse.publish(
            {
                ROUTE_DAILY: route_daily_df,
                CENTER_DAILY: summaries.roll_up_routes(route_daily_df),
            }
        )
    published_tables = {
        table: warehouse.read(table) for table in (ROUTE_DAILY, CENTER_DAILY)
    }
    return summaries.control_totals(published_tables, "damaged", "loose").fillna(0)


def refresh_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts from one join of the route summary and the volume detail, and publish them together."""
    with cached(
        marts.join_volume(warehouse.read(ROUTE_DAILY), warehouse.read(VOLUME_DETAIL))
    ) as joined_df:
        warehouse.publish(
            {
                ROUTE_RATE: marts.build_route_mart(joined_df),
                CENTER_RATE: marts.build_center_mart(joined_df),
            }
        )


def refresh_reports(warehouse: Warehouse, since: date | None = None) -> None:
    """Recreate both wide reports so that each new date becomes a column, starting from `since` if given."""
    route_mart, center_mart = warehouse.read_published(
        ROUTE_RATE, CENTER_RATE, since=since
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_table(ROUTE_REPORT, reports.route_report(route_mart)),
        lambda: warehouse.replace_table(
            CENTER_REPORT, reports.center_report(center_mart)
        ),
    )

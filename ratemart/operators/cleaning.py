"""Clean the raw layer into the detail layer.

Cleaning is deliberately minimal: it filters rows by date string, labels missing attributes and builds the
route key. Nothing is trimmed, case-folded or deduplicated, so the detail tables still reconcile with the feeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import (
    DAMAGE_ATTRIBUTES,
    MISSING_LABEL,
    MISSING_MARKER,
    OTHER_PROVINCE,
    RawFeeds,
)
from ratemart.functions.dates import ALL_DATES, DateRange, is_canonical_date
from ratemart.functions.text import route_key, route_key_strict

VOLUME_KEY = ("biz_date", "province", "center", "dest_center")

_ROUTE_COLUMNS = ("biz_date", "province", "center_code", "center", "route")


def filter_date_range(raw_df: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the raw rows whose `biz_date` is a canonical YYYY-MM-DD string within `dates`.

    The bounds are compared as strings so the predicate can be pushed down to Parquet and JDBC sources.
    """
    biz_date = F.col("biz_date")
    if dates != ALL_DATES:
        raw_df = raw_df.filter(
            biz_date.between(dates.start.isoformat(), dates.end.isoformat())
        )
    return raw_df.filter(is_canonical_date(biz_date))


def filter_date(raw_df: DataFrame, day: date) -> DataFrame:
    """Return the raw rows for one business date."""
    return filter_date_range(raw_df, DateRange(day, day))


def filter_and_parse_dates(
    raw_df: DataFrame, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Filter raw rows to `dates` and cast `biz_date` to a date, leaving other columns unchanged."""
    return filter_date_range(raw_df, dates).withColumn(
        "biz_date", F.col("biz_date").try_cast("date")
    )


def exclude_value(rows: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where `column` equals `value` or is null."""
    return rows.filter(F.col(column) != value)


def in_known_provinces(rows: DataFrame) -> DataFrame:
    """Keep the rows in reporting scope: those whose province is neither null nor the catch-all "other"."""
    return exclude_value(rows, "province", OTHER_PROVINCE)


def fill_missing_label(
    rows: DataFrame, columns: Iterable[str] = DAMAGE_ATTRIBUTES
) -> DataFrame:
    """Replace the exporters' `NaN` string with a readable label. Actual nulls are preserved."""
    return rows.replace(MISSING_MARKER, MISSING_LABEL, subset=list(columns))


def clean_damage(
    raw_damage: DataFrame, dates: DateRange = ALL_DATES, *, keep: Iterable[str] = ()
) -> DataFrame:
    """Build the damage detail with one row per report, appending any raw columns listed in `keep`."""
    df = fill_missing_label(filter_and_parse_dates(raw_damage, dates)).withColumn(
        "route", route_key("center", "reporting_center")
    )
    return df.select(*_ROUTE_COLUMNS, *DAMAGE_ATTRIBUTES, *keep)


def clean_volume(
    raw_volume: DataFrame,
    dates: DateRange = ALL_DATES,
    *,
    strict: bool = False,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Build the volume detail with one row per raw row. With `strict`, a missing center makes the route null."""
    route_key_fn = route_key_strict if strict else route_key
    df = filter_and_parse_dates(raw_volume, dates).withColumn(
        "route", route_key_fn("center", "dest_center")
    )
    return df.select(*_ROUTE_COLUMNS, "unloaded", *keep)


def clean_feeds(raw_feeds: RawFeeds) -> tuple[DataFrame, DataFrame]:
    """Return the damage detail and the volume detail for all dates."""
    return clean_damage(raw_feeds.damage), clean_volume(raw_feeds.volume)


def latest_volume_agg() -> Column:
    """Return an aggregate selecting the latest (`loaded_at`, `unloaded`), breaking ties by highest `unloaded`."""
    return F.max(F.struct("loaded_at", "unloaded"))


def get_latest_volume(volume: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per date, province, center and destination, so corrections take effect."""
    latest_df = volume.groupBy(*VOLUME_KEY).agg(latest_volume_agg().alias("latest"))
    return latest_df.select(*VOLUME_KEY, "latest.unloaded", "latest.loaded_at")

"""Build marts from the summary layer: damage per 100,000 unloaded parcels and its change from the previous observation.

Volume is left-joined to damage, so volume on a route-day without damage isn't counted. A duplicated volume key
yields multiple mart rows. Identical rows are pre-aggregated into one row with a count before the join, so a
key repeated millions of times costs only one row per distinct volume until the output is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.functions.rates import change_pct, rate_per_100k
from ratemart.operators.cleaning import clean_damage, clean_volume, in_known_provinces
from ratemart.operators.summaries import (
    CENTER_DAY_KEYS,
    ROUTE_DAY_KEYS,
    route_daily,
    with_loose_pct,
)

MART_MEASURES = (
    "unloaded",
    "damaged",
    "loose",
    "loose_pct",
    "damage_rate",
    "change_pct",
)


def count_distinct_volumes(volume_detail: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct `unloaded` value per route-day, keeping only rows that can join to damage."""
    joinable_df = in_known_provinces(volume_detail).filter(F.col("center").isNotNull())
    return joinable_df.groupBy(*ROUTE_DAY_KEYS, "unloaded").agg(
        F.count("*").alias("copies")
    )


def join_volume_counts(route_summary: DataFrame, volume_counts: DataFrame) -> DataFrame:
    """Left-join route-days to their volume counts. An unmatched route-day gets null `unloaded` and one copy."""
    return route_summary.join(volume_counts, list(ROUTE_DAY_KEYS), "left").fillna(
        {"copies": 1}
    )


def join_volume(route_summary: DataFrame, volume_detail: DataFrame) -> DataFrame:
    """Build the input of both marts: daily route counts with `unloaded` and its occurrence count, `copies`."""
    return join_volume_counts(route_summary, count_distinct_volumes(volume_detail))


def join_raw_feeds(raw_feeds: RawFeeds) -> DataFrame:
    """Compute `join_volume` directly from the raw feeds, for use without persisted layers."""
    return join_volume(
        route_daily(clean_damage(raw_feeds.damage)), clean_volume(raw_feeds.volume)
    )


def with_damage_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "damage_rate", rate_per_100k(F.col("damaged"), F.col("unloaded"))
    )


def build_route_mart(joined_df: DataFrame) -> DataFrame:
    """Build the route mart from the output of `join_volume`.

    A route's rows are ordered by date, province and volume, ignoring date gaps. A single window over all
    of them would send a hot route to one task, so the previous rate is computed in two steps: within each
    route-day, then across route-days.
    """
    return explode_copies(
        with_previous_day_rate(with_intraday_previous_rate(joined_df))
    ).drop("copy_no")


def with_intraday_previous_rate(joined_df: DataFrame) -> DataFrame:
    """Add `damage_rate`, the `previous_rate` within the route-day and the day's `closing_rate`.

    A row with n copies is split into about sqrt(n) rows, each a subset of the copies identified by `piece`.
    `opens_day` flags the split containing the route-day's first mart row.
    """
    intraday_window = Window.partitionBy(*ROUTE_DAY_KEYS).orderBy(
        F.asc_nulls_last("unloaded")
    )
    full_day_window = intraday_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "figure_no": F.row_number().over(intraday_window),
        "previous_rate": F.lag("damage_rate").over(intraday_window),
        "closing_rate": F.last("damage_rate").over(full_day_window),
    }
    return (
        with_damage_rate(joined_df)
        .withColumns(window_columns)
        .withColumn("piece", F.explode(F.sequence(F.lit(1), _split_count())))
        .withColumn("opens_day", (F.col("figure_no") == 1) & (F.col("piece") == 1))
        .drop("figure_no")
    )


def with_previous_day_rate(df: DataFrame) -> DataFrame:
    """Set `previous_rate` on each `opens_day` row to the `closing_rate` of the route's preceding route-day.

    A route's window partition holds only those rows. All others are salted, so the same shuffle spreads them out.
    """
    opens_day = F.col("opens_day")
    salt = F.when(~opens_day, F.hash("biz_date", "province", "unloaded", "piece"))
    route_window = Window.partitionBy("center", "route", salt).orderBy(
        "biz_date", "province"
    )
    previous_rate = F.when(
        opens_day, F.lag("closing_rate").over(route_window)
    ).otherwise(F.col("previous_rate"))
    return df.withColumn("previous_rate", previous_rate)


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode to one mart row per `copy_no`. Copies after the first use their own rate as the previous rate."""
    previous_rate = F.when(F.col("copy_no") == 1, F.col("previous_rate")).otherwise(
        F.col("damage_rate")
    )
    return (
        df.withColumn(
            "copy_no", F.explode(F.sequence("piece", "copies", _split_count()))
        )
        .withColumn("previous_rate", previous_rate)
        .withColumn(
            "change_pct", change_pct(F.col("damage_rate"), F.col("previous_rate"))
        )
        .select(*ROUTE_DAY_KEYS, *MART_MEASURES, "copy_no")
    )


def center_rollup(joined_df: DataFrame) -> DataFrame:
    """Sum the measures per date and center, weighted by `copies`, and compute rates from the sums."""
    weighted_sums = [
        F.sum(F.col(measure) * F.col("copies")).alias(measure)
        for measure in ("unloaded", "damaged", "loose")
    ]
    return with_damage_rate(
        with_loose_pct(joined_df.groupBy(*CENTER_DAY_KEYS).agg(*weighted_sums))
    )


def center_window() -> WindowSpec:
    """Return a per-center window ordered by date and province, which together are unique within a center."""
    return Window.partitionBy("center").orderBy("biz_date", "province")


def build_center_mart(joined_df: DataFrame) -> DataFrame:
    """Build the center mart from the output of `join_volume`."""
    return (
        center_rollup(joined_df)
        .withColumn("previous_rate", F.lag("damage_rate").over(center_window()))
        .withColumn(
            "change_pct", change_pct(F.col("damage_rate"), F.col("previous_rate"))
        )
        .select(*CENTER_DAY_KEYS, *MART_MEASURES)
    )


def _split_count() -> Column:
    return F.ceil(F.sqrt("copies"))

"""Detect feed errors that distort published rates, and compute corrected rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.functions.dates import normalize_date_string
from ratemart.functions.rates import change_pct, period_rate
from ratemart.operators.cleaning import (
    get_latest_volume,
    filter_and_parse_dates,
    in_known_provinces,
)
from ratemart.operators.marts import center_rollup, join_raw_feeds
from ratemart.operators.reports import period_totals
from ratemart.operators.totals import LINK_KEYS, route_day_totals, sum_by
from ratemart.quality.completeness import REPORT_KEYS, dedupe_damage


def reloaded_center_days(raw_damage: DataFrame) -> DataFrame:
    """Find center-days whose entire export was loaded twice, which doubles their published damage.

    A report counts as `reloaded` if it reappears in a later load. A day is flagged, regardless of size, if all its
    reports were reloaded, ignoring those that arrived after the export. Isolated duplicates don't flag a day,
    because its other reports were loaded only once.
    """
    is_reloaded = F.col("last_load") > F.col("first_load")
    return (
        filter_and_parse_dates(raw_damage)
        .filter(F.col("waybill_no").isNotNull())
        .groupBy(*REPORT_KEYS)
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            F.count("*").alias("rows"),
        )
        .groupBy("center", "biz_date")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_reloaded).alias("reloaded"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.max(F.when(is_reloaded, F.col("last_load"))).alias("reloaded_at"),
            F.max(F.when(is_reloaded, F.col("first_load"))).alias("export_loaded_at"),
            F.min(F.when(~is_reloaded, F.col("first_load"))).alias("first_single_at"),
        )
        .filter(
            F.coalesce(
                F.col("first_single_at") > F.col("export_loaded_at"),
                F.col("reloaded") > 0,
            )
        )
        .drop("export_loaded_at", "first_single_at")
    )


def volume_outliers(
    raw_volume: DataFrame, factor: int = 8, min_days: int = 7
) -> DataFrame:
    """Find days on which a link's volume is not positive, or is more than `factor` times above or below its median.

    Volume is the denominator of every rate, so one mistyped value can mask a month of damage in the period
    totals. The median is computed only for links with at least `min_days` days of positive volume.
    """
    link_window = Window.partitionBy(*LINK_KEYS)
    unloaded = F.col("unloaded")
    median_unloaded = F.col("typical_unloaded")
    positive_unloaded = F.when(unloaded > 0, unloaded)
    outlier_type = (
        F.when(unloaded <= 0, "not_positive")
        .when(unloaded > median_unloaded * factor, "too_high")
        .when(unloaded < median_unloaded / factor, "too_low")
    )
    return (
        filter_and_parse_dates(raw_volume)
        .dropna(subset=[*LINK_KEYS, "unloaded"])
        .groupBy(*LINK_KEYS, "biz_date")
        .agg(F.sum("unloaded").alias("unloaded"))
        .withColumn(
            "typical_unloaded",
            F.when(
                F.count(positive_unloaded).over(link_window) >= min_days,
                F.median(positive_unloaded).over(link_window),
            ),
        )
        .withColumn("finding", outlier_type)
        .dropna(subset="finding")
    )


def repair_feeds(raw: RawFeeds) -> RawFeeds:
    """Normalize date strings, deduplicate damage reports and keep only the latest row per volume key."""
    damage_df, volume_df = (
        df.withColumn("biz_date", normalize_date_string(F.col("biz_date")))
        for df in raw
    )
    return RawFeeds(dedupe_damage(damage_df), get_latest_volume(volume_df))


def corrected_center_rates(raw: RawFeeds) -> DataFrame:
    """Compare each center's period totals in the center report with those from the repaired feeds.

    The corrected totals include the volume of route-days without damage, and exclude route-days without
    a plausible volume. `overstated_pct` is the percentage by which the published rate exceeds the corrected rate.
    """
    published_df = period_totals(center_rollup(join_raw_feeds(raw)), "center")
    corrected_df = sum_by(
        route_day_totals(RawFeeds(*map(in_known_provinces, repair_feeds(raw)))),
        "center",
    ).select(
        "center",
        F.col("unloaded").alias("corrected_unloaded"),
        F.col("damaged").alias("corrected_damaged"),
        period_rate(F.col("damaged"), F.col("unloaded")).alias("corrected_rate"),
    )
    overstated_pct = change_pct(F.col("period_rate"), F.col("corrected_rate"))
    return published_df.join(corrected_df, "center", "left").withColumn(
        "overstated_pct", overstated_pct
    )

"""Checks for late, missing and duplicate feed data, and its impact on published metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.operators import marts
from ratemart.operators.cleaning import filter_and_parse_dates, in_known_provinces
from ratemart.operators.joins import join_null_safe
from ratemart.operators.summaries import CENTER_DAY_KEYS, ROUTE_DAY_KEYS
from ratemart.operators.totals import feed_totals
from ratemart.quality.validation import apply_to_feeds
from ratemart.session import bounded_tasks, materialize

# The daily run cleans each date on the following day; rows loaded later need a backfill.
ON_TIME_DAYS = 1

REPORT_KEYS = ("waybill_no", "biz_date", "center", "reporting_center")

_RESTATED_MEASURES = ("damaged", "unloaded", "damage_rate", "change_pct")


def load_delay_days() -> Column:
    """Return the number of calendar days from a row's business date to its load date."""
    return F.datediff(
        F.col("loaded_at").cast("date"), F.col("biz_date").try_cast("date")
    )


def reconcile_feeds(damage_detail: DataFrame, volume_detail: DataFrame) -> DataFrame:
    """Reconcile damage with volume, totaling route-days, rows and volume by date, province and match status."""
    status = (
        F.when(F.col("center").isNull(), "no_center")
        .when(F.col("volume_rows") == 0, "no_volume")
        .when(F.col("damaged") == 0, "no_damage")
        .when(F.col("volume_rows") > 1, "repeated_volume")
        .when(F.zeroifnull("unloaded") <= 0, "unusable_volume")
        .otherwise("matched")
    )
    return (
        feed_totals(
            in_known_provinces(damage_detail),
            in_known_provinces(volume_detail),
            *ROUTE_DAY_KEYS,
        )
        .groupBy("biz_date", "province", status.alias("status"))
        .agg(
            F.count("*").alias("key_count"),
            F.sum("damaged").alias("damage_rows"),
            F.sum("volume_rows").alias("volume_rows"),
            F.sum("unloaded").alias("unloaded"),
        )
    )


def volume_gaps(damage_detail: DataFrame, volume_detail: DataFrame) -> DataFrame:
    """Find the gaps between each center's days with volume, and count the damage left without a rate in each gap.

    The count is computed as a difference of running totals, which avoids a range join.
    """
    center_window = Window.partitionBy("center").orderBy("biz_date")
    volume_days_df = (
        feed_totals(damage_detail, volume_detail, "center", "biz_date")
        .filter(F.col("center").isNotNull())
        .withColumn("damaged_to_date", F.sum("damaged").over(center_window))
        .filter(F.col("volume_rows") > 0)
    )
    previous_date = F.lag("biz_date").over(center_window)
    return volume_days_df.select(
        "center",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("biz_date", 1).alias("gap_end"),
        (F.datediff("biz_date", previous_date) - 1).alias("gap_days"),
        (
            F.col("damaged_to_date")
            - F.col("damaged")
            - F.lag("damaged_to_date").over(center_window)
        ).alias("damaged"),
    ).filter(F.col("gap_days") > 0)


def late_rows_audit(raw: RawFeeds, completeness_pct: int = 99) -> DataFrame:
    """Per feed and date, count rows and centers that missed the daily run, and find when `completeness_pct` was reached."""
    is_late = F.col("delay") > ON_TIME_DAYS
    keys = ["feed", "biz_date"]
    delays_df = apply_to_feeds(
        raw,
        lambda df, _: filter_and_parse_dates(df).select(
            "biz_date", "center", load_delay_days().alias("delay")
        ),
    )
    delay_counts_df = materialize(
        delays_df.groupBy(
            *keys, "delay", F.when(is_late, F.col("center")).alias("late_center")
        ).count()
    )

    date_window = Window.partitionBy(*keys)
    running_count = F.sum("count").over(date_window.orderBy("delay"))
    total_count = F.sum("count").over(date_window)
    arrival_stats_df = (
        delay_counts_df.groupBy(*keys, "delay")
        .agg(F.sum("count").alias("count"))
        .withColumn("settled", running_count * 100 >= total_count * completeness_pct)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
            F.date_add(
                "biz_date", F.min(F.when(F.col("settled"), F.col("delay")))
            ).alias("settled_on"),
        )
    )
    late_centers_df = delay_counts_df.groupBy(*keys).agg(
        F.count_distinct("late_center").alias("late_centers")
    )
    audit_df = arrival_stats_df.join(late_centers_df, keys)
    return audit_df.select(
        *keys, "row_count", "late_rows", "late_centers", "max_delay_days", "settled_on"
    )


def restated_center_rates(raw: RawFeeds) -> DataFrame:
    """Return the center mart rows added or changed by late-arriving data since publication, with old and new values."""

    def compute_measures(feeds: RawFeeds, version: str) -> DataFrame:
        mart_df = marts.build_center_mart(marts.join_raw_feeds(feeds))
        return mart_df.select(
            *CENTER_DAY_KEYS, F.struct(*_RESTATED_MEASURES).alias(version)
        )

    on_time_feeds = RawFeeds(
        *(df.filter(load_delay_days() <= ON_TIME_DAYS) for df in raw)
    )
    joined_df = join_null_safe(
        compute_measures(raw, "new"),
        compute_measures(on_time_feeds, "old"),
        CENTER_DAY_KEYS,
        "left",
    )
    return joined_df.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        *CENTER_DAY_KEYS,
        F.when(F.col("old").isNull(), "added")
        .otherwise("changed")
        .alias("change_kind"),
        *(
            F.col(version)[measure].alias(f"{version}_{measure}")
            for measure in _RESTATED_MEASURES
            for version in ("old", "new")
        ),
    )


def dedupe_damage(raw_damage: DataFrame) -> DataFrame:
    """Deduplicate reports by waybill, date string and both centers, keeping the earliest loaded and counting `copies`.

    Rows without a waybill can't be identified as duplicates, so they are all kept and bypass the shuffle. Tasks sort
    their rows on both sides of the shuffle, so the result is materialized eagerly, in tasks of bounded size.
    """
    detail_columns = ("province", "severity", "bagged")
    has_waybill = F.col("waybill_no").isNotNull()
    deduplicated_df = (
        raw_damage.filter(has_waybill)
        .groupBy(*REPORT_KEYS)
        .agg(
            F.min(F.struct("loaded_at", *detail_columns)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*REPORT_KEYS, "first.*", "copies")
    )
    missing_waybill_df = raw_damage.filter(~has_waybill).select(
        *REPORT_KEYS, *detail_columns, "loaded_at"
    )
    with bounded_tasks(raw_damage.sparkSession, raw_damage.count()):
        return materialize(
            missing_waybill_df.withColumn("copies", F.lit(1)).unionByName(
                deduplicated_df
            )
        )

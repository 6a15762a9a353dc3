"""Damage rate trends. Windows run over daily totals, so partition size is bounded by the number of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemart.functions.dates import month_start
from ratemart.functions.rates import RATE_BASE, change_pct, rate_per_100k
from ratemart.operators.cleaning import in_known_provinces
from ratemart.operators.marts import center_window, with_damage_rate
from ratemart.operators.totals import LINK_KEYS, feed_totals, sum_by


def center_rate_trends(damage_detail: DataFrame, volume_detail: DataFrame) -> DataFrame:
    """Compute each center's trailing seven-day and month-to-date rates, including undamaged routes' volume."""
    date_window = Window.partitionBy("center").orderBy(F.unix_date("biz_date"))
    mtd_window = Window.partitionBy("center", month_start("biz_date")).orderBy(
        "biz_date"
    )

    def sum_over(window: WindowSpec, suffix: str) -> list[Column]:
        return [
            F.zeroifnull(F.sum(name).over(window)).alias(f"{name}_{suffix}")
            for name in ("damaged", "unloaded")
        ]

    def build_rate_columns(suffix: str) -> list[Column]:
        damaged = F.col(f"damaged_{suffix}")
        unloaded = F.col(f"unloaded_{suffix}")
        return [
            damaged,
            unloaded,
            rate_per_100k(damaged, unloaded).alias(f"rate_{suffix}"),
        ]

    return (
        _daily_totals(damage_detail, volume_detail, "center")
        .select(
            "center",
            "biz_date",
            *sum_over(date_window.rangeBetween(-6, 0), "7d"),
            *sum_over(mtd_window, "mtd"),
        )
        .select(
            "center", "biz_date", *build_rate_columns("7d"), *build_rate_columns("mtd")
        )
    )


def route_calendar_change(
    damage_detail: DataFrame, volume_detail: DataFrame
) -> DataFrame:
    """Build a gap-filled daily series per route, with the rate change from exactly one and seven days earlier.

    Each observed date is exploded to cover the missing dates before the next one, which avoids a calendar join.
    """
    window = Window.partitionBy("center", "route").orderBy("biz_date")
    is_observed = F.col("day") == F.col("biz_date")
    daily_series = (
        _daily_totals(damage_detail, volume_detail, "center", "route")
        .withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead("biz_date").over(window), 1), "biz_date"),
        )
        .withColumn("day", F.explode(F.sequence("biz_date", "until")))
        .select(
            "center",
            "route",
            F.col("day").alias("biz_date"),
            F.when(is_observed, F.col("damaged")).otherwise(0).alias("damaged"),
            F.when(is_observed, F.col("unloaded")).alias("unloaded"),
        )
    )
    rate = F.col("damage_rate")
    return (
        with_damage_rate(daily_series)
        .withColumns(
            {
                "day_before": F.lag(rate, 1).over(window),
                "week_before": F.lag(rate, 7).over(window),
            }
        )
        .withColumn("day_change_pct", change_pct(rate, F.col("day_before")))
        .withColumn("week_change_pct", change_pct(rate, F.col("week_before")))
        .drop("day_before", "week_before")
    )


def worsening_streaks(center_mart: DataFrame, min_streak_length: int = 3) -> DataFrame:
    """Find each center's streaks of consecutive rate increases, with the rates before and after each streak."""
    is_increase = F.coalesce(F.col("change_pct") > 0, F.lit(False))
    window = center_window()
    observations = center_mart.filter(F.col("center").isNotNull()).withColumns(
        {
            "position": F.row_number().over(window),
            "run_no": F.count_if(~is_increase).over(window),
            "previous_rate": F.lag("damage_rate").over(window),
        }
    )
    streaks = (
        observations.filter(is_increase)
        .groupBy("center", "run_no")
        .agg(
            F.min("biz_date").alias("start_date"),
            F.max("biz_date").alias("end_date"),
            F.count("*").alias("rises"),
            F.min_by("previous_rate", "position").alias("rate_before"),
            F.max_by("damage_rate", "position").alias("rate_after"),
        )
        .filter(F.col("rises") >= min_streak_length)
    )
    streak_no = F.row_number().over(Window.partitionBy("center").orderBy("run_no"))
    return streaks.withColumn("run_no", streak_no).withColumnRenamed(
        "run_no", "streak_no"
    )


def rate_spikes(
    route_days: DataFrame,
    lookback_days: int = 28,
    min_history: int = 7,
    min_z: float = 3.0,
) -> DataFrame:
    """Return route-days whose damage count has a Poisson z-score above `min_z`, given the route's recent rate."""
    window = (
        Window.partitionBy(*LINK_KEYS)
        .orderBy(F.unix_date("biz_date"))
        .rangeBetween(-lookback_days, -1)
    )
    expected = (
        F.col("unloaded").cast("double")
        * F.sum("damaged").over(window)
        / F.sum("unloaded").over(window)
    )
    return (
        route_days.withColumns(
            {"history_days": F.count("*").over(window), "expected": expected}
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("damaged") - F.col("expected"), F.sqrt("expected")),
        )
        .filter((F.col("history_days") >= min_history) & (F.col("z_score") > min_z))
    )


def rate_change_attribution(route_days: DataFrame) -> DataFrame:
    """Decompose each center's month-on-month rate change, using only routes active in both months.

    `rate_effect` comes from changes in route rates, and `mix_effect` from volume shifting between routes.
    """
    window = Window.partitionBy(*LINK_KEYS).orderBy("month_start")
    continuing_routes = (
        sum_by(
            route_days.withColumn("month_start", month_start("biz_date")),
            *LINK_KEYS,
            "month_start",
        )
        .withColumn(
            "earlier",
            F.lag(F.struct("month_start", "damaged", "unloaded")).over(window),
        )
        .filter(F.add_months("earlier.month_start", 1) == F.col("month_start"))
    )
    damage_at_earlier_mix = (
        F.col("damaged") / F.col("unloaded") * F.col("earlier.unloaded")
    )
    return (
        continuing_routes.groupBy("center", "month_start")
        .agg(
            F.count("*").alias("route_count"),
            (F.sum("earlier.damaged") / F.sum("earlier.unloaded") * RATE_BASE).alias(
                "previous_rate"
            ),
            (F.sum("damaged") / F.sum("unloaded") * RATE_BASE).alias("current_rate"),
            (
                F.sum(damage_at_earlier_mix) / F.sum("earlier.unloaded") * RATE_BASE
            ).alias("rate_at_earlier_mix"),
        )
        .withColumn(
            "rate_effect", F.col("rate_at_earlier_mix") - F.col("previous_rate")
        )
        .withColumn("mix_effect", F.col("current_rate") - F.col("rate_at_earlier_mix"))
        .drop("rate_at_earlier_mix")
    )


def _daily_totals(
    damage_detail: DataFrame, volume_detail: DataFrame, *keys: str
) -> DataFrame:
    totals = feed_totals(
        in_known_provinces(damage_detail),
        in_known_provinces(volume_detail),
        *keys,
        "biz_date",
    )
    return totals.filter(F.col("center").isNotNull())

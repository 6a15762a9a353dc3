"""Short-term forecasting of daily volume per center."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.operators.totals import PLAUSIBLE_VOLUME_RANGE
from ratemart.session import materialize

MIN_KNOWN_DAYS = 14

# Prior weight of the network-wide weekly seasonality, in equivalent weeks of a center's own data.
_NETWORK_WEEKS = 16


def forecast_center_volume(
    volume_detail: DataFrame,
    cutoff: date,
    horizon_days: int = 7,
    half_life_days: float = 14,
) -> DataFrame:
    """Forecast daily volume from `cutoff` onward using only earlier data, and include `actual` where available.

    The forecast is the center's recent level times a weekday factor. Both use medians over its full history, so
    they are robust to holidays and incomplete exports. For the level, weights decay exponentially with a half-life
    of `half_life_days` observed days. A day without rows is treated as missing rather than zero, and a center
    needs at least `MIN_KNOWN_DAYS` observed days to get a forecast.
    """
    daily_volume = materialize(
        volume_detail.filter(
            F.col("center").isNotNull()
            & F.col("unloaded").between(*PLAUSIBLE_VOLUME_RANGE)
        )
        .groupBy("center", "biz_date")
        .agg(F.sum("unloaded").alias("actual"))
    )
    center_window = Window.partitionBy("center")
    history = (
        daily_volume.filter(F.col("biz_date") < cutoff)
        .withColumn(
            "recency", F.row_number().over(center_window.orderBy(F.desc("biz_date")))
        )
        .withColumns(
            {
                "weekday": F.weekday("biz_date"),
                "typical": F.median("actual").over(center_window),
            }
        )
    )
    factors = _weekday_factors(history)
    weight = F.ceil(F.pow(2, 30 - F.col("recency") / half_life_days))
    recent_level = F.percentile(F.col("actual") / F.col("factor"), 0.5, weight)
    forecast_dates = F.sequence(
        F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon_days - 1))
    )
    return (
        history.join(factors, ["center", "weekday"])
        .groupBy("center")
        .agg(recent_level.alias("level"), F.count("*").alias("known_days"))
        .filter(F.col("known_days") >= MIN_KNOWN_DAYS)
        .withColumn("biz_date", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("biz_date"))
        .join(factors, ["center", "weekday"], "left")
        .join(
            daily_volume.filter(F.col("biz_date") >= cutoff),
            ["center", "biz_date"],
            "left",
        )
        .select(
            "center",
            "biz_date",
            "actual",
            (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
        )
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each center's weekday volume relative to its daily median, shrunk towards the network-wide factors."""
    center_factors = history.groupBy("center", "weekday").agg(
        F.median(F.col("actual") / F.col("typical")).alias("own"),
        F.count("*").alias("weeks"),
    )
    network_factors = F.broadcast(
        center_factors.groupBy("weekday").agg(
            F.exp(F.avg(F.log("own"))).alias("network")
        )
    )
    blended = (F.col("weeks") * F.col("own") + _NETWORK_WEEKS * F.col("network")) / (
        F.col("weeks") + _NETWORK_WEEKS
    )
    return materialize(
        center_factors.join(network_factors, "weekday").select(
            "center", "weekday", blended.alias("factor")
        )
    )

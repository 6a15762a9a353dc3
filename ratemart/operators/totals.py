"""Combined damage and volume totals, aggregated independently so neither feed drops or duplicates the other's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.operators.cleaning import filter_and_parse_dates

# A daily route volume outside these bounds is a data entry or export error.
PLAUSIBLE_VOLUME_RANGE = (1, 10_000_000)

LINK_KEYS = ("center", "dest_center")


def feed_totals(damage: DataFrame, volume: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `damaged`, `volume_rows` and `unloaded` (null if there is no volume) for each key in either feed.

    Equivalent to a null-safe full outer join, but needs only one shuffle of partial aggregates.
    """
    tagged_damage = damage.select(*keys, F.lit(True).alias("is_damage"))
    tagged_volume = volume.select(*keys, F.lit(False).alias("is_damage"), "unloaded")
    return (
        tagged_damage.unionByName(tagged_volume, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if("is_damage").alias("damaged"),
            F.count_if(~F.col("is_damage")).alias("volume_rows"),
            F.sum("unloaded").alias("unloaded"),
        )
    )


def with_dest_center(raw_damage: DataFrame) -> DataFrame:
    """Rename `reporting_center` to match the volume feed, since the center that reports damage is the one that unloads."""
    return raw_damage.withColumnRenamed("reporting_center", "dest_center")


def route_day_totals(raw_feeds: RawFeeds) -> DataFrame:
    """Return `damaged` and `unloaded` for every date and link (center to destination) with a plausible volume.

    Unlike the marts, this includes days without damage, so rates and models built on it are unbiased.
    """
    damage = filter_and_parse_dates(with_dest_center(raw_feeds.damage)).dropna(
        subset=LINK_KEYS
    )
    volume = filter_and_parse_dates(raw_feeds.volume).dropna(subset=LINK_KEYS)
    totals = feed_totals(damage, volume, *LINK_KEYS, "biz_date")
    return totals.filter(F.col("unloaded").between(*PLAUSIBLE_VOLUME_RANGE)).drop(
        "volume_rows"
    )


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `damaged` and `unloaded` per key, or over all rows if no keys are given."""
    return df.groupBy(*keys).agg(
        F.sum("damaged").alias("damaged"), F.sum("unloaded").alias("unloaded")
    )

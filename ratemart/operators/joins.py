"""Null-safe and as-of joins, which Spark's `join` doesn't offer directly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Each join key appears once in the output."""
    right_aliases = {key: f"right_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_as_of(
    probes: DataFrame, events: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add to each probe row the `value` of its key's latest event at or before its `time`, or null if there is none.

    Timestamp ties resolve to the lowest value. Null keys and null timestamps never match, and events with
    a null value are ignored.

    Probes and events are never joined directly. Their distinct timestamps form one timeline per key, which
    is partitioned by day: each day is forward-filled independently and takes its opening value from prior
    days. Even for a hot key, a window partition holds at most one day's timestamps or one row per day.
    """
    combined_df = events.select(key, time, value).unionByName(
        probes.select(key, time, F.lit(True).alias("probed")), allowMissingColumns=True
    )
    timeline = (
        combined_df.dropna(subset=[key, time])
        .groupBy(key, time)
        .agg(F.min(value).alias(value), F.bool_or("probed").alias("probed"))
        .withColumn("day", F.col(time).cast("date"))
    )
    intraday_window = Window.partitionBy(key, "day").orderBy(time)
    filled_df = timeline.withColumn(
        value, F.last(value, ignorenulls=True).over(intraday_window)
    )

    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = (
        filled_df.groupBy(key, "day")
        .agg(
            F.max_by(value, time).alias("closing"), F.bool_or("probed").alias("probed")
        )
        .withColumn(
            "opening", F.last("closing", ignorenulls=True).over(prior_days_window)
        )
        .filter("probed")
        .select(key, "day", "opening")
    )
    as_of_values = (
        filled_df.filter("probed")
        .join(opening_values, [key, "day"], "left")
        .select(key, time, F.coalesce(value, "opening").alias(value))
    )
    return probes.join(as_of_values, [key, time], "left")

"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would need a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.functions.dates import DateRange, month_start
from ratemart.operators.cleaning import filter_and_parse_dates, in_known_provinces

PARCEL_SKETCHES = "parcel_sketches"

# 2**14 HyperLogLog buckets take at most about 8 KiB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def parcel_sketches(raw_damage: DataFrame) -> DataFrame:
    """Count reports and build a HyperLogLog `sketch` of their waybills per province and date."""
    return (
        in_known_provinces(filter_and_parse_dates(raw_damage))
        .groupBy("province", "biz_date")
        .agg(
            F.count("*").alias("damaged"),
            F.hll_sketch_agg("waybill_no", _LOG2_BUCKETS).alias("sketch"),
        )
    )


def distinct_parcels(sketches: DataFrame, dates: DateRange) -> DataFrame:
    """Merge daily sketches over a date range into each province's report count and estimated distinct `parcels`."""
    return (
        sketches.filter(F.col("biz_date").between(dates.start, dates.end))
        .groupBy("province")
        .agg(*_sketch_merge_aggregates())
    )


def trailing_distinct_parcels(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Count reports and estimate distinct parcels over a trailing window for each province and date with reports."""
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("province", F.date_add("biz_date", "age").alias("biz_date"))
        .agg(*_sketch_merge_aggregates(), F.min("age").alias("newest"))
        .filter(F.col("newest") == 0)
        .drop("newest")
    )


def rate_quantiles(route_mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 of route-day rates per month and province (null for all provinces).

    Each estimate is an observed rate from the group, with a relative rank error of at most 1/`accuracy`.
    """
    keys = ["month_start", "province"]
    estimates = F.percentile_approx("damage_rate", list(_QUANTILES.values()), accuracy)
    return (
        route_mart.filter(F.col("damage_rate").isNotNull())
        .withColumn("month_start", month_start("biz_date"))
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.count("*").alias("rate_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def heavy_centers(
    raw_damage: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find centers with at least `min_share` of a product type's reports, using one frequent-items sketch per type.

    Regardless of row order, there are no false negatives, no center below `min_share - tolerance` is returned,
    and `damaged` is within `tolerance * total` of the true count.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("need 0 < tolerance < min_share <= 1")
    cutoff = min_share - tolerance / 2
    # The sketch's error is at most 3.5 / num_counters of the total; this keeps it below half the tolerance.
    num_counters = math.ceil(8 / tolerance)
    top_centers = F.call_function(
        "approx_top_k",
        F.col("center"),
        F.lit(math.ceil(2 / cutoff)),
        F.lit(num_counters),
    )
    return (
        raw_damage.filter(
            F.col("center").isNotNull() & F.col("product_type").isNotNull()
        )
        .groupBy("product_type")
        .agg(top_centers.alias("leaders"), F.count("*").alias("total"))
        .select("product_type", F.inline("leaders").alias("center", "damaged"), "total")
        .filter(F.col("damaged") >= F.col("total") * cutoff)
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("damaged").alias("damaged"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("parcels"),
    ]

"""Aggregate the detail layer into the summary layer: daily counts of damaged and loose parcels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import NOT_BAGGED
from ratemart.functions.rates import share_pct
from ratemart.operators.cleaning import in_known_provinces
from ratemart.operators.columns import union_with_label

CENTER_DAY_KEYS = ("biz_date", "province", "center")
ROUTE_DAY_KEYS = (*CENTER_DAY_KEYS, "route")


def with_loose_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn("loose_pct", share_pct(F.col("loose"), F.col("damaged")))


def route_daily(damage_detail: DataFrame) -> DataFrame:
    """Count damage reports per date and route, with the count and percentage for loose (unbagged) parcels.

    Accepts a batch or streaming DataFrame.
    """
    return _count_damage(damage_detail, *ROUTE_DAY_KEYS)


def center_daily(damage_detail: DataFrame) -> DataFrame:
    """Compute the `route_daily` measures per date and center."""
    return _count_damage(damage_detail, *CENTER_DAY_KEYS)


def roll_up_routes(route_summary: DataFrame) -> DataFrame:
    """Derive `center_daily` from the route summary, avoiding a second scan of the detail when both are needed."""
    counts = route_summary.groupBy(*CENTER_DAY_KEYS).agg(
        F.sum("damaged").alias("damaged"), F.sum("loose").alias("loose")
    )
    return with_loose_pct(counts)


def control_totals(tables: Mapping[str, DataFrame], *measures: str) -> DataFrame:
    """Return one row per table with its `row_count` and the sum of each measure, for reconciling layers.

    For a wide report, the measure's `period_` column is used. A measure missing from a table is null.
    """

    def compute_totals(df: DataFrame) -> DataFrame:
        columns_by_measure = {
            column.removeprefix("period_"): column for column in df.columns
        }
        sums = [
            F.sum(columns_by_measure.get(measure, F.lit(None).cast("bigint"))).alias(
                measure
            )
            for measure in measures
        ]
        return df.agg(F.count("*").alias("row_count"), *sums)

    return union_with_label(
        "table_name", {name: compute_totals(df) for name, df in tables.items()}
    )


def _count_damage(damage_detail: DataFrame, *keys: str) -> DataFrame:
    measures = F.count("*").alias("damaged"), F.count_if(
        F.col("bagged") == NOT_BAGGED
    ).alias("loose")
    return with_loose_pct(
        in_known_provinces(damage_detail).groupBy(*keys).agg(*measures)
    )

"""Incremental maintenance of the route mart from new and late-arriving rows, without a full rebuild.

Each increment is first reduced to partial aggregates of the daily counts and volumes, stored under its
own id. The dates it touches are then recomputed from all stored partial aggregates. Stored values are never
accumulated in place, so applying an increment is idempotent, even after a crash.

A changed rate also alters the `change_pct` of its route's next row, which may fall on a date that the
increment doesn't touch. Between two touched dates, only a route's first row can be affected and only its
last row can affect other rows. These boundary rows are stored for every month, so an increment reads only
the months of the mart that it changes. A failed increment must be retried before the next one is applied.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.functions.dates import month_start
from ratemart.functions.rates import change_pct
from ratemart.operators import marts
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.operators.joins import join_null_safe
from ratemart.operators.summaries import ROUTE_DAY_KEYS, route_daily, with_loose_pct
from ratemart.plans.ingest import finished_loads, read_load
from ratemart.session import materialize
from ratemart.warehouse import DATE_COLUMN, Warehouse, distinct_dates

INCREMENTS_TABLE = "route_increments"
MART_TABLE = "incremental_route_rate"
MONTH_BOUNDARIES_TABLE = "route_month_edges"

_MART_COLUMNS = (*ROUTE_DAY_KEYS, *marts.MART_MEASURES, "copy_no")
_MART_KEY = (*ROUTE_DAY_KEYS, "unloaded", "copy_no")


def apply_increment(
    warehouse: Warehouse, increment_id: int, increment: RawFeeds
) -> list[date]:
    """Update the mart with a batch of raw rows and return the recomputed dates.

    The batch replaces any rows previously applied under this id. Increments may be applied in any order.
    """
    previous_dates = warehouse.stored_dates(INCREMENTS_TABLE, increment_id=increment_id)
    warehouse.overwrite_partitions(
        INCREMENTS_TABLE,
        _partial_aggregates(increment, increment_id, previous_dates),
        [DATE_COLUMN, "increment_id"],
    )
    touched = warehouse.stored_dates(INCREMENTS_TABLE, increment_id=increment_id)
    is_touched = F.col(DATE_COLUMN).isin(touched)

    recomputed_df = marts.with_intraday_previous_rate(
        _merge_partial_aggregates(warehouse.read(INCREMENTS_TABLE).filter(is_touched))
    )
    warehouse.create(
        MART_TABLE, marts.explode_copies(recomputed_df).schema, [DATE_COLUMN]
    )
    existing_df = warehouse.read(MART_TABLE)
    boundaries_df = _segment_boundaries(
        existing_df.filter(_in_months_of(touched) & ~is_touched), touched
    )
    warehouse.create(MONTH_BOUNDARIES_TABLE, boundaries_df.schema, ["month_start"])
    boundaries_df = boundaries_df.unionByName(
        warehouse.read(MONTH_BOUNDARIES_TABLE).filter(
            ~_in_months_of(touched, "month_start")
        )
    )
    timeline_df = materialize(
        marts.with_previous_day_rate(
            recomputed_df.unionByName(boundaries_df, allowMissingColumns=True)
        )
    )

    new_change_pct = change_pct(F.col("damage_rate"), F.col("previous_rate"))
    updates_df = (
        timeline_df.filter(
            ~is_touched & ~new_change_pct.eqNullSafe(F.col("change_pct"))
        )
        .withColumn("change_pct", new_change_pct)
        .select(*_MART_COLUMNS)
    )
    updated_dates = distinct_dates(updates_df)
    unchanged_df = join_null_safe(
        existing_df.filter(F.col(DATE_COLUMN).isin(updated_dates)),
        updates_df.select(*_MART_KEY),
        _MART_KEY,
        "left_anti",
    )
    output_df = (
        marts.explode_copies(timeline_df.filter(is_touched))
        .unionByName(updates_df)
        .unionByName(unchanged_df)
    )
    emptied_dates = (
        set(previous_dates).difference(distinct_dates(timeline_df))
        if previous_dates
        else set()
    )
    warehouse.overwrite_partitions(MART_TABLE, output_df, [DATE_COLUMN])
    warehouse.drop_partitions(MART_TABLE, DATE_COLUMN, emptied_dates)

    changed_dates = sorted(touched + updated_dates)
    new_boundaries_df = _segment_boundaries(
        warehouse.read(MART_TABLE).filter(_in_months_of(changed_dates)), touched=[]
    )
    warehouse.overwrite_partitions(
        MONTH_BOUNDARIES_TABLE, new_boundaries_df, ["month_start"]
    )
    if emptied_dates:
        warehouse.drop_partitions(
            MONTH_BOUNDARIES_TABLE,
            "month_start",
            _month_starts(emptied_dates)
            - _month_starts(warehouse.stored_dates(MART_TABLE)),
        )
    return changed_dates


def apply_new_loads(warehouse: Warehouse) -> list[date]:
    """Apply each file load not yet in the mart as an increment, and return the recomputed dates.

    The latest started load is reapplied in case the previous attempt failed partway through.
    """
    last_started_id = max(_started_increment_ids(warehouse), default=0)
    return _apply_loads(
        warehouse,
        (
            load_id
            for load_id in finished_loads(warehouse)
            if load_id >= last_started_id
        ),
    )


def restate_loads(warehouse: Warehouse, load_ids: Iterable[int]) -> list[date]:
    """Reapply loads whose raw rows changed, skipping those not yet in the mart, and return the recomputed dates."""
    return _apply_loads(
        warehouse, _started_increment_ids(warehouse).intersection(load_ids)
    )


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the incremental mart, which has the same rows and columns as the output of `build_route_mart`."""
    return warehouse.read(MART_TABLE).select(*ROUTE_DAY_KEYS, *marts.MART_MEASURES)


def _started_increment_ids(warehouse: Warehouse) -> set[int]:
    return set(map(int, warehouse.partition_values(INCREMENTS_TABLE, "increment_id")))


def _apply_loads(warehouse: Warehouse, load_ids: Iterable[int]) -> list[date]:
    changed_dates: set[date] = set()
    for load_id in sorted(load_ids):
        changed_dates.update(
            apply_increment(warehouse, load_id, read_load(warehouse, load_id))
        )
    return sorted(changed_dates)


def _partial_aggregates(
    increment: RawFeeds, increment_id: int, previous_dates: list[date]
) -> DataFrame:
    """Aggregate an increment, adding a placeholder row for each date previously stored under its id.

    The placeholder overwrites the old partition and keeps the date visible to a retry if this attempt fails.
    """
    damage_counts_df = route_daily(clean_damage(increment.damage)).drop("loose_pct")
    partials_df = damage_counts_df.unionByName(
        marts.count_distinct_volumes(clean_volume(increment.volume)),
        allowMissingColumns=True,
    )
    if previous_dates:
        placeholders_df = partials_df.sparkSession.range(1).select(
            F.explode(F.lit(previous_dates)).alias(DATE_COLUMN)
        )
        partials_df = partials_df.unionByName(placeholders_df, allowMissingColumns=True)
    return partials_df.withColumn("increment_id", F.lit(increment_id).cast("bigint"))


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    damage_counts_df = (
        partials_df.dropna(subset="damaged")
        .groupBy(*ROUTE_DAY_KEYS)
        .agg(F.sum("damaged").alias("damaged"), F.sum("loose").alias("loose"))
    )
    volume_counts_df = (
        partials_df.dropna(subset="copies")
        .groupBy(*ROUTE_DAY_KEYS, "unloaded")
        .agg(F.sum("copies").alias("copies"))
    )
    return marts.join_volume_counts(with_loose_pct(damage_counts_df), volume_counts_df)


def _month_starts(dates: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}


def _in_months_of(dates: list[date], column: str = DATE_COLUMN) -> Column:
    return month_start(column).isin(sorted(_month_starts(dates)))


def _segment_boundaries(untouched_df: DataFrame, touched: list[date]) -> DataFrame:
    """Return each route's first row per untouched segment of a month, with the segment's last rate as `closing_rate`."""
    sort_keys = (
        "biz_date",
        "province",
        F.col("unloaded").isNull().alias("unknown_volume"),
        "unloaded",
        "copy_no",
    )
    first_row = F.min(
        F.struct(
            *sort_keys, "damaged", "loose", "loose_pct", "damage_rate", "change_pct"
        )
    )
    last_row = F.max(F.struct(*sort_keys, "damage_rate"))
    return (
        untouched_df.groupBy(
            "center",
            "route",
            month_start(DATE_COLUMN).alias("month_start"),
            _segment_id(touched),
        )
        .agg(first_row.alias("first"), last_row["damage_rate"].alias("closing_rate"))
        .select(
            "center",
            "route",
            "first.*",
            "closing_rate",
            F.lit(True).alias("opens_day"),
            "month_start",
        )
        .drop("unknown_volume")
    )


def _segment_id(touched: list[date]) -> Column:
    """Count the runs of consecutive touched dates that start before the row's date."""
    run_starts = [
        day
        for i, day in enumerate(touched)
        if i == 0 or (day - touched[i - 1]).days > 1
    ]
    return (
        F.size(F.filter(F.lit(run_starts), lambda start: start < F.col(DATE_COLUMN)))
        if run_starts
        else F.lit(None)
    )

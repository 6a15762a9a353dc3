"""Append and upsert strategies for volume data, as alternatives to overwriting date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratemart.functions.dates import DateRange, select_dates
from ratemart.operators.cleaning import (
    VOLUME_KEY,
    clean_volume,
    get_latest_volume,
    filter_and_parse_dates,
)
from ratemart.plans.stages import VOLUME_DETAIL
from ratemart.warehouse import DATE_COLUMN, Warehouse

CURRENT_VOLUME_TABLE = "current_volume"


def append_volume_strict(
    warehouse: Warehouse, raw_volume: DataFrame, dates: DateRange | None = None
) -> None:
    """Append rows for `dates` (yesterday by default) to the volume detail, with a null route if a center is missing.

    This is not idempotent: existing rows are not deleted, so appending a date twice duplicates its rows.
    """
    warehouse.append(
        VOLUME_DETAIL,
        clean_volume(raw_volume, dates or select_dates(), strict=True),
        [DATE_COLUMN],
    )


def upsert_volume(warehouse: Warehouse, raw_volume: DataFrame) -> None:
    """Upsert raw volume rows into the `current_volume` table, keeping the latest row per key.

    Conflicts are resolved from row values alone, so loads may be applied in any order or more than once.
    Only the dates present in the input are rewritten.
    """
    updates_df = filter_and_parse_dates(raw_volume).select(
        *VOLUME_KEY, "unloaded", "loaded_at"
    )
    warehouse.merge(
        CURRENT_VOLUME_TABLE,
        updates_df,
        lambda existing_df, incoming_df: get_latest_volume(
            existing_df.unionByName(incoming_df)
        ),
    )

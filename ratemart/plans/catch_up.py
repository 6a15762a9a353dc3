"""Automatically detect and backfill the dates that are out of sync with the raw tables.

The daily run cleans only the previous day, so late-arriving rows need a backfill. Each date's row count and
checksum (the sum of its row hashes) show whether rows have since been inserted, deleted or updated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import DAMAGE, VOLUME, RawFeeds
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.operators.columns import union_with_label
from ratemart.plans.stages import DAMAGE_DETAIL, VOLUME_DETAIL
from ratemart.session import materialize, run_concurrently
from ratemart.warehouse import DATE_COLUMN, Warehouse, distinct_dates


class _DetailSpec(NamedTuple):
    table: str
    raw: DataFrame
    clean: Callable[[DataFrame], DataFrame]


def find_stale_dates(warehouse: Warehouse, raw_feeds: RawFeeds) -> DataFrame:
    """Return each feed's dates whose detail rows differ from the cleaned raw rows, with `stored_rows` and `raw_rows`."""

    def compare_by_date(spec: _DetailSpec) -> DataFrame:
        cleaned_df = spec.clean(spec.raw)
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        row_hash = F.xxhash64(
            *cleaned_df.columns, *map(F.isnull, cleaned_df.columns)
        ).cast("decimal(28,0)")
        hashes_by_side = {
            "raw_rows": cleaned_df.select(DATE_COLUMN, row_hash.alias("digest"))
        }
        if warehouse.exists(spec.table):
            hashes_by_side["stored_rows"] = warehouse.read(spec.table).select(
                DATE_COLUMN, (-row_hash).alias("digest")
            )
        row_counts = [
            F.count_if(F.col("side") == side).alias(side)
            for side in ("stored_rows", "raw_rows")
        ]
        return (
            union_with_label("side", hashes_by_side)
            .groupBy(DATE_COLUMN)
            .agg(*row_counts, F.sum("digest").alias("difference"))
        )

    comparison_df = union_with_label(
        "feed",
        {
            feed: compare_by_date(spec)
            for feed, spec in _detail_specs(raw_feeds).items()
        },
    )
    return comparison_df.filter(
        (F.col("stored_rows") != F.col("raw_rows")) | (F.col("difference") != 0)
    ).drop("difference")


def backfill_stale_dates(warehouse: Warehouse, raw_feeds: RawFeeds) -> DataFrame:
    """Rebuild only the stale dates of both detail tables. Return the pre-backfill result of `find_stale_dates`."""
    stale_df = materialize(find_stale_dates(warehouse, raw_feeds))

    def backfill_feed(feed: str, spec: _DetailSpec) -> None:
        dates = distinct_dates(stale_df.filter(F.col("feed") == feed))
        raw_df = spec.raw.filter(
            F.col(DATE_COLUMN).isin([day.isoformat() for day in dates])
        )
        warehouse.replace_dates(spec.table, spec.clean(raw_df), set(dates))

    run_concurrently(
        warehouse.spark,
        *(
            partial(backfill_feed, feed, spec)
            for feed, spec in _detail_specs(raw_feeds).items()
        ),
    )
    return stale_df


def _detail_specs(raw_feeds: RawFeeds) -> dict[str, _DetailSpec]:
    return {
        DAMAGE.name: _DetailSpec(DAMAGE_DETAIL, raw_feeds.damage, clean_damage),
        VOLUME.name: _DetailSpec(VOLUME_DETAIL, raw_feeds.volume, clean_volume),
    }

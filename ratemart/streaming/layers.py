"""Streaming versions of the detail, summary and rate tables.

Corrections arrive weeks after their business date and must still be counted, so these jobs have no watermark.
To avoid unbounded state, they are also stateless: each micro-batch is merged into the target table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemart.feeds import DAMAGE, NOT_BAGGED, RawFeeds
from ratemart.operators.cleaning import (
    clean_damage,
    clean_volume,
    in_known_provinces,
    latest_volume_agg,
)
from ratemart.operators.columns import LOSSLESS_JSON_OPTIONS
from ratemart.operators.marts import with_damage_rate
from ratemart.operators.summaries import ROUTE_DAY_KEYS, with_loose_pct
from ratemart.streaming.runner import StreamRunner
from ratemart.warehouse import Warehouse

LIVE_DAMAGE_DETAIL = "live_damage_detail"
LIVE_ROUTE_DAILY = "live_route_daily"
LIVE_ROUTE_RATE = "live_route_rate"


def stream_damage_detail(
    runner: StreamRunner, warehouse: Warehouse, raw_damage: DataFrame
) -> StreamingQuery:
    """Clean, deduplicate and append damage reports as they arrive.

    The deduplication key is a SHA-256 `digest` of all feed columns, stored with each report. Spark's streaming
    `dropDuplicates` would keep every report in state indefinitely and shuffle all copies of a report to the
    same task. This approach is stateless and collapses duplicates before the shuffle, which avoids skew.
    """
    # Adding zero normalizes -0.0 to 0.0 so that both weights hash the same.
    hash_cols = [
        (F.col(name) + 0.0).alias(name) if name == "weight_kg" else name
        for name in DAMAGE.columns
    ]
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*hash_cols), LOSSLESS_JSON_OPTIONS), 256)
    )
    reports = clean_damage(
        raw_damage.withColumn("digest", digest), keep=["waybill_no", "digest"]
    )
    return runner.append_new(reports, warehouse, LIVE_DAMAGE_DETAIL, key="digest")


def stream_route_daily(
    runner: StreamRunner, warehouse: Warehouse, raw_damage: DataFrame
) -> StreamingQuery:
    """Incrementally update the daily route summary. Late reports always count toward their business date."""
    reports = in_known_provinces(clean_damage(raw_damage))
    count_cols = {
        "damaged": F.lit(1),
        "loose": F.col("bagged").eqNullSafe(NOT_BAGGED).cast("int"),
    }

    def aggregate(df: DataFrame) -> DataFrame:
        return with_loose_pct(
            df.groupBy(*ROUTE_DAY_KEYS).agg(
                *(F.sum(name).alias(name) for name in count_cols)
            )
        )

    return _stream_totals(
        runner, warehouse, LIVE_ROUTE_DAILY, reports.withColumns(count_cols), aggregate
    )


def stream_route_rate(
    runner: StreamRunner, warehouse: Warehouse, raw_feeds: RawFeeds
) -> StreamingQuery:
    """Incrementally update the damage rate of each route-day with damage, using its latest volume.

    The two streams are unioned and aggregated instead of joined, so arrival order doesn't matter.
    """
    reports = clean_damage(raw_feeds.damage).select(
        *ROUTE_DAY_KEYS, F.lit(1).alias("damaged")
    )
    volumes = clean_volume(raw_feeds.volume, keep=["loaded_at"]).select(
        *ROUTE_DAY_KEYS, "loaded_at", "unloaded"
    )
    combined_df = in_known_provinces(
        reports.unionByName(volumes, allowMissingColumns=True)
    ).dropna(subset="center")

    def aggregate(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*ROUTE_DAY_KEYS).agg(
            F.sum("damaged").alias("damaged"), latest_volume_agg().alias("latest")
        )
        return with_damage_rate(totals.select(*ROUTE_DAY_KEYS, "damaged", "latest.*"))

    return _stream_totals(
        runner, warehouse, LIVE_ROUTE_RATE, combined_df, aggregate, "loaded_at"
    )


def totals_table(view: str) -> str:
    """Return the name of a live summary or rate view's backing table, which is also its stream's checkpoint name."""
    return f"{view}_totals"


def _stream_totals(
    runner: StreamRunner,
    warehouse: Warehouse,
    view: str,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    *excluded_cols: str,
) -> StreamingQuery:
    query = runner.accumulate(
        df, warehouse, totals_table(view), ROUTE_DAY_KEYS, aggregate
    )
    projection = f"* EXCEPT ({', '.join(['batch_id', 'key_bucket', *excluded_cols])})"
    warehouse.create_view(
        view,
        f"SELECT {projection} FROM {warehouse.qualified(totals_table(view))} WHERE damaged > 0",
    )
    return query

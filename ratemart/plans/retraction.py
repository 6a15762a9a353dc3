"""Retract export files that were loaded into the warehouse by mistake."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import DAMAGE, FEEDS, VOLUME, Feed
from ratemart.functions.dates import ALL_DATES, DateRange
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.plans import ingest
from ratemart.plans.incremental import restate_loads
from ratemart.plans.refresh import run_stages
from ratemart.plans.stages import DAMAGE_DETAIL, VOLUME_DETAIL
from ratemart.session import materialize, run_concurrently
from ratemart.warehouse import DATE_COLUMN, Warehouse, distinct_dates

_DETAIL_SPECS = {
    DAMAGE: (DAMAGE_DETAIL, clean_damage),
    VOLUME: (VOLUME_DETAIL, clean_volume),
}


def retract_exports(
    warehouse: Warehouse, files: DataFrame, report_since: date | None = None
) -> None:
    """Delete the rows of `files` (by `file_path`) from every layer, including reports, and exclude them from future loads.

    Only the affected raw partitions and detail dates are rewritten, and no export file is opened. Files that aren't
    currently loaded are ignored. The detail is updated first, while the raw rows still identify the affected dates,
    so an interrupted retraction can be completed by rerunning it. The incremental mart, if any, is also updated.
    """
    file_status_df = ingest.load_report(warehouse, files.select("file_path").distinct())
    loaded_files_df = materialize(
        file_status_df.filter(F.col("status") == "loaded").select("file_path", "feed")
    )
    if not loaded_files_df.isEmpty():
        load_id = ingest.begin_load(warehouse)
        run_concurrently(
            warehouse.spark,
            *(
                partial(_remove_rows, warehouse, feed, loaded_files_df)
                for feed in FEEDS
            ),
        )
        restate_loads(warehouse, ingest.loads_of(warehouse, loaded_files_df))
        ingest.commit_load(
            warehouse, load_id, loaded_files_df.withColumn("status", F.lit("retracted"))
        )
    run_stages(warehouse, None, ALL_DATES, skip=["clean"], report_since=report_since)


def _remove_rows(warehouse: Warehouse, feed: Feed, files: DataFrame) -> None:
    if feed in _DETAIL_SPECS:
        table, clean_fn = _DETAIL_SPECS[feed]
        if dates := distinct_dates(
            clean_fn(
                ingest.read_raw(warehouse, feed).join(files, "file_path", "left_semi")
            )
        ):
            raw_df = ingest.read_raw(warehouse, feed, DateRange(dates[0], dates[-1]))
            remaining_df = raw_df.filter(
                F.col(DATE_COLUMN).isin(*map(date.isoformat, dates))
            ).join(files, "file_path", "left_anti")
            warehouse.replace_dates(table, clean_fn(remaining_df), set(dates))
    warehouse.delete(feed.raw_table, files.select("file_path"), ingest.RAW_PARTITIONS)

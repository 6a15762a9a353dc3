"""File inspection and export queries that run on a folder of Parquet tables.

`export_files` is an archive of the drop folder, with one row per file (`file_path`, `arrived_at`, `content`).
Export queries write to the given folder, or to a new scratch folder, then read the output back and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemart.feeds import COMPLAINTS, DAMAGE, read_complaints, read_damage, read_table
from ratemart.operators.cleaning import clean_damage
from ratemart.operators.columns import flatten
from ratemart.operators.summaries import route_daily
from ratemart.session import materialize, scratch_path
from ratemart.sources import headers, inspection
from ratemart.sources.manifest import files_from_archive
from ratemart.sources.tables import export_feed_csv, scan_feed_csv
from ratemart.sources.workbooks import scan_xlsx, write_xlsx


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived CSV file's column types without sampling."""
    return inspection.infer_csv_types(_read_archived_files(spark, data_dir))


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived file's headers to database-safe names, flagging blank names and collisions."""
    return headers.sanitize_headers(_read_archived_files(spark, data_dir))


def check_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column mismatches between archived exports and their feed schemas."""
    return headers.check_export_columns(_read_archived_files(spark, data_dir))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived exports that duplicate another file under a new name and are therefore double-counted."""
    return inspection.find_duplicate_exports(_read_archived_files(spark, data_dir))


def flatten_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare complaint tickets for a flat sink: replace NaN with null and serialize nested columns as JSON."""
    scalars = ("ticket_id", "payment_ref", "channel", "reply_hours", "rating")
    return flatten(
        read_complaints(spark, data_dir).select(
            *scalars, "tags", "parcel", "attrs", "follow_ups"
        )
    )


def export_damage_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the raw damage feed as CSV that other tools can read without loss."""
    folder = folder or scratch_path(spark, "csv")
    export_feed_csv(read_damage(spark, data_dir), DAMAGE, folder)
    return scan_feed_csv(spark, folder, DAMAGE)


def export_summary_xlsx(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the daily route summary for the regional offices, with one workbook per province."""
    folder = folder or scratch_path(spark, "workbooks")
    summary = materialize(route_daily(clean_damage(read_damage(spark, data_dir))))
    write_xlsx(summary, folder, split_by="province")
    return scan_xlsx(spark, folder, summary.schema)


def _read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files_from_archive(read_table(spark, data_dir, "export_files"))

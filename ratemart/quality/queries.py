"""Data quality audits that run on a directory of raw Parquet feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratemart.feeds import read_damage, read_feeds, read_volume
from ratemart.operators.cleaning import clean_feeds, clean_volume
from ratemart.quality import centers, completeness, distortion, validation
from ratemart.warehouse import Warehouse


def parse_biz_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the business date strings in both feeds and flag those that daily cleaning would miss."""
    return validation.profile_date_formats(read_feeds(spark, data_dir))


def validate_feeds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw rows that the reports would drop or could not compute a rate for, recording the reason."""
    return validation.validate_feeds(
        warehouse or Warehouse.scratch(spark), read_feeds(spark, data_dir)
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, missing-value markers, padding and distinct values in every string column of both feeds."""
    return validation.profile_feeds(read_feeds(spark, data_dir))


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the damage and volume feeds by day and province."""
    return completeness.reconcile_feeds(*clean_feeds(read_feeds(spark, data_dir)))


def volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a center sent no volume, and count the damage reports left without a rate."""
    return completeness.volume_gaps(*clean_feeds(read_feeds(spark, data_dir)))


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates need a backfill and when each became nearly complete."""
    return completeness.late_rows_audit(read_feeds(spark, data_dir))


def restated_center_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published center metrics that changed because of late-arriving rows."""
    return completeness.restated_center_rates(read_feeds(spark, data_dir))


def dedupe_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate damage reports that were entered twice or reloaded."""
    return completeness.dedupe_damage(read_damage(spark, data_dir))


def reloaded_center_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (center, date) pairs whose damage export was reloaded."""
    return distortion.reloaded_center_days(read_damage(spark, data_dir))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily volumes that are outliers for their route."""
    return distortion.volume_outliers(read_volume(spark, data_dir))


def corrected_center_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each center's published period rate with the rate corrected for known data quality issues."""
    return distortion.corrected_center_rates(read_feeds(spark, data_dir))


def center_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of names and provinces for each center code."""
    return centers.center_history(clean_volume(read_volume(spark, data_dir)))


def route_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route keys that map to more than one pair of centers."""
    return centers.route_key_collisions(read_feeds(spark, data_dir))


def unify_center_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling variant and former name of a center to one canonical name."""
    return centers.unify_center_names(read_feeds(spark, data_dir))

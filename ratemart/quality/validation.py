"""Profiling and row-level validation of the raw feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import (
    DAMAGE,
    MISSING_MARKER,
    OTHER_PROVINCE,
    VOLUME,
    Feed,
    RawFeeds,
)
from ratemart.functions.dates import is_canonical_date, parse_biz_date
from ratemart.operators.columns import union_with_label
from ratemart.session import run_concurrently
from ratemart.warehouse import Warehouse

ACCEPTED = "ok"

_PADDING_CHARS = (" ", "\N{IDEOGRAPHIC SPACE}")


def apply_to_feeds(
    raw: RawFeeds, transform: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply `transform` to each feed and union the results, adding a leading `feed` column."""
    return union_with_label(
        "feed",
        {
            DAMAGE.name: transform(raw.damage, DAMAGE),
            VOLUME.name: transform(raw.volume, VOLUME),
        },
    )


def profile_date_formats(raw: RawFeeds) -> DataFrame:
    """Return each distinct business date string with its row count, parsed date and whether cleaning accepts it."""
    date_text = F.col("date_text")
    counts = apply_to_feeds(
        raw, lambda df, _: df.groupBy(F.col("biz_date").alias("date_text")).count()
    )
    return counts.select(
        "feed",
        date_text,
        parse_biz_date(date_text).alias("parsed_date"),
        is_canonical_date(date_text).alias("is_canonical"),
        F.col("count").alias("row_count"),
    )


def validation_status(feed: Feed) -> Column:
    """Return the first reason the reports would drop a raw row or could not compute its rate, or `ok`."""

    def is_blank(column: str) -> Column:
        return F.coalesce(column, F.lit("")) == ""

    reason = (
        F.when(~is_canonical_date(F.col("biz_date")), "bad_date")
        .when(F.col("province").isNull(), "no_province")
        .when(F.col("province") == OTHER_PROVINCE, "other_province")
        .when(is_blank("center"), "no_center")
        .when(
            is_blank("dest_center" if feed is VOLUME else "reporting_center"),
            "no_far_center",
        )
    )
    if feed is VOLUME:
        reason = reason.when(F.zeroifnull("unloaded") <= 0, "bad_unloaded")
    return reason.otherwise(ACCEPTED)


def validate_feeds(warehouse: Warehouse, raw: RawFeeds) -> DataFrame:
    """Split each feed into `accepted_<feed>` and `quarantined_<feed>` tables. Quarantined rows keep their `verdict`.

    Returns counts of the stored rows by feed, load date and verdict. The counts cover every raw row.
    """

    def validate_feed(df: DataFrame, feed: Feed) -> DataFrame:
        accepted_table = f"accepted_{feed.name}"
        quarantine_table = f"quarantined_{feed.name}"
        validated = df.withColumn("verdict", validation_status(feed))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_table(
                accepted_table,
                validated.filter(F.col("verdict") == ACCEPTED).drop("verdict"),
            ),
            lambda: warehouse.replace_table(
                quarantine_table, validated.filter(F.col("verdict") != ACCEPTED)
            ),
        )
        stored = (
            warehouse.read(accepted_table)
            .withColumn("verdict", F.lit(ACCEPTED))
            .union(warehouse.read(quarantine_table))
        )
        load_date = F.col("loaded_at").cast("date").alias("load_date")
        return stored.groupBy(load_date, "verdict").agg(F.count("*").alias("row_count"))

    return apply_to_feeds(raw, validate_feed)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the null, empty, `NaN`, padded and distinct value counts and the maximum length of each string column.

    A single scan counts rows by column and value; all metrics are then derived from those frequencies.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    frequencies = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_columns = df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)).alias("column_name")
    )
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    is_padded = F.substring(value, 1, 1).isin(*_PADDING_CHARS) | F.substring(
        value, -1, 1
    ).isin(*_PADDING_CHARS)
    return (
        frequencies.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(value == MISSING_MARKER).alias("nan_count"),
            count_where(is_padded).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def profile_feeds(raw: RawFeeds) -> DataFrame:
    return apply_to_feeds(raw, lambda df, _: profile_text_columns(df))

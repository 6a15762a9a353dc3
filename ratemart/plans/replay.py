"""Rebuild the detail tables from the refresh request log to find the late-arriving rows they missed.

Each request fully overwrites its dates, so only the latest request per date matters. The log is therefore
replayed with one join and one write per table, regardless of the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.functions.dates import ALL_DATES
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.plans.stages import DAMAGE_DETAIL, VOLUME_DETAIL
from ratemart.session import materialize
from ratemart.warehouse import Warehouse


def latest_request_per_date(requests_df: DataFrame) -> DataFrame:
    """Return the request count and latest request for each selected date, using the same rules as `select_dates`."""
    default_date = F.date_sub(
        F.col("requested_at").cast("date"), F.coalesce("days_back", F.lit(1))
    )
    first_date = F.coalesce("start_date", default_date)
    last_date = F.when(F.col("start_date").isNull(), default_date).otherwise(
        F.coalesce("end_date", "start_date")
    )
    latest_request = F.max(F.struct("requested_at", "request_id"))
    return (
        requests_df.filter(first_date <= last_date)
        .withColumn("biz_date", F.explode(F.sequence(first_date, last_date)))
        .groupBy("biz_date")
        .agg(
            F.count("*").alias("times_selected"),
            latest_request["request_id"].alias("last_request_id"),
            latest_request["requested_at"].alias("cleaned_at"),
        )
    )


def replay_refresh_requests(
    warehouse: Warehouse, raw: RawFeeds, requests_df: DataFrame
) -> DataFrame:
    """Rebuild both detail tables as if the requests had been applied in order to empty tables.

    Returns `damage_rows` and `volume_rows` for each selected date, plus `missed_rows`, the number of rows
    in both feeds that were loaded after the date's latest request.
    """
    latest_requests_df = materialize(latest_request_per_date(requests_df))
    is_on_time = F.col("loaded_at") <= F.col("cleaned_at")

    def replay_table(table: str, detail_df: DataFrame) -> DataFrame:
        joined_df = detail_df.join(
            latest_requests_df.select("biz_date", "cleaned_at"), "biz_date"
        )
        warehouse.replace_dates(
            table,
            joined_df.filter(is_on_time).drop("loaded_at", "cleaned_at"),
            ALL_DATES,
        )
        stored_df = warehouse.read(table).select("biz_date", F.lit(table).alias("fate"))
        return stored_df.union(
            joined_df.filter(~is_on_time).select("biz_date", F.lit("missed"))
        )

    damage_df = replay_table(
        DAMAGE_DETAIL, clean_damage(raw.damage, keep=["loaded_at"])
    )
    volume_df = replay_table(
        VOLUME_DETAIL, clean_volume(raw.volume, keep=["loaded_at"])
    )
    outcome_by_column = {
        "damage_rows": DAMAGE_DETAIL,
        "volume_rows": VOLUME_DETAIL,
        "missed_rows": "missed",
    }
    counts_df = (
        damage_df.union(volume_df)
        .groupBy("biz_date")
        .agg(
            *(
                F.count_if(F.col("fate") == outcome).alias(column)
                for column, outcome in outcome_by_column.items()
            )
        )
    )
    return (
        latest_requests_df.drop("cleaned_at")
        .join(counts_df, "biz_date", "left")
        .fillna(0, list(outcome_by_column))
    )

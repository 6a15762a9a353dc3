"""Event-time monitors: sliding windows per receiving center and damage bursts per route.

Only on-time reports, loaded within 72 hours of `reported_at`, are counted. If the stream arrives in
`loaded_at` order, on-time reports are at most 72 hours out of order in event time, so a watermark
with that delay bounds the state without dropping any of them.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemart.feeds import NOT_BAGGED, SEVERE
from ratemart.functions.dates import ntz_to_utc_timestamp, utc_timestamp_to_ntz
from ratemart.functions.text import route_key
from ratemart.streaming.runner import StreamRunner
from ratemart.warehouse import Warehouse

CENTER_WINDOWS = "center_windows"
LATE_REPORTS = "straggling_reports"
CLOSED_BURSTS = "closed_bursts"

MAX_DELAY_HOURS = 72
BURST_GAP = "30 minutes"
MIN_BURST_REPORTS = 5

# Allow an extra hour for loads that reach the stream out of order.
_WATERMARK_DELAY = f"{MAX_DELAY_HOURS + 1} hours"
# Merge session windows locally before the shuffle to reduce the load on the task that holds a hot route's state.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def is_on_time() -> Column:
    """Return whether a report was loaded 0 to 72 hours after `reported_at`; false if either timestamp is null."""
    deadline = F.col("reported_at") + F.expr(f"INTERVAL {MAX_DELAY_HOURS} HOURS")
    return F.coalesce(
        F.col("loaded_at").between(F.col("reported_at"), deadline), F.lit(False)
    )


def stream_center_windows(
    runner: StreamRunner, warehouse: Warehouse, raw_damage: DataFrame
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count total and severe damage reports per reporting center in two-hour windows that slide every hour.

    Counts are upserted while their window is still open. Reports that fail `is_on_time` are appended unchanged
    to a separate table. Returns both queries.
    """
    counts = (
        _on_time_reports(raw_damage)
        .groupBy("reporting_center", F.window("report_time", "2 hours", "1 hour"))
        .agg(
            F.count("*").alias("damaged"),
            F.count_if(F.col("severity") == SEVERE).alias("severe"),
        )
        .select(
            "reporting_center",
            utc_timestamp_to_ntz(F.col("window.start")).alias("window_start"),
            "damaged",
            "severe",
        )
        .withColumn("window_date", F.col("window_start").cast("date"))
    )
    return (
        runner.upsert(
            counts,
            warehouse,
            CENTER_WINDOWS,
            ["reporting_center", "window_start"],
            "window_date",
        ),
        runner.append(raw_damage.filter(~is_on_time()), warehouse, LATE_REPORTS),
    )


def stream_damage_bursts(
    runner: StreamRunner, warehouse: Warehouse, raw_damage: DataFrame
) -> StreamingQuery:
    """Append each burst once the watermark closes its session window.

    A burst is five or more reports on one route with no gap of more than 30 minutes between them.
    """
    sessions = (
        _on_time_reports(raw_damage)
        .withColumn("route", route_key("center", "reporting_center"))
        .groupBy("route", F.session_window("report_time", BURST_GAP))
        .agg(
            F.min("reported_at").alias("first_report"),
            F.max("reported_at").alias("last_report"),
            F.count("*").alias("damaged"),
            F.sum(F.col("bagged").eqNullSafe(NOT_BAGGED).cast("int")).alias("loose"),
        )
    )
    bursts = sessions.filter(F.col("damaged") >= MIN_BURST_REPORTS).drop(
        "session_window"
    )
    return runner.append(
        bursts, warehouse, CLOSED_BURSTS, settings=_LOCAL_SESSION_MERGE_SETTINGS
    )


def read_damage_bursts(runner: StreamRunner, warehouse: Warehouse) -> DataFrame:
    """Return closed bursts from the output table together with open bursts from the state store.

    Call this between stream runs, when the table and the state store reflect the same micro-batch.
    """
    closed_bursts = warehouse.read(CLOSED_BURSTS)
    try:
        state = warehouse.spark.read.format("statestore").load(
            runner.checkpoint(CLOSED_BURSTS)
        )
    except PySparkException as error:
        if error.getCondition() == "STDS_COMMITTED_BATCH_UNAVAILABLE":
            return closed_bursts
        raise
    # State rows contain the grouping keys followed by the aggregates, in the order the query declares them.
    open_sessions = (
        state.select("value.*").drop("session_window").toDF(*closed_bursts.columns)
    )
    return closed_bursts.union(
        open_sessions.filter(F.col("damaged") >= MIN_BURST_REPORTS)
    )


def _on_time_reports(raw_damage: DataFrame) -> DataFrame:
    on_time_df = raw_damage.filter(is_on_time()).withColumn(
        "report_time", ntz_to_utc_timestamp(F.col("reported_at"))
    )
    return on_time_df.withWatermark("report_time", _WATERMARK_DELAY)

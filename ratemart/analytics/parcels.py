"""Parcel-level analysis: repeated damage, complaint attribution and sampling for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.functions.text import route_key
from ratemart.operators.cleaning import (
    clean_damage,
    filter_date_range,
    in_known_provinces,
)
from ratemart.operators.joins import join_as_of, join_null_safe
from ratemart.session import bounded_tasks, materialize

_LEG_SEPARATOR = " > "


def repeat_damage_trails(raw_damage: DataFrame) -> DataFrame:
    """Return parcels reported damaged on two or more legs, with their routes in date order.

    Legs are counted first to avoid building strings for the many single-leg parcels. Each trail is then aggregated
    in two stages, per day and per waybill, which distributes a heavily skewed waybill across its dates.
    """
    reports = clean_damage(
        raw_damage.filter(F.col("waybill_no").isNotNull()), keep=["waybill_no"]
    )
    legs = reports.select("waybill_no", "biz_date", "route").distinct()
    multi_leg_waybills = legs.groupBy("waybill_no").count().filter(F.col("count") > 1)
    routes = F.sort_array(F.collect_set("route"))
    days = F.col("days")
    day = F.struct(
        "biz_date",
        routes[0].alias("first_route"),
        F.array_join(routes, _LEG_SEPARATOR).alias("trail"),
    )
    return (
        legs.join(multi_leg_waybills, "waybill_no", "left_semi")
        .groupBy("waybill_no", "biz_date")
        .agg(F.size(routes).alias("legs"), day.alias("day"))
        .groupBy("waybill_no")
        .agg(
            F.sum("legs").alias("legs"),
            F.sort_array(F.collect_list("day")).alias("days"),
        )
        .select(
            "waybill_no",
            "legs",
            days[0]["biz_date"].alias("first_date"),
            F.element_at(days, -1)["biz_date"].alias("last_date"),
            days[0]["first_route"].alias("first_route"),
            F.array_join(days["trail"], _LEG_SEPARATOR).alias("trail"),
        )
    )


def complaints_by_route(raw_complaints: DataFrame, raw_damage: DataFrame) -> DataFrame:
    """Aggregate tickets and claims by the route of the parcel's latest damage report as of the ticket's opening.

    Unmatched tickets are grouped under a null route.
    """
    tickets = raw_complaints.select(
        "ticket_id",
        "waybill_no",
        F.col("opened_at").alias("at"),
        "upheld",
        "claim_amount",
    ).distinct()
    reports = raw_damage.select(
        "waybill_no",
        F.col("reported_at").alias("at"),
        route_key("center", "reporting_center").alias("route"),
    )
    # AQE can split a skewed waybill's partition in this join only if the other side isn't a pending aggregation.
    waybills = materialize(raw_complaints.select("waybill_no").distinct())
    reports_with_complaints = reports.join(waybills, "waybill_no", "left_semi")
    return (
        join_as_of(
            tickets, reports_with_complaints, key="waybill_no", time="at", value="route"
        )
        .groupBy("route")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if("upheld").alias("upheld_tickets"),
            F.sum(F.zeroifnull("claim_amount")).alias("claim_total"),
        )
    )


def audit_sample(
    raw_damage: DataFrame, per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of damaged parcels, stratified by province and severity.

    Selecting the lowest seeded hashes makes the sample independent of row order and lets each task emit only its
    lowest `per_stratum` candidates for each stratum. Tasks hold their distinct parcels in memory, so the candidates
    are materialized eagerly with bounded task sizes.
    """
    stratum_keys = ["province", "severity"]
    parcels = (
        in_known_provinces(filter_date_range(raw_damage))
        .filter(F.col("waybill_no").isNotNull())
        .select(*stratum_keys, "waybill_no")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *stratum_keys, "waybill_no")

    def sample_strata(df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*stratum_keys, *extra_keys).orderBy(
                sample_hash, "waybill_no"
            )
        )
        return df.withColumn("pick_no", rank).filter(F.col("pick_no") <= per_stratum)

    task_samples = sample_strata(
        parcels.withColumn("task", F.spark_partition_id()), "task"
    ).drop("task", "pick_no")
    stratum_sizes = parcels.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    with bounded_tasks(raw_damage.sparkSession, raw_damage.count()):
        candidates = materialize(
            join_null_safe(task_samples, stratum_sizes, stratum_keys)
        )
    return sample_strata(candidates).select(
        *stratum_keys, "pick_no", "waybill_no", "stratum_size"
    )

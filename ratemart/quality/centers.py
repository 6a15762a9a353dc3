"""Center identity checks: renames, relocations, misspellings and route key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.feeds import RawFeeds
from ratemart.functions.text import route_key
from ratemart.operators.graph import connected_components
from ratemart.operators.totals import LINK_KEYS, with_dest_center, feed_totals
from ratemart.session import materialize


def center_history(volume_detail: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each center code's name and province, using each day's most frequent pair.

    A period is valid from its first date until the next period starts, so it also spans days without rows.
    """
    sort_key = F.struct(
        (-F.col("count")).alias("most_rows"),
        F.struct("center", "province").alias("identity"),
    )
    daily_identity_df = (
        volume_detail.dropna(subset=["center_code", "center", "province"])
        .groupBy("center_code", "biz_date", "center", "province")
        .count()
        .groupBy("center_code", "biz_date")
        .agg(F.min(sort_key)["identity"].alias("identity"))
    )
    center_window = Window.partitionBy("center_code").orderBy("biz_date")
    period_starts_df = daily_identity_df.withColumns(
        {
            "day_no": F.row_number().over(center_window),
            "after_last_day": F.count("*").over(Window.partitionBy("center_code")) + 1,
            "previous": F.lag("identity").over(center_window),
        }
    ).filter(~F.col("identity").eqNullSafe(F.col("previous")))
    return period_starts_df.select(
        "center_code",
        "identity.center",
        "identity.province",
        F.col("biz_date").alias("valid_from"),
        F.lead("biz_date").over(center_window).alias("valid_to"),
        (
            F.coalesce(F.lead("day_no").over(center_window), "after_last_day")
            - F.col("day_no")
        ).alias("days_seen"),
    )


def route_key_collisions(raw: RawFeeds) -> DataFrame:
    """Find center pairs that share a route key with another pair, such as `A-B` to `C` and `A` to `B-C`.

    A key can only be split at its hyphens, so the number of pairs per key is always small.
    """
    center_pairs_df = feed_totals(
        with_dest_center(raw.damage), raw.volume, *LINK_KEYS
    ).withColumn("route", route_key(*LINK_KEYS))
    return center_pairs_df.select(
        "route",
        "center",
        F.col("dest_center").alias("far_center"),
        F.count("*").over(Window.partitionBy("route")).alias("pair_count"),
        F.col("damaged").alias("damage_rows"),
        "volume_rows",
    ).filter(F.col("pair_count") > 1)


def unify_center_names(raw: RawFeeds) -> DataFrame:
    """Map each center name to a canonical name: the most frequent among those connected by shared center codes.

    Each name gets an edge to just one representative name per code, which yields the same connected
    components as linking all of a code's names pairwise.
    """
    columns = ("center", "center_code")
    occurrences_df = raw.damage.select(*columns).union(raw.volume.select(*columns))
    name_counts_df = materialize(
        occurrences_df.filter(F.col("center") != "").groupBy(*columns).count()
    )

    with_code_df = name_counts_df.filter(F.col("center_code") != "")
    representatives_df = with_code_df.groupBy("center_code").agg(
        F.min("center").alias("dst")
    )
    edges_df = with_code_df.join(representatives_df, "center_code").select(
        F.col("center").alias("src"), "dst"
    )
    components_df = connected_components(
        edges_df.filter(F.col("src") != F.col("dst"))
    ).withColumnRenamed("node", "center")

    names_df = materialize(
        name_counts_df.groupBy("center")
        .agg(F.sum("count").alias("row_count"))
        .join(components_df, "center", "left")
        .withColumn("component", F.coalesce("component", "center"))
    )
    most_frequent_name = F.min(
        F.struct((-F.col("row_count")).alias("most_rows"), "center")
    )["center"]
    canonical_names_df = names_df.groupBy("component").agg(
        most_frequent_name.alias("standard_name"), F.count("*").alias("name_count")
    )
    return names_df.join(canonical_names_df, "component").select(
        "center", "standard_name", "name_count", "row_count"
    )

"""Global sorting and ranking without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemart.operators.joins import join_null_safe
from ratemart.session import materialize


def with_preceding_sums(
    df: DataFrame, order_by: Sequence[Column], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by `order_by`, for each named integer expression in `sum_exprs`.

    `order_by` must not have ties. Rows are range-partitioned and each partition is summed independently.
    Only one subtotal per partition is collected to the driver to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("range_no").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    subtotals = {row.range_no: row for row in subtotals_df.collect()}
    preceding_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_prefix_sum(name: str, expr: Column) -> Column:
        partition_sums = [
            subtotals[i][name] if i in subtotals else 0
            for i in range(max(subtotals, default=0))
        ]
        offsets = F.lit(list(accumulate(partition_sums, initial=0))).cast(
            "array<bigint>"
        )
        return offsets[F.col("range_no")] + F.zeroifnull(
            F.sum(expr).over(preceding_window)
        )

    return partitioned_df.withColumns(
        {name: build_prefix_sum(name, expr) for name, expr in sum_exprs.items()}
    ).drop("range_no")


def sort_with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Sort by `order_by`, which may only reference `keys`, and prepend a `sort_rank` that tied rows share.

    Ranks are computed once per distinct key. The final sort breaks ties by row hash, so a large group
    of tied rows is spread over many tasks.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("tied"))
    ranks = with_preceding_sums(key_counts, order_by, {"earlier": F.col("tied")})
    ranked_df = join_null_safe(
        df, ranks.select(*keys, (F.col("earlier") + 1).alias("sort_rank")), keys
    )
    return ranked_df.orderBy("sort_rank", F.xxhash64(*df.columns)).select(
        "sort_rank", *df.columns
    )


def sort_by_damage(summary: DataFrame) -> DataFrame:
    """Sort and rank a daily summary by date ascending, then damage count descending."""
    return sort_with_rank(
        summary, ["biz_date", "damaged"], [F.asc("biz_date"), F.desc("damaged")]
    )


def sort_by_rate(mart: DataFrame) -> DataFrame:
    """Sort and rank a mart by date descending, then damage rate descending with nulls first."""
    return sort_with_rank(
        mart,
        ["biz_date", "damage_rate"],
        [F.desc("biz_date"), F.desc_nulls_first("damage_rate")],
    )


def top_rates_daily(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's `top_n` mart rows by damage rate, including ties, with their `rate_rank`.

    Only distinct rates are ranked, and each task emits only its local `top_n` per date.
    """
    rank_window = Window.partitionBy("biz_date").orderBy(F.desc("damage_rate"))
    ranks = (
        mart.filter(F.col("damage_rate").isNotNull())
        .groupBy("biz_date", "damage_rate")
        .agg(F.count("*").alias("tied"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("rate_rank", F.sum("tied").over(rank_window) - F.col("tied") + 1)
        .filter(F.col("rate_rank") <= top_n)
        .select("biz_date", "damage_rate", F.col("rate_rank").cast("int"))
    )
    return mart.join(materialize(ranks), ["biz_date", "damage_rate"])

"""Compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from ratemart.analytics import parcels, queries, sketches
from ratemart.feeds import read_damage
from ratemart.functions.dates import DateRange
from ratemart.functions.sql import REPORTED_DAMAGE_SQL
from ratemart.plans.sql import ROUTE_RATE_SQL
from tests.helpers import (
    assert_same_rows,
    damage_frame,
    damage_row,
    parse_date,
    run_sql,
    to_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql, folder):
    """Run the query and return the last column's values, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in to_tuples(run_sql(sql, folder)):
        groups[tuple(key)].append(value)
    return groups


def test_trailing_distinct_parcels(spark, folder):
    daily_waybills = query_grouped_values(
        f"SELECT province, biz_date, waybill_no FROM ({REPORTED_DAMAGE_SQL})", folder
    )
    estimates = to_tuples(queries.approx_distinct_parcels(spark, folder))
    assert sorted(row[:2] for row in estimates) == sorted(daily_waybills)
    for province, end_date, damaged, estimate in estimates:
        window_waybills = [
            waybills
            for (row_province, biz_date), waybills in daily_waybills.items()
            if row_province == province and 0 <= (end_date - biz_date).days < 28
        ]
        exact_count = len(set().union(*window_waybills) - {None})
        assert damaged == sum(map(len, window_waybills))
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_daily_sketches_merge_over_date_range(spark):
    reports = [
        damage_row(biz_date=f"2024-03-0{day}", waybill_no=day // 2)
        for day in range(1, 8)
    ]
    reports.append(damage_row(biz_date="2024-03-02", province="West"))
    sketches_df = sketches.parcel_sketches(damage_frame(spark, reports))
    estimates_df = sketches.distinct_parcels(
        sketches_df, DateRange(parse_date("2024-03-02"), parse_date("2024-03-05"))
    )
    assert_same_rows(estimates_df, [("East", 4, 2), ("West", 1, 0)])


def test_rate_quantiles(spark, folder):
    rates = query_grouped_values(
        f"""SELECT date_trunc('month', biz_date)::DATE, unnest([province, NULL]), damage_rate
        FROM ({ROUTE_RATE_SQL}) WHERE damage_rate IS NOT NULL ORDER BY damage_rate""",
        folder,
    )
    estimates = to_tuples(queries.approx_rate_quantiles(spark, folder))
    assert Counter(row[:2] for row in estimates) == Counter(rates.keys())
    for month, province, count, *quantiles in estimates:
        values = rates[month, province]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitter_centers(spark, folder):
    centers_by_product = query_grouped_values(
        "SELECT product_type, center FROM raw_damage WHERE product_type || center IS NOT NULL",
        folder,
    )
    heavy_hitters = {
        (product_type, center): counts
        for product_type, center, *counts in to_tuples(
            queries.approx_heavy_centers(spark, folder)
        )
    }
    for (product_type,), centers in centers_by_product.items():
        for center, count in Counter(centers).items():
            if (product_type, center) in heavy_hitters:
                estimate, total = heavy_hitters.pop((product_type, center))
                assert (
                    total == len(centers)
                    and count >= 0.015 * total
                    and abs(estimate - count) <= 0.005 * total
                )
            else:
                assert count < 0.02 * len(centers)
    assert not heavy_hitters


@pytest.mark.parametrize("position", ["id", "199999 - id", "id * 7919 % 200000"])
def test_heavy_hitter_centers_when_cardinality_exceeds_sketch_capacity(spark, position):
    row_index = F.expr(position)
    center = (
        F.when(row_index < 4_000, "two percent")
        .when(row_index < 6_999, "too light")
        .otherwise(row_index.cast("string"))
    )
    reports_df = spark.range(200_000, numPartitions=7).select(
        center.alias("center"), F.lit("x").alias("product_type")
    )
    ((_, name, estimate, _),) = to_tuples(sketches.heavy_centers(reports_df))
    assert name == "two percent" and abs(estimate - 4_000) <= 1_000


def test_audit_sample_draws_from_every_stratum(spark, folder):
    strata = query_grouped_values(
        f"SELECT DISTINCT province, severity, waybill_no FROM ({REPORTED_DAMAGE_SQL}) WHERE waybill_no IS NOT NULL",
        folder,
    )
    sampled_rows = to_tuples(queries.audit_sample(spark, folder))
    assert_same_rows(
        [
            (province, severity, rank, stratum_size)
            for province, severity, rank, _, stratum_size in sampled_rows
        ],
        [
            (*key, i + 1, len(waybills))
            for key, waybills in strata.items()
            for i in range(min(20, len(waybills)))
        ],
    )
    assert len(
        {(*row[:2], row[3]) for row in sampled_rows if row[3] in strata[row[:2]]}
    ) == len(sampled_rows)

    below_median = [
        row[3] < median(strata[row[:2]]) for row in sampled_rows if row[4] > 20
    ]
    assert (
        len(below_median) < 400 or 0.38 <= sum(below_median) / len(below_median) <= 0.62
    )


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, sample_dir
):
    reports_df = read_damage(spark, sample_dir)
    sample_df = parcels.audit_sample(reports_df)
    assert_same_rows(
        parcels.audit_sample(
            reports_df.union(reports_df.filter("bagged = '否'")).repartition(5)
        ),
        sample_df,
    )
    assert not parcels.audit_sample(reports_df, seed=1).exceptAll(sample_df).isEmpty()

"""Performance tests for partition pruning, predicate pushdown, shuffle counts and data skew."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratemart.analytics.parcels import audit_sample
from ratemart.feeds import RawFeeds, read_damage, read_feeds
from ratemart.functions.dates import ALL_DATES, select_dates
from ratemart.operators import marts
from ratemart.operators.cleaning import clean_damage
from ratemart.operators.ranking import sort_by_rate
from ratemart.operators.summaries import route_daily
from ratemart.plans import stages
from ratemart.session import materialize, session_settings
from tests.export_builders import drop
from tests.helpers import parse_date

ONE_DAY = select_dates(parse_date("2024-03-01"))
HOT_KEY_ROW_COUNT = 40_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def create_skewed_feeds(spark, unloaded_expr):
    """Create synthetic feeds with a single route and date, materialized to hide the skew from the optimizer."""
    df = spark.range(HOT_KEY_ROW_COUNT, numPartitions=8).selectExpr(
        "'2024-03-01' AS biz_date",
        "'East' AS province",
        "'001' AS center_code",
        "'A' AS center",
        "id",
    )
    attributes = dict.fromkeys(
        ["severity", "bagged", "product_type", "repacked"], F.col("id").cast("string")
    )
    return RawFeeds(
        materialize(df.withColumns({"reporting_center": F.lit("X"), **attributes})),
        materialize(
            df.withColumns(
                {"dest_center": F.lit("X"), "unloaded": F.expr(unloaded_expr)}
            )
        ),
    )


def max_partition_fraction(df, partition_col):
    partition_counts_df = df.select(partition_col.alias("part")).groupBy("part").count()
    max_count, total_count = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_count == HOT_KEY_ROW_COUNT
    return max_count / total_count


def test_daily_summary_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(route_daily(clean_damage(read_damage(spark, sample_dir), ONE_DAY)))
    assert (
        "GreaterThanOrEqual(biz_date,2024-03-01), LessThanOrEqual(biz_date,2024-03-01)"
        in plan
    )
    assert "Not(EqualTo(province,其他))" in plan
    assert (
        "<biz_date:string,province:string,center:string,reporting_center:string,bagged:string>"
        in plan
    )


def test_route_mart_aggregates_before_shuffle_and_avoids_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        marts.build_route_mart(marts.join_raw_feeds(read_feeds(spark, sample_dir)))
    )
    assert (
        plan.count("FileScan"),
        plan.count("partial_count(1)"),
        plan.count("Exchange"),
    ) == (2, 2, 4)
    assert not re.search("Python|SinglePartition|Cartesian|Broadcast", plan)


def test_audit_sample_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(audit_sample(read_damage(spark, sample_dir))),
    )


@pytest.mark.parametrize(
    "unloaded", ["1000L", "id + 1"], ids=["copies", "distinct figures"]
)
def test_route_mart_distributes_skewed_route_across_tasks(spark, unloaded):
    mart_df = materialize(
        marts.build_route_mart(
            marts.join_raw_feeds(create_skewed_feeds(spark, unloaded))
        )
    )
    assert max_partition_fraction(mart_df, F.input_file_name()) < 0.25


def test_sort_by_rate_distributes_tied_rows_across_tasks(spark):
    mart_df = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "DATE '2024-03-01' AS biz_date", "id", "double(NULL) AS damage_rate"
    )
    assert (
        max_partition_fraction(
            materialize(sort_by_rate(materialize(mart_df))), F.input_file_name()
        )
        < 0.25
    )


def test_detail_write_distributes_skewed_date_across_tasks(spark, warehouse):
    stages.refresh_damage_detail(
        warehouse, create_skewed_feeds(spark, "1000L").damage, ALL_DATES
    )
    assert (
        max_partition_fraction(
            warehouse.read(stages.DAMAGE_DETAIL), F.input_file_name()
        )
        < 0.25
    )


def test_published_files_are_sorted_by_date(spark, warehouse, sample_dir):
    warehouse.publish(
        {"summary": route_daily(clean_damage(read_damage(spark, sample_dir)))}
    )
    for path in warehouse.read_published("summary")[0].inputFiles():
        dates = pq.ParquetFile(urlparse(path).path).read()["biz_date"].to_pylist()
        assert dates == sorted(dates)

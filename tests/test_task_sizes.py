"""Tests that jobs which buffer rows in memory limit their task size. All reports are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratemart.analytics.parcels import audit_sample
from ratemart.feeds import RawFeeds
from ratemart.plans.catch_up import backfill_stale_dates
from ratemart.plans.stages import DAMAGE_DETAIL, backfill_detail
from ratemart.quality.completeness import dedupe_damage
from ratemart.session import materialize, session_settings
from ratemart.warehouse import DATE_COLUMN, OPEN_FILES_PER_TASK
from tests import helpers
from tests.helpers import assert_same_rows

LOAD_TIMESTAMPS = (datetime(2024, 3, 2), datetime(2024, 3, 9))
WAYBILLS = range(10)


@pytest.fixture
def reports(spark):
    """Yield reports from one 20 MiB file, with province set to "large split" if the input split exceeds 16 MiB."""
    rows = [
        helpers.damage_row(waybill_no=waybill_no, loaded_at=ts)
        for waybill_no in WAYBILLS
        for ts in LOAD_TIMESTAMPS
    ]
    padded_df = (
        helpers.damage_frame(spark, rows)
        .coalesce(1)
        .withColumn("remark", F.rpad("waybill_no", 2**20, "x"))
    )
    stored_df = materialize(
        padded_df, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    is_small_split = F.col("_metadata.file_block_length") <= 16 * 2**20
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        tagged_df = stored_df.withColumn(
            "province",
            F.when(is_small_split, F.col("province")).otherwise("large split"),
        )
        assert tagged_df.select("province").first().province == "large split"
        yield tagged_df


@pytest.fixture
def insert_plans(spark, monkeypatch):
    """Capture the query plan of each table insert, using the session settings active at the time."""
    plans = []
    original_insert = DataFrameWriter.insertInto

    def explain_and_insert(writer, table, overwrite):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}", rows=writer._df
            )
            .first()
            .plan
        )
        original_insert(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain_and_insert)
    return plans


def test_deduplication_limits_input_split_size(reports):
    deduped_df = dedupe_damage(reports).select(
        "waybill_no", "province", "loaded_at", "copies"
    )
    assert_same_rows(
        deduped_df,
        [(waybill_no, "East", LOAD_TIMESTAMPS[0], 2) for waybill_no in WAYBILLS],
    )


def test_audit_sample_limits_input_split_size(reports):
    sample_df = audit_sample(reports, per_stratum=3).select(
        "province", "pick_no", "stratum_size"
    )
    assert_same_rows(sample_df, [("East", pick_no, 10) for pick_no in (1, 2, 3)])


def test_detail_backfill_limits_input_split_size(spark, warehouse, reports):
    backfill_detail(
        warehouse,
        RawFeeds(reports, helpers.volume_frame(spark, [])),
        helpers.parse_date("2024-03-01"),
    )
    assert_same_rows(warehouse.read(DAMAGE_DETAIL).select("province"), [("East",)] * 20)


def test_stale_date_backfill_limits_input_split_size(spark, warehouse, reports):
    stale_df = backfill_stale_dates(
        warehouse, RawFeeds(reports, helpers.volume_frame(spark, []))
    )
    assert_same_rows(stale_df, [("damage", helpers.parse_date("2024-03-01"), 0, 20)])
    assert_same_rows(warehouse.read(DAMAGE_DETAIL).select("province"), [("East",)] * 20)


def test_stale_date_backfill_writes_without_sorting(spark, warehouse, insert_plans):
    dates = ["2024-03-01", "2024-03-02"] * 3
    damage_rows, volume_rows = (
        [make_row(biz_date=day) for day in dates]
        for make_row in (helpers.damage_row, helpers.volume_row)
    )
    backfill_stale_dates(warehouse, helpers.raw_feeds(spark, damage_rows, volume_rows))
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in insert_plans] == [
        (True, False)
    ] * 2
    assert_same_rows(
        warehouse.read(DAMAGE_DETAIL).select(DATE_COLUMN),
        [(helpers.parse_date(day),) for day in dates],
    )


def test_writes_one_file_per_partition_when_dates_exceed_open_file_limit(
    spark, warehouse
):
    dates = [
        None,
        *(
            helpers.parse_date("2024-03-01") + timedelta(offset)
            for offset in range(2 * OPEN_FILES_PER_TASK)
        ),
    ]
    rows = [(n, day) for n in (1, 1, None) for day in dates]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        warehouse.overwrite_partitions(
            "t",
            helpers.create_dataframe(spark, rows, "n int, biz_date date"),
            [DATE_COLUMN],
        )
    assert_same_rows(warehouse.read("t"), rows)
    assert len(warehouse.read("t").inputFiles()) == len(dates)

"""Tests for the staged warehouse refresh."""

from datetime import datetime
from itertools import permutations

import pytest

from ratemart.feeds import DAMAGE
from ratemart.functions.dates import ALL_DATES, select_dates
from ratemart.operators.cleaning import clean_damage
from ratemart.plans import catch_up, stages, volume
from ratemart.plans.refresh import STAGES, StaleInputWarning, daily_refresh, run_stages
from ratemart.warehouse import Warehouse
from tests.export_builders import csv_bytes, damage_record, drop
from tests.helpers import (
    assert_same_rows,
    damage_row,
    parse_date,
    create_dataframe,
    raw_feeds,
    to_tuples,
    volume_frame,
    volume_row,
)


def test_skipped_stage_preserves_tables_and_warns(spark, warehouse):
    run_stages(
        warehouse,
        raw_feeds(spark, [damage_row()], [volume_row()]),
        ALL_DATES,
        skip=["reports"],
    )
    assert not warehouse.exists(stages.ROUTE_REPORT)

    updated_feeds = raw_feeds(spark, [damage_row()] * 3, [volume_row(unloaded=500)])
    with pytest.warns(StaleInputWarning, match="marts runs without summarize"):
        assert (
            run_stages(
                warehouse, updated_feeds, ALL_DATES, skip=["summarize", "reports"]
            )
            == 2
        )
    assert warehouse.read(stages.DAMAGE_DETAIL).count() == 3
    assert to_tuples(
        warehouse.read(stages.CENTER_RATE).select("damaged", "unloaded")
    ) == [(1, 500)]

    with pytest.warns(StaleInputWarning, match="reports runs without marts"):
        assert (
            daily_refresh(
                warehouse, "never listed", skip=["clean", "summarize", "marts"]
            )
            == 1
        )
    assert warehouse.read(stages.CENTER_REPORT).first().period_rate == 200.0


def test_unknown_stage_fails_fast(warehouse):
    with pytest.raises(ValueError, match="summarise"):
        daily_refresh(warehouse, "never listed", skip=["summarise"])


def test_resumed_run_skips_completed_steps(spark, warehouse):
    class FailingWarehouse(Warehouse):
        def replace_dates(self, table, rows, dates):
            if table == stages.VOLUME_DETAIL:
                raise ConnectionError
            super().replace_dates(table, rows, dates)

    feeds = raw_feeds(spark, [damage_row()] * 2, [volume_row()])
    with pytest.raises(ConnectionError):
        run_stages(
            FailingWarehouse(spark, warehouse.name),
            feeds,
            ALL_DATES,
            run_id="monday's run",
        )
    files_before = warehouse.read(stages.DAMAGE_DETAIL).inputFiles()
    assert not warehouse.exists(stages.ROUTE_DAILY)

    assert run_stages(warehouse, feeds, ALL_DATES, run_id="monday's run") == 4
    assert warehouse.read(stages.DAMAGE_DETAIL).inputFiles() == files_before
    assert warehouse.read(stages.ROUTE_REPORT).first().period_rate == 200.0
    assert run_stages(warehouse, feeds, ALL_DATES, run_id="monday's run") == 0


def test_backfill_rebuilds_only_dates_with_late_or_deleted_rows(spark, warehouse):
    def make_feeds(*damage_days):
        return raw_feeds(
            spark,
            [damage_row(biz_date=f"2024-03-0{day}") for day in damage_days],
            [volume_row()],
        )

    assert catch_up.backfill_stale_dates(warehouse, make_feeds(1, 2, 3)).count() == 4
    files_before = set(warehouse.read(stages.DAMAGE_DETAIL).inputFiles())
    assert_same_rows(
        catch_up.backfill_stale_dates(warehouse, make_feeds(1, 1, 2, 4)),
        [
            ("damage", parse_date(f"2024-03-0{day}"), stored_count, raw_count)
            for day, stored_count, raw_count in ((1, 1, 2), (3, 1, 0), (4, 0, 1))
        ],
    )
    assert (
        len(
            files_before.intersection(warehouse.read(stages.DAMAGE_DETAIL).inputFiles())
        )
        == 1
    )
    assert_same_rows(
        warehouse.read_dated(stages.DAMAGE_DETAIL),
        clean_damage(make_feeds(1, 1, 2, 4).damage),
    )
    assert catch_up.backfill_stale_dates(warehouse, make_feeds(1, 1, 2, 4)).isEmpty()


def test_strict_append_preserves_existing_rows(spark, warehouse):
    raw_df = volume_frame(
        spark,
        [
            volume_row(dest_center=None),
            volume_row(biz_date="2024-03-02", dest_center=""),
        ],
    )
    volume.append_volume_strict(warehouse, raw_df, ALL_DATES)
    volume.append_volume_strict(
        warehouse, raw_df, select_dates(as_of=parse_date("2024-03-02"))
    )
    volume.append_volume_strict(
        warehouse,
        raw_df,
        select_dates(parse_date("2024-03-02"), parse_date("2024-03-01")),
    )
    assert_same_rows(
        warehouse.read(stages.VOLUME_DETAIL).select("route"),
        [(None,), (None,), ("A-",)],
    )


def test_upsert_applies_corrections_regardless_of_batch_order(spark):
    earlier_ts = datetime(2024, 3, 2)
    later_ts = datetime(2024, 3, 9)
    batches = [
        [
            volume_row(center=None, unloaded=900, loaded_at=earlier_ts),
            volume_row(unloaded=None, loaded_at=earlier_ts),
        ],
        [
            volume_row(center=None, unloaded=None, loaded_at=later_ts),
            volume_row(unloaded=-5, loaded_at=earlier_ts),
        ],
    ]
    for ordered_batches in permutations(batches):
        warehouse = Warehouse.scratch(spark)
        for batch in (*ordered_batches, ordered_batches[0], []):
            volume.upsert_volume(warehouse, volume_frame(spark, batch))
        stored_df = warehouse.read(volume.CURRENT_VOLUME_TABLE).select(
            "center", "unloaded", "loaded_at"
        )
        assert_same_rows(stored_df, [(None, None, later_ts), ("A", -5, earlier_ts)])


def test_detects_stale_date_with_unchanged_row_count(spark, warehouse):
    unchanged_row = volume_row(biz_date="2024-03-02")
    old_feeds = raw_feeds(
        spark, [damage_row(severity="x", bagged=None)], [volume_row(), unchanged_row]
    )
    stages.backfill_detail(warehouse, old_feeds, ALL_DATES.start, ALL_DATES.end)
    new_feeds = raw_feeds(
        spark,
        [damage_row(severity=None, bagged="x")],
        [volume_row(unloaded=5), unchanged_row],
    )
    stale_df = catch_up.backfill_stale_dates(warehouse, new_feeds)
    assert_same_rows(
        stale_df,
        [(feed, parse_date("2024-03-01"), 1, 1) for feed in ("damage", "volume")],
    )
    assert_same_rows(
        warehouse.read(stages.VOLUME_DETAIL).select("unloaded"), [(5,), (1000,)]
    )
    assert catch_up.find_stale_dates(warehouse, new_feeds).isEmpty()


def test_resumed_run_cleans_new_files_and_dates(warehouse, tmp_path):
    def refresh_and_count_rows(files, start):
        daily_refresh(
            warehouse,
            drop(tmp_path, files),
            start=parse_date(start),
            run_id="same",
            skip=STAGES[1:],
        )
        return warehouse.read(stages.DAMAGE_DETAIL).count()

    content = csv_bytes(
        DAMAGE.headers, damage_record("2024-03-01"), damage_record("2024-03-02")
    )
    assert refresh_and_count_rows({"破损 1.csv": content}, "2024-03-01") == 1
    assert refresh_and_count_rows({"破损 2.csv": content}, "2024-03-01") == 2
    assert refresh_and_count_rows({}, "2024-03-02") == 4

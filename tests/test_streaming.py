"""Tests for the streaming jobs. Queries are stopped and restarted after each input batch."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from ratemart.feeds import DAMAGE, SEVERE, VOLUME, RawFeeds
from ratemart.streaming import layers, monitors
from ratemart.streaming.runner import StreamRunner, await_queries, read_feed_stream
from tests.export_builders import drop
from tests.helpers import (
    assert_same_rows,
    damage_frame,
    damage_row,
    parse_date,
    to_tuples,
    volume_frame,
    volume_row,
)

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(str(tmp_path / "progress"), state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path):
    def append_batch(rows, feed=DAMAGE):
        build_df = damage_frame if feed is DAMAGE else volume_frame
        build_df(spark, rows).write.parquet(str(tmp_path / feed.name), mode="append")
        return read_feed_stream(spark, str(tmp_path / feed.name), feed)

    return append_batch


def delete_last_commit(runner, query_name):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(runner.checkpoint(query_name)) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_damage_reports(*minute_offsets, **overrides):
    return [
        damage_row(reported_at=NOON + timedelta(minutes=offset), **overrides)
        for offset in minute_offsets
    ]


def test_reports_are_deduplicated_regardless_of_lateness(runner, warehouse, deliver):
    late_arrival = {"loaded_at": datetime(2030, 1, 1)}
    report = damage_row(waybill_no=1, weight_kg=float("nan"), reported_at=NOON)
    zero_weight_report = damage_row(waybill_no=2, weight_kg=0.0)
    duplicates = [report | late_arrival, zero_weight_report | {"weight_kg": -0.0}]
    distinct_reports = [
        report | {"remark": ""},
        report | {"reported_at": NOON + timedelta(microseconds=1)},
    ]
    for rows in (
        [report, report, zero_weight_report, damage_row(biz_date="junk")],
        duplicates + distinct_reports,
    ):
        await_queries(layers.stream_damage_detail(runner, warehouse, deliver(rows)))
    delete_last_commit(runner, layers.LIVE_DAMAGE_DETAIL)
    await_queries(layers.stream_damage_detail(runner, warehouse, deliver([])))
    stored_df = warehouse.read(layers.LIVE_DAMAGE_DETAIL).filter(
        "biz_date = '2024-03-01'"
    )
    assert_same_rows(stored_df.select("waybill_no"), [(1,), (1,), (1,), (2,)])


def test_late_reports_update_their_business_date_exactly_once(
    runner, warehouse, deliver
):
    first_batch = [damage_row(center=None), damage_row(biz_date="2024-06-01")]
    for rows in (
        first_batch,
        [damage_row(center=None, bagged="否"), damage_row(center="")],
    ):
        await_queries(layers.stream_route_daily(runner, warehouse, deliver(rows)))
    delete_last_commit(runner, layers.totals_table(layers.LIVE_ROUTE_DAILY))
    await_queries(layers.stream_route_daily(runner, warehouse, deliver([])))
    assert_same_rows(
        warehouse.read(layers.LIVE_ROUTE_DAILY).select(
            "biz_date", "center", "damaged", "loose_pct"
        ),
        [
            (parse_date("2024-03-01"), None, 2, 50.0),
            (parse_date("2024-03-01"), "", 1, 0.0),
            (parse_date("2024-06-01"), "A", 1, 0.0),
        ],
    )


def test_late_report_rewrites_single_bucket_without_state_store(
    runner, warehouse, deliver
):
    table = layers.totals_table(layers.LIVE_ROUTE_DAILY)

    def process_and_list_files(rows):
        await_queries(layers.stream_route_daily(runner, warehouse, deliver(rows)))
        return set(warehouse.read(table).inputFiles())

    files_before = process_and_list_files(
        [damage_row(center=str(i)) for i in range(100)]
    )
    assert (
        len(files_before & process_and_list_files([damage_row(center="7")]))
        == len(files_before) - 1
        == runner.key_buckets - 1
    )
    assert not (Path(runner.checkpoint(table)) / "state").exists()


def test_rates_update_when_either_stream_changes(runner, warehouse, deliver):
    def process_and_read_rates(damage_rows, volume_rows):
        feeds = RawFeeds(deliver(damage_rows), deliver(volume_rows, VOLUME))
        await_queries(layers.stream_route_rate(runner, warehouse, feeds))
        return warehouse.read(layers.LIVE_ROUTE_RATE).select(
            "center", "damaged", "unloaded", "damage_rate"
        )

    assert_same_rows(
        process_and_read_rates([damage_row()], [volume_row(center="B")]),
        [("A", 1, None, None)],
    )
    assert_same_rows(
        process_and_read_rates([damage_row(center="B")], [volume_row()]),
        [("A", 1, 1000, 100.0), ("B", 1, 1000, 100.0)],
    )
    correction = volume_row(unloaded=500, loaded_at=datetime(2024, 3, 9))
    stale_row = volume_row(center="B", unloaded=9999, loaded_at=datetime(2024, 3, 1))
    assert_same_rows(
        process_and_read_rates([], [correction, stale_row]),
        [("A", 1, 500, 200.0), ("B", 1, 1000, 100.0)],
    )


def test_windows_count_on_time_reports_and_quarantine_the_rest(
    runner, warehouse, deliver
):
    deadline = NOON + timedelta(hours=72)
    microsecond = timedelta(microseconds=1)
    first_batch = [
        *make_damage_reports(0, loaded_at=NOON),
        *make_damage_reports(72 * 60, loaded_at=deadline, reporting_center=None),
    ]
    on_time_rows = make_damage_reports(0, loaded_at=deadline, severity=SEVERE)
    rejected_rows = [
        *make_damage_reports(0, loaded_at=deadline + microsecond),
        *make_damage_reports(10_000, loaded_at=deadline),
        damage_row(),
    ]
    for rows in (first_batch, on_time_rows, on_time_rows + rejected_rows):
        await_queries(*monitors.stream_center_windows(runner, warehouse, deliver(rows)))
    hour = timedelta(hours=1)
    assert_same_rows(
        warehouse.read(monitors.CENTER_WINDOWS).drop("window_date"),
        [
            ("X", NOON - hour, 3, 2),
            ("X", NOON, 3, 2),
            (None, deadline - hour, 1, 0),
            (None, deadline, 1, 0),
        ],
    )
    assert_same_rows(
        warehouse.read(monitors.LATE_REPORTS), [row.values() for row in rejected_rows]
    )


def test_bursts_merge_on_late_report_and_close_as_time_advances(
    runner, warehouse, deliver
):
    def process_and_read_bursts(rows):
        await_queries(monitors.stream_damage_bursts(runner, warehouse, deliver(rows)))
        return to_tuples(monitors.read_damage_bursts(runner, warehouse))

    expected = [("A-X", NOON, NOON + timedelta(minutes=90), 5, 1)]
    assert process_and_read_bursts([]) == []
    assert process_and_read_bursts(make_damage_reports(0, 0, 60, 90, 120.001)) == []
    assert process_and_read_bursts(make_damage_reports(30, bagged="否")) == expected
    assert warehouse.read(monitors.CLOSED_BURSTS).isEmpty()
    assert (
        process_and_read_bursts(
            make_damage_reports(10_000, loaded_at=NOON + timedelta(minutes=10_000))
        )
        == expected
    )
    assert to_tuples(warehouse.read(monitors.CLOSED_BURSTS)) == expected


def test_empty_source_directory_produces_no_bursts(spark, runner, warehouse, tmp_path):
    (tmp_path / "nothing").mkdir()
    reports_df = read_feed_stream(spark, str(tmp_path / "nothing"), DAMAGE)
    await_queries(monitors.stream_damage_bursts(runner, warehouse, reports_df))
    assert monitors.read_damage_bursts(runner, warehouse).isEmpty()


def test_detail_insert_uses_single_shuffle(
    runner, warehouse, deliver, monkeypatch, capsys
):
    original_insert = warehouse._insert

    def explain_and_insert(table, df, **options):
        df.explain()
        original_insert(table, df, **options)

    monkeypatch.setattr(warehouse, "_insert", explain_and_insert)
    for waybills in ([1, 1, 2], [2, 3, 3]):
        reports_df = deliver(
            [damage_row(waybill_no=waybill_no) for waybill_no in waybills]
        )
        await_queries(layers.stream_damage_detail(runner, warehouse, reports_df))
        assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        warehouse.read(layers.LIVE_DAMAGE_DETAIL).select("waybill_no"),
        [(1,), (2,), (3,)],
    )

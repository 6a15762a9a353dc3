"""End-to-end tests from raw rows to both reports, using a month of synthetic data small enough to verify by hand."""

import pytest

from ratemart.operators import marts, ranking, reports
from ratemart.operators.cleaning import clean_damage, filter_date
from ratemart.session import session_settings
from tests.helpers import (
    assert_same_rows,
    damage_frame,
    damage_row,
    parse_date,
    raw_feeds,
    to_tuples,
    volume_row,
)

MARCH_1 = "2024-03-01"
MARCH_2 = "2024-03-02"
APRIL_1 = "2024-04-01"

DAMAGE_ROWS = [
    (MARCH_1, "East", "A", "X", "否"),
    (MARCH_1, "East", "A", "X", "否"),
    (MARCH_1, "East", "A", "X", "是"),
    (MARCH_2, "East", "A", "X", "NaN"),
    (APRIL_1, "East", "A", "X", "否"),
    (MARCH_1, "East", "A", None, None),
    (MARCH_1, "West", "B", "X", "是"),
    (MARCH_1, "其他", "C", "X", "否"),
    (MARCH_1, None, "C", "X", "否"),
    (MARCH_1, "West", "D", "X", "否"),
    (MARCH_2, "West", "D", "X", "否"),
]
VOLUME_ROWS = [
    (MARCH_1, "East", "A", "X", 30_000),
    (MARCH_2, "East", "A", "X", 256),
    (APRIL_1, "East", "A", "X", 20_000),
    (MARCH_1, "East", "A", "Y", 50_000),
    (MARCH_1, "West", "B", "X", 256),
    (MARCH_1, "West", "D", "X", 30_000_000),
    (MARCH_2, "West", "D", "X", 1_000),
]


@pytest.fixture(scope="module")
def pairs(spark):
    common_cols = ("biz_date", "province", "center")
    damage_rows = [
        damage_row(**dict(zip((*common_cols, "reporting_center", "bagged"), row)))
        for row in DAMAGE_ROWS
    ]
    volume_rows = [
        volume_row(**dict(zip((*common_cols, "dest_center", "unloaded"), row)))
        for row in VOLUME_ROWS
    ]
    return marts.join_raw_feeds(raw_feeds(spark, damage_rows, volume_rows))


def test_route_mart_sorted_by_date_and_rate(pairs):
    assert to_tuples(ranking.sort_by_rate(marts.build_route_mart(pairs))) == [
        (1, parse_date(APRIL_1), "East", "A", "A-X", 20_000, 1, 1, 100.0, 5.0, -98.72),
        (2, parse_date(MARCH_2), "East", "A", "A-X", 256, 1, 0, 0.0, 390.63, 3806.3),
        (3, parse_date(MARCH_2), "West", "D", "D-X", 1_000, 1, 1, 100.0, 100.0, None),
        (4, parse_date(MARCH_1), "East", "A", "A-", None, 1, 0, 0.0, None, None),
        (5, parse_date(MARCH_1), "West", "B", "B-X", 256, 1, 0, 0.0, 390.63, None),
        (6, parse_date(MARCH_1), "East", "A", "A-X", 30_000, 3, 2, 66.67, 10.0, None),
        (
            7,
            parse_date(MARCH_1),
            "West",
            "D",
            "D-X",
            30_000_000,
            1,
            1,
            100.0,
            0.0,
            None,
        ),
    ]


def test_center_mart_sorted_by_date_and_rate(pairs):
    assert to_tuples(ranking.sort_by_rate(marts.build_center_mart(pairs))) == [
        (1, parse_date(APRIL_1), "East", "A", 20_000, 1, 1, 100.0, 5.0, -98.72),
        (2, parse_date(MARCH_2), "East", "A", 256, 1, 0, 0.0, 390.63, 2830.46),
        (3, parse_date(MARCH_2), "West", "D", 1_000, 1, 1, 100.0, 100.0, None),
        (4, parse_date(MARCH_1), "West", "B", 256, 1, 0, 0.0, 390.63, None),
        (5, parse_date(MARCH_1), "East", "A", 30_000, 4, 2, 50.0, 13.33, None),
        (6, parse_date(MARCH_1), "West", "D", 30_000_000, 1, 1, 100.0, 0.0, None),
    ]


def test_route_report(pairs):
    report_df = reports.route_report(marts.build_route_mart(pairs))
    assert report_df.columns == [
        "province",
        "center",
        "route",
        *reports.PERIOD_COLUMNS,
        MARCH_1,
        MARCH_2,
        APRIL_1,
    ]
    assert_same_rows(
        report_df,
        [
            ("East", "A", "A-X", 50_256, 5, 9.95, 10.0, 390.63, 5.0),
            ("West", "B", "B-X", 256, 1, 390.62, 390.63, None, None),
            ("West", "D", "D-X", 30_001_000, 2, 0.01, 0.0, 100.0, None),
        ],
    )


def test_center_report(pairs):
    assert_same_rows(
        reports.center_report(marts.build_center_mart(pairs)),
        [
            ("East", "A", 50_256, 6, 11.94, 13.33, 390.63, 5.0),
            ("West", "B", 256, 1, 390.62, 390.63, None, None),
            ("West", "D", 30_001_000, 2, 0.01, 0.0, 100.0, None),
        ],
    )


def test_duplicate_volume_keys_fan_out_route_rows_and_center_damage_counts(spark):
    volume_rows = [volume_row(unloaded=unloaded) for unloaded in (100, 300, 300)]
    joined_df = marts.join_raw_feeds(raw_feeds(spark, [damage_row()], volume_rows))
    mart_df = marts.build_route_mart(joined_df)
    assert_same_rows(
        mart_df.select("damage_rate", "change_pct"),
        [(1000.0, None), (333.33, -66.67), (333.33, 0.0)],
    )
    assert to_tuples(
        marts.build_center_mart(joined_df).select("damaged", "unloaded")
    ) == [(3, 700)]
    assert_same_rows(reports.route_report(mart_df).select(MARCH_1), [(1666.66 / 3,)])


def test_join_does_not_match_same_route_name_across_centers(spark):
    feeds = raw_feeds(
        spark,
        [damage_row(center="A-B", reporting_center="C")],
        [volume_row(dest_center="B-C")],
    )
    assert to_tuples(
        marts.build_route_mart(marts.join_raw_feeds(feeds)).select("route", "unloaded")
    ) == [("A-B-C", None)]


def test_report_keeps_date_column_with_all_null_rates(spark):
    feeds = raw_feeds(
        spark, [damage_row(), damage_row(biz_date=MARCH_2)], [volume_row()]
    )
    unpivoted_df = reports.unpivot_report(
        reports.route_report(marts.build_route_mart(marts.join_raw_feeds(feeds)))
    )
    assert_same_rows(
        unpivoted_df.select("report_date", "date_position", "damage_rate"),
        [(MARCH_1, 1, 100.0), (MARCH_2, 2, None)],
    )


def test_report_raises_when_dates_exceed_pivot_max_values(spark, pairs):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(
        ValueError, match="3 dates"
    ):
        reports.route_report(marts.build_route_mart(pairs))


def test_clean_damage_replaces_only_exact_nan_sentinel(spark):
    rows = [damage_row(severity=value) for value in ("NaN", "nan", " NaN", None)] + [
        damage_row(biz_date=MARCH_2)
    ]
    detail_df = clean_damage(
        filter_date(damage_frame(spark, rows), parse_date(MARCH_1))
    )
    assert to_tuples(detail_df.select("severity")) == [
        ("缺失信息",),
        ("nan",),
        (" NaN",),
        (None,),
    ]

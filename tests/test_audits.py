"""Tests for the feed data quality audits, using hand-computed expected results."""

from datetime import datetime

from ratemart.quality.distortion import (
    corrected_center_rates,
    reloaded_center_days,
    volume_outliers,
)
from ratemart.quality.validation import validate_feeds
from tests.helpers import (
    assert_same_rows,
    damage_frame,
    damage_row,
    parse_date,
    raw_feeds,
    volume_frame,
    volume_row,
)

RELOAD = datetime(2024, 3, 5)
LATER = datetime(2024, 3, 9)


def test_reports_only_fully_reloaded_days_regardless_of_size(spark):
    def make_damage_rows(center, waybills, **overrides):
        return [
            damage_row(center=center, waybill_no=waybill, **overrides)
            for waybill in waybills
        ]

    rows = [
        *make_damage_rows("whole", [1, 2])
        + make_damage_rows("whole", [1, 2], loaded_at=RELOAD),
        *make_damage_rows("half", range(8))
        + make_damage_rows("half", range(4), loaded_at=RELOAD),
        *make_damage_rows("typed twice", [1, 1]),
        *make_damage_rows("late", [1])
        + make_damage_rows("late", [1], loaded_at=RELOAD)
        + make_damage_rows("late", [2], loaded_at=LATER),
    ]
    assert_same_rows(
        reloaded_center_days(damage_frame(spark, rows)),
        [
            ("whole", parse_date("2024-03-01"), 2, 2, 2, RELOAD),
            ("late", parse_date("2024-03-01"), 2, 1, 1, RELOAD),
        ],
    )


def test_flags_non_positive_volumes_without_requiring_median(spark):
    volumes_by_center = {
        "idle": [0] * 20,
        "new": [-5, 9000, 1],
        "steady": [100] * 7 + [800, 801, 13, 12],
    }
    rows = [
        volume_row(center=center, biz_date=f"2024-03-{day:02d}", unloaded=volume)
        for center, volumes in volumes_by_center.items()
        for day, volume in enumerate(volumes, 1)
    ]
    assert_same_rows(
        volume_outliers(volume_frame(spark, rows)).drop("dest_center", "biz_date"),
        [
            *[("idle", 0, None, "not_positive")] * 20,
            ("new", -5, None, "not_positive"),
            ("steady", 801, 100.0, "too_high"),
            ("steady", 12, 100.0, "too_low"),
        ],
    )


def test_corrects_rates_for_duplicates_malformed_dates_and_missing_volume(spark):
    damage_rows = [
        damage_row(waybill_no=1),
        damage_row(waybill_no=1),
        damage_row(waybill_no=2, biz_date="2024/3/1"),
    ]
    volume_rows = [volume_row(), volume_row(unloaded=3000, loaded_at=LATER)]
    volume_rows += [volume_row(biz_date="2024-03-02", unloaded=7000)]
    (result,) = corrected_center_rates(
        raw_feeds(spark, damage_rows, volume_rows)
    ).collect()
    assert (result.period_unloaded, result.period_damaged, result.period_rate) == (
        4000,
        4,
        100.0,
    )
    assert (
        result.corrected_unloaded,
        result.corrected_damaged,
        result.corrected_rate,
    ) == (10_000, 2, 20.0)
    assert result.overstated_pct == 400.0


def test_quarantined_rows_are_stored_unchanged(spark, warehouse):
    invalid_damage = damage_row(
        biz_date="2024/3/1 ", province=None, remark=" a\n", weight_kg=float("nan")
    )
    invalid_volume = volume_row(unloaded=-1, center=" A")
    validate_feeds(
        warehouse,
        raw_feeds(
            spark, [damage_row(), invalid_damage, invalid_damage], [invalid_volume]
        ),
    )
    assert_same_rows(
        warehouse.read("quarantined_damage"),
        [(*invalid_damage.values(), "bad_date")] * 2,
    )
    assert_same_rows(
        warehouse.read("quarantined_volume"),
        [(*invalid_volume.values(), "bad_unloaded")],
    )
    assert_same_rows(warehouse.read("accepted_damage"), [damage_row().values()])

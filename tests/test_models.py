"""Tests for model accuracy on held-out data, data leakage, and handling of edge-case and empty input."""

import math
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratemart.feeds import (
    LIGHT,
    SEVERE,
    SEVERITIES,
    read_damage,
    read_feeds,
    read_volume,
)
from ratemart.functions.sql import DATED_VOLUME_SQL, REPORTED_DAMAGE_SQL, ROUTE_DAYS_SQL
from ratemart.models import forecast, queries, route_clusters, route_risk, severity
from ratemart.models.level_shifts import rate_level_shifts
from ratemart.models.queries import FORECAST_CUTOFF, TRAINING_CUTOFF
from ratemart.operators.cleaning import clean_damage, clean_volume
from ratemart.operators.totals import route_day_totals
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    damage_frame,
    damage_row,
    create_dataframe,
    run_sql,
    to_tuples,
)

ROUTE_DAY_SCHEMA = (
    "center string, dest_center string, biz_date date, damaged bigint, unloaded bigint"
)
IS_LABELLED = f"coalesce(severity IN {SEVERITIES}, false)"
DAILY_VOLUME_SQL = f"""
SELECT center, biz_date, sum(unloaded)::BIGINT AS actual FROM ({DATED_VOLUME_SQL})
WHERE center IS NOT NULL AND unloaded BETWEEN 1 AND 10000000 GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def poisson_deviance(actual, predicted):
    return sum(
        2 * ((y * math.log(y / mean) if y else 0) - y + mean)
        for y, mean in zip(actual, predicted)
    )


def test_every_holdout_route_day_has_positive_prediction(spark, folder):
    predictions_df = queries.predict_route_damage(spark, folder)
    holdout_sql = f"FROM ({ROUTE_DAYS_SQL}) WHERE biz_date >= '{TRAINING_CUTOFF}'"
    assert_matches_sql(predictions_df.drop("predicted"), holdout_sql, folder)
    assert all(
        0 < value < math.inf
        for (value,) in to_tuples(predictions_df.select("predicted"))
    )


def test_predictions_beat_network_rate_baseline_without_leakage(spark, sample_dir):
    route_days_df = route_day_totals(read_feeds(spark, sample_dir))
    is_training = F.col("biz_date") < TRAINING_CUTOFF
    (network_rate,) = (
        route_days_df.where(is_training)
        .agg(F.sum("damaged") / F.sum("unloaded"))
        .first()
    )
    predictions_df = route_risk.predict_route_damage(route_days_df, TRAINING_CUTOFF)
    holdout_pdf = predictions_df.toPandas()
    assert poisson_deviance(
        holdout_pdf.damaged, holdout_pdf.predicted
    ) < 0.9 * poisson_deviance(holdout_pdf.damaged, holdout_pdf.unloaded * network_rate)

    perturbed_df = route_days_df.withColumn(
        "damaged", F.when(is_training, F.col("damaged")).otherwise(999)
    ).repartition(3)
    assert_same_rows(
        route_risk.predict_route_damage(perturbed_df, TRAINING_CUTOFF).drop("damaged"),
        predictions_df.drop("damaged"),
    )


def test_predicts_route_damage_without_training_data(spark):
    route_days_df = create_dataframe(
        spark, [("A", "B", TRAINING_CUTOFF, 0, 1)], ROUTE_DAY_SCHEMA
    )
    assert (
        route_risk.predict_route_damage(route_days_df, TRAINING_CUTOFF)
        .first()
        .predicted
        > 0
    )


def test_predicts_severity_for_every_non_training_report(spark, folder):
    predictions_df = queries.impute_severity(spark, folder)
    expected_sql = f"""
        SELECT waybill_no, bagged, product_type, repacked, if(isnan(weight_kg), NULL, weight_kg) AS weight_kg, severity,
            if({IS_LABELLED}, 'test', 'impute') AS row_role
        FROM raw_damage WHERE NOT ({IS_LABELLED} AND loaded_at < '{TRAINING_CUTOFF}')
    """
    assert_matches_sql(
        predictions_df.drop("predicted", "confidence"), expected_sql, folder
    )
    distinct_predictions = to_tuples(
        predictions_df.drop("waybill_no", "severity", "row_role").distinct()
    )
    assert len({row[:4] for row in distinct_predictions}) == len(distinct_predictions)
    assert all(
        label in SEVERITIES and 0.33 < confidence <= 1
        for *_, label, confidence in distinct_predictions
    )


def test_severity_beats_majority_class_baseline_without_leakage(spark, sample_dir):
    reports_df = read_damage(spark, sample_dir)
    predictions_df = severity.impute_severity(reports_df, TRAINING_CUTOFF)
    holdout_pdf = predictions_df.where("row_role = 'test'").toPandas()
    accuracy = (holdout_pdf.predicted == holdout_pdf.severity).mean()
    assert accuracy >= (holdout_pdf.severity == LIGHT).mean() + 0.08
    assert holdout_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.03)

    is_holdout = F.expr(f"{IS_LABELLED} AND loaded_at >= '{TRAINING_CUTOFF}'")
    perturbed_df = reports_df.withColumn(
        "severity", F.when(is_holdout, SEVERE).otherwise(F.col("severity"))
    )
    assert_same_rows(
        severity.impute_severity(perturbed_df, TRAINING_CUTOFF).drop(
            "severity", "confidence"
        ),
        predictions_df.drop("severity", "confidence"),
    )


def test_predicts_severity_without_training_data(spark):
    (prediction,) = severity.impute_severity(
        damage_frame(spark, [damage_row()]), date(2000, 1, 1)
    ).collect()
    assert (
        prediction.predicted in SEVERITIES
        and prediction.confidence == pytest.approx(1 / 3)
    )


def test_forecasts_every_center_with_two_weeks_of_history(spark, folder):
    forecasts_df = queries.forecast_center_volume(spark, folder)
    expected_sql = f"""
        FROM (
            SELECT center, DATE '{FORECAST_CUTOFF}' + unnest(range(7))::INT AS biz_date
            FROM (FROM ({DAILY_VOLUME_SQL}) WHERE biz_date < '{FORECAST_CUTOFF}') GROUP BY center HAVING count(*) >= 14
        ) LEFT JOIN ({DAILY_VOLUME_SQL}) USING (center, biz_date)
    """
    assert_matches_sql(forecasts_df.drop("forecast"), expected_sql, folder)
    assert all(
        0 <= value < math.inf for (value,) in to_tuples(forecasts_df.select("forecast"))
    )


def test_forecasts_beat_center_mean_baseline_without_leakage(spark, sample_dir):
    volume_df = clean_volume(read_volume(spark, sample_dir))
    forecasts_df = forecast.forecast_center_volume(volume_df, FORECAST_CUTOFF)
    baseline_sql = f"SELECT center, avg(actual) FROM ({DAILY_VOLUME_SQL}) WHERE biz_date < '{FORECAST_CUTOFF}' GROUP BY 1"
    holdout_pdf = forecasts_df.dropna().toPandas()
    baseline = holdout_pdf.center.map(
        dict(to_tuples(run_sql(baseline_sql, sample_dir)))
    )
    assert (holdout_pdf.forecast - holdout_pdf.actual).abs().sum() < 0.95 * (
        baseline - holdout_pdf.actual
    ).abs().sum()

    train_only_forecasts_df = forecast.forecast_center_volume(
        volume_df.where(F.col("biz_date") < FORECAST_CUTOFF), FORECAST_CUTOFF
    )
    assert_same_rows(
        train_only_forecasts_df.drop("actual"), forecasts_df.drop("actual")
    )


def test_route_profiles(spark, folder):
    shares_sql = ", ".join(
        f"avg(coalesce({column} = '{value}', false)::INT) AS {name}"
        for name, (column, value) in route_clusters.SHARES.items()
    )
    expected_sql = f"""
        SELECT route, count(*) AS damaged, {shares_sql} FROM ({REPORTED_DAMAGE_SQL}) GROUP BY 1 HAVING damaged >= 30
    """
    assert_matches_sql(
        queries.cluster_routes(spark, folder).drop("cluster_no"), expected_sql, folder
    )


def test_within_cluster_variance_is_low(spark, sample_dir):
    routes_pdf = queries.cluster_routes(spark, sample_dir).toPandas()
    points = routes_pdf[list(route_clusters.SHARES)].to_numpy()
    labels = routes_pdf.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


def test_fewer_profiles_than_clusters(spark):
    reports_df = damage_frame(
        spark, [damage_row(center=center) for center in "AB" * 30]
    )
    assert to_tuples(
        route_clusters.cluster_routes(clean_damage(reports_df)).select("cluster_no")
    ) == [(0,), (0,)]


def test_detects_level_shifts_and_ignores_spikes(spark):
    start, shift_day = date(2024, 1, 1), 35
    multipliers = {
        "steady": lambda day: 1,
        "spike": lambda day: 12 if day == shift_day else 1,
        "two bad days": lambda day: 8 if day in (shift_day, shift_day + 1) else 1,
        "up": lambda day: 3 if day >= shift_day else 15 if day == 30 else 1,
        "down": lambda day: 1 if day >= shift_day else 3,
        "no damage": lambda day: 0,
    }
    rng = np.random.default_rng(5)
    rows = [
        (
            scenario,
            str(dest_id),
            start + timedelta(day),
            int(rng.poisson(volume * 4e-4 * multiplier(day))),
            int(volume),
        )
        for scenario, multiplier in multipliers.items()
        for dest_id in range(40)
        for day, volume in enumerate(rng.integers(10_000, 30_000, 70))
        if day % 11
    ]
    shifts = rate_level_shifts(
        create_dataframe(
            spark, [*rows, ("one day", "0", start, 1, 1)], ROUTE_DAY_SCHEMA
        )
    ).collect()
    assert sorted(
        (shift.center, shift.direction, int(shift.dest_center)) for shift in shifts
    ) == [
        (scenario, scenario, dest_id)
        for scenario in ("down", "up")
        for dest_id in range(40)
    ]
    assert all(
        abs((shift.shift_date - start).days - shift_day) <= 3 for shift in shifts
    )


def test_level_shifts_fall_on_observed_route_days_and_meet_thresholds(spark, folder):
    route_day_keys = {row[:3] for row in to_tuples(run_sql(ROUTE_DAYS_SQL, folder))}
    for shift in queries.rate_level_shifts(spark, folder).collect():
        low_rate, high_rate = (shift.rate_before, shift.rate_after)[
            :: 1 if shift.direction == "up" else -1
        ]
        assert (
            shift[:3] in route_day_keys
            and high_rate >= 1.39 * low_rate
            and min(shift.days_before, shift.days_after) >= 7
        )


def test_detects_start_and_end_of_month_long_level_shift(spark):
    start = date(2024, 1, 1)
    rows = [
        ("A", "B", start + timedelta(day), 30 if 60 <= day < 90 else 10, 20_000)
        for day in range(150)
    ]
    shifts_df = rate_level_shifts(
        create_dataframe(spark, rows, ROUTE_DAY_SCHEMA)
    ).select("shift_date", "direction")
    assert_same_rows(
        shifts_df, [(start + timedelta(60), "up"), (start + timedelta(90), "down")]
    )


def test_detects_rate_doubling_with_low_damage_counts(spark):
    start = date(2024, 1, 1)
    rows = [
        ("A", "B", start + timedelta(day), 3 if day >= 40 else 1 + day % 2, 5_000)
        for day in range(80)
    ]
    shifts_df = rate_level_shifts(
        create_dataframe(spark, rows, ROUTE_DAY_SCHEMA)
    ).select("shift_date", "rate_before", "rate_after")
    assert to_tuples(shifts_df) == [(start + timedelta(40), 30.0, 60.0)]


def test_detects_consecutive_level_shifts_with_correct_rates(spark):
    start = date(2024, 1, 1)
    series = {"up": [20, 60, 180], "down": [180, 60, 20], "twice": [20, 80, 20, 80]}
    rows = [
        (name, "B", start + timedelta(day), levels[day // 25], 100_000)
        for name, levels in series.items()
        for day in range(25 * len(levels))
    ]
    shifts_df = rate_level_shifts(create_dataframe(spark, rows, ROUTE_DAY_SCHEMA))
    assert_same_rows(
        shifts_df.select("center", "shift_date", "rate_before", "rate_after"),
        [
            (name, start + timedelta(25 * step), *rates)
            for name, levels in series.items()
            for step, rates in enumerate(pairwise(levels), 1)
        ],
    )


def test_forecast_uses_weekly_seasonality_from_older_history(spark):
    def build_volume_rows(center, old_monday_volume):
        days = (FORECAST_CUTOFF - timedelta(days_ago) for days_ago in range(1, 365))
        recent_start = FORECAST_CUTOFF - timedelta(100)
        return [
            (
                center,
                day,
                (
                    old_monday_volume
                    if day.weekday() == 0 and day < recent_start
                    else 1000
                ),
            )
            for day in days
        ]

    rows = build_volume_rows("flat", 1000) + build_volume_rows("peaked", 3000)
    volume_df = create_dataframe(
        spark, rows, "center string, biz_date date, unloaded long"
    )
    monday_forecasts_df = forecast.forecast_center_volume(
        volume_df, FORECAST_CUTOFF
    ).where(F.weekday("biz_date") == 0)
    forecast_by_center = dict(
        to_tuples(monday_forecasts_df.select("center", "forecast"))
    )
    assert forecast_by_center["peaked"] > 1.2 * forecast_by_center["flat"]

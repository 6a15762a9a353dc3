"""Change point detection for sustained level shifts in route damage rates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemart.functions.rates import rate_per_100k
from ratemart.operators.totals import LINK_KEYS
from ratemart.session import materialize

# Minimum score by window span (observations per side). The long span detects small shifts on low-volume routes and
# the short span locates short-lived levels. A stable route yields a false positive about once in 400 quarters.
MIN_SCORE_BY_SPAN = {21: 4.5, 56: 4.0}

_OBSERVATION = (*LINK_KEYS, "biz_date", "damaged", "unloaded")
_SPIKE_NEIGHBOURS = 3
_SPIKE_DEVIATIONS = 4


def rate_level_shifts(
    route_days: DataFrame,
    min_scores: Mapping[int, float] = MIN_SCORE_BY_SPAN,
    min_days: int = 7,
    min_ratio: float = 1.4,
) -> DataFrame:
    """Return one row per link and `shift_date` (the first day of a new level), with the rates before and after.

    Isolated spikes are removed first. Each remaining day is scored by comparing the window before it with the
    window starting on it. The `score` measures, in standard deviations, how much better two rates fit than one
    (a Poisson likelihood ratio, adjusted for overdispersion within the windows).
    A link is split at its highest-scoring day, provided it has `min_days` observations on each side and the rate
    changes by a factor of at least `min_ratio`. This repeats on both segments until none can be split (binary
    segmentation). The reported rates and day counts cover the full segments on either side of the shift.
    """
    observations = _remove_spikes(
        route_days, Window.partitionBy(*LINK_KEYS).orderBy("biz_date")
    )
    initial_level = F.lit(None).cast("struct<shift_date: date, score: double>")
    pending = observations.select(*_OBSERVATION, initial_level.alias("level"))
    final_segments = []
    while True:
        scored = materialize(
            _with_best_change_point(pending, min_scores, min_days, min_ratio)
        )
        final_segments.append(scored.filter(F.col("cut").isNull()))
        level = F.when(
            F.col("biz_date") >= F.col("cut.shift_date"), F.col("cut")
        ).otherwise(F.col("level"))
        pending = scored.filter(F.col("cut").isNotNull()).select(
            *_OBSERVATION, level.alias("level")
        )
        if pending.isEmpty():
            break

    totals = F.struct(
        F.count("*").alias("days"),
        *(F.sum(name).alias(name) for name in ("damaged", "unloaded")),
    )
    before, after = F.col("before"), F.col("after")
    return (
        reduce(DataFrame.union, final_segments)
        .groupBy(*LINK_KEYS, "level")
        .agg(totals.alias("after"))
        .withColumn(
            "before", F.lag(after).over(Window.partitionBy(*LINK_KEYS).orderBy("level"))
        )
        .filter(_rates_differ(before, after, min_ratio))
        .select(
            *LINK_KEYS,
            "level.shift_date",
            F.when(_rate(after) > _rate(before), "up")
            .otherwise("down")
            .alias("direction"),
            rate_per_100k(before.damaged, before.unloaded).alias("rate_before"),
            rate_per_100k(after.damaged, after.unloaded).alias("rate_after"),
            before.days.alias("days_before"),
            after.days.alias("days_after"),
            F.round("level.score", 2).alias("score"),
        )
    )


def _with_best_change_point(
    df: DataFrame, min_scores: Mapping[int, float], min_days: int, min_ratio: float
) -> DataFrame:
    """Add `cut`, the best change point (`shift_date` and `score`) in each `level` segment, or null if there is none."""
    segment_window = Window.partitionBy(*LINK_KEYS, "level")
    date_window = segment_window.orderBy("biz_date")

    def score_candidate(span: int) -> Column:
        before = F.col(f"before_{span}")
        after = F.col(f"after_{span}")
        score = _change_point_score(before, after)
        has_min_days = F.least(before.days, after.days) >= min_days
        return F.when(
            has_min_days
            & _rates_differ(before, after, min_ratio)
            & (score >= min_scores[span]),
            score,
        )

    best_change_point = F.max_by(
        F.struct(F.col("biz_date").alias("shift_date"), "score"), "score"
    )
    return (
        df.select(
            "*",
            *(
                _segment_stats(date_window.rowsBetween(-span, -1)).alias(
                    f"before_{span}"
                )
                for span in min_scores
            ),
            *(
                _segment_stats(date_window.rowsBetween(0, span - 1)).alias(
                    f"after_{span}"
                )
                for span in min_scores
            ),
        )
        .withColumn("score", F.array_max(F.array(*map(score_candidate, min_scores))))
        .select(*df.columns, best_change_point.over(segment_window).alias("cut"))
    )


def _rate(totals: Column) -> Column:
    return totals.damaged / totals.unloaded


def _rates_differ(before: Column, after: Column, min_ratio: float) -> Column:
    return (_rate(after) >= min_ratio * _rate(before)) | (
        _rate(before) >= min_ratio * _rate(after)
    )


def _remove_spikes(route_days: DataFrame, date_window: WindowSpec) -> DataFrame:
    """Drop days whose damage rate is far above that of both the preceding and following windows.

    The first day of a new level is kept because it is consistent with the following window.
    """

    def compute_rate(window: WindowSpec) -> Column:
        return F.sum("damaged").over(window) / F.sum("unloaded").over(window)

    preceding = date_window.rowsBetween(-_SPIKE_NEIGHBOURS, -1)
    following = date_window.rowsBetween(1, _SPIKE_NEIGHBOURS)
    expected = (
        F.greatest(compute_rate(preceding), compute_rate(following)) * F.col("unloaded")
        + 1
    )
    is_spike = F.col("damaged") > expected + _SPIKE_DEVIATIONS * F.sqrt(expected)
    return route_days.withColumn("is_spike", is_spike).filter(
        ~F.col("is_spike").eqNullSafe(True)
    )


def _segment_stats(window: WindowSpec) -> Column:
    """Return a struct of the window's totals and `scatter`, its Pearson chi-squared statistic under a constant rate."""
    damaged = F.sum("damaged").over(window)
    unloaded = F.sum("unloaded").over(window)
    weighted_sum_squares = F.sum(F.pow("damaged", 2) / F.col("unloaded")).over(window)
    return F.struct(
        F.count("*").over(window).alias("days"),
        damaged.alias("damaged"),
        unloaded.alias("unloaded"),
        F.zeroifnull(
            weighted_sum_squares * F.try_divide(unloaded, damaged) - damaged
        ).alias("scatter"),
    )


def _change_point_score(before: Column, after: Column) -> Column:
    def log_likelihood(damaged: Column, unloaded: Column) -> Column:
        return F.when(damaged > 0, damaged * F.log(damaged / unloaded)).otherwise(0.0)

    split_loglik = log_likelihood(before.damaged, before.unloaded) + log_likelihood(
        after.damaged, after.unloaded
    )
    pooled_loglik = log_likelihood(
        before.damaged + after.damaged, before.unloaded + after.unloaded
    )
    dispersion = F.try_divide(
        before.scatter + after.scatter, before.days + after.days - 2
    )
    return F.sqrt(
        F.greatest(2 * (split_loglik - pooled_loglik), F.lit(0.0))
        / F.greatest(dispersion, F.lit(1.0))
    )

"""Poisson models of route damage risk that combine route history with center-level and network-wide rates.

Route-days are aggregated by link first, so fitting reads only one row per link.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.functions.rates import RATE_BASE
from ratemart.operators.totals import LINK_KEYS, sum_by
from ratemart.session import materialize

_PREDICTION_DECIMALS = 6


def smoothed_route_rates(route_days: DataFrame) -> DataFrame:
    """Shrink each link's rate towards the network rate, with stronger shrinkage for lower-volume links.

    Uses Marshall's empirical Bayes estimator ("Mapping disease and mortality rates using empirical
    Bayes estimators", 1991): the true variance of the rates is their observed variance minus the Poisson noise.
    """
    links = materialize(sum_by(route_days, *LINK_KEYS))
    rate = F.col("damaged") / F.col("unloaded")
    volume = F.sum("unloaded")
    mean_rate = F.sum("damaged") / volume
    observed_variance = F.sum(rate * F.col("damaged")) / volume - mean_rate * mean_rate
    true_variance = F.greatest(
        observed_variance - mean_rate * F.count("*") / volume, F.lit(0.0)
    )
    prior_mean, prior_variance = links.agg(
        F.zeroifnull(mean_rate), true_variance
    ).first()

    link_weight = (
        prior_variance / (prior_variance + prior_mean / F.col("unloaded"))
        if prior_variance
        else F.lit(0.0)
    )
    return links.withColumns(
        {
            "own_weight": link_weight,
            "smoothed_rate": RATE_BASE
            * (prior_mean + link_weight * (rate - prior_mean)),
        }
    )


def sender_receiver_effects(route_days: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate each center's multiplicative effect on the network damage rate, as a sender and as a receiver."""
    links = materialize(sum_by(route_days, *LINK_KEYS))
    totals = sum_by(links).first()
    senders, receivers = _fit_sender_receiver_factors(
        links, totals.damaged / totals.unloaded if totals.unloaded else 0.0, sweeps
    )
    sender_effects = senders.withColumnRenamed("damaged", "sent_damaged")
    receiver_effects = receivers.withColumnsRenamed(
        {"dest_center": "center", "damaged": "received_damaged"}
    )
    defaults = {
        "sent_damaged": 0,
        "received_damaged": 0,
        "sender_factor": 1.0,
        "receiver_factor": 1.0,
    }
    return (
        sender_effects.join(receiver_effects, "center", "full")
        .fillna(defaults)
        .select("center", *defaults)
    )


def predict_route_damage(
    route_days: DataFrame, cutoff: date, half_life_days: float = 21.0
) -> DataFrame:
    """Train on route-days before `cutoff` and return those on or after it with their `predicted` damage.

    The prediction is the product of volume, the network rate, and the sender, receiver and link factors.
    Each factor is shrunk towards 1 and defaults to 1 for an unseen center or link. Training weights
    decay exponentially with age, so the model adapts to level shifts.
    """
    daily_totals = materialize(route_days)
    training = daily_totals.filter(F.col("biz_date") < cutoff)
    age_days = F.datediff(training.agg(F.max("biz_date")).scalar(), "biz_date")
    weight = F.greatest(F.pow(0.5, age_days / half_life_days), F.lit(1e-6))
    links = materialize(
        sum_by(
            training.withColumns(
                {name: F.col(name) * weight for name in ("damaged", "unloaded")}
            ),
            *LINK_KEYS,
        )
    )
    totals = sum_by(links).fillna(0).first()
    base_rate = (totals.damaged + 1) / (totals.unloaded + RATE_BASE)
    senders, receivers = _fit_sender_receiver_factors(links, base_rate, sweeps=3)

    def with_expected_damage(df: DataFrame) -> DataFrame:
        return (
            df.join(senders.drop("damaged"), "center", "left")
            .join(receivers.drop("damaged"), "dest_center", "left")
            .fillna(1.0, ["sender_factor", "receiver_factor"])
            .withColumn(
                "expected",
                F.col("unloaded")
                * base_rate
                * F.col("sender_factor")
                * F.col("receiver_factor"),
            )
        )

    fitted = with_expected_damage(links)
    link_factors = fitted.select(*LINK_KEYS, _shrunk_ratio(fitted).alias("link_factor"))
    # Round away floating-point differences caused by nondeterministic summation order across tasks.
    predicted = F.round(
        F.col("expected") * F.coalesce("link_factor", F.lit(1.0)), _PREDICTION_DECIMALS
    )
    return (
        with_expected_damage(daily_totals.filter(F.col("biz_date") >= cutoff))
        .join(link_factors, list(LINK_KEYS), "left")
        .withColumn(
            "predicted", F.greatest(predicted, F.lit(10.0**-_PREDICTION_DECIMALS))
        )
        .select(*LINK_KEYS, "biz_date", "unloaded", "damaged", "predicted")
    )


def _fit_sender_receiver_factors(
    links: DataFrame, base_rate: float, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Alternately fit sender and receiver factors as observed-to-expected damage ratios with add-one smoothing."""
    if sweeps < 1:
        raise ValueError("need at least one sweep")

    def update_factors(
        df: DataFrame, center_col: str, factor_col: str, fixed_factor_col: str
    ) -> DataFrame:
        expected = F.sum(base_rate * F.col("unloaded") * F.col(fixed_factor_col))
        observed = F.sum("damaged")
        ratio = (1 + observed) / (1 + expected)
        return materialize(
            df.groupBy(center_col).agg(
                observed.alias("damaged"), ratio.alias(factor_col)
            )
        )

    with_receivers = links.withColumn("receiver_factor", F.lit(1.0))
    for _ in range(sweeps):
        senders = update_factors(
            with_receivers, "center", "sender_factor", "receiver_factor"
        )
        with_senders = links.join(senders.drop("damaged"), "center")
        receivers = update_factors(
            with_senders, "dest_center", "receiver_factor", "sender_factor"
        )
        with_receivers = links.join(receivers.drop("damaged"), "dest_center")
    return senders, receivers


def _shrunk_ratio(fitted: DataFrame) -> Column:
    """Return the observed-to-expected damage ratio under a gamma prior with mean 1 and method-of-moments variance."""
    observed = F.col("damaged")
    expected = F.col("expected")
    overdispersion = F.try_divide(
        F.sum((observed - expected) ** 2 - expected), F.sum(expected**2)
    )
    prior_variance = max(fitted.agg(overdispersion).first()[0] or 0.0, 0.0)
    return (1 + prior_variance * observed) / (1 + prior_variance * expected)

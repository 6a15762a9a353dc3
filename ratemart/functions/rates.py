"""Shares, rates and percentage changes, rounded as published in the reports.

Floating-point error can round ties incorrectly (23/160 is 14.375%, but evaluates to 14.3749...), so values are
rounded using integer arithmetic before conversion to double. All functions return null for a null operand
or a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_BASE = 100_000

_WIDE_DECIMAL = "decimal(20,0)"


def rounded_quotient(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """Compute `factor * numerator / denominator` for integers, with exact rounding half away from zero.

    Twice the quotient is computed with 64-bit integer division, falling back to slower decimals for the rare
    product that would overflow. Moving it one unit away from zero and halving it gives the rounded quotient.
    """
    divisor = F.nullif(denominator, F.lit(0))
    doubled_quotient = F.when(
        F.abs(numerator) < 2**62 // factor,
        _integer_divide(numerator.cast("bigint") * (2 * factor), divisor),
    ).otherwise(
        _integer_divide(
            numerator.cast(_WIDE_DECIMAL) * (2 * factor), divisor.cast(_WIDE_DECIMAL)
        )
    )
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return _integer_divide(doubled_quotient + sign, F.lit(2))


def to_hundredths(value: Column) -> Column:
    """Convert a value with two decimal places to an exact integer number of hundredths."""
    return F.rint(value * 100).cast("bigint")


def share_pct(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_quotient(part, whole, 100 * 100) / 100


def rate_per_100k(damaged: Column, unloaded: Column) -> Column:
    """Return damaged parcels per 100,000 unloaded, rounded to two decimal places."""
    return rounded_quotient(damaged, unloaded, RATE_BASE * 100) / 100


def change_pct(rate: Column, previous: Column) -> Column:
    """Return the percentage change between two published (already rounded) rates, to two decimal places."""
    return share_pct(
        to_hundredths(rate) - to_hundredths(previous), to_hundredths(previous)
    )


def period_rate(damaged: Column, unloaded: Column) -> Column:
    """Return the rate for a wide report's totals, which by convention uses floating-point half-even rounding."""
    return F.rint(F.try_divide(damaged, unloaded) * RATE_BASE * 100) / 100


def mean_rate(rate: Column) -> Column:
    """Aggregate published rates to their mean, summing as integers so the result is independent of row order."""
    return F.try_divide(F.sum(to_hundredths(rate)), F.count(rate) * 100)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

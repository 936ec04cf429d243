"""Price and quantity arithmetic that keeps rounding errors from affecting threshold checks.

Spark reduces the scale of a decimal result whose precision would exceed 38, so exact comparisons
and means are computed on scaled integers in units of 1e-8.
"""

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    try_divide,
    try_mod,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

AMOUNT_TYPE = "decimal(20,8)"
TOTAL_TYPE = "decimal(38,8)"

# A number in plain or scientific notation. Exponents over three digits would stall decimal conversion.
NUMERIC_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?\s*\z"

_SCALE_FACTOR = 10**8

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4_000


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def to_scaled_units(amount: Column) -> Column:
    """Scale an amount with up to eight decimal places to an integer for lossless multiplication."""
    return (amount * _SCALE_FACTOR).cast("decimal(38,0)")


def exceeds_multiple(
    value_units: Column, multiplier: float, base_units: Column
) -> Column:
    """Check whether value > multiplier * base using exact arithmetic; false for ties and nulls."""
    ratio = Fraction(str(multiplier))
    return coalesce(
        value_units * ratio.denominator > base_units * ratio.numerator, lit(False)
    )


def exceeds_with_tolerance(
    value: Column, threshold: Column | float, tolerance: float
) -> Column:
    """Check whether a double exceeds ``threshold`` by more than the relative ``tolerance``.

    The tolerance keeps floating-point error from breaking a tie. Null and NaN thresholds are never exceeded.
    """
    threshold = lit(threshold).cast("double")
    return coalesce(value > threshold + F.abs(threshold) * tolerance, lit(False))


def rounded_quotient(dividend_units: Column, divisor: Column) -> Column:
    """Divide scaled units by an integer to get an amount, rounded once, half away from zero; null for divisor 0."""
    remainder = try_mod(dividend_units, divisor)
    truncated_quotient = try_divide(dividend_units - remainder, divisor)
    adjustment = when(
        F.abs(remainder) * 2 >= F.abs(divisor), signum(remainder) * signum(divisor)
    ).otherwise(0)
    return (truncated_quotient + adjustment.cast("int")).try_cast(
        "decimal(29,0)"
    ) * lit(Decimal(1) / _SCALE_FACTOR)


def rounded_mean(amount_sum: Column, count: Column) -> Column:
    """Compute the mean from a sum and a count, rounded to eight decimal places."""
    return rounded_quotient(to_scaled_units(amount_sum), count).try_cast(AMOUNT_TYPE)


def round_for_display(value: Column | str, scale: int) -> Column:
    """Round a value for dashboards: first to the stored eight decimal places, then to ``scale`` places."""
    value = col(value) if isinstance(value, str) else value
    return value.try_cast(TOTAL_TYPE).try_cast(f"decimal(20,{scale})")


def population_stddev(value: Column) -> Column:
    """Return the population standard deviation, or exactly 0 when all values are equal."""
    value = value.cast("double")
    return when(F.max(value) == F.min(value), 0.0).otherwise(stddev_pop(value))


def stddev_exceeds(amount: Column, threshold: float) -> Column:
    """Build an aggregate that checks whether the population standard deviation strictly exceeds ``threshold``.

    Uses exact sums, falling back to the floating-point standard deviation only if they overflow 38 digits.
    """
    units = to_scaled_units(amount)
    squared_units = try_multiply(units, units)
    count = F.count(amount)
    min_units = to_scaled_units(F.min(amount))
    sum_units = to_scaled_units(F.sum(amount))
    # Moments about the minimum stay small regardless of the magnitude of the amounts.
    first_moment = sum_units - count * min_units
    second_moment = try_subtract(
        try_sum(squared_units), try_multiply(min_units, sum_units + first_moment)
    )
    scaled_variance = try_subtract(
        try_multiply(count, second_moment), try_multiply(first_moment, first_moment)
    )
    ratio = Fraction(str(threshold)) * _SCALE_FACTOR
    scaled_threshold = try_multiply(count, lit(Decimal(ratio.numerator)))
    exact_result = try_multiply(
        scaled_variance, lit(Decimal(ratio.denominator**2))
    ) > try_multiply(scaled_threshold, F.abs(scaled_threshold))
    squares_fit_precision = greatest(-F.min(amount), F.max(amount)) < 10**11
    return coalesce(
        when(squares_fit_precision, exact_result),
        population_stddev(amount) > threshold,
        lit(False),
    )


def percentiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Compute named approximate quantiles from one mergeable sketch; each result is a value from the group."""
    estimates = percentile_approx(value, list(quantiles.values()), _PERCENTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]

"""ANSI-safe arithmetic and the two rounding modes used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it in averages."""
    return nanvl(value, lit(None))


def ratio_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole`, or 0 if the ratio is undefined."""
    return coalesce(try_divide(part, whole), lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return try_divide(part, whole) * 100


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to `[low, high]`, preserving nulls unlike `least` and `greatest`."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round the scaled double half to even, matching NumPy and pandas. Used for dashboards.

    `bround` uses the decimal representation instead, so it rounds 1.015 to 1.02 rather than 1.01.
    """
    scale = 10.0**places
    return rint(value * scale) / scale


def exact_quotient(
    dividend: Column, divisor: Column, places: int, precision: int = 5
) -> Column:
    """Divide two non-negative exact numerics, rounding half up to a decimal. Used for the ledger.

    Integer division avoids intermediate rounding, so 2300 / 160 gives 14.38 rather than the
    14.37 that floating-point arithmetic can produce.
    """
    scale = 10**places
    adjusted_dividend = dividend.cast("decimal(28,6)") * (2 * scale) + divisor
    scaled_quotient = call_function("div", adjusted_dividend, divisor * 2)
    return (scaled_quotient.cast("decimal(20,0)") / scale).cast(
        f"decimal({precision},{places})"
    )

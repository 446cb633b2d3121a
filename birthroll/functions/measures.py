"""Column expressions for arithmetic on counts, years and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def residual_diff(national_total: Column, state_total: Column) -> Column:
    """Subtract the state total from the national total, treating a null state total as zero."""
    return national_total.cast("bigint") - F.coalesce(state_total, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(numerator, denominator)


def narrow_total(total: Column) -> Column:
    """Downcast a 64-bit sum to a 32-bit integer, returning null on overflow."""
    return total.try_cast("int")


def min_max_scale(value: Column, window: WindowSpec) -> Column:
    """Min-max scale ``value`` to [0, 1] over ``window``; return 0.5 if all values are equal."""
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    scaled = F.coalesce(
        F.try_divide(value - min_value, max_value - min_value), F.lit(0.5)
    )
    return F.when(value.isNotNull(), scaled)


def mean_squared_log_error(prediction_col: str, actual_col: str) -> Column:
    """Return the MSLE aggregate, which weights relative errors alike for rare and common names."""
    return F.avg((F.log1p(prediction_col) - F.log1p(actual_col)) ** 2)


def decade_of(year: Column) -> Column:
    """Round ``year`` down to a multiple of ten."""
    return year.cast("int") - F.pmod(year, F.lit(10))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the precision loss of floating-point division."""
    return F.call_function("div", dividend, divisor)


def exact_fraction_key(numerator: Column, denominator: Column) -> Column:
    """Build a collision-free sort key for fractions in [0, 1].

    The key holds the first 36 decimal places, enough to distinguish all fractions with
    denominators below 10^18.
    """
    scale = F.lit(10**18).cast("decimal(19,0)")
    scaled = numerator.cast("decimal(18,0)") * scale
    rem = (scaled % denominator).cast("decimal(18,0)")
    return F.array(
        integer_divide(scaled, denominator), integer_divide(rem * scale, denominator)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    day = F.lit(MICROSECONDS_PER_DAY)
    return F.date_from_unix_date(
        integer_divide(micros - F.pmod(micros, day), day).cast("int")
    )

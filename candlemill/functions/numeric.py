"""Numeric validation helpers and two methods of rounding to cents.

Neither ``round`` nor ``bround`` reproduces the published values, and both use ``BigDecimal``.
These expressions use plain double arithmetic and stay within Spark's generated code.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1e6
MICROS_PER_CENT = 1e4
# Fixed-point scale for the fractional-cent remainder of a price.
SUBUNITS_PER_CENT = 10**14


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. NaN fails because Spark orders it above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check whether a double is finite and positive. Supports Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def positive(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def whole_number(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it does not fit in a 64-bit integer."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def simple_return(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return between two prices; null unless both are positive."""
    return F.when((start_price > 0) & (end_price > 0), end_price / start_price - 1)


def round_indicator(value: Column) -> Column:
    """Round to cents after scaling by 100, ties to even: 2.675 gives 2.68."""
    # Adding zero turns the -0.0 of a tiny negative value into 0.0.
    return F.rint(value * 100) / 100 + 0.0


def round_price(value: Column) -> Column:
    """Round to cents using the exact binary value, ties to even: 2.675 gives 2.67.

    Scaling by 100 can turn a value near a half cent into an exact tie. Since
    100 = 128 - 32 + 4 and multiplying by a power of two is exact, the scaling error can be
    recovered, and its sign determines which side of the tie the original value is on.
    """
    scaled = value * 100
    nearest = F.rint(scaled)
    scaling_error = value * 128 - scaled - value * 32 + value * 4
    tie_corrected = F.rint(scaled + F.signum(scaling_error) / 2)
    cents = F.when(F.abs(scaled - nearest) == 0.5, tie_corrected).otherwise(nearest)
    return F.when(F.abs(scaled) < 2.0**53, cents / 100 + 0.0).otherwise(value)


def to_micros(price: Column) -> Column:
    """Convert a price to millionths, giving a whole number if it has at most six decimal places."""
    scaled = price * MICROS_PER_UNIT
    rounded = F.rint(scaled)
    return F.when(rounded / MICROS_PER_UNIT == price, rounded).otherwise(scaled)


def split_cents(price: Column) -> tuple[Column, Column]:
    """Split a price's decimal value into the nearest whole cents and a remainder in subunits.

    Both parts sum exactly, like decimals, but use native arithmetic. This supports 16 decimal
    places, which covers every digit of a double of at least 1, and sums of up to 10**13.
    """
    cents = F.rint(price * 100)
    remainder = price.try_cast("decimal(30, 16)") * 100 - cents.try_cast(
        "decimal(16, 0)"
    )
    subunits = (remainder.try_cast("decimal(15, 14)") * SUBUNITS_PER_CENT).cast(
        "bigint"
    )
    return cents, F.coalesce(F.when(cents / 100 != price, subunits), F.lit(0))


def exact_mean(cents: Column, subunits: Column, count: Column) -> Column:
    """Compute the mean from summed :func:`split_cents` parts, rounded to cents with ties to even.

    Returns null if ``count`` is 0.
    """
    # Only multiples of a half cent can tie, so any nonzero remainder is treated as a quarter cent.
    remainder = F.pmod(subunits, F.lit(SUBUNITS_PER_CENT // 2))
    total_cents = (
        cents + (subunits - remainder) / SUBUNITS_PER_CENT + F.signum(remainder) / 4
    )
    return F.rint(F.try_divide(total_cents, count)) / 100 + 0.0


def rounded_mean(micros: Column, count: Column) -> Column:
    """Compute the mean from a sum in millionths, rounded to cents with ties to even.

    Returns null if ``count`` is 0.
    """
    return F.rint(F.try_divide(micros, count * MICROS_PER_CENT)) / 100 + 0.0

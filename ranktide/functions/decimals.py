"""Exact arithmetic on ratios.

Spark rounds a decimal division to the scale of its result type. Rounding a second time can make the
last digit wrong, so this module computes ratios with integer division.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_LONG_MAX = 2**63 - 1


def truncated_quotient(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` truncated toward zero, or null on division by zero."""
    return F.call_function("div", numerator, F.nullifzero(denominator))


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Return the exact ``numerator / denominator`` rounded once, half up (away from zero).

    Half-up rounding depends only on the first dropped digit, so the quotient is truncated after it.
    Integers use 64-bit arithmetic, which is several times faster, unless it would overflow.
    """
    scale_factor = 10 ** (result_type.scale + 1)
    fits_in_long = numerator.between(
        -(_LONG_MAX // scale_factor), _LONG_MAX // scale_factor
    )
    scaled_quotient = F.when(
        fits_in_long, truncated_quotient(numerator * scale_factor, denominator)
    ).otherwise(
        truncated_quotient(numerator * F.lit(Decimal(scale_factor)), denominator)
    )
    return (scaled_quotient * F.lit(1 / Decimal(scale_factor))).cast(result_type)


def to_hundredths(value: Column | str) -> Column:
    """Convert a value with two decimal places to an integer number of hundredths."""
    return (_to_column(value) * 100).cast("long")


def exact_mean_sort_keys(total: Column, count: Column) -> list[Column]:
    """Return sort keys that order means of scale-2 decimals exactly, up to 10^12 values each."""
    remainder = (to_hundredths(total) % count).cast("decimal(12,0)")
    return [
        truncated_quotient(to_hundredths(total), count),
        remainder / count.cast("decimal(25,0)"),
    ]


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products of counts cannot overflow."""
    return _to_column(count).cast("decimal(19,0)")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

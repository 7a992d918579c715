"""Number and label formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of site names that cover an entire domain.
DOMAIN_PREFIX = "sc-domain:"

# Trend labels for the position-change report.
TREND_NEW = "NEW"
TREND_UP = "↑ "
TREND_DOWN = "↓ "
TREND_FLAT = "→ 0"


def format_decimal(value: Column, scale: int = 1, signed: bool = False) -> Column:
    """Format a decimal with ``scale`` decimal places, rounding half up. Nulls are preserved."""
    text = F.round(value, scale).cast(f"decimal(38,{scale})").cast("string")
    return (
        F.when(value > 0, F.concat(F.lit("+"), text)).otherwise(text)
        if signed
        else text
    )


def format_percent(fraction: Column, scale: int = 1) -> Column:
    """Format a fraction as a percentage, such as ``12.5%``."""
    return F.concat(format_decimal(fraction * 100, scale), F.lit("%"))


def store_label(domain: Column | str = "domain") -> Column:
    """Strip the first ``len(DOMAIN_PREFIX)`` characters, even if they do not match the prefix."""
    return F.substr(domain, F.lit(len(DOMAIN_PREFIX) + 1))


def trend_label(current: Column, previous: Column) -> Column:
    """Return a label such as ``NEW``, ``↑ 2.5``, ``↓ 1.5`` or ``→ 0``.

    The arrow is based on the unrounded difference, so a tiny gain shows as ``↑ 0.0``.
    """
    abs_change = format_decimal(F.abs(previous - current))
    return (
        F.when(previous.isNull(), TREND_NEW)
        .when(current < previous, F.concat(F.lit(TREND_UP), abs_change))
        .when(current > previous, F.concat(F.lit(TREND_DOWN), abs_change))
        .otherwise(TREND_FLAT)
    )

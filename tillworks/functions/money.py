"""Column expressions for revenue, units and rounding.

Amounts stay exact decimals until output, so totals do not depend on partitioning. Rounding is
applied once, as the final step, using HALF_UP (ties away from zero).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

from tillworks.model import COUNT, REVENUE


def gross_revenue() -> Column:
    """Return an order line's quantity times its unit price, or 0 if either is null."""
    return zero_if_null(col("quantity") * col("unit_price"))


def net_revenue() -> Column:
    """Return an order line's signed revenue after discount. A null discount means full price."""
    return (
        gross_revenue()
        * (100 - zero_if_null(col("discount_percent")))
        * Decimal("0.01")
    )


def units_purchased() -> Column:
    """Return an order line's quantity if it is positive, else 0."""
    return greatest(col("quantity").cast(COUNT), lit(0))


def units_returned() -> Column:
    """Return the absolute value of an order line's quantity if it is negative, else 0."""
    return greatest(-col("quantity").cast(COUNT), lit(0))


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def round_amount(amount: Column | str, places: int = 2) -> Column:
    """Round an exact amount and cast it to double for output."""
    return F.round(amount, places).cast("double")


def exact_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the exact quotient rounded to `places` (at most 6); null for a 0 or null denominator.

    Decimal division rounds at the sixth place, so rounding again could cause a double-rounding
    error. To avoid this, the quotient is scaled so that its sixth place is the last requested digit.
    """
    scale_factor = 10 ** (REVENUE.scale - places)
    scaled_ratio = try_divide(
        numerator.cast(REVENUE), denominator.cast(REVENUE) * scale_factor
    )
    return scaled_ratio * scale_factor


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return `exact_ratio` as a rounded double for output."""
    return round_amount(exact_ratio(numerator, denominator, places), places)


def percent_of(part: Column, total: Column) -> Column:
    return rounded_ratio(part * 100, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change: null if `previous` is 0 or null, sign-flipped if it is negative."""
    return percent_of(current - previous, previous)

"""Exact decimal arithmetic for line totals and their sums."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

LINE_TOTAL_TYPE = "decimal(14,2)"
GRAND_TOTAL_TYPE = "decimal(24,2)"


def line_total(quantity: str, unit_amount: str) -> Column:
    """Multiply and round to cents, half away from zero; return null on line total overflow."""
    return expr(f"try_cast({quantity} * {unit_amount} AS {LINE_TOTAL_TYPE})")


def total(amount: str) -> Column:
    """Sum a column or SQL expression, returning 0 instead of null when there are no values."""
    return expr(f"cast(coalesce(sum({amount}), 0) AS {GRAND_TOTAL_TYPE})")


def ratio(dividend: str, divisor: str) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return expr(f"try_divide(double({dividend}), double({divisor}))")


def percent(part: str, whole: str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(f"100 * ({part})", whole)

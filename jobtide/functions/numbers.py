"""Sums, ratios and rounding with the precision required by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two counts, rounding half up to `places` decimals. Division by zero returns null.

    Rounding uses integer arithmetic because 201/200 as a double is just below 1.005 and would
    round down.
    """
    scale = 10**places
    divisor = F.nullif(2 * denominator, F.lit(0))
    return F.call_function("div", 2 * scale * numerator + denominator, divisor) / float(
        scale
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to `places` decimals by scaling, rounding half to even, and scaling back."""
    scale = float(10**places)
    return F.rint(value * scale) / scale

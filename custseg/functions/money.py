"""Monetary arithmetic with the rounding rules of the RFM table."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_zero(x: Column) -> Column:
    """Write -0.0 as 0.0 so that totals compare and print cleanly."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def line_total(quantity: Column, unit_price: Column, scale: int = 0) -> Column:
    """Quantity times unit price in double precision, rounded half away from zero.

    ``scale`` 0 rounds each line to a whole unit, which is what the RFM table
    expects; a larger scale keeps pence.
    """
    return positive_zero(F.round(quantity.cast("double") * unit_price, scale))


def money_sum(total: Column, scale: int = 2) -> Column:
    """Aggregate: sum of line totals rounded to ``scale`` places."""
    return positive_zero(F.round(F.sum(total), scale))

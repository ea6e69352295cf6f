"""Sums and comparisons of monetary amounts that have cent precision but are stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_A_CENT = 0.005

# At or above this magnitude, a double lacks the precision to represent cents reliably.
_CENTS_LIMIT = 1e13


def total(amount: Column | str) -> Column:
    """Sum `amount`, ignoring nulls. The aggregate is null if there are no non-null values.

    Floating-point error in a plain sum depends on row count and order, which can change cents and
    break ties. Whole cents are therefore summed as integers, which doubles represent exactly, and
    the remainders are summed separately. Unlike a decimal sum, this uses only primitive arithmetic.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = F.when(F.abs(amount) < _CENTS_LIMIT, F.rint(amount * 100)).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def total_sql(amount: str) -> str:
    """Return the Spark SQL equivalent of `total`, for use in views."""
    cents = f"if(abs({amount}) < {_CENTS_LIMIT}D, rint({amount} * 100), 0D)"
    return f"sum({cents}) / 100 + sum({amount} - {cents} / 100)"


def round_to_cents(amount: Column | str) -> Column:
    """Round `amount` to two decimal places, half away from zero."""
    return F.round(amount, 2)


def amounts_differ(reported: Column, computed: Column) -> Column:
    """Return whether two amounts differ by more than half a cent, or null if either is null."""
    return F.abs(reported - computed) > HALF_A_CENT

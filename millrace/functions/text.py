"""Strict parsers for string values.

Spark's built-in casts also accept padding, exponents, `NaN` and partial dates such as `2024-3`. In
a staged file these indicate a malformed export, so these parsers return null for them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def rounding_type(data_type: NumericType) -> NumericType:
    """Return the intermediate cast type. Integers go through decimal to round, not truncate."""
    return DecimalType(38, 0) if isinstance(data_type, IntegralType) else data_type


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range.

    Numbers have an optional sign, digits and an optional fraction, and round half away from zero.
    Dates must be valid calendar dates in yyyy-MM-dd format.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, NumericType):
        number = text.try_cast(rounding_type(data_type)).try_cast(data_type)
        return F.when(text.rlike(PLAIN_NUMBER_PATTERN), number)
    raise TypeError(f"staged values cannot be read as {data_type.simpleString()}")

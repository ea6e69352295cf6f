"""Additive totals that give the same result regardless of aggregation order or grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import total


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column, keeping its name. All-null input sums to null."""
    sums = (
        (total(name) if data_type == "double" else F.sum(name)).alias(name)
        for name, data_type in rows.dtypes
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*sums)

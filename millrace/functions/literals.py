"""Embed Python values in a query plan as one JSON literal, which needs only a single JVM call."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str = "bigint") -> Column:
    """Build an array literal of numbers, or of structs given as dictionaries."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small, single-partition DataFrame from dictionaries. Missing fields are null."""
    values = array_literal(rows, f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(F.inline(values))

"""Typed access to JSON in variant columns. Names are case-sensitive and bad data never raises."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from millrace.functions.text import try_cast_text, rounding_type


def member_path(name: str) -> str:
    """Return the JSON path for the object member `name`."""
    return f'$["{name}"]'


def extract_value(variant: Column, data_type: DataType, path: str = "$") -> Column:
    """Extract the value at `path` as `data_type`, or null if missing, JSON null or not castable.

    String targets return strings unescaped and other values as JSON text. Numeric targets accept
    JSON numbers and plain numeric strings. Date targets accept yyyy-MM-dd strings. A JSON number
    with an exponent or more than 38 digits is limited to double precision.
    """
    from_text = try_cast_text(F.try_variant_get(variant, path, "string"), data_type)
    if not isinstance(data_type, NumericType):
        return from_text
    # Spark would cast true to 1 and " 1e3" to 1000, so booleans and strings use the strict parser.
    value_type = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    number = F.try_variant_get(variant, path, rounding_type(data_type).simpleString())
    return F.when(value_type.isin("STRING", "BOOLEAN"), from_text).otherwise(
        number.try_cast(data_type)
    )


def find_cast_failures(raw_values: Mapping[str, Column]) -> Column:
    """Return an array of `field_name`/`found` structs for null columns with a non-null raw value.

    `raw_values` maps each column name to its source value as a string.
    """
    failures = []
    for name, raw_value in raw_values.items():
        failure = F.struct(F.lit(name).alias("field_name"), raw_value.alias("found"))
        cast_failed = F.col(name).isNull() & raw_value.isNotNull()
        failures.append(F.when(cast_failed, F.array(failure)).otherwise(F.array()))
    return F.concat(*failures)


def element_count(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other value."""
    # A failed boolean cast of each element is much cheaper than copying it.
    return F.array_size(F.try_variant_get(value, "$", "array<boolean>")).cast("bigint")


def member_count(value: Column) -> Column:
    """Return the number of members in a JSON object, or null for any other value."""
    members = F.try_variant_get(value, "$", "map<string,boolean>")
    return F.array_size(F.map_keys(members)).cast("bigint")


def scalar_type(value: Column) -> Column:
    """Return the JSON type of a leaf value. Slow on large arrays and objects."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 2)
    return (
        F.when(type_prefix == "ST", "string")
        .when(type_prefix == "BO", "boolean")
        .when(type_prefix == "VO", "null")
        .when(type_prefix == "AR", "array")
        .when(type_prefix == "OB", "object")
        .when(value.isNotNull(), "number")
    )


def json_type(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'. SQL null stays null."""
    return (
        F.when(element_count(value).isNotNull(), "array")
        .when(member_count(value).isNotNull(), "object")
        .otherwise(scalar_type(value))
    )

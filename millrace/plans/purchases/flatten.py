"""Flatten JSON arrays of purchases and profile field-level data quality."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from millrace.functions.variant import member_path, extract_value, find_cast_failures
from millrace.operators.flatten import flatten_array
from millrace.sources.table import as_struct

PURCHASE_SCHEMA = (
    "customerid bigint, name string, email string, region string, country string, "
    "productname string, productbrand string, category string, quantity bigint, "
    "priceperunit double, totalsales double, purchasemode string, modeofpayment string, "
    "purchasedate date"
)

_FIELD_STATES = ("missing", "null", "unreadable", "readable")


def flatten_purchases(documents: DataFrame) -> DataFrame:
    """Explode each `json_data` array into one row per element, with its `element_index`.

    Each `PURCHASE_SCHEMA` column holds the element's field of the same name, or null if that field
    is missing, null or fails to cast. Cast failures are listed in `unreadable`. Other document
    columns are passed through.
    """
    typed_columns, cast_failures = _build_typed_columns()
    return (
        _explode_elements(documents)
        .withColumns(typed_columns)
        .withColumn("unreadable", cast_failures)
        .drop("json_data", "element")
    )


def profile_field_quality(documents: DataFrame) -> DataFrame:
    """Count the missing, null, unreadable and readable values of each purchase field."""
    schema = as_struct(PURCHASE_SCHEMA)

    def classify_field(field: StructField) -> Column:
        value = F.try_variant_get("element", member_path(field.name), "variant")
        return (
            F.when(_read_field(field.name, field.dataType).isNotNull(), "readable")
            .when(value.isNull(), "missing")
            .when(F.is_variant_null(value), "null")
            .otherwise("unreadable")
            .alias(field.name)
        )

    def count_states(name: str) -> Column:
        state_counts = (
            F.count_if(F.col(name) == s).alias(f"{s}_count") for s in _FIELD_STATES
        )
        return F.struct(F.lit(name).alias("field_name"), *state_counts)

    return (
        _explode_elements(documents)
        .select(*map(classify_field, schema))
        .agg(F.array(*map(count_states, schema.names)).alias("fields"))
        .select(F.inline("fields"))
    )


@cache
def _build_typed_columns() -> tuple[dict[str, Column], Column]:
    """Build the typed columns for `element` and a dependent column listing their cast failures."""
    schema = as_struct(PURCHASE_SCHEMA)
    raw_strings = {
        f.name: _read_field(f.name, StringType())
        for f in schema
        if f.dataType != StringType()
    }
    return {
        f.name: _read_field(f.name, f.dataType) for f in schema
    }, find_cast_failures(raw_strings)


def _read_field(name: str, data_type: DataType) -> Column:
    return extract_value(F.col("element"), data_type, member_path(name))


def _explode_elements(documents: DataFrame) -> DataFrame:
    return flatten_array(documents, F.col("json_data"), "element_index", "element")

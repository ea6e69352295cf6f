"""Flatten company reports, which are nested three levels deep with dynamic keys::

{"companies": {COMPANY: {"sales_period": ..., "total_revenue": ..., "total_units_sold": ...,
    "regions": {REGION: {"total_sales": ...,
        "products": {PRODUCT: {"units_sold": ..., "revenue": ...}}}}}}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from millrace.functions.variant import extract_value, find_cast_failures
from millrace.operators.flatten import flatten_keyed

_TEXT, _NUMBER = StringType(), DoubleType()

LEVELS = {
    "companies": StructType()
    .add("sales_period", _TEXT)
    .add("total_revenue", _NUMBER)
    .add("total_units_sold", _NUMBER),
    "regions": StructType().add("total_sales", _NUMBER),
    "products": StructType().add("units_sold", _NUMBER).add("revenue", _NUMBER),
}
COMPANY_SALE_SCHEMA = StructType(
    [
        column
        for level, fields in LEVELS.items()
        for column in (StructField(level, _TEXT), *fields)
    ]
)


def product_entries(documents: DataFrame, outer: bool = False) -> DataFrame:
    """Return one `COMPANY_SALE_SCHEMA` row per product entry, plus one per empty branch if `outer`.

    Stated company and region totals are repeated on every child row, so they must not be summed
    here. Use `company_reports`, where each total appears once.
    """
    return flatten_keyed(documents, F.col("json_data"), LEVELS, outer=outer)


def flatten_company_sales(documents: DataFrame) -> DataFrame:
    """Prepare `product_entries` for storage: drop the JSON and list cast failures in `unreadable`."""
    raw_values = {
        field.name: extract_value(F.col(f"{level}_entry")[field.name], _TEXT)
        for level, fields in LEVELS.items()
        for field in fields
        if field.dataType != _TEXT
    }
    return (
        product_entries(documents)
        .withColumn("unreadable", find_cast_failures(raw_values))
        .drop("json_data", *(f"{level}_entry" for level in LEVELS))
    )


def company_reports(documents: DataFrame) -> DataFrame:
    """Return one row per company entry, with its stated totals and the sums of its product entries.

    `region_sums` lists each region's key, stated `total_sales`, `revenue` and `units_sold`. The
    last two are also rolled up to the report level. A report never spans documents, so it is
    aggregated within the row, without a shuffle. A sum is null if it has no non-null inputs.
    """
    measures = LEVELS["products"].names

    def aggregate_region(region: Column) -> Column:
        products = F.map_values(region["value"]["products"])
        return F.struct(
            region["key"].alias("regions"),
            _extract_number(region["value"]["total_sales"]).alias("total_sales"),
            *(
                _array_sum(F.transform(products[name], _extract_number)).alias(name)
                for name in measures
            ),
        )

    regions = F.map_entries("companies_entry.regions")
    return (
        flatten_keyed(documents, F.col("json_data"), LEVELS, depth=1)
        .withColumn(
            "region_count", F.coalesce(F.array_size(regions), F.lit(0)).cast("bigint")
        )
        .withColumn("region_sums", F.transform(regions, aggregate_region))
        .withColumns(
            {name: _array_sum(F.col("region_sums")[name]) for name in measures}
        )
    )


def _extract_number(value: Column) -> Column:
    return extract_value(value, _NUMBER)


def _array_sum(values: Column) -> Column:
    initial_value = F.lit(None).cast(_NUMBER)
    return F.aggregate(
        values, initial_value, lambda acc, value: F.coalesce(acc + value, acc, value)
    )

"""Reports on the flattened purchases.

Null keys form their own group, returns are included as negative values, and totals that round to
the same cent are treated as ties.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import amounts_differ, round_to_cents, total
from millrace.operators.ranking import filter_by_extreme, bottom, top, top_per_group

_PRODUCT_KEYS = ["productname", "productbrand"]


def sales_by_region(purchases: DataFrame) -> DataFrame:
    """Return total sales per region."""
    return purchases.groupBy("region").agg(
        total("totalsales").alias("region_total_sales")
    )


def top_region(regional_sales: DataFrame) -> DataFrame:
    """Return the rows of `sales_by_region` with the highest total, including ties."""
    top_regions = filter_by_extreme(
        regional_sales, F.max, round_to_cents("region_total_sales")
    )
    return top_regions.withColumnRenamed("region_total_sales", "highest_total_sales")


def quantity_by_brand(purchases: DataFrame) -> DataFrame:
    """Return the total quantity sold per brand."""
    return _sum_quantity_by(purchases, ["productbrand"])


def quantity_by_product(purchases: DataFrame) -> DataFrame:
    """Return the total quantity sold per product name and brand."""
    return _sum_quantity_by(purchases, _PRODUCT_KEYS)


def least_sold(quantities: DataFrame) -> DataFrame:
    """Return the rows of either quantity report with the lowest total, including ties."""
    min_rows = filter_by_extreme(quantities, F.min, F.col("total_quantity"))
    return min_rows.withColumnRenamed("total_quantity", "least_total_quantity")


def largest_purchase(purchases: DataFrame) -> DataFrame:
    """Return the single largest purchase by amount and its customer."""
    id_columns = ["customerid", "name", "productbrand"]
    return top(
        purchases.select(*id_columns, "totalsales"), 1, F.col("totalsales"), id_columns
    )


def lowest_unit_price(purchases: DataFrame) -> DataFrame:
    """Return every purchase made at the lowest unit price."""
    return filter_by_extreme(
        purchases.select(*_PRODUCT_KEYS, "priceperunit"), F.min, F.col("priceperunit")
    )


def top_products(purchases: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` products with the highest sales."""
    sales = purchases.groupBy(*_PRODUCT_KEYS).agg(
        total("totalsales").alias("product_sale")
    )
    return top(sales, count, round_to_cents("product_sale"), _PRODUCT_KEYS)


def top_products_per_region(purchases: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` products by sales in each region, with their `sales_rank`."""
    sales = (
        purchases.groupBy("region", *_PRODUCT_KEYS)
        .agg(round_to_cents(total("totalsales")).alias("product_sale"))
        .filter(F.col("product_sale").isNotNull())
    )
    ranked = top_per_group(
        sales, "region", count, F.col("product_sale"), _PRODUCT_KEYS, "sales_rank"
    )
    return ranked.select("region", "sales_rank", *_PRODUCT_KEYS, "product_sale")


def bottom_countries(purchases: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` countries with the lowest sales."""
    sales = purchases.groupBy("country").agg(total("totalsales").alias("country_sale"))
    return bottom(sales, count, round_to_cents("country_sale"), ["country"])


def find_amount_mismatches(
    purchases: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Return purchases whose stated total isn't quantity times price, with `lineage_columns`."""
    is_mismatch = amounts_differ(
        F.col("totalsales"), F.col("quantity") * F.col("priceperunit")
    )
    return purchases.filter(is_mismatch).select(
        *lineage_columns, "quantity", "priceperunit", "totalsales"
    )


def _sum_quantity_by(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    return purchases.groupBy(*keys).agg(F.sum("quantity").alias("total_quantity"))

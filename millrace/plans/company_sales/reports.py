"""Reports on flattened company sales across all periods. Rankings use totals rounded to cents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import round_to_cents, total
from millrace.operators.ranking import bottom, top


def revenue_by_company(sales: DataFrame) -> DataFrame:
    """Sum revenue per company from its product entries rather than its stated totals."""
    return sales.groupBy("companies").agg(total("revenue").alias("company_revenue"))


def top_companies(revenues: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` rows of `revenue_by_company` with the highest revenue."""
    top_df = top(revenues, count, round_to_cents("company_revenue"), ["companies"])
    return top_df.withColumnRenamed("company_revenue", "highest_revenue")


def bottom_regions_by_units(sales: DataFrame, count: int = 2) -> DataFrame:
    """Return the `count` regions with the fewest units sold."""
    return _rank_by_total(
        sales, bottom, count, ["regions"], "units_sold", "regions_units_sold"
    )


def top_product_by_revenue(sales: DataFrame, count: int = 1) -> DataFrame:
    """Return the `count` products with the highest revenue."""
    return _rank_by_total(sales, top, count, ["products"], "revenue", "product_revenue")


def bottom_product_by_units(sales: DataFrame, count: int = 1) -> DataFrame:
    """Return the `count` products with the fewest units sold."""
    return _rank_by_total(
        sales, bottom, count, ["products"], "units_sold", "product_units_sold"
    )


def top_regions_for_product(
    sales: DataFrame, product: str = "laptop", count: int = 1
) -> DataFrame:
    """Return the `count` regions that sold the most units of `product`."""
    product_sales_df = sales.filter(F.col("products") == product)
    return _rank_by_total(
        product_sales_df, top, count, ["regions"], "units_sold", "regions_units_sold"
    )


def bottom_markets_for_product(
    sales: DataFrame, product: str = "smartphone", count: int = 3
) -> DataFrame:
    """Return the `count` (company, region) pairs with the lowest revenue from `product`."""
    product_sales_df = sales.filter(F.col("products") == product)
    market_keys = ["companies", "regions"]
    return _rank_by_total(
        product_sales_df,
        bottom,
        count,
        market_keys,
        "revenue",
        "companies_regions_revenue",
    )


def _rank_by_total(
    sales: DataFrame,
    rank_fn: Callable[..., DataFrame],
    count: int,
    keys: list[str],
    measure: str,
    alias: str,
) -> DataFrame:
    """Sum `measure` by `keys` as `alias` and select `count` groups with `rank_fn` (`top` or `bottom`)."""
    return rank_fn(
        sales.groupBy(*keys).agg(total(measure).alias(alias)),
        count,
        round_to_cents(alias),
        keys,
    )

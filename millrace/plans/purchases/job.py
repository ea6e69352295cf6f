"""Purchases job: load staged JSON arrays into a raw table, flatten them and define eight views."""

from millrace.plans.documents import DocumentSpec
from millrace.plans.purchases.flatten import PURCHASE_SCHEMA, flatten_purchases
from millrace.plans.views import min_or_max_rows_view, first, ranked_totals_view, totals
from millrace.sources.warehouse import View

_PRODUCT_KEYS = "productname, productbrand"
_BUYER_COLUMNS = "customerid, name, productbrand"

PURCHASES = DocumentSpec(
    job="purchases",
    raw_table="customer_raw",
    flat_table="customer_flatten",
    flat_schema=PURCHASE_SCHEMA,
    flatten=flatten_purchases,
    views={
        "sales_by_region": totals("region", "totalsales", "region_total_sales"),
        "top_region": min_or_max_rows_view(
            "region, region_total_sales AS highest_total_sales",
            "max",
            "round(region_total_sales, 2)",
            over="sales_by_region",
        ),
        "quantity_by_brand": View(
            "SELECT productbrand, sum(quantity) AS total_quantity FROM {source} GROUP BY ALL"
        ),
        "least_sold_brand": min_or_max_rows_view(
            "productbrand, total_quantity AS least_total_quantity",
            "min",
            "total_quantity",
            over="quantity_by_brand",
        ),
        "largest_purchase": View(
            f"SELECT {_BUYER_COLUMNS}, totalsales FROM {{source}} {first(1, 'totalsales DESC', _BUYER_COLUMNS)}"
        ),
        "lowest_unit_price": min_or_max_rows_view(
            f"{_PRODUCT_KEYS}, priceperunit", "min", "priceperunit"
        ),
        "top_products": ranked_totals_view(
            _PRODUCT_KEYS, "totalsales", "product_sale", "DESC", 5
        ),
        "bottom_countries": ranked_totals_view(
            "country", "totalsales", "country_sale", "ASC", 5
        ),
    },
)

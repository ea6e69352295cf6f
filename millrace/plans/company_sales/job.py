"""Company sales job: load staged nested JSON into raw and flat tables, and define seven views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.company_sales import flatten
from millrace.plans.documents import DocumentSpec
from millrace.plans.views import first, ranked_totals_view, totals
from millrace.sources.table import Table
from millrace.sources.warehouse import View
from millrace.streaming.sinks import IncrementalAggregate

_MARKET_COLUMNS = "companies, regions"

COMPANY_SALES = DocumentSpec(
    job="company_sales",
    raw_table="sales_raw",
    flat_table="sales_flatten",
    flat_schema=flatten.COMPANY_SALE_SCHEMA,
    flatten=flatten.flatten_company_sales,
    views={
        "revenue_by_company": totals("companies", "revenue", "company_revenue"),
        "top_companies": View(
            "SELECT companies, company_revenue AS highest_revenue FROM {source} "
            + first(3, "round(company_revenue, 2) DESC", "companies"),
            over="revenue_by_company",
        ),
        "bottom_regions_by_units": ranked_totals_view(
            "regions", "units_sold", "regions_units_sold", "ASC", 2
        ),
        "top_product_by_revenue": ranked_totals_view(
            "products", "revenue", "product_revenue", "DESC", 1
        ),
        "bottom_product_by_units": ranked_totals_view(
            "products", "units_sold", "product_units_sold", "ASC", 1
        ),
        "top_laptop_region": ranked_totals_view(
            "regions",
            "units_sold",
            "regions_units_sold",
            "DESC",
            1,
            "products = 'laptop'",
        ),
        "bottom_smartphone_markets": ranked_totals_view(
            _MARKET_COLUMNS,
            "revenue",
            "companies_regions_revenue",
            "ASC",
            3,
            "products = 'smartphone'",
        ),
    },
)

RUNNING_REVENUE_SCHEMA = "companies string, leaf_count bigint, company_revenue double"


class RunningRevenue:
    """Maintains a flat table and per-company totals (`RUNNING_REVENUE_SCHEMA`) from a document stream."""

    def __init__(self, flat_table: Table, totals_table: Table):
        self.flat = flat_table
        self.totals = IncrementalAggregate.of_totals(totals_table, ["companies"])

    def add(self, documents: DataFrame, label: str) -> None:
        """Append a parsed batch's product entries, then update the totals from the written rows."""
        self.flat.append(
            flatten.product_entries(documents).select(self.flat.columns), label
        )
        entries_df = self.flat.read_writes(label).select(
            "companies",
            F.lit(1).alias("leaf_count"),
            F.col("revenue").alias("company_revenue"),
        )
        self.totals.add(entries_df, label)

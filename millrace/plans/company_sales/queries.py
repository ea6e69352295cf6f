"""Built-in company sales queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.company_sales import audit, reports
from millrace.plans.company_sales.flatten import COMPANY_SALE_SCHEMA, product_entries
from millrace.plans.company_sales.job import (
    COMPANY_SALES,
    RUNNING_REVENUE_SCHEMA,
    RunningRevenue,
)
from millrace.plans.documents import DocumentJob
from millrace.plans.inputs import (
    parse_documents,
    read_documents,
    read_input,
    stream_input,
)
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.sources.landing import land_documents
from millrace.sources.table import Table
from millrace.sources.warehouse import Warehouse


def company_sales_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job end to end on the staged documents and return the persisted flat table."""
    staged_df = read_input(spark, sf_dir, "company_docs")
    job = DocumentJob(Warehouse.scratch(spark), COMPANY_SALES)
    with scratch_scope():
        job.run(land_documents(staged_df, create_scratch_folder(spark, "stage")))
    return job.flat.read()


def stream_company_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the documents into a flat table, with a restart, and return running revenue per company."""
    flat_table = Table.scratch(spark, COMPANY_SALE_SCHEMA)
    totals_table = Table.scratch(spark, RUNNING_REVENUE_SCHEMA)
    running_revenue = RunningRevenue(flat_table, totals_table)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        running_revenue.add(parse_documents(batch_df), label)

    stream_input(spark, sf_dir, "company_docs", process_batch)
    return running_revenue.totals.read()


def revenue_by_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total revenue per company."""
    return reports.revenue_by_company(_load_sales(spark, sf_dir))


def top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three companies by revenue, using a view built on the `revenue_by_company` view."""
    job_name = COMPANY_SALES.job
    views = COMPANY_SALES.views
    return Warehouse.scratch(spark).read_view(
        job_name, views, "top_companies", _load_sales(spark, sf_dir)
    )


def bottom_regions_by_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two regions with the fewest units sold."""
    return reports.bottom_regions_by_units(_load_sales(spark, sf_dir))


def top_product_by_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product with the highest revenue."""
    return reports.top_product_by_revenue(_load_sales(spark, sf_dir))


def bottom_product_by_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product with the fewest units sold."""
    return reports.bottom_product_by_units(_load_sales(spark, sf_dir))


def top_laptop_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the region that sold the most laptops."""
    return reports.top_regions_for_product(_load_sales(spark, sf_dir), "laptop")


def bottom_smartphone_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three (company, region) pairs with the lowest smartphone revenue."""
    return reports.bottom_markets_for_product(_load_sales(spark, sf_dir), "smartphone")


def flatten_company_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of stated totals per company report, so they can be summed safely."""
    return audit.stated_totals(_load_documents(spark, sf_dir))


def company_flatten_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents, companies and regions that flattening drops for having no products."""
    return audit.find_flatten_gaps(_load_documents(spark, sf_dir))


def company_totals_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stated totals that differ from the sum of their product entries."""
    return audit.reconcile_totals(_load_documents(spark, sf_dir))


def company_latest_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue and units sold from the latest report per company and period."""
    return audit.latest_reports(_load_documents(spark, sf_dir))


def company_restated_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per company, both including and excluding superseded reports."""
    return audit.restated_revenue(_load_documents(spark, sf_dir))


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir, "company_docs")


def _load_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return product_entries(_load_documents(spark, sf_dir))

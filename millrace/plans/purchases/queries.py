"""Predefined purchase queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.flatten import parse_json
from millrace.operators.paths import count_paths
from millrace.operators.spelling import find_spelling_variants
from millrace.plans.documents import DocumentJob
from millrace.plans.inputs import (
    parse_documents,
    read_documents,
    read_input,
    stream_input,
)
from millrace.plans.purchases import customers, reports, segments, trends
from millrace.plans.purchases.flatten import profile_field_quality, flatten_purchases
from millrace.plans.purchases.job import PURCHASES
from millrace.scratch import materialize, create_scratch_folder, scratch_scope
from millrace.sources.landing import land_documents
from millrace.sources.table import Table, as_struct
from millrace.sources.warehouse import Warehouse


def purchases_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on the staged documents and return the stored flat table."""
    staged_docs = read_input(spark, sf_dir, "purchase_docs")
    job = DocumentJob(Warehouse.scratch(spark), PURCHASES)
    with scratch_scope():
        job.run(land_documents(staged_docs, create_scratch_folder(spark, "stage")))
    return job.flat.read()


def sales_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales per region."""
    return reports.sales_by_region(_read_purchases(spark, sf_dir))


def top_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the regions with the highest sales, using a view built on `sales_by_region`."""
    return _read_view(spark, sf_dir, "top_region")


def quantity_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total quantity sold per brand."""
    return reports.quantity_by_brand(_read_purchases(spark, sf_dir))


def least_sold_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the brands with the fewest units sold, using a view built on `quantity_by_brand`."""
    return _read_view(spark, sf_dir, "least_sold_brand")


def least_sold_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products with the fewest units sold."""
    return reports.least_sold(
        reports.quantity_by_product(_read_purchases(spark, sf_dir))
    )


def largest_purchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the single largest purchase and its customer."""
    return reports.largest_purchase(_read_purchases(spark, sf_dir))


def lowest_unit_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every purchase made at the lowest unit price."""
    # The report scans its input twice; materializing three columns is cheaper than reparsing.
    prices = _read_purchases(spark, sf_dir).select(
        "productname", "productbrand", "priceperunit"
    )
    return reports.lowest_unit_price(materialize(prices))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five products with the highest sales."""
    return reports.top_products(_read_purchases(spark, sf_dir))


def top_products_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five products with the highest sales in each region."""
    return reports.top_products_per_region(_read_purchases(spark, sf_dir))


def bottom_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five countries with the lowest sales."""
    return reports.bottom_countries(_read_purchases(spark, sf_dir))


def purchase_amount_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases whose total isn't quantity times price, with document id and array index."""
    return reports.find_amount_mismatches(
        _read_purchases(spark, sf_dir), ["doc_id", "element_index"]
    )


def purchase_field_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing, null, unreadable and readable values of each purchase field."""
    return profile_field_quality(read_documents(spark, sf_dir, "purchase_docs"))


def purchase_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find case or whitespace variants that split a region, country or brand in the reports."""
    return find_spelling_variants(
        _read_purchases(spark, sf_dir), ["region", "country", "productbrand"]
    )


def json_path_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the documents' JSON paths and types to identify fields missing from the flat table."""
    parsed_docs = parse_json(
        read_input(spark, sf_dir, "purchase_docs"), "json_data", into="json_data"
    )
    return count_paths(parsed_docs, "doc_id", "json_data")


def top_customers_by_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return customers.top_customers(_read_purchases(spark, sf_dir))


def approx_customers_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct customers in each country."""
    return customers.customers_by_country(_read_purchases(spark, sf_dir))


def customer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the customer ids that belong to the same person, based on shared emails."""
    return customers.resolve_identities(_read_purchases(spark, sf_dir))


def spend_by_person(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total spend per person, across all customer ids linked by shared emails."""
    return customers.spend_by_person(_read_purchases(spark, sf_dir))


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) metrics and k-means segment."""
    profiles = segments.build_customer_profiles(_read_purchases(spark, sf_dir))
    return segments.SegmentationModel.learn(profiles).assign(profiles)


def customer_dimension_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the earlier and then the latest uploads into a customer dimension, and return it."""
    dimension = customers.create_customer_dimension(
        Table.scratch(spark, customers.CUSTOMER_DIMENSION_SCHEMA)
    )
    for label, purchases in _split_purchases_by_upload(spark, sf_dir).items():
        dimension.add(customers.select_customer_details(purchases), label)
    return dimension.read().select(as_struct(customers.CUSTOMER_SCHEMA).names)


def stream_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the documents, with a restart, into a table of daily sales per region and return it."""
    summary = trends.DailySales(Table.scratch(spark, trends.DAILY_SALES_SCHEMA))
    stream_input(
        spark,
        sf_dir,
        "purchase_docs",
        lambda batch, label: summary.add(_parse_and_flatten(batch), label),
    )
    return summary.read()


def monthly_sales_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate earlier uploads by month, then refresh months affected by the last day's uploads."""
    summary = trends.MonthlySales(Table.scratch(spark, trends.MONTHLY_SALES_SCHEMA))
    for label, purchases in _split_purchases_by_upload(spark, sf_dir).items():
        summary.refresh(purchases, label)
    return (
        summary.read()
        .withColumn("refreshed", F.col("upload") == "latest")
        .drop("upload")
    )


def regional_sales_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each region's sales for the next three months from its linear trend."""
    return trends.forecast_by_region(_read_purchases(spark, sf_dir))


def _read_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flatten_purchases(read_documents(spark, sf_dir, "purchase_docs"))


def _split_purchases_by_upload(
    spark: SparkSession, sf_dir: str
) -> dict[str, DataFrame]:
    """Split purchases into those uploaded before the latest upload date and those uploaded on it."""
    staged_docs = read_input(spark, sf_dir, "purchase_docs")
    latest_date = staged_docs.agg(F.max("uploaded_at").cast("date")).first()[0]
    is_latest = F.col("uploaded_at") >= F.lit(latest_date).cast("timestamp_ntz")
    return {
        "earlier": _parse_and_flatten(staged_docs.filter(~is_latest)),
        "latest": _parse_and_flatten(staged_docs.filter(is_latest)),
    }


def _parse_and_flatten(staged_docs: DataFrame) -> DataFrame:
    return flatten_purchases(parse_documents(staged_docs))


def _read_view(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    purchases = _read_purchases(spark, sf_dir)
    return Warehouse.scratch(spark).read_view(
        PURCHASES.job, PURCHASES.views, name, purchases
    )

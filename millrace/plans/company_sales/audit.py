"""Data quality checks for company sales: dropped entries, mismatched totals and restatements.

All functions take parsed documents identified by `doc_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.amounts import amounts_differ, round_to_cents, total
from millrace.plans.company_sales.flatten import (
    LEVELS,
    company_reports,
    product_entries,
)

_REPORT_KEY = ["doc_id", "companies"]


def stated_totals(documents: DataFrame) -> DataFrame:
    """Return the sales period, stated totals and region count of each company entry."""
    return company_reports(documents).select(
        *_REPORT_KEY, *LEVELS["companies"].names, "region_count"
    )


def find_flatten_gaps(documents: DataFrame) -> DataFrame:
    """Return the documents, companies and regions dropped by flattening, with the reason in `gap`."""
    gap_reason = (
        F.when(F.col("invalid"), "invalid")
        .when(F.col("companies").isNull(), "no_companies")
        .when(F.col("regions").isNull(), "no_regions")
        .otherwise("no_products")
    )
    flagged_df = documents.withColumn("invalid", F.col("json_data").isNull())
    gaps_df = product_entries(flagged_df, outer=True).filter(F.col("products").isNull())
    return gaps_df.select(*_REPORT_KEY, "regions", gap_reason.alias("gap"))


def reconcile_totals(documents: DataFrame) -> DataFrame:
    """Return stated company and region totals that differ from the sum of their product entries."""

    def build_region_check(sums: Column) -> Column:
        return _check(
            sums["regions"], "total_sales", sums["total_sales"], sums["revenue"]
        )

    null_region = F.lit(None).cast("string")
    company_checks = F.array(
        _check(null_region, "total_revenue", F.col("total_revenue"), F.col("revenue")),
        _check(
            null_region,
            "total_units_sold",
            F.col("total_units_sold"),
            F.col("units_sold"),
        ),
    )
    region_checks = F.coalesce(
        F.transform("region_sums", build_region_check), F.array()
    )
    return (
        company_reports(documents)
        .select(*_REPORT_KEY, F.inline(F.concat(company_checks, region_checks)))
        .filter(amounts_differ(F.col("stated"), F.col("computed")))
    )


def latest_reports(documents: DataFrame) -> DataFrame:
    """Return the latest report per company and period to avoid double-counting restatements.

    Reports are ordered by `uploaded_at`, then `doc_id`. The latest is kept even if it has no products.
    """
    with_period_df = _aggregate_by_period(documents).filter(
        F.col("sales_period").isNotNull()
    )
    return with_period_df.select(
        "companies",
        "sales_period",
        "newest.doc_id",
        "report_count",
        round_to_cents("newest.revenue").alias("revenue"),
        round_to_cents("newest.units_sold").alias("units_sold"),
    )


def restated_revenue(documents: DataFrame) -> DataFrame:
    """Return revenue per company, both including and excluding superseded reports.

    Reports with a null period are not treated as restatements, so they count toward both totals.
    """
    has_period = F.col("sales_period").isNotNull()
    latest_revenue = F.when(has_period, F.col("newest.revenue")).otherwise(
        F.col("all_revenue")
    )
    superseded_count = F.when(has_period, F.col("report_count") - 1).otherwise(0)
    by_company = _aggregate_by_period(documents).groupBy("companies")
    return by_company.agg(
        F.sum(superseded_count).alias("superseded_reports"),
        total("all_revenue").alias("all_revenue"),
        total(latest_revenue).alias("latest_revenue"),
    )


def _aggregate_by_period(documents: DataFrame) -> DataFrame:
    report_metrics = F.struct("doc_id", "revenue", "units_sold")
    return (
        company_reports(documents)
        .groupBy("companies", "sales_period")
        .agg(
            F.max_by(report_metrics, F.struct("uploaded_at", "doc_id")).alias("newest"),
            F.count("*").alias("report_count"),
            total("revenue").alias("all_revenue"),
        )
    )


def _check(region: Column, measure: str, stated: Column, computed: Column) -> Column:
    return F.struct(
        region.alias("regions"),
        F.lit(measure).alias("measure"),
        stated.alias("stated"),
        F.coalesce(round_to_cents(computed), F.lit(0.0)).alias("computed"),
    )

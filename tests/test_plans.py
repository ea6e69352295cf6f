"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from millrace.plans.company_sales import queries as company_sales
from millrace.plans.products import queries as products
from millrace.plans.purchases import queries as purchases
from millrace.plans.recovery import queries as recovery
from millrace.plans.warehouse import queries as warehouse
from millrace.plans.workforce import queries as workforce
from tests.compare import get_physical_plan

SHUFFLE_PATTERN = r"(?<!Broadcast)Exchange "


def name(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    "query",
    [
        workforce.top_earners,
        purchases.largest_purchase,
        purchases.top_products,
        company_sales.top_companies,
        company_sales.bottom_smartphone_markets,
    ],
    ids=name,
)
def test_top_n_queries_avoid_global_sort(spark, sample_tables, query):
    plan = get_physical_plan(query(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (purchases.purchase_amount_mismatches, 0),
        (purchases.purchase_field_quality, 1),
        (purchases.sales_by_region, 1),
        (company_sales.company_flatten_gaps, 0),
        (company_sales.company_totals_reconcile, 0),
        (company_sales.company_latest_reports, 1),
        (company_sales.top_laptop_region, 1),
    ],
    ids=name,
)
def test_documents_are_parsed_once_and_never_shuffled(
    spark, sample_tables, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_tables))
    assert plan.count("parseJson") == 1
    assert len(re.findall(SHUFFLE_PATTERN, plan)) == shuffles
    assert "Join" not in plan


def test_csv_reject_report_splits_lines_once_per_stage(spark, sample_tables):
    assert (
        get_physical_plan(warehouse.csv_reject_report(spark, sample_tables)).count(
            "split("
        )
        == 2
    )


@pytest.mark.parametrize(
    ("query", "reaches_scan"),
    [
        (workforce.headcount_by_country, "ReadSchema: struct<location:string>"),
        (workforce.long_tenure_count, "LessThan(hire_date,2020-01-01)"),
        (workforce.new_hires, "GreaterThanOrEqual(hire_date,2023-01-01)"),
        (workforce.annual_salary_overflows, "GreaterThan(salary,8333333.33)"),
        (workforce.hired_within_12_months, "GreaterThan(hire_date,2023-12-31)"),
        (recovery.read_before_statement, "LessThan(seq,"),
        (recovery.change_feed, "GreaterThan(seq,"),
        (
            recovery.statement_impact,
            "ReadSchema: struct<seq:bigint,change_type:string>",
        ),
        (purchases.sales_by_region, "ReadSchema: struct<json_data:string>"),
    ],
    ids=name,
)
def test_predicate_pushdown_and_column_pruning(
    spark, settings, sample_tables, query, reaches_scan
):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert reaches_scan in get_physical_plan(query(spark, sample_tables))


def test_report_extracts_only_required_json_fields(spark, sample_tables):
    plan = get_physical_plan(purchases.sales_by_region(spark, sample_tables))
    assert set(re.findall(r'\$\["(\w+)"\]', plan)) == {"region", "totalsales"}


def test_top_products_per_region_applies_group_limit_before_shuffle(
    spark, sample_tables
):
    plan = get_physical_plan(purchases.top_products_per_region(spark, sample_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_salary_expense_report_avoids_joins(spark, sample_tables):
    assert "Join" not in get_physical_plan(
        workforce.salary_expense_by_year(spark, sample_tables)
    )


def test_small_merge_avoids_sort_merge_join(spark, sample_tables):
    assert "SortMergeJoin" not in get_physical_plan(
        products.stock_value_by_supplier(spark, sample_tables)
    )

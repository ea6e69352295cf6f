"""Every query with a fixed result returns what its DuckDB statement does."""

import re
from functools import partial

import pytest

from millrace.cli import walkthrough
from millrace.plans.catalogue import get_builtin_queries
from millrace.plans.company_sales import queries as company_sales
from millrace.plans.company_sales import sql as company_sales_sql
from millrace.plans.products import queries as products
from millrace.plans.products import sql as products_sql
from millrace.plans.purchases import queries as purchases
from millrace.plans.purchases import sql as purchases_sql
from millrace.plans.recovery import queries as recovery
from millrace.plans.recovery import sql as recovery_sql
from millrace.plans.warehouse import queries as warehouse
from millrace.plans.warehouse import sql as warehouse_sql
from millrace.plans.workforce import queries as workforce
from millrace.plans.workforce import sql as workforce_sql
from millrace.session import run_concurrently
from tests.compare import assert_matches_sql, get_physical_plan

QUERY_SQL_PAIRS = [
    (workforce.workforce_load_and_report, workforce_sql.REFINED_STAGED_EMPLOYEES),
    (workforce.load_employee_csv, workforce_sql.LOADED_EMPLOYEES),
    (workforce.load_csv_all_or_nothing, workforce_sql.STRICT_LOAD_REPORT),
    (workforce.load_new_employees_only, workforce_sql.UNMATCHED_STAGED_EMPLOYEES),
    (workforce.employee_transform, workforce_sql.REFINED_EMPLOYEES),
    (workforce.employee_reload_join, workforce_sql.REFINED_EMPLOYEES),
    (workforce.employee_incremental_refresh, workforce_sql.UPSERTED_EMPLOYEES),
    (workforce.stream_workforce_ingest, workforce_sql.STAGED_PAYROLL),
    (workforce.headcount_by_department, workforce_sql.HEADCOUNT_BY_DEPARTMENT),
    (workforce.headcount_by_country, workforce_sql.HEADCOUNT_BY_COUNTRY),
    (workforce.new_hires, workforce_sql.NEW_HIRES),
    (workforce.hired_within_12_months, workforce_sql.HIRED_WITHIN_12_MONTHS),
    (workforce.long_tenure_count, workforce_sql.LONG_TENURE_COUNT),
    (workforce.top_earners, workforce_sql.TOP_EARNERS),
    (workforce.top_tenth_by_salary, workforce_sql.TOP_DECILE_EARNERS),
    (workforce.salary_expense_by_year, workforce_sql.SALARY_EXPENSE_BY_YEAR),
    (workforce.salary_expense_days_worked, workforce_sql.SALARY_EXPENSE_DAYS_WORKED),
    (workforce.duplicate_employee_ids, workforce_sql.DUPLICATE_EMPLOYEE_IDS),
    (workforce.annual_salary_overflows, workforce_sql.SALARY_OVERFLOWS),
    (workforce.salary_tenure_model, workforce_sql.EXPECTED_SALARIES),
    (purchases.purchases_flatten, purchases_sql.FLAT_PURCHASES),
    (purchases.sales_by_region, purchases_sql.SALES_BY_REGION),
    (purchases.top_region, purchases_sql.TOP_REGION),
    (purchases.quantity_by_brand, purchases_sql.QUANTITY_BY_BRAND),
    (purchases.least_sold_brand, purchases_sql.LEAST_SOLD_BRAND),
    (purchases.least_sold_products, purchases_sql.LEAST_SOLD_PRODUCTS),
    (purchases.largest_purchase, purchases_sql.LARGEST_PURCHASE),
    (purchases.lowest_unit_price, purchases_sql.LOWEST_UNIT_PRICE),
    (purchases.top_products, purchases_sql.TOP_PRODUCTS),
    (purchases.top_products_per_region, purchases_sql.TOP_PRODUCTS_PER_REGION),
    (purchases.bottom_countries, purchases_sql.BOTTOM_COUNTRIES),
    (purchases.purchase_amount_mismatches, purchases_sql.AMOUNT_MISMATCHES),
    (purchases.purchase_field_quality, purchases_sql.FIELD_QUALITY),
    (purchases.purchase_spelling_variants, purchases_sql.SPELLING_VARIANTS),
    (purchases.json_path_census, purchases_sql.JSON_PATH_PROFILE),
    (purchases.top_customers_by_spend, purchases_sql.TOP_CUSTOMERS),
    (purchases.customer_identity_groups, purchases_sql.IDENTITY_GROUPS),
    (purchases.spend_by_person, purchases_sql.SPEND_BY_PERSON),
    (purchases.customer_dimension_upsert, purchases_sql.CUSTOMER_DIMENSION),
    (purchases.stream_daily_sales, purchases_sql.DAILY_SALES),
    (purchases.monthly_sales_refresh, purchases_sql.MONTHLY_SALES),
    (purchases.regional_sales_forecast, purchases_sql.SALES_FORECAST),
    (company_sales.company_sales_flatten, company_sales_sql.FLAT_COMPANY_SALES),
    (company_sales.stream_company_revenue, company_sales_sql.RUNNING_REVENUE),
    (company_sales.revenue_by_company, company_sales_sql.REVENUE_BY_COMPANY),
    (company_sales.top_companies, company_sales_sql.TOP_COMPANIES),
    (company_sales.bottom_regions_by_units, company_sales_sql.BOTTOM_REGIONS_BY_UNITS),
    (company_sales.top_product_by_revenue, company_sales_sql.TOP_PRODUCT_BY_REVENUE),
    (company_sales.bottom_product_by_units, company_sales_sql.BOTTOM_PRODUCT_BY_UNITS),
    (company_sales.top_laptop_region, company_sales_sql.TOP_LAPTOP_REGION),
    (
        company_sales.bottom_smartphone_markets,
        company_sales_sql.BOTTOM_SMARTPHONE_MARKETS,
    ),
    (company_sales.flatten_company_headers, company_sales_sql.COMPANY_HEADERS),
    (company_sales.company_flatten_gaps, company_sales_sql.FLATTEN_GAPS),
    (company_sales.company_totals_reconcile, company_sales_sql.TOTAL_MISMATCHES),
    (company_sales.company_latest_reports, company_sales_sql.LATEST_REPORTS),
    (company_sales.company_restated_revenue, company_sales_sql.RESTATED_REVENUE),
    (recovery.employee_delete_and_recover, recovery_sql.RECOVERED_EMPLOYEES),
    (recovery.delete_where, recovery_sql.EMPLOYEES_OF_OPEN_DEPARTMENTS),
    (recovery.read_before_statement, recovery_sql.ROWS_BEFORE_LAST_DELETE),
    (recovery.restore_deleted, recovery_sql.RESTORED_TABLE),
    (recovery.restore_conflicts, recovery_sql.RESTORE_CONFLICTS),
    (recovery.employee_snapshot_diff, recovery_sql.SNAPSHOT_DIFF),
    (recovery.change_feed, recovery_sql.CHANGES_SINCE_FIRST_DELETE),
    (recovery.statement_impact, recovery_sql.STATEMENT_IMPACT),
    (recovery.headcount_by_statement, recovery_sql.HEADCOUNT_BY_STATEMENT),
    (recovery.employee_row_history, recovery_sql.ROW_HISTORY),
    (recovery.stream_employee_replica, recovery_sql.CURRENT_ROWS),
    (recovery.expire_change_history, recovery_sql.UNEXPIRED_CHANGES),
    (products.product_dimension_sync, products_sql.DIMENSION_FROM_STAGE),
    (products.load_named_file, products_sql.FULL_EXTRACT_ROWS),
    (products.stage_load_history, products_sql.STAGE_LOAD_HISTORY),
    (products.scd1_merge, products_sql.MERGED_DIMENSION),
    (products.scd1_merge_null_safe, products_sql.MERGED_DIMENSION_NULL_SAFE),
    (products.scd1_merge_unambiguous, products_sql.DIMENSION_MERGED_WHERE_UNAMBIGUOUS),
    (products.merge_update, products_sql.UPDATED_DIMENSION),
    (products.merge_insert_unmatched, products_sql.UNMATCHED_SOURCE_ROWS),
    (products.merge_conflicts, products_sql.MERGE_CONFLICTS),
    (products.merge_change_preview, products_sql.CHANGE_PREVIEW),
    (products.merge_audit_by_load, products_sql.MERGE_AUDIT),
    (products.product_version_history, products_sql.VERSION_HISTORY),
    (products.approx_hot_products, products_sql.HOT_PRODUCTS),
    (products.stock_value_by_supplier, products_sql.STOCK_VALUE_BY_SUPPLIER),
    (products.sales_against_stock, products_sql.SALES_VS_STOCK),
    (products.sales_fact_load, products_sql.SALES_FACTS),
    (products.stream_scd1, products_sql.DIMENSION_MERGED_SEQUENTIALLY),
    (products.stream_scd1_resume, products_sql.DIMENSION_WITH_LAST_LOAD),
    (products.stream_consume_changes, products_sql.CHANGES_PER_LOAD),
    (products.stream_latest_product, products_sql.LATEST_PRODUCTS),
    (warehouse.run_all_jobs, warehouse_sql.TABLE_ROW_COUNTS),
    (walkthrough.run_single_steps, warehouse_sql.STEP_COUNTS),
    (warehouse.stage_inventory, warehouse_sql.STAGE_INVENTORY),
    (warehouse.csv_reject_report, warehouse_sql.REJECTED_LINES),
    (warehouse.load_json_documents, warehouse_sql.DOCUMENT_TYPES),
    (warehouse.views_follow_loads, warehouse_sql.VIEWS_AFTER_EACH_LOAD),
    (warehouse.load_whole_file_json, warehouse_sql.JSON_FILE_REPORT),
    (warehouse.unreadable_json_values, warehouse_sql.INVALID_VALUES),
    (warehouse.resent_documents, warehouse_sql.DUPLICATE_DOCUMENTS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_its_sql(
    spark, sample_tables, awkward_tables, empty_tables, query, sql
):
    def check(folder):
        result = query(spark, folder)
        assert_matches_sql(result, sql, folder)
        return result

    folders = (sample_tables, awkward_tables, empty_tables)
    for result in run_concurrently(
        spark, [partial(check, folder) for folder in folders]
    ):
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result)
        )


def test_only_the_estimates_have_no_sql():
    unstated = get_builtin_queries().keys() - {
        query.__name__ for query, _ in QUERY_SQL_PAIRS
    }
    assert unstated == {
        "approx_salary_cutoffs",
        "approx_customers_by_country",
        "customer_segments",
    }

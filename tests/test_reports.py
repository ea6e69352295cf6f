"""Test business rule edge cases against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from millrace.plans.company_sales import reports as company_reports
from millrace.plans.inputs import EMPLOYEE_RAW_SCHEMA
from millrace.plans.purchases import customers, trends
from millrace.plans.purchases import reports as purchase_reports
from millrace.plans.recovery import queries as recovery
from millrace.plans.workforce import reports as workforce_reports
from millrace.plans.workforce.refine import refine, find_salary_overflows
from millrace.sources.table import create_literal_df
from tests import awkward
from tests.compare import assert_rows_equal

AS_OF = date(2024, 12, 31)


def create_raw_employees_df(spark, *rows):
    """Create a raw employee DataFrame from (id, department, monthly salary, hire date) tuples."""
    return create_literal_df(
        spark,
        [(key, "A", "B", *rest, None) for key, *rest in rows],
        EMPLOYEE_RAW_SCHEMA,
    )


def test_five_calendar_years_count_as_both_mid_level_and_long_tenure(spark):
    hire_dates = {
        "new": "2023-01-01",
        "mid": "2022-12-31",
        "five": "2019-12-31",
        "six": "2018-12-31",
    }
    rows = [
        (key, "Lab", 1, hire_date)
        for key, hire_date in {**hire_dates, "unknown": None}.items()
    ]
    employees_df = refine(create_raw_employees_df(spark, *rows), AS_OF)
    expected = zip(
        [*hire_dates, "unknown"],
        ["New Hire", "Mid-level", "Mid-level", "Senior", "Senior"],
    )
    assert_rows_equal(employees_df.select("employee_id", "experience_level"), expected)
    assert_rows_equal(
        workforce_reports.long_tenure_count(employees_df, as_of=AS_OF), [(2,)]
    )


def test_only_overflowing_annual_salaries_are_reported(spark):
    salaries = {
        "fits": "8333333.33",
        "high": "8333333.34",
        "low": "-8333333.34",
        "none": None,
    }
    raw_df = create_raw_employees_df(
        spark, *((key, "Lab", salary, None) for key, salary in salaries.items())
    )
    annual_df = refine(raw_df).select("employee_id", "annual_salary").dropna()
    assert_rows_equal(annual_df, [("fits", Decimal("99999999.96"))])
    assert_rows_equal(
        find_salary_overflows(raw_df).select("employee_id"), [("high",), ("low",)]
    )


def test_salary_expense_reports_differ_on_hire_year_and_duplicate_ids(spark):
    raw_df = create_raw_employees_df(
        spark,
        ("a", "New Year", 365, "2023-01-01"),
        ("b", "Eleventh", 365, "2023-01-11"),
        *[("c", "Twice", 1, "2000-01-01")] * 2,
        (None, "No id", 1, "2000-01-01"),
    )
    expected_by_year = [("New Year", 0.0), ("Eleventh", 120.0), ("Twice", 48.0)]
    assert_rows_equal(
        workforce_reports.salary_expense_by_year(refine(raw_df), [2023]),
        expected_by_year,
    )
    prorated_df = workforce_reports.salary_expense_days_worked(refine(raw_df), [2023])
    expected_prorated = [
        ("New Year", 4380.0),
        ("Eleventh", 4260.0),
        ("Twice", 24.0),
        ("No id", 12.0),
    ]
    assert_rows_equal(
        prorated_df.select("department", "salary_expense"), expected_prorated
    )


@pytest.fixture
def tied_to_the_cent(spark):
    """Return three groups that tie when rounded; the first has the middle unrounded amount."""
    name_cols = (
        "region country productname productbrand companies regions products".split()
    )
    amount_cols = (
        "totalsales revenue units_sold company_revenue region_total_sales".split()
    )
    df = spark.createDataFrame(
        [(1, 7.0), (2, 7.004), (3, 6.996)], "customerid long, x double"
    )
    return df.selectExpr(
        "customerid",
        *(f"string(customerid) AS {name}" for name in name_cols),
        *(f"x AS {name}" for name in amount_cols),
    )


@pytest.mark.parametrize(
    "report",
    [
        purchase_reports.top_products,
        purchase_reports.bottom_countries,
        customers.top_customers,
        company_reports.top_companies,
        company_reports.top_product_by_revenue,
        company_reports.bottom_regions_by_units,
    ],
)
def test_ties_in_rounded_totals_are_broken_by_name(tied_to_the_cent, report):
    assert str(report(tied_to_the_cent, count=1).first()[0]) == "1"


def test_top_region_returns_all_regions_tied_after_rounding(tied_to_the_cent):
    top_regions_df = purchase_reports.top_region(tied_to_the_cent).select(
        "highest_total_sales"
    )
    assert_rows_equal(top_regions_df, [(7.0,), (7.004,), (6.996,)])


@pytest.mark.parametrize(
    ("sales", "forecast"),
    [
        ({"2024-11-30": 5}, [5.0, 5.0, 5.0]),
        ({"2024-09-01": 0, "2024-11-30": 6}, [8.0, 11.0, 14.0]),
    ],
    ids=["one month is flat", "a month without sales counts as zero"],
)
def test_forecast(spark, sales, forecast):
    rows = [("North", day, amount) for day, amount in sales.items()]
    invalid_rows = [
        (None, "2030-01-01", 9),
        ("North", "2030-01-01", None),
        ("South", None, 9),
    ]
    schema = "region string, purchasedate date, totalsales double"
    months = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)]
    expected = [("North", month, amount) for month, amount in zip(months, forecast)]
    assert_rows_equal(
        trends.forecast_by_region(
            create_literal_df(spark, rows + invalid_rows, schema)
        ),
        expected,
    )


def test_recovery_queries_handle_history_without_deletes(spark, tmp_path):
    row = ("E1", "A", "B", "Lab", 1.0, None)
    tables = {
        "employee_changes": [(5, 1, "INSERT", *row)],
        "statement_log": [(1, "fill", "INSERT", awkward.BASE_TIMESTAMP)],
    }
    data_dir = awkward.write_tables(tmp_path, tables)
    for query in (
        recovery.read_before_statement,
        recovery.change_feed,
        recovery.restore_conflicts,
    ):
        assert_rows_equal(query(spark, data_dir), [])
    assert_rows_equal(recovery.restore_deleted(spark, data_dir), [(5, False, *row)])
    assert_rows_equal(
        recovery.employee_snapshot_diff(spark, data_dir).select("diff_type"),
        [("added",)],
    )
    assert_rows_equal(
        recovery.change_feed(spark, data_dir, offset=0), tables["employee_changes"]
    )
    with pytest.raises(LookupError):
        recovery.read_before_statement(spark, data_dir, statement_id="unknown")

"""Reports on the refined employee table. Rows and employee IDs are not deduplicated."""

from calendar import isleap
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.dates import date_or_today, within_calendar_years
from millrace.operators.ranking import top, top_fraction
from millrace.plans.workforce.refine import NEW_HIRE

# Default years for the expense reports, in descending order.
EXPENSE_YEARS = range(2024, 2017, -1)

_EMPLOYEE_COLUMNS = ["employee_id", "full_name"]


def headcount_by_department(employees_df: DataFrame) -> DataFrame:
    """Count employees per department."""
    return employees_df.groupBy("department").agg(F.count("*").alias("employee_count"))


def headcount_by_country(employees_df: DataFrame) -> DataFrame:
    """Count employees per country, sorted by country with nulls last."""
    counts_df = employees_df.groupBy("country").agg(
        F.count("*").alias("employee_count")
    )
    return counts_df.orderBy(F.asc_nulls_last("country"))


def new_hires(employees_df: DataFrame) -> DataFrame:
    """Return employees at the new-hire level, sorted by ascending hire date."""
    new_hires_df = employees_df.filter(F.col("experience_level") == NEW_HIRE)
    # Add the employee columns to the sort key to avoid partition skew when many hires share a date.
    return new_hires_df.select(*_EMPLOYEE_COLUMNS, "hire_date").orderBy(
        "hire_date", *_EMPLOYEE_COLUMNS
    )


def hired_within(
    employees_df: DataFrame, months: int = 12, as_of: date | None = None
) -> DataFrame:
    """Return employees hired in the trailing `months` months, up to and including `as_of`."""
    as_of_date = date_or_today(as_of)
    hire_date = F.col("hire_date")
    is_recent_hire = (hire_date > F.add_months(as_of_date, -months)) & (
        hire_date <= as_of_date
    )
    return employees_df.filter(is_recent_hire).select(*_EMPLOYEE_COLUMNS, "hire_date")


def long_tenure_count(
    employees_df: DataFrame, years: int = 5, as_of: date | None = None
) -> DataFrame:
    """Count employees hired at least `years` calendar years before `as_of`."""
    below_min_tenure = within_calendar_years(
        F.col("hire_date"), date_or_today(as_of), years - 1
    )
    return employees_df.filter(~below_min_tenure).agg(
        F.count("*").alias(f"more_than_{years}_years")
    )


def top_earners(employees_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` employees by annual salary."""
    return top(
        employees_df.select(*_EMPLOYEE_COLUMNS, "annual_salary"),
        limit,
        F.col("annual_salary"),
        _EMPLOYEE_COLUMNS,
    )


def top_earners_by_fraction(
    employees_df: DataFrame, fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return the exact top `fraction` of employees by non-null annual salary, rounding the count up."""
    return top_fraction(
        employees_df.select(*_EMPLOYEE_COLUMNS, "annual_salary"),
        fraction,
        "annual_salary",
        _EMPLOYEE_COLUMNS,
    )


def salary_expense_by_year(
    employees_df: DataFrame, years: Sequence[int] = EXPENSE_YEARS
) -> DataFrame:
    """Compute salary expense per department, with one column per year.

    Follows the established accounting rule, which has two quirks that `salary_expense_days_worked`
    avoids. First, the hire year is prorated by the days before the hire date, out of 365. Second,
    the rule acts as a self-join on employee ID: n rows with the same ID count n * n times, and rows
    with a null ID are excluded.

    To avoid the self-join, each ID's total is multiplied by its row count in each department.
    """
    hire_date = F.col("hire_date")
    salary_cents = (F.col("annual_salary") * 100).cast("double")

    def weight_salary_by_days(year: int) -> Column:
        return (
            F.when(hire_date < date(year, 1, 1), salary_cents * 365)
            .when(
                hire_date <= date(year, 12, 31),
                salary_cents * (F.dayofyear(hire_date) - 1),
            )
            .when(hire_date.isNotNull(), 0.0)
        )

    year_columns = {f"salary_{year}": year for year in years}
    id_department_totals_df = (
        employees_df.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id", "department")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.sum(weight_salary_by_days(year)).alias(name)
                for name, year in year_columns.items()
            ),
        )
    )
    # Each window partition has only one row per department, even for heavily duplicated IDs.
    employee_window = Window.partitionBy("employee_id")
    expenses_df = id_department_totals_df.withColumns(
        {
            name: F.col("row_count") * F.sum(name).over(employee_window)
            for name in year_columns
        }
    )
    return expenses_df.groupBy("department").agg(
        *((F.sum(name) / (100 * 365)).alias(name) for name in year_columns)
    )


def salary_expense_days_worked(
    employees_df: DataFrame, years: Sequence[int] = EXPENSE_YEARS
) -> DataFrame:
    """Compute headcount and salary expense per department and year, prorated from the hire date."""
    annual_salary = F.col("annual_salary").cast("double")
    hire_year = F.col("hire_year")
    cohorts_df = (
        employees_df.dropna(subset=["annual_salary", "hire_date"])
        .groupBy("department", F.year("hire_date").alias("hire_year"))
        .agg(
            F.count("*").alias("hires"),
            F.sum(annual_salary).alias("pay"),
            F.sum(annual_salary * (F.dayofyear("hire_date") - 1)).alias(
                "pay_days_missed"
            ),
        )
    )
    year_structs = F.array(
        *(
            F.struct(
                F.lit(year).alias("expense_year"),
                F.lit(365 + isleap(year)).alias("days"),
            )
            for year in years
        )
    )
    pre_hire_deduction = F.when(
        hire_year == F.col("expense_year"), F.col("pay_days_missed") / F.col("days")
    )
    return (
        cohorts_df.select("*", F.inline(year_structs))
        .filter(hire_year <= F.col("expense_year"))
        .groupBy("department", "expense_year")
        .agg(
            F.sum("hires").alias("employee_count"),
            F.sum(F.col("pay") - pre_hire_deduction.otherwise(0.0)).alias(
                "salary_expense"
            ),
        )
    )


def find_duplicate_ids(employees_df: DataFrame) -> DataFrame:
    """Return duplicate and null employee IDs with their total and distinct row counts."""
    versions_df = employees_df.groupBy(*employees_df.columns).agg(
        F.count("*").alias("copies")
    )
    return (
        versions_df.groupBy("employee_id")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter((F.col("row_count") > 1) | F.col("employee_id").isNull())
    )

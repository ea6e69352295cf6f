"""Derive the refined employee table from the raw table."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import date_or_today, within_calendar_years

EMPLOYEE_REFINED_SCHEMA = (
    "employee_id string, full_name string, department string, annual_salary decimal(10,2), "
    "hire_date date, experience_level string, tenure_days string, state string, country string, "
    "bonus_eligibility string, high_potential_flag string"
)

# Experience levels in ascending order of tenure.
NEW_HIRE = "New Hire"
MID_LEVEL = "Mid-level"
SENIOR = "Senior"

# Maximum monthly salary that can be annualized without overflowing decimal(10,2).
_MAX_MONTHLY_SALARY = Decimal("8333333.33")


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds for the experience levels and flags."""

    new_hire_years: int = 1
    mid_level_years: int = 5
    bonus_monthly_salary: int = 10_000
    high_potential_days: int = 1095


def refine(
    raw_df: DataFrame, as_of: date | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one refined row per raw row, with tenure calculated up to `as_of` (default: today).

    Experience levels use calendar years; a null hire date maps to senior. State and country are the
    first and last hyphen-delimited parts of `location`. Whitespace and case are preserved.
    """
    as_of_date = date_or_today(as_of)
    tenure_days = F.datediff(as_of_date, "hire_date")
    within_new_hire_limit = within_calendar_years(
        F.col("hire_date"), as_of_date, thresholds.new_hire_years
    )
    within_mid_level_limit = within_calendar_years(
        F.col("hire_date"), as_of_date, thresholds.mid_level_years
    )
    experience_level = (
        F.when(within_new_hire_limit, NEW_HIRE)
        .when(within_mid_level_limit, MID_LEVEL)
        .otherwise(SENIOR)
    )
    return raw_df.select(
        "employee_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "department",
        (F.col("salary") * 12).try_cast("decimal(10,2)").alias("annual_salary"),
        "hire_date",
        experience_level.alias("experience_level"),
        tenure_days.cast("string").alias("tenure_days"),
        F.substring_index("location", "-", 1).alias("state"),
        F.substring_index("location", "-", -1).alias("country"),
        _to_yes_no(F.col("salary") >= thresholds.bonus_monthly_salary).alias(
            "bonus_eligibility"
        ),
        _to_yes_no(tenure_days >= thresholds.high_potential_days).alias(
            "high_potential_flag"
        ),
    )


def find_salary_overflows(raw_df: DataFrame) -> DataFrame:
    """Return raw rows for which `refine` produces a null annual salary due to decimal overflow."""
    return raw_df.filter(
        ~F.col("salary").between(-_MAX_MONTHLY_SALARY, _MAX_MONTHLY_SALARY)
    )


def _to_yes_no(condition: Column) -> Column:
    return F.when(condition, "YES").otherwise("NO")

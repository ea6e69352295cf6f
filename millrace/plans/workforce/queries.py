"""Predefined workforce queries, run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.inputs import EMPLOYEE_RAW_SCHEMA, read_input
from millrace.plans.workforce import pay, reports
from millrace.plans.workforce.job import EMPLOYEE_CSV, WorkforceJob
from millrace.plans.workforce.refine import Thresholds, refine, find_salary_overflows
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.sources.landing import land_lines
from millrace.sources.loading import load_valid_files
from millrace.sources.stage import Stage
from millrace.sources.table import Table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.replay import split_first_load

# Extraction date of the input tables.
AS_OF = date(2024, 12, 31)


def workforce_load_and_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on the staged files and read back the refined table."""
    job = _create_job(spark)
    with scratch_scope():
        job.run(_create_employee_stage(spark, sf_dir))
    return job.refined.read()


def load_employee_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the staged files, quarantine invalid lines and read back the raw table."""
    job = _create_job(spark)
    with scratch_scope():
        job.loader.load_new(_create_employee_stage(spark, sf_dir))
    return job.raw.read()


def load_csv_all_or_nothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only files with no invalid lines and return a per-file load report."""
    lines_df = read_input(spark, sf_dir, "employee_stage")
    return load_valid_files(
        lines_df, EMPLOYEE_CSV, Table.scratch(spark, EMPLOYEE_RAW_SCHEMA)
    )


def load_new_employees_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append and return staged employees that are not already in the raw table."""
    job = _create_job(spark)
    job.raw.append(read_input(spark, sf_dir, "employee_raw"))
    return job.load_new_only(
        read_input(spark, sf_dir, "employee_stage"), "new-employees"
    )


def employee_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the refined table from the raw table and read it back."""
    job = _create_job(spark)
    job.refresh(read_input(spark, sf_dir, "employee_raw"))
    return job.refined.read()


def employee_reload_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate a populated refined table, reload it by column position and read it back."""
    job = _create_job(spark)
    job.refined.append(_read_refined_employees(spark, sf_dir))
    job.reload(read_input(spark, sf_dir, "employee_raw"))
    return job.refined.read()


def employee_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each employee's latest uploaded record into the refined table and return the table."""
    job = _create_job(spark)
    job.refined.append(_read_refined_employees(spark, sf_dir))
    lines_df = read_input(spark, sf_dir, "employee_stage")
    job.upsert(
        lines_df, "staged-files", order_by=["uploaded_at", "file_name", "line_no"]
    )
    return job.refined.read()


def stream_workforce_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest files incrementally, restarting between batches, and return the payroll summary."""
    job = _create_job(spark)
    with scratch_scope():
        folder = create_scratch_folder(spark, "stage")
        for batch_df in split_first_load(
            read_input(spark, sf_dir, "employee_stage"), "file_name"
        ):
            job.ingest(land_lines(batch_df, folder)).catch_up()
    return job.payroll.read()


def headcount_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count employees per department."""
    return reports.headcount_by_department(_read_refined_employees(spark, sf_dir))


def headcount_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count employees per country, sorted by country."""
    return reports.headcount_by_country(_read_refined_employees(spark, sf_dir))


def new_hires(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return employees hired since the start of the year before `AS_OF`, sorted by hire date."""
    # Experience level is derived here, so only a date predicate can be pushed down to Parquet.
    min_hire_date = date(AS_OF.year - Thresholds().new_hire_years, 1, 1)
    return reports.new_hires(
        _read_refined_employees(spark, sf_dir).filter(
            F.col("hire_date") >= min_hire_date
        )
    )


def hired_within_12_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return employees hired in the trailing 12 months ending on `AS_OF`."""
    return reports.hired_within(
        _read_refined_employees(spark, sf_dir), months=12, as_of=AS_OF
    )


def long_tenure_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count employees with five or more calendar years of service."""
    return reports.long_tenure_count(
        _read_refined_employees(spark, sf_dir), as_of=AS_OF
    )


def top_earners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten employees with the highest annual salary."""
    return reports.top_earners(_read_refined_employees(spark, sf_dir))


def top_tenth_by_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top decile of employees by annual salary."""
    return reports.top_earners_by_fraction(_read_refined_employees(spark, sf_dir))


def salary_expense_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute salary expense per department for 2018-2024 using the established accounting rule."""
    return reports.salary_expense_by_year(_read_refined_employees(spark, sf_dir))


def salary_expense_days_worked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute salary expense per department and year, prorating the hire year by days worked."""
    return reports.salary_expense_days_worked(_read_refined_employees(spark, sf_dir))


def duplicate_employee_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table's duplicate and null IDs, which distort the expense report and restores."""
    return reports.find_duplicate_ids(read_input(spark, sf_dir, "employee_raw"))


def annual_salary_overflows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw rows whose annualized salary overflows and is therefore excluded from all totals."""
    return find_salary_overflows(read_input(spark, sf_dir, "employee_raw"))


def approx_salary_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of annual salary for each department."""
    return pay.estimate_salary_percentiles(_read_refined_employees(spark, sf_dir))


def salary_tenure_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each employee's actual salary and the salary predicted from department and tenure."""
    employees_df = _read_refined_employees(spark, sf_dir)
    return pay.predict_salaries(employees_df, pay.fit_pay_curves(employees_df))


def _read_refined_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refine(read_input(spark, sf_dir, "employee_raw"), AS_OF)


def _create_job(spark: SparkSession) -> WorkforceJob:
    return WorkforceJob(Warehouse.scratch(spark), AS_OF)


def _create_employee_stage(spark: SparkSession, sf_dir: str) -> Stage:
    return land_lines(
        read_input(spark, sf_dir, "employee_stage"),
        create_scratch_folder(spark, "stage"),
    )

"""Salary statistics by department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import Lookup

SALARY_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_salary_percentiles(
    employees_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of annual salary for each department.

    Each estimate is an observed salary, with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = F.percentile_approx(
        "annual_salary", list(SALARY_PERCENTILES.values()), accuracy
    )
    return (
        employees_df.filter(F.col("annual_salary").isNotNull())
        .groupBy("department")
        .agg(
            F.count("*").alias("employee_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SALARY_PERCENTILES)
            ),
        )
    )


def fit_pay_curves(employees_df: DataFrame) -> DataFrame:
    """Fit a least squares regression of log annual salary on tenure days for each department.

    The slope is zero when all employees in a department have the same tenure.
    """
    log_salary = F.ln("annual_salary")
    tenure_days = F.col("tenure_days").cast("double")
    return (
        _filter_valid_pay_records(employees_df)
        .groupBy("department")
        .agg(
            F.avg(log_salary).alias("mean_log_pay"),
            F.avg(tenure_days).alias("mean_tenure"),
            F.coalesce(F.regr_slope(log_salary, tenure_days), F.lit(0.0)).alias(
                "slope"
            ),
        )
    )


def predict_salaries(employees_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Return actual salaries and those predicted from tenure by each department's pay curve."""
    centered_tenure = F.col("tenure_days").cast("double") - F.col("mean_tenure")
    expected_salary = F.exp(F.col("mean_log_pay") + F.col("slope") * centered_tenure)
    output_columns = ["employee_id", "department", "hire_date", "annual_salary"]
    return (
        Lookup(curves_df, "department")
        .join(
            _filter_valid_pay_records(employees_df).select(
                *output_columns, "tenure_days"
            ),
            match_null=True,
        )
        .select(*output_columns, expected_salary.alias("expected_salary"))
    )


def _filter_valid_pay_records(employees_df: DataFrame) -> DataFrame:
    return employees_df.filter(
        F.col("hire_date").isNotNull() & (F.col("annual_salary") > 0)
    )

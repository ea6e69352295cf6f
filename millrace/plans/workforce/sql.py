"""DuckDB reference SQL for the workforce queries, as of 2024-12-31."""

from millrace.plans.sql import parse_iso_date_sql, parse_number_sql, split_lines_sql

_FIELDS = (
    "employee_id first_name last_name department salary hire_date location".split()
)
_COLUMNS = ", ".join(_FIELDS)

VALIDATED_EMPLOYEE_LINES = f"""
SELECT *, CASE WHEN field_count <> 7 THEN 'field_count'
               WHEN salary IS NULL AND salary_text IS NOT NULL THEN 'salary'
               WHEN hire_date IS NULL AND hire_date_text IS NOT NULL THEN 'hire_date' END AS reason
FROM (SELECT *, employee_id_text AS employee_id, first_name_text AS first_name,
             last_name_text AS last_name, department_text AS department, location_text AS location,
             {parse_number_sql("salary_text", "DECIMAL(10,2)")} AS salary,
             {parse_iso_date_sql("hire_date_text")} AS hire_date
      FROM ({split_lines_sql("employee_stage", _FIELDS)}))"""

LOADED_EMPLOYEES = (
    f"SELECT {_COLUMNS} FROM ({VALIDATED_EMPLOYEE_LINES}) WHERE reason IS NULL"
)


def _refine_sql(source_sql: str) -> str:
    return f"""
    SELECT employee_id, first_name || ' ' || last_name AS full_name, department,
           try_cast(salary * 12 AS DECIMAL(10,2)) AS annual_salary, hire_date,
           if(hire_date >= DATE '2023-01-01', 'New Hire',
              if(hire_date >= DATE '2019-01-01', 'Mid-level', 'Senior')) AS experience_level,
           (DATE '2024-12-31' - hire_date)::VARCHAR AS tenure_days,
           string_split(location, '-')[1] AS state, string_split(location, '-')[-1] AS country,
           if(salary >= 10000, 'YES', 'NO') AS bonus_eligibility,
           if(DATE '2024-12-31' - hire_date >= 1095, 'YES', 'NO') AS high_potential_flag
    FROM ({source_sql})"""


REFINED_EMPLOYEES = _refine_sql("FROM employee_raw")

REFINED_STAGED_EMPLOYEES = _refine_sql(LOADED_EMPLOYEES)

STRICT_LOAD_REPORT = f"""
SELECT file_name, if(count(reason) > 0, 'LOAD_FAILED', 'LOADED') AS status,
       count(line_no) AS lines_read, if(count(reason) > 0, 0, count(line_no)) AS rows_loaded,
       count(reason) AS error_count, min(line_no) FILTER (reason IS NOT NULL) AS first_error_line
FROM (SELECT DISTINCT file_name FROM employee_stage)
LEFT JOIN ({VALIDATED_EMPLOYEE_LINES}) USING (file_name) GROUP BY file_name"""

UNMATCHED_STAGED_EMPLOYEES = (
    f"FROM ({LOADED_EMPLOYEES}) ANTI JOIN employee_raw USING (employee_id)"
)

UPSERTED_EMPLOYEES = _refine_sql(f"""
WITH last_lines AS (
    SELECT {_COLUMNS} FROM ({VALIDATED_EMPLOYEE_LINES}) WHERE reason IS NULL
    QUALIFY employee_id IS NULL OR row_number() OVER (
        PARTITION BY employee_id ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) = 1)
FROM last_lines UNION ALL FROM employee_raw ANTI JOIN last_lines USING (employee_id)""")

STAGED_PAYROLL = f"""
SELECT department, experience_level, count(*) AS employee_count,
       sum(annual_salary)::DECIMAL(20,2) AS annual_payroll
FROM ({REFINED_STAGED_EMPLOYEES}) GROUP BY ALL"""

HEADCOUNT_BY_DEPARTMENT = """
SELECT department, count(*) AS employee_count FROM employee_raw GROUP BY ALL"""

HEADCOUNT_BY_COUNTRY = f"""
SELECT country, count(*) AS employee_count FROM ({REFINED_EMPLOYEES}) GROUP BY ALL ORDER BY ALL"""

_HIRES = f"SELECT employee_id, full_name, hire_date FROM ({REFINED_EMPLOYEES})"

NEW_HIRES = f"{_HIRES} WHERE hire_date >= DATE '2023-01-01' ORDER BY hire_date"

HIRED_WITHIN_12_MONTHS = f"{_HIRES} WHERE year(hire_date) = 2024"

LONG_TENURE_COUNT = """
SELECT count(*) FILTER (year(hire_date) <= 2019) AS more_than_5_years FROM employee_raw"""

_EARNERS = f"SELECT employee_id, full_name, annual_salary FROM ({REFINED_EMPLOYEES})"
_ORDER_BY_SALARY = "ORDER BY annual_salary DESC NULLS LAST, employee_id, full_name"

TOP_EARNERS = f"{_EARNERS} {_ORDER_BY_SALARY} LIMIT 10"

TOP_DECILE_EARNERS = f"""
{_EARNERS} WHERE annual_salary IS NOT NULL
QUALIFY row_number() OVER ({_ORDER_BY_SALARY}) <= (count(*) OVER () + 9) // 10"""

_YEARLY_SUMS = ", ".join(f"""fsum(CASE sign(year(paid.hire_date) - {year})
             WHEN 1 THEN 0 WHEN -1 THEN paid.annual_salary::DOUBLE
             WHEN 0 THEN paid.annual_salary::DOUBLE * (dayofyear(paid.hire_date) - 1) / 365
             END) AS salary_{year}""" for year in range(2024, 2017, -1))

SALARY_EXPENSE_BY_YEAR = f"""
SELECT charged.department, {_YEARLY_SUMS}
FROM employee_raw charged JOIN ({REFINED_EMPLOYEES}) paid ON charged.employee_id = paid.employee_id
GROUP BY ALL"""

SALARY_EXPENSE_DAYS_WORKED = f"""
SELECT department, y::INTEGER AS expense_year, count(*) AS employee_count,
       fsum(annual_salary::DOUBLE * if(year(hire_date) < y, 1,
            (make_date(y, 12, 31) - hire_date + 1) / dayofyear(make_date(y, 12, 31))))
           AS salary_expense
FROM ({REFINED_EMPLOYEES}) JOIN range(2018, 2025) years(y) ON year(hire_date) <= y
WHERE annual_salary IS NOT NULL GROUP BY ALL"""

DUPLICATE_EMPLOYEE_IDS = f"""
SELECT employee_id, count(*) AS row_count, count(DISTINCT ({_COLUMNS})) AS version_count
FROM employee_raw GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL"""

EXPECTED_SALARIES = f"""
SELECT employee_id, department, hire_date, annual_salary,
       exp(if(min(days) OVER peers = max(days) OVER peers, avg(log_pay) OVER peers,
              regr_intercept(log_pay, days) OVER peers
              + regr_slope(log_pay, days) OVER peers * days)) AS expected_salary
FROM (SELECT *, ln(annual_salary) AS log_pay, tenure_days::DOUBLE AS days
      FROM ({REFINED_EMPLOYEES}) WHERE annual_salary > 0 AND hire_date IS NOT NULL)
WINDOW peers AS (PARTITION BY department)"""

SALARY_OVERFLOWS = "FROM employee_raw WHERE abs(salary) * 12 >= 100000000"

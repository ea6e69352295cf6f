"""Workforce job: load staged CSV files into a raw table, a refined table and six report tables."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import anti_join
from millrace.operators.ranking import latest
from millrace.plans.inputs import EMPLOYEE_RAW_SCHEMA
from millrace.plans.workforce import reports
from millrace.plans.workforce.refine import (
    EMPLOYEE_REFINED_SCHEMA,
    refine,
    find_salary_overflows,
)
from millrace.scratch import scratch_scope
from millrace.session import run_concurrently
from millrace.sources.formats import CsvFormat
from millrace.sources.loading import QUARANTINE_SCHEMA, load_valid_records
from millrace.sources.stage import Stage
from millrace.sources.stage_loader import LOAD_HISTORY_SCHEMA, StageLoader
from millrace.sources.table import Table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.consumer import Consumer
from millrace.streaming.sinks import IncrementalAggregate

EMPLOYEE_CSV = CsvFormat(EMPLOYEE_RAW_SCHEMA)

PAYROLL_SCHEMA = (
    "department string, experience_level string, employee_count bigint, "
    "annual_payroll decimal(20,2)"
)
_PAYROLL_KEYS = ["department", "experience_level"]


class WorkforceJob:
    """Manages a warehouse's workforce tables and the steps that populate them.

    Tenure is calculated up to `as_of`, which defaults to the date on which each step runs.
    """

    def __init__(self, warehouse: Warehouse, as_of: date | None = None):
        self.warehouse = warehouse
        self.as_of = as_of

    @cached_property
    def raw(self) -> Table:
        """Raw table with one typed row per valid CSV line."""
        return self.warehouse.table(
            "workforce_raw", "employee_raw", EMPLOYEE_RAW_SCHEMA
        )

    @cached_property
    def quarantine(self) -> Table:
        """Quarantine table for rejected CSV lines."""
        return self.warehouse.table(
            "workforce_audit", "rejected_lines", QUARANTINE_SCHEMA
        )

    @cached_property
    def loader(self) -> StageLoader:
        """Stage loader that populates the raw and quarantine tables and tracks load history."""
        history_table = self.warehouse.table(
            "workforce_audit", "load_history", LOAD_HISTORY_SCHEMA
        )
        return StageLoader(EMPLOYEE_CSV, self.raw, self.quarantine, history_table)

    @cached_property
    def refined(self) -> Table:
        """Refined employee table with derived columns."""
        return self.warehouse.table(
            "workforce_refined", "employee_transformed", EMPLOYEE_REFINED_SCHEMA
        )

    @cached_property
    def overflows(self) -> Table:
        """Audit table of raw rows whose annualized salary overflows its decimal type."""
        return self.warehouse.table(
            "workforce_audit", "salary_overflows", EMPLOYEE_RAW_SCHEMA
        )

    @cached_property
    def payroll(self) -> IncrementalAggregate:
        """Headcount and annual payroll by department and experience level, updated by `ingest`."""
        table = self.warehouse.table("workforce_reports", "payroll", PAYROLL_SCHEMA)
        return IncrementalAggregate.of_totals(table, _PAYROLL_KEYS)

    @cached_property
    def report_tables(self) -> dict[str, Table]:
        """Output tables for `reports`, keyed by report name."""
        return {
            name: self.warehouse.table("workforce_reports", name, report_df.schema)
            for name, report_df in self.reports().items()
        }

    def main_tables(self) -> list[Table]:
        """Return the job's primary output tables."""
        return [self.raw, self.refined]

    def tables(self) -> list[Table]:
        """Open and return all of the job's tables, which are otherwise opened lazily."""
        auxiliary_tables = [
            self.quarantine,
            self.loader.history,
            self.overflows,
            self.payroll.table,
        ]
        return [*self.main_tables(), *auxiliary_tables, *self.report_tables.values()]

    def run(self, stage: Stage) -> None:
        """Load the stage's new files, rebuild the refined table and write the reports."""
        self.loader.load_new(stage)
        # The label sorts immediately after the latest load, giving `ingest` its high-water mark.
        self.refresh(
            self.raw.read(), f"{max(self.raw.labels(), default='')}-{uuid4().hex}"
        )
        self.store_reports()

    def load_new_only(self, lines_df: DataFrame, label: str) -> DataFrame:
        """Append and return valid rows whose ID is not in the raw table; quarantine invalid lines."""
        with scratch_scope():
            valid_df = self._check(lines_df, label)
            self.raw.append(anti_join(valid_df, self.raw.read(), "employee_id"), label)
        return self.raw.read_writes(label)

    def refresh(self, raw_df: DataFrame, label: str | None = None) -> None:
        """Rebuild the refined and salary overflow tables from `raw_df`."""
        run_concurrently(
            raw_df.sparkSession,
            [
                partial(self.refined.replace, refine(raw_df, self.as_of), label),
                partial(self.overflows.replace, find_salary_overflows(raw_df)),
            ],
        )

    def reload(self, raw_df: DataFrame) -> None:
        """Truncate the refined table and repopulate it with `refill`.

        Prefer `refresh`, which produces the same refined rows. This method is not atomic: readers
        see an empty table between the two steps.
        """
        self.refined.truncate()
        self.refill(raw_df)

    def refill(self, raw_df: DataFrame) -> None:
        """Left join the transformed rows to the refined table and append them by column position.

        The join condition requires the existing ID to be both equal and null, so it never matches.
        Each raw row is therefore appended exactly once, regardless of the table's contents.
        """
        existing_df = self.refined.read().select("employee_id").toDF("held_id")
        existing_id = F.col("held_id")
        join_condition = (F.col("employee_id") == existing_id) & existing_id.isNull()
        joined_df = refine(raw_df, self.as_of).join(existing_df, join_condition, "left")
        self.refined.append_by_position(joined_df.drop("held_id"))

    def upsert(
        self,
        lines_df: DataFrame,
        label: str,
        order_by: Sequence[str] = ("file_name", "line_no"),
    ) -> None:
        """Atomically upsert the latest valid record for each employee ID into the refined table.

        Records with a null ID are always inserted. Existing rows for other IDs are unchanged.
        """
        with scratch_scope():
            valid_df = self._check(lines_df, label, keep=order_by)
            has_id = F.col("employee_id").isNotNull()
            latest_df = latest(valid_df.filter(has_id), ["employee_id"], order_by)
            incoming_df = refine(
                latest_df.unionByName(valid_df.filter(~has_id)), self.as_of
            )
            unchanged_df = anti_join(self.refined.read(), valid_df, "employee_id")
            self.refined.replace(unchanged_df.unionByName(incoming_df), label)

    def ingest(self, stage: Stage) -> Consumer:
        """Return a consumer that loads and refines files as they arrive and updates `payroll`.

        This is the incremental alternative to `run`. Rows loaded by `run` are not in `payroll`.
        """

        def process_new_files(source_stage: Stage) -> None:
            self.loader.load_new(source_stage)
            high_water_mark = max(self.refined.labels(), default="")
            for label in (
                label for label in self.raw.labels() if label > high_water_mark
            ):
                refined_df = refine(self.raw.read_writes(label), self.as_of)
                payroll_delta_df = refined_df.select(
                    *_PAYROLL_KEYS,
                    F.lit(1).alias("employee_count"),
                    F.col("annual_salary").alias("annual_payroll"),
                )
                self.payroll.add(payroll_delta_df, label)
                self.refined.append(refined_df, label)

        return Consumer.of_stage(stage, self.raw.progress("stage"), process_new_files)

    def reports(self) -> dict[str, DataFrame]:
        """Build the six standard reports from the refined table."""
        employees_df = self.refined.read()
        return {
            "headcount_by_department": reports.headcount_by_department(employees_df),
            "headcount_by_country": reports.headcount_by_country(employees_df),
            "new_hires": reports.new_hires(employees_df),
            "top_earners": reports.top_earners(employees_df),
            "salary_expense_by_year": reports.salary_expense_by_year(employees_df),
            "long_tenure_count": reports.long_tenure_count(
                employees_df, as_of=self.as_of
            ),
        }

    def store_reports(self) -> None:
        """Overwrite each standard report's table."""
        tables = self.report_tables
        write_tasks = [
            partial(tables[name].replace, report_df)
            for name, report_df in self.reports().items()
        ]
        run_concurrently(self.warehouse.spark, write_tasks)

    def _check(
        self, lines_df: DataFrame, label: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Quarantine invalid lines and return valid ones as typed rows, plus the `keep` columns."""
        parsed_df = EMPLOYEE_CSV.parse(lines_df).select(*EMPLOYEE_CSV.columns, *keep)
        valid_table = Table.scratch(lines_df.sparkSession, parsed_df.schema)
        load_valid_records(lines_df, EMPLOYEE_CSV, valid_table, self.quarantine, label)
        return valid_table.read()

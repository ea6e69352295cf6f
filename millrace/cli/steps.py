"""Commands for running load and recovery steps manually. Calls share only persisted state."""

from argparse import Namespace
from datetime import timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import functions as F

from millrace.cli.options import (
    WAREHOUSE_OPTIONS,
    OUTPUT_OPTIONS,
    SESSION_OPTIONS,
    CommandRegistry,
    output_result,
    get_session,
    get_warehouse,
)
from millrace.plans.inputs import EMPLOYEE_SCHEMA
from millrace.plans.products.job import ProductJob
from millrace.plans.recovery.job import open_employee_log
from millrace.scratch import scratch_scope
from millrace.sources.stage import Stage
from millrace.sources.table import as_struct


class StepResult(NamedTuple):
    """The row count after a step, and the statement ID if the step logged a write."""

    row_count: int
    statement_id: str | None = None

    def __str__(self) -> str:
        return f"{self.row_count} rows" + f" after {self.statement_id}" * bool(
            self.statement_id
        )


def list_stage(options: Namespace) -> StepResult:
    """List the files in a stage, and report hidden files that loads will skip."""
    stage = Stage.at(get_session(options), options.stage)
    for name in stage.hidden():
        print(f"hidden: {name}")
    files_df = stage.files().drop("parts").orderBy("file_name")
    output_result(files_df, options)
    return StepResult(files_df.count())


def load_products(options: Namespace) -> StepResult:
    """Append newly staged files to the product source table for the next merge."""
    warehouse = get_warehouse(options)
    stage = Stage.at(warehouse.spark, options.stage)
    job = ProductJob(warehouse)
    job.load_new(stage if options.name is None else stage.named(options.name))
    return StepResult(job.source.read().count())


def fill(options: Namespace) -> StepResult:
    """Insert employees from a Parquet table into the logged employee table."""
    table = open_employee_log(get_warehouse(options))
    statement_id = _resolve_statement_id(options)
    employees_df = get_session(options).read.parquet(options.employees)
    table.insert(employees_df.select(as_struct(EMPLOYEE_SCHEMA).names), statement_id)
    return StepResult(table.read().count(), statement_id)


def delete(options: Namespace) -> StepResult:
    """Delete employees that match a SQL predicate. Deleted rows can be restored."""
    table = open_employee_log(get_warehouse(options))
    statement_id = _resolve_statement_id(options)
    table.delete(F.expr(options.where), statement_id)
    return StepResult(table.read().count(), statement_id)


def read_before(options: Namespace) -> StepResult:
    """Read the employee table snapshot from just before a statement."""
    snapshot_df = open_employee_log(get_warehouse(options)).read_before(options.before)
    output_result(snapshot_df, options)
    return StepResult(snapshot_df.count())


def restore(options: Namespace) -> StepResult:
    """Restore employees whose ID is null or now missing, using the snapshot before a statement."""
    table = open_employee_log(get_warehouse(options))
    statement_id = _resolve_statement_id(options)
    with scratch_scope():
        table.restore(options.before, "employee_id", statement_id)
    return StepResult(table.read().count(), statement_id)


def expire_history(options: Namespace) -> StepResult:
    """Compact the employee change log, preserving snapshots within the retention period."""
    table = open_employee_log(get_warehouse(options))
    table.expire(timedelta(days=options.days))
    return StepResult(table.changes.read().count())


def register_commands(commands: CommandRegistry) -> None:
    """Register the steps as CLI subcommands."""
    commands.add("list-stage", list_stage, SESSION_OPTIONS, OUTPUT_OPTIONS)("stage")

    add_argument = commands.add("load-products", load_products, WAREHOUSE_OPTIONS)
    add_argument("stage", help="folder with a CSV file or subfolder per load")
    add_argument(
        "--name", help="load only the files with this name, in whichever subfolder"
    )

    write_commands = [
        ("fill", fill, "employees", "Parquet table to insert"),
        ("delete", delete, "where", "condition in Spark SQL"),
        ("restore", restore, "before", "id of the statement that lost the rows"),
    ]
    for name, handler, argument, help_text in write_commands:
        add_argument = commands.add(name, handler, WAREHOUSE_OPTIONS)
        add_argument(argument, help=help_text)
        add_argument(
            "--statement-id", help="name for this write, which makes it safe to repeat"
        )

    commands.add("read-before", read_before, WAREHOUSE_OPTIONS, OUTPUT_OPTIONS)(
        "before", help="id of a statement"
    )
    add_argument = commands.add("expire-history", expire_history, WAREHOUSE_OPTIONS)
    add_argument(
        "--days",
        type=float,
        default=7,
        help="how far back states stay readable (default: 7)",
    )


def _resolve_statement_id(options: Namespace) -> str:
    return options.statement_id or str(uuid4())

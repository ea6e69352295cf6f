"""Predefined history and recovery queries over a directory of input tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.operators import history
from millrace.plans.inputs import (
    EMPLOYEE_SCHEMA,
    EMPLOYEE_RAW_SCHEMA,
    read_input,
    stream_input,
)
from millrace.plans.recovery import reports
from millrace.plans.recovery.job import RecoveryJob
from millrace.scratch import materialize, create_scratch_folder
from millrace.sources.logged_table import LoggedTable
from millrace.sources.table import Table, as_struct
from millrace.sources.warehouse import Warehouse
from millrace.streaming.sinks import ChangeLogReplica

# Default predicate for `delete_where`.
CLOSED_DEPARTMENT_FILTER = "department IN ('Field Operations', 'Print Shop')"

_MIN_SEQ = -(2**63)


def employee_delete_and_recover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the recovery job on the raw employees and return its output table."""
    job = RecoveryJob(Warehouse.scratch(spark))
    job.run(read_input(spark, sf_dir, "employee_raw"))
    return job.employee.read()


def delete_where(
    spark: SparkSession, sf_dir: str, condition: str = CLOSED_DEPARTMENT_FILTER
) -> DataFrame:
    """Run a recoverable delete of raw employees matching the SQL `condition`; return the rest."""
    folder = create_scratch_folder(spark, "table")
    log = LoggedTable.at(folder, EMPLOYEE_RAW_SCHEMA)
    table = Table(folder / "rows", EMPLOYEE_RAW_SCHEMA)
    log.insert(read_input(spark, sf_dir, "employee_raw"), "fill")
    log.delete(F.expr(condition), "delete")
    table.replace(log.read().select(table.columns))
    return table.read()


def read_before_statement(
    spark: SparkSession, sf_dir: str, statement_id: str | None = None
) -> DataFrame:
    """Return the employee snapshot just before a statement (default: the last delete)."""
    changes, statements = _read_logs(spark, sf_dir)
    if statement_id is None:
        last_delete = _get_last_delete(statements)
        if last_delete is None:
            return history.rows_before(changes, _MIN_SEQ).drop("seq")
        statement_id = last_delete.statement_id
    return history.rows_before_statement(changes, statements, statement_id).drop("seq")


def restore_deleted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undo the last delete in a copy of the logs and return the current and restored rows."""
    changes, statements = _read_logs(spark, sf_dir)
    table = LoggedTable(Table.scratch_copy(changes), Table.scratch_copy(statements))
    employees = table.read().withColumn("restored", F.lit(False))
    last_delete = _get_last_delete(statements)
    if last_delete is not None:
        rows_to_restore = materialize(
            table.lost_rows(last_delete.statement_id, "employee_id")
        )
        table.insert(rows_to_restore, f"undo-{last_delete.statement_id}")
        employees = employees.unionByName(
            rows_to_restore.withColumn("restored", F.lit(True))
        )
    source_row_id = F.col("row_id").alias("source_row_id")
    return employees.select(
        source_row_id, "restored", *as_struct(EMPLOYEE_SCHEMA).names
    )


def restore_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows from the last delete that a restore skips because their ID already exists."""
    return _report_on_last_delete(spark, sf_dir, reports.restore_conflicts)


def employee_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the employee snapshot just before the last delete against the current snapshot."""
    return _report_on_last_delete(spark, sf_dir, reports.snapshot_diff)


def change_feed(
    spark: SparkSession, sf_dir: str, offset: int | None = None
) -> DataFrame:
    """Return the net changes after sequence number `offset` (default: the first delete)."""
    changes, statements = _read_logs(spark, sf_dir)
    if offset is None:
        offset = _filter_deletes(statements).agg(F.min("seq")).first()[0]
    return history.changes_since(changes, offset)


def statement_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return affected row counts per statement, to identify which one caused data loss."""
    return reports.statement_impact(*_read_logs(spark, sf_dir))


def headcount_by_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the headcount per department after each statement."""
    return reports.headcount_by_statement(*_read_logs(spark, sf_dir))


def employee_row_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every row version with its validity interval."""
    return reports.build_row_history(*_read_logs(spark, sf_dir))


def stream_employee_replica(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the changes into a replica and return it, handling out-of-order data and a restart."""
    table = Table.scratch(spark, f"row_id bigint, {EMPLOYEE_SCHEMA}")
    replica = ChangeLogReplica(
        table, early_deletes=Table.scratch(spark, "row_id bigint")
    )
    stream_input(spark, sf_dir, "employee_changes", replica.add)
    return table.read()


def expire_change_history(
    spark: SparkSession, sf_dir: str, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return a copy of the change log pruned to what time travel within `retention` requires."""
    table = LoggedTable(*map(Table.scratch_copy, _read_logs(spark, sf_dir)))
    table.expire(retention)
    return table.changes.read()


def _read_logs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, sf_dir, "employee_changes"), read_input(
        spark, sf_dir, "statement_log"
    )


def _filter_deletes(statements: DataFrame) -> DataFrame:
    return statements.filter(F.col("statement_type") == history.DELETE)


def _get_last_delete(statements: DataFrame) -> Row | None:
    return (
        _filter_deletes(statements)
        .select("seq", "statement_id")
        .orderBy(F.desc("seq"))
        .first()
    )


def _report_on_last_delete(
    spark: SparkSession, sf_dir: str, report_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    changes, statements = _read_logs(spark, sf_dir)
    last_delete = _get_last_delete(statements)
    return report_fn(changes, _MIN_SEQ if last_delete is None else last_delete.seq)

"""The recovery job: load a table, delete employees, and restore them from the change log."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.history import INSERT
from millrace.plans.inputs import EMPLOYEE_SCHEMA
from millrace.scratch import scratch_scope
from millrace.sources.logged_table import (
    CHANGE_COLUMNS,
    STATEMENT_LOG_SCHEMA,
    LoggedTable,
)
from millrace.sources.table import Table, as_struct
from millrace.sources.warehouse import Warehouse

# Default employee IDs to delete and restore.
IDS_TO_DELETE = ("E2", "E7")

RECOVERED_EMPLOYEE_SCHEMA = f"{EMPLOYEE_SCHEMA}, restored boolean"


class RecoveryError(RuntimeError):
    """Raised when the table is not in the expected state after a recovery step."""


def open_employee_log(warehouse: Warehouse) -> LoggedTable:
    """Open the change log and statement log of the warehouse's employee table."""
    return LoggedTable(
        warehouse.table(
            "recovery_log", "employee_changes", f"{CHANGE_COLUMNS}, {EMPLOYEE_SCHEMA}"
        ),
        warehouse.table("recovery_log", "statement_log", STATEMENT_LOG_SCHEMA),
    )


class RecoveryJob:
    """Deletes and restores rows of the `employee` table, recording each write in `log`."""

    def __init__(self, warehouse: Warehouse, ids: Sequence[str] = IDS_TO_DELETE):
        self.ids = sorted(ids)
        self.log = open_employee_log(warehouse)
        self.employee = warehouse.table(
            "recovery_data", "employee", RECOVERED_EMPLOYEE_SCHEMA
        )

    def main_tables(self) -> list[Table]:
        """Return the job's primary output tables."""
        return [self.employee]

    def tables(self) -> list[Table]:
        """Return all tables that the job writes to."""
        return [self.employee, self.log.changes, self.log.statements]

    def run(self, employees: DataFrame) -> None:
        """Insert `employees`, delete and restore the `ids`, and validate the row counts.

        `employees` may come from any query or `create_literal_df`. The restore matches on ID, so
        it also duplicates every row with a null ID. The initial load runs once, and each list of
        IDs is deleted and restored once, so an interrupted run resumes where it stopped.
        """
        id_filter = F.col("employee_id").isin(self.ids)
        ids_hash = sha256(repr(self.ids).encode()).hexdigest()[:12]
        with scratch_scope():
            self.log.insert(employees.select(as_struct(EMPLOYEE_SCHEMA).names), "fill")
            delete_seq = self.log.delete(id_filter, f"delete-{ids_hash}")
            restore_seq = self.log.restore(
                delete_seq, "employee_id", f"restore-{ids_hash}"
            )
        initial_count, remaining_count, final_count = self._held(
            id_filter, [delete_seq - 1, delete_seq, restore_seq]
        )
        if remaining_count or final_count != initial_count:
            raise RecoveryError(
                f"of {initial_count} chosen employees, {remaining_count} were left by the delete "
                f"and {final_count} were there after the restore"
            )
        recovered = self.log.read().withColumn("restored", F.col("seq") == restore_seq)
        self.employee.replace(recovered.select(self.employee.columns))

    def _held(self, condition: Column, seqs: list[int]) -> list[int]:
        """Count the rows matching `condition` as of each statement, in a single log scan."""
        delta = F.when(F.col("change_type") == INSERT, 1).otherwise(-1)
        counts = (
            F.zeroifnull(F.sum(F.when(F.col("seq") <= seq, delta))) for seq in seqs
        )
        return list(self.log.changes.read().filter(condition).agg(*counts).first())

"""Reports on the employee table's change log and statement log.

The statement log has one row per write, regardless of table size. Window functions here run only
on statement-level data, after the changes have been aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators import history
from millrace.operators.joins import Lookup, semi_join

_DETAIL_COLUMNS = ["first_name", "last_name", "department", "salary", "hire_date"]


def statement_impact(changes: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each statement's inserted and deleted row counts and the resulting table row count."""
    counts = changes.groupBy("seq").agg(
        F.count_if(F.col("change_type") == history.INSERT).alias("inserted_rows"),
        F.count_if(F.col("change_type") == history.DELETE).alias("deleted_rows"),
    )
    net_change = F.col("inserted_rows") - F.col("deleted_rows")
    return (
        statements.select("seq", "statement_id", "statement_type")
        .join(counts, "seq", "left")
        .fillna(0, ["inserted_rows", "deleted_rows"])
        .withColumn("rows_after", F.sum(net_change).over(Window.orderBy("seq")))
    )


def headcount_by_statement(changes: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute the headcount per department after each statement, in a single log scan.

    Inserts and deletes are netted per department and statement. Their running total is then
    forward-filled across statements until the department's next change.
    """
    insert_delta = F.struct("seq", F.lit(1).alias("growth"))
    delete_delta = F.struct(
        F.col("deleted_seq").alias("seq"), F.lit(-1).alias("growth")
    )
    numbered_statements = statements.select(
        "seq",
        F.row_number().over(Window.orderBy("seq")).alias("step"),
        F.count("*").over(Window.partitionBy()).alias("last_step"),
    )
    dept_window = Window.partitionBy("department").orderBy("step")
    end_step = F.coalesce(F.lead("step").over(dept_window) - 1, "last_step")
    return (
        history.row_versions(changes)
        .select("department", F.inline(F.array(insert_delta, delete_delta)))
        .groupBy("department", "seq")
        .agg(F.sum("growth").alias("growth"))
        .join(numbered_statements, "seq")
        .withColumns(
            {"employee_count": F.sum("growth").over(dept_window), "until": end_step}
        )
        .filter(F.col("employee_count") > 0)
        .withColumn("step", F.explode(F.sequence("step", "until")))
        .select("step", "department", "employee_count")
        .join(numbered_statements, "step")
        .select("seq", "department", "employee_count")
    )


def build_row_history(changes: DataFrame, statements: DataFrame) -> DataFrame:
    """Return every row version with `valid_from` and `valid_to` (null unless it was deleted)."""
    timestamps = Lookup(statements.select("seq", "executed_at"), "seq")
    versions = history.row_versions(changes)
    for join_key, output_col in (("seq", "valid_from"), ("deleted_seq", "valid_to")):
        versions = timestamps.join(versions, on=join_key).withColumnRenamed(
            "executed_at", output_col
        )
    return versions.select(
        "row_id", "employee_id", *_DETAIL_COLUMNS, "valid_from", "valid_to"
    )


def snapshot_diff(changes: DataFrame, seq: int) -> DataFrame:
    """Return employees 'added', 'removed' or 'changed' since just before statement `seq`.

    Both snapshots are deduplicated by employee ID, keeping the row with the highest `row_id`.
    """
    deleted_seq = F.col("deleted_seq")
    in_old_snapshot = (F.col("seq") < seq) & (
        deleted_seq.isNull() | (deleted_seq >= seq)
    )

    def get_latest_row(in_snapshot: Column) -> Column:
        return F.max_by(
            F.struct(*_DETAIL_COLUMNS), F.when(in_snapshot, F.col("row_id"))
        )

    old, new = F.col("old"), F.col("new")
    diff_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        history.row_versions(changes)
        .filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            get_latest_row(in_old_snapshot).alias("old"),
            get_latest_row(deleted_seq.isNull()).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "employee_id",
            diff_type.alias("diff_type"),
            old["department"].alias("old_department"),
            new["department"].alias("new_department"),
            old["salary"].alias("old_salary"),
            new["salary"].alias("new_salary"),
        )
    )


def restore_conflicts(changes: DataFrame, seq: int) -> DataFrame:
    """Return rows deleted by statement `seq` that a restore skips because their ID already exists.

    `current_rows` counts the current rows with that ID. `identical` is true if one of them equals
    the deleted row, in which case no data is lost. The check uses the whole row as the join key,
    which avoids a many-to-many join on ID.
    """
    whole_row = F.struct("employee_id", *_DETAIL_COLUMNS).alias("whole_row")
    deleted = (
        history.filter_by_change_type(changes, history.DELETE)
        .filter((F.col("seq") == seq) & F.col("employee_id").isNotNull())
        .select("row_id", "employee_id", whole_row)
    )
    conflicts = semi_join(history.live_rows(changes), deleted, "employee_id")
    version_counts = Lookup(
        conflicts.groupBy(whole_row).agg(F.count("*").alias("copies")), "whole_row"
    )
    by_id = version_counts.rows.groupBy("whole_row.employee_id")
    id_counts = Lookup(by_id.agg(F.sum("copies").alias("current_rows")), "employee_id")
    return version_counts.join(id_counts.join(deleted, "inner")).select(
        "row_id",
        "employee_id",
        "current_rows",
        F.col("copies").isNotNull().alias("identical"),
    )

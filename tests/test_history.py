"""Tests for logged tables: time travel, restores and failed statements."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.operators import history
from millrace.plans.inputs import EMPLOYEE_SCHEMA
from millrace.plans.recovery.job import RecoveryError, RecoveryJob
from millrace.sources.logged_table import LoggedTable
from millrace.sources.table import create_literal_df
from tests.compare import assert_rows_equal, collect_sorted_rows

SCHEMA = "id string, pay int"
INITIAL_ROWS = [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("d", None)]


@pytest.fixture
def table(spark, folder):
    logged_table = LoggedTable.at(folder, SCHEMA)
    logged_table.insert(create_literal_df(spark, INITIAL_ROWS, SCHEMA), "fill")
    logged_table.delete(F.col("pay") > 1, "mistake")
    return logged_table


def values(df):
    return df.select("id", "pay")


def test_delete_skips_rows_with_null_predicate_and_preserves_history(table):
    assert_rows_equal(values(table.read()), [("a", 1), ("d", None)])
    assert_rows_equal(values(table.read_before("mistake")), INITIAL_ROWS)
    assert_rows_equal(table.read_before("fill"), [])
    with pytest.raises(history.UnknownStatementError):
        table.read_before("Mistake")


def test_restore_preserves_later_writes_and_assigns_new_row_ids(spark, table):
    table.insert(create_literal_df(spark, [("c", 30), ("e", 5)], SCHEMA), "later")
    before_restore = collect_sorted_rows(table.read())
    for statement_id in ("undo", "undo again"):
        table.restore("mistake", "id", statement_id)
        assert_rows_equal(
            values(table.read()), [*INITIAL_ROWS[:3], ("c", 30), ("d", None), ("e", 5)]
        )
    assert_rows_equal(table.read_before("undo"), before_restore)
    inserts_df = history.filter_by_change_type(table.changes.read(), history.INSERT)
    assert inserts_df.count() == inserts_df.select("row_id").distinct().count() == 9


def test_each_restore_reinserts_rows_with_null_keys(spark, folder):
    table = LoggedTable.at(folder, SCHEMA)
    table.insert(create_literal_df(spark, [(None, 1)], SCHEMA), "fill")
    table.delete(F.lit(False), "nothing")
    for count in (2, 3):
        table.restore("nothing", "id", f"restore {count}")
        assert table.read().count() == count


def test_failed_statement_is_atomic_and_can_be_retried(spark, table):
    with pytest.raises(PySparkException):
        table.insert(
            create_literal_df(spark, [("x", 1), ("y", "no number")], SCHEMA), "add"
        )
    assert table.read().count() == 2
    for _ in range(2):
        table.insert(create_literal_df(spark, [("x", 1)], SCHEMA), "add")
    assert table.read().count() == 3
    statements_df = table.statements.read().select(
        "seq", "statement_id", "statement_type"
    )
    assert_rows_equal(
        statements_df,
        [(1, "fill", "INSERT"), (2, "mistake", "DELETE"), (3, "add", "INSERT")],
    )


def test_failed_statement_cannot_be_retried_after_later_statement(spark, table):
    with pytest.raises(PySparkException):
        table.insert(create_literal_df(spark, [("y", "no number")], SCHEMA), "add")
    table.delete(F.lit(False), "later")
    with pytest.raises(ValueError, match="used before"):
        table.insert(create_literal_df(spark, [("y", 1)], SCHEMA), "add")


def test_delete_cannot_reuse_insert_statement_id(table):
    with pytest.raises(ValueError, match="used before"):
        table.delete(F.lit(True), "fill")


def test_change_feed_returns_net_changes_since_statement(spark, table):
    table.insert(create_literal_df(spark, [("e", 5), ("f", 6)], SCHEMA), "later")
    table.delete(F.col("id").isin("a", "e"), "last")
    changes_df = history.changes_since(table.changes.read(), table.seq_of("mistake"))
    assert_rows_equal(
        changes_df.select("change_type", "id"), [("DELETE", "a"), ("INSERT", "f")]
    )


def create_employees_df(spark):
    rows = [
        (f"E{n}", "Ada", "Lind", "Lab", 1000 + n, f"2020-01-{n:02}")
        for n in range(1, 11)
    ]
    return create_literal_df(spark, rows, EMPLOYEE_SCHEMA)


def test_recovery_job_deletes_and_restores_rows(spark, warehouse):
    job = RecoveryJob(warehouse)
    for _ in range(2):
        job.run(create_employees_df(spark))
    row_counts = [
        history.rows_before(job.log.changes.read(), seq).count() for seq in (2, 3, 99)
    ]
    assert row_counts == [10, 8, 10]
    expected = [
        (f"E{n}", "Ada", "Lind", "Lab", 1000.0 + n, date(2020, 1, n), n in (2, 7))
        for n in range(1, 11)
    ]
    assert_rows_equal(spark.table(job.employee.name), expected)

    RecoveryJob(warehouse, ids=["E1"]).run(create_employees_df(spark))
    assert_rows_equal(
        job.employee.read().groupBy("restored").count(), [(True, 1), (False, 9)]
    )


def test_recovery_job_raises_when_no_rows_are_restored(spark, warehouse, monkeypatch):
    def stub_lost_rows(changes, seq, key):
        return history.rows_before(changes, 0)

    monkeypatch.setattr(history, "lost_rows", stub_lost_rows)
    with pytest.raises(RecoveryError, match="after the restore"):
        RecoveryJob(warehouse).run(create_employees_df(spark))

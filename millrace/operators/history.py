"""Read current and historical snapshots from a table's append-only change log.

A change is a row of the table with its `row_id`, the `seq` of the statement that made it, and a
`change_type`. A row id has one INSERT and at most one DELETE, so there are no hot keys. An update
is a DELETE plus an INSERT under a new row id. The statement log has one row per `seq`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import anti_join

INSERT = "INSERT"
DELETE = "DELETE"


class UnknownStatementError(LookupError):
    """Raised when a statement id is not in the statement log."""


def seq_of(statements: DataFrame, statement_id: str) -> int:
    """Return a statement's sequence number among the table's writes."""
    statement = (
        statements.filter(F.col("statement_id") == statement_id).select("seq").first()
    )
    if statement is None:
        raise UnknownStatementError(f"there is no statement {statement_id!r}")
    return statement.seq


def filter_by_change_type(changes: DataFrame, change_type: str) -> DataFrame:
    """Filter to INSERT or DELETE changes and drop the `change_type` column."""
    return changes.filter(F.col("change_type") == change_type).drop("change_type")


def live_rows(changes: DataFrame) -> DataFrame:
    """Return the snapshot after all `changes`, with each row's `row_id` and insert `seq`."""
    return filter_by_change_type(changes, INSERT).join(
        filter_by_change_type(changes, DELETE), "row_id", "left_anti"
    )


def rows_before(changes: DataFrame, seq: int) -> DataFrame:
    """Return the snapshot just before statement `seq`."""
    return live_rows(changes.filter(F.col("seq") < seq))


def rows_before_statement(
    changes: DataFrame, statements: DataFrame, statement_id: str
) -> DataFrame:
    """Return the snapshot before `statement_id`; raise `UnknownStatementError` if not found."""
    return rows_before(changes, seq_of(statements, statement_id))


def row_versions(changes: DataFrame) -> DataFrame:
    """Return every row version with its `deleted_seq`, which is null for live rows."""
    deletes = filter_by_change_type(changes, DELETE).select(
        "row_id", F.col("seq").alias("deleted_seq")
    )
    return filter_by_change_type(changes, INSERT).join(deletes, "row_id", "left")


def net_changes(changes: DataFrame) -> DataFrame:
    """Drop the rows that are both inserted and deleted within `changes`."""
    change_count = F.count("*").over(Window.partitionBy("row_id"))
    return (
        changes.withColumn("_count", change_count)
        .filter(F.col("_count") == 1)
        .drop("_count")
    )


def changes_since(changes: DataFrame, offset: int | None) -> DataFrame:
    """Return the net changes made after statement `offset`."""
    return net_changes(changes.filter(F.col("seq") > F.lit(offset)))


def lost_rows(changes: DataFrame, seq: int, key: str) -> DataFrame:
    """Return the rows from just before statement `seq` whose `key` matches no live row.

    Null keys never match, so rows with a null key count as lost even if they are still live.
    """
    deleted_seq = F.col("deleted_seq")
    # A live row with a non-null key matches itself, so only the other rows need a lookup.
    candidates = row_versions(changes).filter(
        (F.col("seq") < seq)
        & ((deleted_seq >= seq) | deleted_seq.isNull() & F.col(key).isNull())
    )
    return anti_join(candidates.drop("deleted_seq"), live_rows(changes), key)


def compact_changes(changes: DataFrame, seq: int) -> DataFrame:
    """Drop all changes for rows deleted at or before statement `seq`.

    The snapshots after that statement and after every later one are unaffected.
    """
    deletes = filter_by_change_type(changes, DELETE).filter(F.col("seq") <= seq)
    return changes.join(deletes.select("row_id"), "row_id", "left_anti")

"""A table that logs every write under a statement id to support time travel."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.folder import Folder
from millrace.operators import history
from millrace.sources.table import Table, as_struct, conform_to_schema

CHANGE_COLUMNS = "row_id bigint, seq bigint, change_type string"
STATEMENT_LOG_SCHEMA = (
    "seq bigint, statement_id string, statement_type string, executed_at timestamp_ntz"
)

# The label of a compacted log encodes its retention horizon and the last statement it covers.
_EXPIRED_LABEL_PATTERN = re.compile(r"expired-(-?[0-9]+)-of-(-?[0-9]+)")
_HIGHEST_ROW_ID = "highest"


class HistoryExpiredError(LookupError):
    """Raised when the requested snapshot is older than the retained change log."""


@dataclass(frozen=True)
class LoggedTable:
    """A table backed by the change log and statement log that `millrace.operators.history` reads.

    A statement writes only the rows it inserts or deletes. Writes are idempotent by statement id:
    rerunning one is a no-op, or completes it if it was interrupted.
    """

    changes: Table
    statements: Table

    @classmethod
    def at(cls, folder: Folder, schema: StructType | str) -> LoggedTable:
        """Open or create a logged table with the given `schema` in `folder`."""
        change_schema = StructType([*as_struct(CHANGE_COLUMNS), *as_struct(schema)])
        return cls(
            Table(folder / "changes", change_schema),
            Table(folder / "statements", STATEMENT_LOG_SCHEMA),
        )

    def seq_of(self, statement_id: str) -> int:
        """Return a statement's sequence number, or raise `UnknownStatementError`."""
        return history.seq_of(self.statements.read(), statement_id)

    def horizon(self) -> int | None:
        """Return the `seq` of the earliest readable snapshot, or None if nothing has expired."""
        return self._expiry()[0]

    def read(self) -> DataFrame:
        """Return the current rows, each with its `row_id` and the `seq` that inserted it."""
        return history.live_rows(self.changes.read())

    def read_before(self, statement: str | int) -> DataFrame:
        """Return the table as `read` would have just before `statement` (an id or `seq`)."""
        return history.rows_before(self.changes.read(), self._readable_seq(statement))

    def insert(self, df: DataFrame, statement_id: str) -> int:
        """Insert `df` with new row ids, matching columns by name and casting their types.

        Returns the statement's `seq`, as `delete` does.
        """
        seq, label = self._begin(history.INSERT, statement_id)
        if label is not None:
            max_id = self._highest_row_id()
            observation = Observation()
            # Tasks number their rows independently, so the ids are unique but not consecutive.
            numbered_df = df.withColumn(
                "row_id", F.monotonically_increasing_id() + (max_id + 1)
            )
            changes_df = self._stamped(numbered_df, history.INSERT, seq)
            observed_df = changes_df.observe(observation, F.max("row_id").alias("id"))
            pending_dir = self.changes.write_aside(observed_df)
            self._notes().write_note(
                _HIGHEST_ROW_ID, f"{observation.get.get('id') or max_id}\n"
            )
            self.changes.adopt(pending_dir, label)
        return seq

    def delete(self, condition: Column, statement_id: str) -> int:
        """Delete rows where `condition` is true. Rows where it is null are kept."""
        matched_df = self.read().filter(condition)
        seq, label = self._begin(history.DELETE, statement_id)
        if label is not None:
            self.changes.append(self._stamped(matched_df, history.DELETE, seq), label)
        return seq

    def lost_rows(self, statement: str | int, key: str) -> DataFrame:
        """Return rows from just before `statement` whose `key` is now missing, with their ids."""
        return history.lost_rows(
            self.changes.read(), self._readable_seq(statement), key
        )

    def restore(self, before_statement: str | int, key: str, statement_id: str) -> int:
        """Reinsert the `lost_rows`. Unlike a rollback, this preserves later inserts and updates."""
        return self.insert(self.lost_rows(before_statement, key), statement_id)

    def expire(self, retention: timedelta) -> None:
        """Purge rows found only in snapshots from more than `retention` before the last statement.

        The latest statement at or before that cutoff becomes the horizon. It is stored atomically
        with the compacted log, after which reading earlier snapshots raises `HistoryExpiredError`.
        """
        statements = self.statements.read()
        seq = F.col("seq")
        cutoff = statements.select(F.max("executed_at") - F.lit(retention)).scalar()
        seqs_df = statements.select(
            seq, F.when(F.col("executed_at") <= cutoff, seq).alias("old")
        )
        (horizon, last_seq), previous_horizon = (
            seqs_df.agg(F.max("old"), F.max(seq)).first(),
            self.horizon(),
        )
        if horizon is not None and (
            previous_horizon is None or horizon > previous_horizon
        ):
            compacted_df = history.compact_changes(self.changes.read(), horizon)
            self.changes.replace(compacted_df, f"expired-{horizon}-of-{last_seq}")

    def _begin(self, change_type: str, statement_id: str) -> tuple[int, str | None]:
        """Log the statement before any of its changes are written.

        Returns its `seq` and the write label for its changes (None if they are already committed).
        """
        label, top_rows = _make_write_label(change_type, statement_id), []
        if self.statements.write_count():
            matches_id = (F.col("statement_id") == statement_id).alias("is_own")
            flagged_df = self.statements.read().select("seq", matches_id)
            top_rows = flagged_df.orderBy(F.desc("is_own"), F.desc("seq")).take(2)
        last_seq = max((row.seq for row in top_rows), default=0)
        if not top_rows or not top_rows[0].is_own:
            statement_df = self.statements.spark.range(1, numPartitions=1).select(
                F.lit(last_seq + 1),
                F.lit(statement_id),
                F.lit(change_type),
                F.localtimestamp(),
            )
            self.statements.append_by_position(statement_df, label)
            return last_seq + 1, label

        seq, (_, compacted_seq) = top_rows[0].seq, self._expiry()
        is_committed = (
            self.changes.holds(label)
            or compacted_seq is not None
            and seq <= compacted_seq
        )
        if not self.statements.holds(label) or not is_committed and seq != last_seq:
            raise ValueError(f"the statement id {statement_id!r} has been used before")
        return seq, None if is_committed else label

    def _stamped(self, df: DataFrame, change_type: str, seq: int) -> DataFrame:
        metadata_columns = {"seq": F.lit(seq), "change_type": F.lit(change_type)}
        return conform_to_schema(df.withColumns(metadata_columns), self.changes.schema)

    def _highest_row_id(self) -> int:
        """Return the max row id saved by the last insert; scan the log if missing or truncated."""
        saved_id = self._notes().read_note(_HIGHEST_ROW_ID) or ""
        if saved_id.endswith("\n") or not self.changes.write_count():
            return int(saved_id or 0)
        return self.changes.read().agg(F.max("row_id")).first()[0] or 0

    def _notes(self) -> Folder:
        return self.changes.progress("row-ids")

    def _readable_seq(self, statement: str | int) -> int:
        seq = self.seq_of(statement) if isinstance(statement, str) else statement
        if (horizon := self.horizon()) is not None and seq <= horizon:
            raise HistoryExpiredError(
                f"the state before statement {statement!r} has expired"
            )
        return seq

    def _expiry(self) -> tuple[int, int] | tuple[None, None]:
        for name in self.changes.current_version().matches("write-expired-*"):
            horizon, compacted_seq = _EXPIRED_LABEL_PATTERN.search(name).groups()
            return int(horizon), int(compacted_seq)
        return None, None


def _make_write_label(change_type: str, statement_id: str) -> str:
    return f"{change_type.lower()}-{statement_id}"

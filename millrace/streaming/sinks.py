"""Streaming sinks that update a table incrementally. The table is the stream's only state.

After every batch, and regardless of its size, the table contains only final results. A batch
rewrites only the buckets containing its keys, and retrying the most recent batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from millrace.operators.backlog import SequentialMerge
from millrace.operators.history import DELETE, INSERT, filter_by_change_type
from millrace.operators.ranking import latest
from millrace.operators.totals import add_up
from millrace.scratch import materialize, scratch_scope
from millrace.sources.buckets import DEFAULT_NUM_BUCKETS, BucketedTable
from millrace.sources.table import Table
from millrace.streaming.consumer import BatchHandler


@dataclass(frozen=True)
class IncrementalAggregate:
    """Maintains one row per key: the result of `combine` over all rows added so far.

    `combine` must be independent of row order and batch boundaries, like a sum or latest-per-key.
    Late data is then handled correctly, so no watermark is needed and no rows are dropped.
    """

    buckets: BucketedTable
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_totals(
        cls, table: Table, keys: Sequence[str], num_buckets: int = DEFAULT_NUM_BUCKETS
    ) -> IncrementalAggregate:
        """Create an aggregate that sums all non-key columns, grouped by `keys`."""
        return cls(
            BucketedTable(table, tuple(keys), num_buckets), partial(add_up, keys=keys)
        )

    @classmethod
    def of_latest(
        cls,
        table: Table,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> IncrementalAggregate:
        """Create an aggregate that keeps the latest row per key by `order_by`, not arrival order."""
        get_latest = partial(latest, keys=keys, order_by=order_by)
        return cls(BucketedTable(table, tuple(keys), num_buckets), get_latest)

    @property
    def table(self) -> Table:
        """The table that stores the aggregated result."""
        return self.buckets.table

    @scratch_scope()
    def add(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the aggregate. The batch must have the table's columns."""
        if not self.table.holds(label):
            aggregated_df = materialize(self.combine(batch_df))
            affected_buckets = self.buckets.touched_by(aggregated_df)
            combined_df = self.combine(
                self.table.read_parts(affected_buckets).unionByName(aggregated_df)
            )
            self.buckets.replace(affected_buckets, combined_df, label)

    def read(self) -> DataFrame:
        """Read the current aggregated result."""
        return self.table.read()


@dataclass(frozen=True)
class ChangeLogReplica:
    """Replicates a change log's live rows to `table`, which has a `row_id` and the logged columns.

    If a DELETE arrives before its INSERT, its `row_id` is buffered in `early_deletes` until the
    INSERT arrives.
    """

    table: Table
    early_deletes: Table
    buckets: int = DEFAULT_NUM_BUCKETS

    def add(self, changes_df: DataFrame, label: str) -> None:
        """Apply a batch of changes."""
        if self.table.holds(label):
            return
        self.early_deletes.append(
            filter_by_change_type(changes_df, DELETE).select("row_id"), label
        )
        bucketed_table = BucketedTable(self.table, ("row_id",), self.buckets)
        deletes_df = self.early_deletes.read()
        affected_buckets = bucketed_table.touched_by(changes_df)
        inserts_df = filter_by_change_type(changes_df, INSERT).select(
            self.table.columns
        )
        combined_df = self.table.read_parts(affected_buckets).unionByName(inserts_df)
        bucketed_table.replace(
            affected_buckets, combined_df.join(deletes_df, "row_id", "left_anti"), label
        )
        # A failure before this step only leaves stale buffered deletes that will never match a row.
        self.early_deletes.replace(deletes_df.join(combined_df, "row_id", "left_anti"))


def merge_into(
    table: Table, merger: SequentialMerge, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> BatchHandler:
    """Return a handler that atomically merges all loads in a batch into `table`.

    Only buckets containing the batch's keys are read, and only those with changed rows are
    rewritten, so a batch that changes nothing causes no writes.
    """
    bucketed_table = BucketedTable(table, (merger.rule.key,), num_buckets)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if not table.holds(label) and (
            affected_buckets := bucketed_table.touched_by(batch_df)
        ):
            merged_df = merger.merge(
                table.read_parts(affected_buckets), batch_df, flag="changed"
            )
            changed_buckets = (
                bucketed_table.touched_by(merged_df.filter("changed"))
                if table.parts()
                else affected_buckets
            )
            bucketed_table.replace(changed_buckets, merged_df.drop("changed"), label)

    return merge_batch

"""Stream consumers that run on a trigger interval or until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.folder import Folder
from millrace.scratch import scratch_scope
from millrace.sources.listing import arrivals
from millrace.sources.stage import Stage
from millrace.sources.table import Table, collect_write_labels

EVERY_MINUTE = "1 minute"

# Receives a micro-batch and the label (idempotency key) to use when writing it.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Consumer:
    """Calls `handle(batch_df, label)` for each micro-batch of `stream`, checkpointing to `progress`.

    The offset is committed only after `handle` returns. A failed batch is retried with the same
    label, so a handler that labels its table writes has exactly-once semantics.
    """

    stream: DataFrame
    progress: Folder
    handle: BatchHandler

    @staticmethod
    def of_table(source: Table, name: str, handler: BatchHandler) -> Consumer:
        """Consume appends to `source` without splitting them. Each `name` has its own offset."""
        new_files_df = arrivals(source.current_version()).filter(
            "endswith(path, '.parquet')"
        )
        return _TableConsumer(new_files_df, source.progress(name), handler, source)

    @staticmethod
    def of_stage(
        stage: Stage, checkpoint: Folder, load_new_files: Callable[[Stage], None]
    ) -> Consumer:
        """Create a consumer that calls `load_new_files` on every start and whenever files arrive.

        The callback must track which files it has loaded. The stream does not detect overwritten
        files, so they are picked up only on the next call.
        """
        load = partial(load_new_files, stage)
        return _StageConsumer(stage.arrivals(), checkpoint, lambda *_: load(), load)

    def resume(self, interval: str = EVERY_MINUTE) -> StreamingQuery:
        """Poll for new input every `interval`. Call `stop()` on the returned query to pause."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def step(self) -> None:
        """Process the next micro-batch, if any, then stop."""
        query = self.resume(interval="3650 days")
        try:
            while query.isActive and query.lastProgress is None:
                query.awaitTermination(0.02)
        finally:
            query.stop()
        query.awaitTermination()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.foreachBatch(self._run_batch)
        return writer.option("checkpointLocation", self.progress.path)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is checkpointed, so labels are unique per consumer and stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self._deliver(batch_df, f"{query_id}-{batch_id}")

    def _deliver(self, batch_df: DataFrame, label: str) -> None:
        self.handle(batch_df, label)


@dataclass(frozen=True)
class _TableConsumer(Consumer):
    """Streams only new file paths and reads each batch as plain Parquet to allow column pruning."""

    source: Table

    def _deliver(self, batch_df: DataFrame, label: str) -> None:
        write_labels = collect_write_labels(batch_df, "path")
        self.handle(self.source.read_writes(*write_labels), label)
        for write_label in write_labels:
            _get_commit_marker(self.progress, write_label).create()


@dataclass(frozen=True)
class _StageConsumer(Consumer):
    load_new: Callable[[], None]

    def resume(self, interval: str = EVERY_MINUTE) -> StreamingQuery:
        self.load_new()
        return super().resume(interval)

    def catch_up(self) -> None:
        super().catch_up()
        self.load_new()


def read_pending_changes(source: Table, name: str) -> DataFrame:
    """Read the `source` rows that consumer `name` has not committed, without advancing its offset."""
    checkpoint = source.progress(name)
    pending_labels = (
        label
        for label in source.labels()
        if not _get_commit_marker(checkpoint, label).exists()
    )
    return source.read_writes(*pending_labels)


def _get_commit_marker(checkpoint: Folder, label: str) -> Folder:
    return checkpoint / "receipts" / f"for-{quote(label, safe='')}"

"""Replay stored rows through a consumer to run backfills or simulate restarts and failures."""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folder import Folder
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.sources.listing import MAX_FILE_AGE
from millrace.sources.table import Table
from millrace.streaming.consumer import BatchHandler, Consumer, read_pending_changes

# At most one batch has to be reprocessed after a failure.
BYTES_PER_BATCH = 2**40

_CONSUMER_NAME = "replay"


class Replay:
    """Appends `df` to an initially empty `source` table, one load at a time.

    Rows are grouped into loads by the integer column `load` and delivered in ascending order. All
    loads are staged in one pass; delivering a load only renames its folder.
    """

    def __init__(self, df: DataFrame, load: str):
        self.source = Table.scratch(df.sparkSession, df.schema)
        staging_folder = self.source.write_aside(
            df.withColumn("delivery", F.col(load)), "delivery"
        )
        partition_names = sorted(
            staging_folder.entries(),
            key=lambda name: int(name.removeprefix("delivery=")),
        )
        self._waiting = deque(staging_folder / name for name in partition_names)

    def consumer(self, handler: BatchHandler) -> Consumer:
        """Create a consumer that passes the delivered rows to `handler`."""
        return Consumer.of_table(self.source, _CONSUMER_NAME, handler)

    def pending(self) -> DataFrame:
        """Read the delivered rows the consumer has not committed, without advancing its offset."""
        return read_pending_changes(self.source, _CONSUMER_NAME)

    def deliver_next(self) -> None:
        """Append the next load, if any, to the source table."""
        if self._waiting:
            self.source.adopt(self._waiting.popleft())

    def deliver_rest(self) -> None:
        """Append all remaining loads to the source table."""
        while self._waiting:
            self.deliver_next()


@contextmanager
def replay(df: DataFrame, load: str) -> Iterator[Replay]:
    """Yield a `Replay` and delete its temporary copy of the data on exit."""
    with scratch_scope():
        yield Replay(df, load)


def backfill(
    table_folder: Folder,
    schema: str,
    handler: BatchHandler,
    checkpoint: Folder,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> Consumer:
    """Create a consumer that reads Parquet files in place, in batches of up to `bytes_per_batch`.

    Files are never split, so a batch exceeds the limit only if it is a single oversized file.
    """
    reader = table_folder.spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return Consumer(
        reader.parquet(table_folder.path, recursiveFileLookup=True), checkpoint, handler
    )


@scratch_scope()
def rehearse(df: DataFrame, handler: BatchHandler, num_partitions: int = 3) -> None:
    """Stream `df` through `handler` out of order, in several batches and with a restart.

    This writes a hash-partitioned copy of the data. To simply stream a table, use `backfill`.
    """
    folder = create_scratch_folder(df.sparkSession, "rehearsal")
    data_folder = folder / "rows"
    schema = df.schema.toDDL()
    partitioned_df = df.withColumn(
        "pile", F.pmod(F.xxhash64(*df.columns), num_partitions)
    )
    partitioned_df.write.parquet(data_folder.path, partitionBy="pile")
    max_partition_bytes = max(
        ((data_folder / partition).size_bytes() for partition in data_folder.entries()),
        default=1,
    )
    consumer = backfill(
        data_folder,
        schema,
        handler,
        folder / "progress",
        min(max_partition_bytes, BYTES_PER_BATCH),
    )
    consumer.step()
    consumer.catch_up()


def split_first_load(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows with the minimum value in `column` and the remaining rows."""
    is_first = F.col(column).eqNullSafe(df.agg(F.min(column)).first()[0])
    return df.filter(is_first), df.filter(~is_first)


class RehearsedFailure(RuntimeError):
    """Raised deliberately after a batch is written but before its offset is committed."""


def catch_up_and_fail(consumer: Consumer) -> None:
    """Process the consumer's next batch, then inject a failure before its offset is committed."""

    def handle_and_fail(batch_df: DataFrame, label: str) -> None:
        consumer.handle(batch_df, label)
        raise RehearsedFailure(label)

    try:
        replace(consumer, handle=handle_and_fail).catch_up()
    except StreamingQueryException as exc:
        if RehearsedFailure.__name__ not in str(exc):
            raise

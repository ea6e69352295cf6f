"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.folder import Folder, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("made_in_scope")


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its backing scratch folder, for size checks and cleanup."""

    rows: DataFrame
    folder: OwnedFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty scratch folder accessible to all executors."""
    folder = OwnedFolder.make(_shared_root(spark) / f"millrace-{purpose}-{uuid4().hex}")
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to scratch storage and read it back.

    This truncates the lineage and tolerates executor loss. Unlike `checkpoint()`, it also gives
    Spark accurate size statistics, so the result is broadcast if and only if it is small.
    """
    return materialize_with_cleanup(df.sparkSession, lambda: df).rows


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> MaterializedResult:
    """Materialize the result of `build_fn` and delete any scratch folders that it created."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope():
        df = build_fn()
        # Disable dictionary encoding, which can make file size greatly understate in-memory size.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            folder.path, mode="append"
        )
    return MaterializedResult(spark.read.schema(df.schema).parquet(folder.path), folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch folders created within the context and delete them on exit.

    Use when the output is written to a table. DataFrames built inside must not be used after exit.
    """
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millrace-")
        sc.setCheckpointDir(checkpoint_dir)
    return Folder.at(spark, checkpoint_dir)

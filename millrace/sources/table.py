"""Versioned Parquet tables with atomic writes.

Every write is staged in a hidden folder and then committed by renaming it into place::

    <table>/v000000002/write-<label>/part-....parquet

The highest version is the current table state. An append adds a `write-` folder to that version
and a replace creates the next version, so a new state can be computed from the old one and a failed
job needs no recovery. A version that replaces only some partitions references the folders of the
others without moving them. A table supports one writer at a time and, like streaming checkpoints,
requires a file system with atomic folder renames.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from time import monotonic
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.folder import Folder, OwnedFolder, escape_glob
from millrace.scratch import create_scratch_folder

# Retain superseded data this long, because running queries may still be reading it.
RETENTION = timedelta(hours=1)

_VERSION_GLOB = "v" + "[0-9]" * 9
_PART = "part"
_CARRIED_OVER = "_carried_over"
# This marker is not a Parquet file, so queries fail if a stale catalog entry points at its folder.
_SUPERSEDED_MARKER = "this-version-is-superseded-open-the-table-again"


def as_struct(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to `schema` by name and cast them, filling missing columns with nulls."""
    input_columns = rows.columns
    unknown_columns = [name for name in input_columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    exprs = {
        name: F.col(name) if name in input_columns else F.lit(None)
        for name in schema.names
    }
    return rows.select(*(exprs[f.name].cast(f.dataType).alias(f.name) for f in schema))


def create_literal_df(
    spark: SparkSession, values: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literals cast to `schema`, e.g. '2024-01-31' to date, 7 to double."""
    schema = as_struct(schema)
    string_rows = [
        [None if value is None else str(value) for value in row] for row in values
    ]
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return conform_to_schema(spark.createDataFrame(string_rows, string_schema), schema)


def collect_write_labels(files_df: DataFrame, uri_col: str) -> set[str]:
    """Return the distinct write labels of the table files listed in `uri_col`.

    Collects one row per write to the driver, rather than one per file.
    """
    write_name = F.regexp_extract(uri_col, r".*/(write-[^/]*)/", 1)
    return {
        _parse_write_label(unquote(name))
        for (name,) in files_df.select(write_name).distinct().collect()
    }


class Table:
    """A folder of Parquet files with a declared schema, created empty if it does not exist.

    A write may pass a `label` as an idempotency key. The write is skipped if the current version
    already contains that label, which makes it safe to retry after a failure.

    Files written by this instance are deleted once they have been superseded for `retention`. Files
    from earlier runs are never deleted automatically; `expired` lists those that are safe to delete.
    """

    retention = RETENTION

    def __init__(self, folder: Folder, schema: StructType | str):
        if escape_glob(folder.path) != folder.path:
            raise ValueError(
                f"Spark would read the table folder {folder.path} as a pattern"
            )
        self.spark = folder.spark
        self.folder = folder
        self.schema = as_struct(schema)
        self._own_live: list[OwnedFolder] = []
        self._own_superseded: deque[tuple[float, OwnedFolder]] = deque()
        self._known_version = self._highest_version()
        self.current_version().create()

    @classmethod
    def scratch(cls, spark: SparkSession, schema: StructType | str) -> Table:
        """Create an empty table in scratch space."""
        return cls(create_scratch_folder(spark, "table"), schema)

    @classmethod
    def scratch_copy(cls, rows: DataFrame) -> Table:
        """Create a table in scratch space, populated with `rows`."""
        table = cls.scratch(rows.sparkSession, rows.schema)
        table.append(rows)
        return table

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return self.schema.names

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the result."""
        return self._read_folders(self.current_folders())

    def read_writes(self, *labels: str) -> DataFrame:
        """Read only the rows written under the given labels."""
        version = self.current_version()
        return self._read_folders(
            [version / _make_write_name(label) for label in labels]
        )

    def read_parts(self, partition_names: Collection[str]) -> DataFrame:
        """Read only the given partitions."""
        partitions = self.parts()
        return self._read_folders(
            [folder for name in partition_names for folder in partitions.get(name, [])]
        )

    def parts(self) -> dict[str, list[Folder]]:
        """Map each partition name to its folders. Unpartitioned data is listed under ''."""
        version, *carried_over = self.current_folders()
        partitions = defaultdict(list)
        for folder in [*_list_data_folders(version), *carried_over]:
            partitions[folder.name.partition("=")[2]].append(folder)
        return dict(partitions)

    def holds(self, label: str | None) -> bool:
        """Return whether the current version contains a write with this `label`."""
        return label is not None and self._write_folder(label).exists()

    def labels(self) -> list[str]:
        """List the write labels in the current version. Unlabelled writes get a random label."""
        return [_parse_write_label(name) for name in self.current_version().entries()]

    def write_count(self) -> int:
        """Return the number of writes in the current version."""
        return self.current_version().match_count("write-*")

    def ever_held(self, label: str) -> bool:
        """Return whether `replace_parts` committed a write with this `label` in any version."""
        return self.folder.has_match(f"v*/{_make_write_name(label)}")

    def progress(self, name: str) -> Folder:
        """Return a checkpoint folder that resets whenever the table is truncated or replaced."""
        return self.current_version() / "_progress" / quote(name, safe="")

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows`, matching columns by name."""
        if not self.holds(label):
            self.adopt(self.write_aside(conform_to_schema(rows, self.schema)), label)

    def append_by_position(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows`, matching columns by position and ignoring their names."""
        self.append(rows.toDF(*self.columns), label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        if not self.holds(label):
            with self.pending_folder() as version:
                write_parquet(
                    conform_to_schema(rows, self.schema),
                    version / _make_write_name(label),
                )
                self._switch_to(version)

    def replace_parts(
        self,
        partition_names: Collection[str],
        rows: DataFrame,
        partition_expr: Column,
        label: str | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with the `rows` whose `partition_expr` matches.

        Partition names consist of letters, digits and hyphens. No other partition is read or written.
        """
        if self.holds(label):
            return
        unchanged_partitions = (
            folders
            for name, folders in self.parts().items()
            if name not in partition_names
        )
        partitioned_df = conform_to_schema(rows, self.schema).withColumn(
            _PART, partition_expr
        )
        replacement_df = partitioned_df.filter(
            F.col(_PART).isin(*partition_names)
        ).hint("rebalance", _PART)
        with self.pending_folder() as version:
            write_parquet(replacement_df, version / _make_write_name(label), _PART)
            self._switch_to(
                version,
                [folder for folders in unchanged_partitions for folder in folders],
            )

    def truncate(self) -> None:
        """Remove all rows from the table, keeping its schema."""
        with self.pending_folder() as version:
            self._switch_to(version)

    def write_aside(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> OwnedFolder:
        """Write `rows` to a staging folder, invisible to readers until committed with `adopt`."""
        with self.pending_folder() as staging_folder:
            write_parquet(rows, staging_folder, partition_by)
        return staging_folder

    def adopt(self, staging_folder: Folder, label: str | None = None) -> None:
        """Commit a folder of fully written Parquet files as an append by moving it into the table."""
        if not self.holds(label):
            staging_folder.move_to(self._write_folder(label))
            self._changed()

    @contextmanager
    def pending_folder(self) -> Iterator[OwnedFolder]:
        """Yield a new hidden staging folder, and delete it if the write fails."""
        staging_folder = OwnedFolder.make(self.folder / "_pending" / uuid4().hex)
        try:
            yield staging_folder
        except Exception:
            staging_folder.remove()
            raise

    def current_version(self) -> Folder:
        """Return the folder of the latest version, even if another writer committed it."""
        cached_version, next_version = (
            self._version_folder(self._known_version + offset) for offset in (0, 1)
        )
        if next_version.exists() or not cached_version.exists():
            self._known_version = self._highest_version()
        return self._version_folder(self._known_version)

    def current_folders(self) -> list[Folder]:
        """Return the current version's folder and the folders carried over from earlier versions."""
        version = self.current_version()
        return [version, *self._carried_over(version)]

    def expired(self) -> list[Folder]:
        """List the data folders that have been unreferenced for at least `retention`."""

        def is_expired(version: Folder) -> bool:
            marker = version / _SUPERSEDED_MARKER
            return marker.exists() and marker.age() >= self.retention

        versions = [self.folder / name for name in self.folder.matches(_VERSION_GLOB)]
        expired_versions = list(filter(is_expired, versions))
        referenced = {
            folder
            for version in {*versions} - {*expired_versions}
            for folder in self._carried_over(version)
        }
        return [
            folder
            for version in expired_versions
            for folder in _list_data_folders(version)
            if folder not in referenced
        ]

    def _changed(self) -> None:
        """Hook called after every write that changes the table."""

    def _read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        paths = (folder.path for folder in folders)
        return reader.parquet(
            *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )

    def _switch_to(
        self, staging_folder: OwnedFolder, carried_over: Sequence[Folder] = ()
    ) -> None:
        if carried_over:
            relative_paths = (
                folder.relative_to(self.folder) for folder in carried_over
            )
            staging_folder.write_note(_CARRIED_OVER, "\n".join(relative_paths))
        previous_version = self.current_version()
        version = self._version_folder(self._known_version + 1)
        staging_folder.move_to(version)
        self._known_version = int(version.name[1:])
        self._changed()
        previous_version.write_note(_SUPERSEDED_MARKER, f"by {version.name}")
        self._expire_own(version, {folder.path for folder in carried_over})

    def _expire_own(self, version: Folder, carried_over_paths: set[str]) -> None:
        now = monotonic()
        superseded = self._own_superseded
        superseded.extend(
            (now, folder)
            for folder in self._own_live
            if folder.path not in carried_over_paths
        )
        self._own_live = [
            folder for folder in self._own_live if folder.path in carried_over_paths
        ]
        self._own_live += [
            OwnedFolder(self.spark, folder.path)
            for folder in _list_data_folders(version)
        ]
        while superseded and now - superseded[0][0] >= self.retention.total_seconds():
            superseded.popleft()[1].remove()

    def _carried_over(self, version: Folder) -> list[Folder]:
        return [
            self.folder / name
            for name in (version.read_note(_CARRIED_OVER) or "").split()
        ]

    def _highest_version(self) -> int:
        return int((self.folder.last_match(_VERSION_GLOB) or "v1")[1:])

    def _version_folder(self, version_number: int) -> Folder:
        return self.folder / f"v{version_number:09d}"

    def _write_folder(self, label: str | None) -> Folder:
        return self.current_version() / _make_write_name(label)


def write_parquet(
    rows: DataFrame, folder: Folder, partition_by: str | None = None
) -> None:
    """Write `rows` to a new or empty `folder` in the Parquet format used by tables."""
    # Documents are always read in full, so variant shredding would only add overhead.
    writer = rows.write.option("spark.sql.variant.inferShreddingSchema", "false")
    writer.parquet(folder.path, mode="append", partitionBy=partition_by)


def _list_data_folders(version: Folder) -> list[Folder]:
    """List a version's Parquet data folders: its unpartitioned writes and its partitions."""
    write_folders = (version / name for name in version.entries())
    return [
        *(folder for folder in write_folders if folder.has_match("*.parquet")),
        *(version / name for name in version.matches(f"write-*/{_PART}=*")),
    ]


def _make_write_name(label: str | None) -> str:
    return f"write-{uuid4().hex if label is None else quote(label, safe='')}"


def _parse_write_label(write_name: str) -> str:
    return unquote(write_name.removeprefix("write-"))

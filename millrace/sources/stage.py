"""Stages: landing folders for files to be loaded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, groupby, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.folder import Folder, escape_glob
from millrace.functions.literals import create_local_df
from millrace.scratch import materialize
from millrace.sources.formats import FileFormat
from millrace.sources.listing import arrivals, list_files

# Subfolders where `millrace.sources.landing` stores part files and their logical file names.
LANDED_PARTS_DIR = "landed-parts"
LANDED_NAMES_DIR = "landed-names"
FILE_NAMES_SCHEMA = "digest string, file_name string"

# Identifies the input split read by one task. Sorting by split and `read_order` gives file order.
SPLIT_TYPE = "struct<first_line: bigint, part: bigint, start: bigint>"
POSITION_SCHEMA = f"file_name string, split {SPLIT_TYPE}, read_order bigint"
# A record's line number is its `read_order` plus the offset of its split.
LINE_OFFSET_SCHEMA = f"split {SPLIT_TYPE}, line_offset bigint"

_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"


@dataclass(frozen=True)
class Stage:
    """The files in `folder` and its subfolders, optionally filtered by base name.

    These are either regular uploads, named by their relative path, or multipart files written by
    `millrace.sources.landing`, each of which is read as one logical file.
    """

    folder: Folder
    base_name: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Stage:
        """Open the stage at a path or URI. The folder must already exist."""
        return cls(Folder.at(spark, location).must_exist())

    def named(self, base_name: str) -> Stage:
        """Return a stage limited to files with the given base name. Other files are not opened."""
        return replace(self, base_name=base_name)

    def files(self) -> DataFrame:
        """Return `file_name`, `size_bytes`, `last_modified` and `parts` for each non-empty file."""
        parts_df = self._landed_parts() if self._is_landed() else self._uploads()
        if self.base_name is not None:
            parts_df = parts_df.filter(
                F.substring_index("file_name", "/", -1) == self.base_name
            )
        part = F.struct("upload", "path", "first_line", "size_bytes", "last_modified")
        latest_parts = F.filter("parts", lambda x: x["upload"] == F.col("newest"))
        return (
            parts_df.groupBy("file_name")
            .agg(
                F.sort_array(F.collect_list(part)).alias("parts"),
                F.max("upload").alias("newest"),
            )
            .withColumn("parts", latest_parts)
            .selectExpr(
                "file_name",
                "aggregate(parts.size_bytes, 0L, (total, size) -> total + size) AS size_bytes",
                "array_max(parts.last_modified) AS last_modified",
                "parts",
            )
        )

    def hidden(self) -> list[str]:
        """List the files and folders that Spark ignores because of a hidden or temporary name."""
        if self._is_landed():
            return []
        depths = takewhile(
            lambda depth: self.folder.has_match("*/" * depth + "*"), count()
        )
        return [
            name
            for depth in depths
            for name in self.folder.matches("*/" * depth + _HIDDEN_FILES_GLOB)
        ]

    def arrivals(self) -> DataFrame:
        """Return a stream with one row for each new file or part file in the stage."""
        return arrivals(self.folder)

    def records(self, files: Sequence[Mapping], file_format: FileFormat) -> DataFrame:
        """Scan the given `files()` entries once into `POSITION_SCHEMA` columns and `line_text`.

        A file's optional `load_seq` is propagated to its records. The file list is broadcast;
        Spark already holds a list of that size in memory to plan any scan.
        """
        spark = self.folder.spark
        parts = [
            {
                "path": part.path,
                "first_line": part.first_line,
                "file_name": file["file_name"],
                "load_seq": file.get("load_seq"),
            }
            for file in files
            for part in file["parts"]
        ]
        options = {"lineSep": "\n"} if self._is_landed() else {}
        reader = spark.read.format("text").options(
            **file_format.reader_options() | options
        )
        text_df = reader.load([escape_glob(unquote(part["path"])) for part in parts])
        parts_schema = (
            "path string, first_line bigint, file_name string, load_seq bigint"
        )
        return (
            text_df.selectExpr(
                "*", "_metadata.file_path AS path", "_metadata.file_block_start"
            )
            .withColumn("read_order", F.monotonically_increasing_id())
            .join(
                F.broadcast(create_local_df(spark, parts, parts_schema)), "path", "left"
            )
            .selectExpr(
                "coalesce(file_name, raise_error(path || ' was read but not listed')) AS file_name",
                "struct(first_line, xxhash64(path) AS part, file_block_start AS start) AS split",
                "read_order",
                "load_seq",
                "value AS line_text",
            )
        )

    def lines(self, file_format: FileFormat) -> DataFrame:
        """Return each record's `file_name`, `line_no` and `line_text`, via a copy in scratch space.

        Intended for inspecting a stage. `millrace.sources.stage_loader` avoids this copy.
        """
        files = [file.asDict() for file in self.files().collect()]
        records = materialize(self.records(files, file_format))
        splits_df = records.groupBy("file_name", "split").agg(
            F.count("*").alias("records"), F.min("read_order").alias("first_read")
        )
        numbered_df = with_line_numbers(
            records, compute_line_offsets(splits_df.collect())
        )
        return numbered_df.select("file_name", "line_no", "line_text")

    def _is_landed(self) -> bool:
        return (self.folder / LANDED_PARTS_DIR).exists()

    def _uploads(self) -> DataFrame:
        encoded_name = F.substr("path", F.lit(len(self.folder.uri().rstrip("/")) + 2))
        name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        return list_files(self.folder).withColumns(
            {"file_name": name, "upload": F.lit(1), "first_line": F.lit(1)}
        )

    def _landed_parts(self) -> DataFrame:
        def extract_partition_value(name: str) -> str:
            return f"regexp_extract(path, '.*/{name}=([^/]+)/', 1)"

        location = escape_glob((self.folder / LANDED_NAMES_DIR).path)
        names_df = self.folder.spark.read.schema(
            f"{FILE_NAMES_SCHEMA}, upload bigint"
        ).parquet(location)
        parts_df = list_files(self.folder / LANDED_PARTS_DIR).selectExpr(
            "*",
            f"{extract_partition_value('digest')} AS digest",
            f"bigint({extract_partition_value('upload')}) AS upload",
            f"bigint({extract_partition_value('first_line')}) AS first_line",
        )
        return parts_df.join(names_df, ["digest", "upload"])


def compute_line_offsets(splits: Iterable[Row]) -> dict[Row, int]:
    """Compute each split's line offset from its `file_name`, `records` count and `first_read`."""
    offsets = {}
    sorted_splits = sorted(splits, key=lambda row: (row.file_name, row.split))
    for (_, line_no), part_splits in groupby(
        sorted_splits, lambda row: (row.file_name, row.split[0])
    ):
        for row in part_splits:
            offsets[row.split] = line_no - row.first_read
            line_no += row.records
    return offsets


def with_line_numbers(records: DataFrame, offsets: Mapping[Row, int]) -> DataFrame:
    """Add `line_no` to rows with `POSITION_SCHEMA` columns by broadcast-joining split offsets."""
    rows = (
        {"split": split.asDict(), "line_offset": offset}
        for split, offset in offsets.items()
    )
    joined_df = records.join(
        F.broadcast(create_local_df(records.sparkSession, rows, LINE_OFFSET_SCHEMA)),
        "split",
    )
    return joined_df.withColumn("line_no", F.col("read_order") + F.col("line_offset"))

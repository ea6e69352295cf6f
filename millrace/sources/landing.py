"""Write tables of staged text to files so that they can be loaded like any other upload.

Each file is written in parts, with the number of tasks depending on its size::

    <stage>/landed-parts/upload=<n>/digest=<file name hash>/first_line=<n>/part-....txt

File names are stored as data alongside the parts, so they can have any length and contain any
character. Uploading a file name again supersedes its earlier uploads, and each upload is atomic.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.folder import Folder, OwnedFolder
from millrace.session import run_concurrently
from millrace.sources.stage import LANDED_NAMES_DIR, LANDED_PARTS_DIR, Stage

# Maximum lines per part, so that writing a large file is spread across tasks.
LINES_PER_PART = 500_000

# Readers strip a BOM from the start of each part, even when it belongs to the data.
_BYTE_ORDER_MARK = "\ufeff"
_PARTITION_COLUMNS = ("digest", "first_line")


def land_lines(
    lines: DataFrame, folder: Folder, lines_per_part: int | None = LINES_PER_PART
) -> Stage:
    """Write rows of `file_name`, `line_no` and `line_text` as text files, preserving line order.

    If `lines_per_part` is None, each file is written as one part, as whole-file reads require.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    first_line = (
        line_no - F.pmod(line_no - 1, lines_per_part) if lines_per_part else F.lit(1)
    )
    has_leading_bom = (line_no == first_line) & text.startswith(_BYTE_ORDER_MARK)
    escaped_text = F.when(
        has_leading_bom, F.concat(F.lit(_BYTE_ORDER_MARK), text)
    ).otherwise(text)
    parts_df = (
        lines.select(
            _hash_file_name(), first_line.alias("first_line"), line_no, escaped_text
        )
        .repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, line_no)
        .drop("line_no")
    )
    return _upload(parts_df, lines, folder)


def land_loads(lines: DataFrame, folder: Folder) -> Stage:
    """Write files with `land_lines`, using one `load_seq=<number>` subfolder per `load_seq`."""
    name = F.concat(F.lit("load_seq="), "load_seq", F.lit("/"), "file_name")
    return land_lines(lines.withColumn("file_name", name), folder)


def land_documents(documents: DataFrame, folder: Folder) -> Stage:
    """Write rows of `file_name` and `json_data` as JSON Lines files."""
    # JSON allows a tab exactly where it allows a newline, so this preserves validity and meaning.
    json_line = F.replace(F.coalesce("json_data", F.lit("")), F.lit("\n"), F.lit("\t"))
    padding = F.when(F.col("json_data").startswith(_BYTE_ORDER_MARK), " ").otherwise("")
    parts_df = documents.select(
        _hash_file_name(), F.lit(1).alias("first_line"), F.concat(padding, json_line)
    )
    return _upload(parts_df.hint("rebalance", "digest"), documents, folder)


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's record count, UTF-8 size including newlines, and latest upload time."""
    return lines.groupBy("file_name").agg(
        F.count("*").alias("record_count"),
        F.sum(F.coalesce(F.octet_length("line_text"), F.lit(0)) + 1).alias(
            "size_bytes"
        ),
        F.max("uploaded_at").alias("last_modified"),
    )


def _upload(parts_df: DataFrame, source_df: DataFrame, folder: Folder) -> Stage:
    pending_dir = OwnedFolder.make(folder / f"_upload-{uuid4().hex}")
    names_df = source_df.select(_hash_file_name(), "file_name").distinct()
    run_concurrently(
        folder.spark,
        [
            partial(
                parts_df.write.partitionBy(*_PARTITION_COLUMNS).text,
                (pending_dir / LANDED_PARTS_DIR).path,
            ),
            partial(names_df.write.parquet, (pending_dir / LANDED_NAMES_DIR).path),
        ],
    )
    upload_partition = (
        f"upload={(folder / LANDED_NAMES_DIR).match_count('upload=*') + 1}"
    )
    for subdir in (LANDED_NAMES_DIR, LANDED_PARTS_DIR):
        (pending_dir / subdir).move_to(folder / subdir / upload_partition)
    pending_dir.remove()
    return Stage(folder)


def _hash_file_name() -> Column:
    return F.left(F.sha2("file_name", 256), F.lit(32)).alias("digest")

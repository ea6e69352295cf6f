"""List files recursively as a DataFrame without opening them, skipping empty and hidden files."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from millrace.folder import Folder, escape_glob

# A file stream ignores files this much older than the newest one; Spark's default is a week.
MAX_FILE_AGE = "36500d"


def list_files(folder: Folder) -> DataFrame:
    """Return each file's `path` (a percent-encoded URI), `size_bytes` and `last_modified`."""
    return _load_file_listing(folder.spark.read, folder)


def arrivals(folder: Folder) -> DataFrame:
    """Return a streaming version of `list_files` that emits each path once."""
    return _load_file_listing(
        folder.spark.readStream.option("maxFileAge", MAX_FILE_AGE), folder
    )


def _load_file_listing(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    # Only metadata is read, so the listing needs far fewer tasks than the file sizes suggest.
    return (
        reader.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(escape_glob(folder.path), recursiveFileLookup=True)
        .select("_metadata.file_path", "length", "modificationTime")
        .toDF("path", "size_bytes", "last_modified")
        .coalesce(folder.spark.sparkContext.defaultParallelism)
    )

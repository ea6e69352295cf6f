"""Append staged records to a table. On a malformed record: quarantine it, skip its file or fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import anti_join
from millrace.scratch import materialize
from millrace.sources.formats import FileFormat
from millrace.sources.table import Table, as_struct

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


class StrictLoadError(ValueError):
    """Raised when a strict load encounters a malformed record. No rows are loaded."""


def get_rejected_records(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the records that loading `lines` would reject, as `QUARANTINE_SCHEMA` rows."""
    # A filter would be pushed down below the parsing and re-split the line for each field it tests.
    exploded_reason = F.explode(F.when(F.col("reason").isNotNull(), F.array("reason")))
    rejected_df = file_format.parse(lines).withColumn("reason", exploded_reason)
    return rejected_df.select(as_struct(QUARANTINE_SCHEMA).names)


def build_routing_columns(
    table: Table, quarantine: Table, leave_out: str = ""
) -> dict[str, Column]:
    """Build a `rejected` flag and the columns needed to populate both tables in a single write."""
    is_rejected = F.col("reason").isNotNull()
    columns = {
        f.name: F.when(is_rejected, F.col(f.name)).cast(f.dataType)
        for f in quarantine.schema
    }
    columns |= {f.name: F.col(f.name).cast(f.dataType) for f in table.schema}
    columns.pop(leave_out, None)
    return {"rejected": is_rejected, **columns}


def load_valid_records(
    lines: DataFrame,
    file_format: FileFormat,
    table: Table,
    quarantine: Table,
    label: str | None = None,
) -> None:
    """Append valid records to `table` and malformed ones, in raw form, to `quarantine`.

    Each table selects its declared columns from `lines` and the parsed output. Records are parsed
    and written once, partitioned by `rejected`; each partition is then moved to its table.
    """
    if table.holds(label):
        return
    columns = build_routing_columns(table, quarantine)
    records = file_format.parse(lines).select(
        *(value.alias(n) for n, value in columns.items())
    )
    pending_dir = table.write_aside(records, partition_by="rejected")
    quarantine.adopt((pending_dir / "rejected=true").create(), label)
    table.adopt((pending_dir / "rejected=false").create(), label)
    pending_dir.remove()


def load_valid_files(
    lines: DataFrame, file_format: FileFormat, table: Table
) -> DataFrame:
    """Append only files with no malformed records, and return a load report for every file."""
    # Every file has a line 1, so this keeps header-only files in the report.
    all_files_df = lines.filter(F.col("line_no") == 1).select("file_name")
    file_stats_df = materialize(
        file_format.parse(lines)
        .select("file_name", "line_no", "reason")
        .unionByName(all_files_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("line_no").alias("lines_read"),
            F.count("reason").alias("error_count"),
            F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias(
                "first_error_line"
            ),
        )
    )
    has_errors = F.col("error_count") > 0
    valid_df = anti_join(lines, file_stats_df.filter(has_errors), "file_name")
    table.append(file_format.parse(valid_df).select(table.columns))
    return file_stats_df.select(
        "file_name",
        F.when(has_errors, "LOAD_FAILED").otherwise("LOADED").alias("status"),
        "lines_read",
        F.when(has_errors, 0).otherwise(F.col("lines_read")).alias("rows_loaded"),
        "error_count",
        "first_error_line",
    )


def load_all_or_fail(lines: DataFrame, file_format: FileFormat, table: Table) -> None:
    """Append all records, or append none and raise `StrictLoadError` for the first invalid one."""
    error = (
        get_rejected_records(lines, file_format).orderBy("file_name", "line_no").first()
    )
    if error is not None:
        raise StrictLoadError(
            f"{error.file_name}, line {error.line_no}: {error.reason}"
        )
    table.append(file_format.parse(lines).select(table.columns))

"""Reusable file formats that parse raw records into typed rows.

`parse_records` takes rows with a `line_text` column and keeps all of them, adding the typed
columns and a rejection `reason`, which is null for valid records. `parse` does the same for rows
that also have a `line_no`, and skips the header.
"""

import re
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.functions.text import try_cast_text
from millrace.operators.flatten import LARGE_TEXT, parse_json, split_large_json
from millrace.sources.table import as_struct


@dataclass(frozen=True)
class CsvFormat:
    """Delimited text whose fields map to `schema` by position.

    Quotes and backslashes are treated literally, empty fields are null and nothing is trimmed.
    Without a `record_delimiter`, both Unix and Windows line endings terminate a record.

    Lines are split here rather than by Spark's CSV reader, which silently drops blank lines and
    cannot report which field failed to parse.
    """

    schema: StructType | str
    field_delimiter: str = ","
    record_delimiter: str | None = None
    header_lines: int = 1

    @property
    def columns(self) -> list[str]:
        """The column names, in file order."""
        return as_struct(self.schema).names

    def reader_options(self) -> dict[str, str]:
        """Return the Spark text reader options that produce one row per record."""
        return (
            {} if self.record_delimiter is None else {"lineSep": self.record_delimiter}
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Skip the header and parse the remaining lines into typed columns."""
        return self.parse_records(lines.filter(F.col("line_no") > self.header_lines))

    def parse_records(self, records: DataFrame) -> DataFrame:
        """Parse records into typed columns and add a rejection `reason`.

        The reason is 'field_count' or the name of the first non-empty field that fails to cast.
        """
        schema = as_struct(self.schema)
        fields = F.col("_fields")
        raw_values = {
            name: F.nullif(F.get(fields, i), F.lit(""))
            for i, name in enumerate(schema.names)
        }
        reason = F.when(F.size(fields) != len(schema), "field_count")
        for field in schema:
            if not isinstance(field.dataType, StringType):
                cast_failed = (
                    F.col(field.name).isNull() & raw_values[field.name].isNotNull()
                )
                reason = reason.when(cast_failed, field.name)
        return (
            records.withColumn(
                "_fields", F.split("line_text", re.escape(self.field_delimiter))
            )
            .withColumns(
                {f.name: try_cast_text(raw_values[f.name], f.dataType) for f in schema}
            )
            .withColumn("reason", reason)
            .drop("_fields")
        )


@dataclass(frozen=True)
class JsonFormat:
    """JSON Lines or, with `whole_file`, one possibly multiline JSON document per file.

    A whole file is read by a single task, so large inputs should use JSON Lines or many files.
    A document too large for one variant is kept as text if it is an array or has `split_member`.
    """

    whole_file: bool = False
    split_member: str = "companies"
    header_lines: ClassVar[int] = 0

    def reader_options(self) -> dict[str, str]:
        """Return the Spark text reader options that produce one row per record."""
        return {"wholetext": "true"} if self.whole_file else {"lineSep": "\n"}

    def parse(self, lines: DataFrame) -> DataFrame:
        """Delegate to `parse_records`, since JSON has no header to skip."""
        return self.parse_records(lines)

    def parse_records(self, records: DataFrame) -> DataFrame:
        """Store each whole document in `json_data` or `large_text`, or flag it 'invalid_json'."""
        documents = parse_json(records, "line_text", "json_data", self.split_member)
        is_invalid = F.col("json_data").isNull() & F.col(LARGE_TEXT).isNull()
        return documents.withColumn("reason", F.when(is_invalid, "invalid_json"))

    def in_pieces(self, documents: DataFrame) -> DataFrame:
        """Prepare parsed documents for flattening by splitting oversized ones into chunks."""
        return split_large_json(documents, "json_data", self.split_member)


FileFormat = CsvFormat | JsonFormat

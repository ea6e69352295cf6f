"""Shared JSON job logic: load staged documents into raw and flat tables, and define their views."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import json_limits
from millrace.functions.variant import element_count, json_type, member_count
from millrace.operators.flatten import LARGE_TEXT
from millrace.plans.inputs import parse_documents
from millrace.sources.formats import JsonFormat
from millrace.sources.loading import QUARANTINE_SCHEMA
from millrace.sources.stage import POSITION_SCHEMA, Stage
from millrace.sources.stage_loader import LOAD_HISTORY_SCHEMA, StageLoader
from millrace.sources.table import Table
from millrace.sources.warehouse import View, Warehouse
from millrace.streaming.consumer import Consumer

# Documents are stored as variants, or as raw text if they exceed the variant size limit.
DOCUMENT_SCHEMA = f"json_data variant, {LARGE_TEXT} string"
RAW_DOCUMENT_SCHEMA = f"{POSITION_SCHEMA}, {DOCUMENT_SCHEMA}"
INVALID_VALUES_SCHEMA = (
    "file_name string, line_no bigint, field_name string, found string"
)


@dataclass(frozen=True)
class DocumentSpec:
    """Table names, schema, flattening logic and views for a JSON job.

    `flatten` takes rows with a variant `json_data` column. Its output has the other input columns,
    the `flat_schema` columns, and `unreadable` from `millrace.functions.variant.find_cast_failures`.
    """

    job: str
    raw_table: str
    flat_table: str
    flat_schema: StructType | str
    flatten: Callable[[DataFrame], DataFrame]
    views: Mapping[str, View]


class DocumentJob:
    """Loads one document type into its warehouse tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: DocumentSpec,
        file_format: JsonFormat = JsonFormat(),
    ):
        self.warehouse = warehouse
        self.kind = spec
        self.loader = create_document_loader(
            warehouse, spec.job, spec.raw_table, file_format
        )
        self.raw, self.quarantine = self.loader.table, self.loader.quarantine
        self.flat = warehouse.table(
            f"{spec.job}_flat", spec.flat_table, spec.flat_schema
        )
        audit_namespace = f"{spec.job}_audit"
        self.unreadable = warehouse.table(
            audit_namespace, "unreadable_values", INVALID_VALUES_SCHEMA
        )

    def main_tables(self) -> list[Table]:
        """Return the job's primary output tables."""
        return [self.raw, self.flat]

    def tables(self) -> list[Table]:
        """Return all tables that the job writes to."""
        return [
            *self.main_tables(),
            self.quarantine,
            self.unreadable,
            self.loader.history,
        ]

    def run(self, stage: Stage) -> None:
        """Define the views if needed, then load new files."""
        self.define_views()
        self.load_new(stage)

    def load_new(self, stage: Stage) -> None:
        """Append valid documents from new files to the raw and flat tables."""
        self.loader.load_new(stage)
        flatten_new_runs(self.loader, self.kind, self.flat, self.unreadable)

    def ingest(self, stage: Stage) -> Consumer:
        """Define the views and return a consumer that loads new files as they arrive."""
        self.define_views()
        return Consumer.of_stage(stage, self.raw.progress("stage"), self.load_new)

    def define_views(self) -> None:
        """Define the job's views, referencing the flat table by name so they reflect every load."""
        self.warehouse.define_views(self.kind.job, self.kind.views, self.flat)


def create_document_loader(
    warehouse: Warehouse, job_name: str, raw_table: str, file_format: JsonFormat
) -> StageLoader:
    """Create a loader backed by the job's raw, quarantine and load history tables."""
    return StageLoader(
        file_format,
        warehouse.table(f"{job_name}_raw", raw_table, RAW_DOCUMENT_SCHEMA),
        warehouse.table(f"{job_name}_audit", "rejected_documents", QUARANTINE_SCHEMA),
        warehouse.table(f"{job_name}_audit", "load_history", LOAD_HISTORY_SCHEMA),
    )


def flatten_new_runs(
    loader: StageLoader, spec: DocumentSpec, flat_table: Table, errors_table: Table
) -> None:
    """Flatten loader runs not yet in `flat_table` and record cast failures in `errors_table`.

    Each run is flattened once. Failures are read back from extra columns in the written files
    that are not part of the flat table's schema.
    """
    for label in sorted(set(loader.table.labels()) - set(flat_table.labels())):
        flat_df = spec.flatten(
            loader.file_format.in_pieces(loader.table.read_writes(label))
        )
        pending_write = flat_table.write_aside(flat_df)
        written_df = flat_table.spark.read.schema(flat_df.schema).parquet(
            pending_write.path
        )
        errors_df = loader.with_line_numbers(
            written_df.select("*", F.inline("unreadable")), label
        )
        errors_table.append(errors_df.select(errors_table.columns), label)
        flat_table.adopt(pending_write, label)


def describe_documents(
    raw_df: DataFrame, quarantine_df: DataFrame, key: str
) -> DataFrame:
    """Return each document's `key`, `json_type` ('invalid' if rejected) and `child_count`."""
    document = F.col("json_data")
    large_text = F.col(LARGE_TEXT)
    is_variant = large_text.isNull()
    is_large_array = large_text.rlike(r"^\s*\[")
    root_type = (
        F.when(is_variant, json_type(document))
        .when(is_large_array, "array")
        .otherwise("object")
    )
    child_count = (
        F.when(is_variant, F.coalesce(element_count(document), member_count(document)))
        .when(
            is_large_array, F.array_size(json_limits.parse_array_elements(LARGE_TEXT))
        )
        .otherwise(F.array_size(F.json_object_keys(large_text)))
    )
    valid_df = raw_df.select(
        key, root_type.alias("json_type"), child_count.alias("child_count")
    )
    invalid_df = quarantine_df.select(key, F.lit("invalid").alias("json_type"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def find_duplicate_documents(staged_df: DataFrame, spec: DocumentSpec) -> DataFrame:
    """Return the first and last `doc_id` and the occurrence count of each duplicated document.

    Only documents that produce flat rows are included. They are compared by the SHA-256 digest of
    their text to avoid shuffling the text itself.
    """
    documents = parse_documents(
        staged_df.withColumn("digest", F.sha2("json_data", 256))
    )
    return (
        spec.flatten(documents)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count_distinct("doc_id").alias("times_sent"),
        )
        .filter(F.col("times_sent") > 1)
        .drop("digest")
    )

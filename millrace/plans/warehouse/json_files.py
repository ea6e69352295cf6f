"""Ingest staged JSON files that each contain a single document of any type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.amounts import round_to_cents, total
from millrace.plans.company_sales.job import COMPANY_SALES
from millrace.plans.documents import (
    INVALID_VALUES_SCHEMA,
    DocumentSpec,
    describe_documents,
    create_document_loader,
    flatten_new_runs,
)
from millrace.plans.purchases.job import PURCHASES
from millrace.sources.formats import JsonFormat
from millrace.sources.stage import Stage
from millrace.sources.table import as_struct
from millrace.sources.warehouse import Warehouse

_JOB_NAME = "json_files"
_DOCUMENT_SPECS = (PURCHASES, COMPANY_SALES)


class JsonFilesJob:
    """Loads one raw table and a flat table per document type, tracking each row's source file."""

    def __init__(self, warehouse: Warehouse):
        self.loader = create_document_loader(
            warehouse, _JOB_NAME, "documents", JsonFormat(whole_file=True)
        )
        self.flat, self.unreadable = {}, {}
        for spec in _DOCUMENT_SPECS:
            schema = StructType(
                [*as_struct("file_name string"), *as_struct(spec.flat_schema)]
            )
            self.flat[spec.job] = warehouse.table(
                f"{_JOB_NAME}_flat", spec.flat_table, schema
            )
            self.unreadable[spec.job] = warehouse.table(
                f"{_JOB_NAME}_audit", f"unreadable_{spec.job}", INVALID_VALUES_SCHEMA
            )

    def run(self, stage: Stage) -> None:
        """Load each new staged file as one document and flatten it according to its type."""
        self.loader.load_new(stage)
        for spec in _DOCUMENT_SPECS:
            flatten_new_runs(
                self.loader, spec, self.flat[spec.job], self.unreadable[spec.job]
            )

    def report(self) -> DataFrame:
        """Return the document type, row counts and totals for each loaded or quarantined file."""
        document_dfs = self.loader.table.read(), self.loader.quarantine.read()
        purchase_totals = self._per_file(
            PURCHASES, "totalsales", "purchase_count", "total_sales"
        )
        company_sales_totals = self._per_file(
            COMPANY_SALES, "revenue", "leaf_count", "revenue"
        )
        return (
            describe_documents(*document_dfs, key="file_name")
            .join(purchase_totals, "file_name", "left")
            .join(company_sales_totals, "file_name", "left")
            .fillna(0, ["purchase_count", "leaf_count"])
        )

    def _per_file(
        self, spec: DocumentSpec, amount_col: str, count_alias: str, sum_alias: str
    ) -> DataFrame:
        by_file = self.flat[spec.job].read().groupBy("file_name")
        return by_file.agg(
            F.count("*").alias(count_alias),
            round_to_cents(total(amount_col)).alias(sum_alias),
        )

"""Predefined queries that span jobs and stages, run against a directory of input tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.amounts import round_to_cents
from millrace.plans.company_sales.job import COMPANY_SALES
from millrace.plans.documents import (
    DOCUMENT_SCHEMA,
    DocumentJob,
    describe_documents,
    find_duplicate_documents,
)
from millrace.plans.inputs import read_documents, read_input
from millrace.plans.products.job import PRODUCT_CSV
from millrace.plans.purchases.job import PURCHASES
from millrace.plans.warehouse.job import JobSettings, run_jobs
from millrace.plans.warehouse.json_files import JsonFilesJob
from millrace.plans.workforce.job import EMPLOYEE_CSV
from millrace.plans.workforce.queries import AS_OF
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.session import run_concurrently
from millrace.sources.formats import JsonFormat
from millrace.sources.landing import (
    summarize_files,
    land_documents,
    land_lines,
    land_loads,
)
from millrace.sources.loading import load_valid_records, get_rejected_records
from millrace.sources.table import Table
from millrace.sources.warehouse import Warehouse

_CSV_STAGES = {"employee_stage": EMPLOYEE_CSV, "product_stage": PRODUCT_CSV}
_JSON_STAGES = {"purchase_docs": PURCHASES, "company_docs": COMPANY_SALES}
# Views with exactly two columns: a grouping key and an amount.
_MONITORED_VIEWS = {
    "purchases": (
        "sales_by_region",
        "top_region",
        "quantity_by_brand",
        "least_sold_brand",
    ),
    "company_sales": ("revenue_by_company", "top_companies"),
}


def run_all_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all five jobs in a new warehouse and return row counts for the nine main tables."""
    landing_specs = {
        "workforce": ("employee_stage", land_lines),
        "purchases": ("purchase_docs", land_documents),
        "company_sales": ("company_docs", land_documents),
        "products": ("product_stage", land_loads),
    }
    warehouse = Warehouse.scratch(spark)
    with scratch_scope():
        landing_tasks = [
            partial(
                land_fn,
                read_input(spark, sf_dir, table_name),
                create_scratch_folder(spark, "stage"),
            )
            for table_name, land_fn in landing_specs.values()
        ]
        inputs = dict(zip(landing_specs, run_concurrently(spark, landing_tasks)))
        inputs["recovery"] = read_input(spark, sf_dir, "employee_raw")
        return run_jobs(warehouse, inputs, JobSettings(AS_OF), replace=True)


def stage_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the record count, size and upload time of each staged file."""
    stages = [*_CSV_STAGES, *_JSON_STAGES]
    return _union_by_stage(
        {
            name: summarize_files(_read_stage_records(spark, sf_dir, name))
            for name in stages
        }
    )


def csv_reject_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid staged CSV lines with their rejection reasons, without loading any data."""
    return _union_by_stage(
        {
            name: get_rejected_records(
                _read_stage_records(spark, sf_dir, name), file_format
            )
            for name, file_format in _CSV_STAGES.items()
        }
    )


def load_json_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both JSON stages into raw tables and return each document's type and child count."""
    load_tasks = [
        partial(_load_documents, _read_stage_records(spark, sf_dir, name))
        for name in _JSON_STAGES
    ]
    return _union_by_stage(dict(zip(_JSON_STAGES, run_concurrently(spark, load_tasks))))


def load_whole_file_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load multiline JSON files (one document each) and return a per-file report."""
    lines_df = read_input(spark, sf_dir, "json_stage")
    job = JsonFilesJob(Warehouse.scratch(spark))
    with scratch_scope():
        job.run(
            land_lines(
                lines_df, create_scratch_folder(spark, "stage"), lines_per_part=None
            )
        )
    return job.report()


def views_follow_loads(
    spark: SparkSession, sf_dir: str, second_batch_start: date = date(2024, 1, 1)
) -> DataFrame:
    """Load both JSON stages in two batches and return per-batch view snapshots from another session."""
    warehouse = Warehouse.scratch(spark)
    reader_session = spark.newSession()
    jobs = {
        name: DocumentJob(warehouse, doc_type)
        for name, doc_type in _JSON_STAGES.items()
    }
    for job in jobs.values():
        job.define_views()
    snapshot_table = Table.scratch(
        spark, _read_monitored_views(reader_session, warehouse, load_no=0).schema
    )

    in_first_batch = F.col("uploaded_at").cast("date") < second_batch_start
    with scratch_scope():
        folders = {name: create_scratch_folder(spark, "stage") for name in jobs}

        def load_batch(name: str, batch_filter: Column) -> None:
            documents_df = read_input(spark, sf_dir, name).filter(batch_filter)
            jobs[name].load_new(land_documents(documents_df, folders[name]))
            reader_session.catalog.refreshTable(jobs[name].flat.name)

        for load_no, batch_filter in enumerate([in_first_batch, ~in_first_batch], 1):
            run_concurrently(
                spark, [partial(load_batch, name, batch_filter) for name in jobs]
            )
            snapshot_table.append(
                _read_monitored_views(reader_session, warehouse, load_no)
            )
    return snapshot_table.read()


def unreadable_json_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flattened rows with unparseable values by stage, file and field."""
    return _union_by_stage(
        {
            name: doc_type.flatten(read_documents(spark, sf_dir, name))
            .select("file_name", F.explode("unreadable.field_name").alias("field_name"))
            .groupBy("file_name", "field_name")
            .agg(F.count("*").alias("row_count"))
            for name, doc_type in _JSON_STAGES.items()
        }
    )


def resent_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate staged documents. Each copy is counted in every total."""
    return _union_by_stage(
        {
            name: find_duplicate_documents(read_input(spark, sf_dir, name), doc_type)
            for name, doc_type in _JSON_STAGES.items()
        }
    )


def _load_documents(records: DataFrame) -> DataFrame:
    raw_table = Table.scratch(records.sparkSession, f"doc_id bigint, {DOCUMENT_SCHEMA}")
    quarantine_table = Table.scratch(
        records.sparkSession, "doc_id bigint, line_text string"
    )
    load_valid_records(records, JsonFormat(), raw_table, quarantine_table)
    return describe_documents(raw_table.read(), quarantine_table.read(), "doc_id")


def _read_monitored_views(
    reader_session: SparkSession, warehouse: Warehouse, load_no: int
) -> DataFrame:
    view_dfs = (
        reader_session.table(warehouse.view_name(job_name, view_name))
        .toDF("group_name", "amount")
        .select(
            F.lit(load_no).alias("load_no"),
            F.lit(view_name).alias("view_name"),
            "group_name",
            round_to_cents(F.col("amount").cast("double")).alias("amount"),
        )
        for job_name, view_names in _MONITORED_VIEWS.items()
        for view_name in view_names
    )
    return reduce(DataFrame.unionByName, view_dfs)


def _read_stage_records(spark: SparkSession, sf_dir: str, stage: str) -> DataFrame:
    return read_input(spark, sf_dir, stage).withColumnRenamed("json_data", "line_text")


def _union_by_stage(dfs_by_stage: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(stage).alias("stage"), "*")
        for stage, df in dfs_by_stage.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)

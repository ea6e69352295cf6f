"""Run any or all of the five jobs against one warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.company_sales.job import COMPANY_SALES
from millrace.plans.documents import DocumentJob
from millrace.plans.products.job import ProductJob
from millrace.plans.purchases.job import PURCHASES
from millrace.plans.recovery.job import IDS_TO_DELETE, RecoveryJob
from millrace.plans.warehouse.json_files import JsonFilesJob
from millrace.plans.workforce.job import WorkforceJob
from millrace.session import run_concurrently
from millrace.sources.buckets import DEFAULT_NUM_BUCKETS
from millrace.sources.formats import JsonFormat
from millrace.sources.stage import Stage
from millrace.sources.warehouse import Warehouse

JOB_NAMES = ("workforce", "purchases", "company_sales", "recovery", "products")

Job = WorkforceJob | DocumentJob | RecoveryJob | ProductJob


@dataclass(frozen=True)
class JobSettings:
    """Job-specific settings for a combined run."""

    as_of: date | None = None
    json_format: JsonFormat = JsonFormat()
    ids_to_delete: Sequence[str] = IDS_TO_DELETE
    dimension_buckets: int = DEFAULT_NUM_BUCKETS


def open_job(
    warehouse: Warehouse, name: str, settings: JobSettings = JobSettings()
) -> Job:
    """Create the named job, configured to process pending data and then stop."""
    match name:
        case "workforce":
            return WorkforceJob(warehouse, settings.as_of)
        case "purchases":
            return DocumentJob(warehouse, PURCHASES, settings.json_format)
        case "company_sales":
            return DocumentJob(warehouse, COMPANY_SALES, settings.json_format)
        case "recovery":
            return RecoveryJob(warehouse, settings.ids_to_delete)
        case "products":
            return ProductJob(
                warehouse, interval=None, buckets=settings.dimension_buckets
            )
    raise ValueError(f"{name!r} is none of the jobs {', '.join(JOB_NAMES)}")


def run_jobs(
    warehouse: Warehouse,
    inputs: Mapping[str, Stage | DataFrame],
    settings: JobSettings = JobSettings(),
    replace: bool = False,
) -> DataFrame:
    """Run the jobs named in `inputs`; return `job`, `table_name` and `row_count` per main table.

    The recovery job takes a DataFrame of employees; the others take a stage. Jobs run concurrently
    and share no tables, so a failure in one does not prevent the others from completing.

    Set `replace` for a full refresh: each job first truncates all its tables, which also clears
    its file load history. If a full refresh is interrupted, rerun it with `replace`.
    """

    def run_job(name: str) -> list[DataFrame]:
        job = open_job(warehouse, name, settings)
        if replace:
            for table in job.tables():
                table.truncate()
        job.run(inputs[name])
        return [
            table.read().select(
                F.lit(name).alias("job"),
                F.lit(table.folder.name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for table in job.main_tables()
        ]

    counts = run_concurrently(
        warehouse.spark, [partial(run_job, name) for name in inputs]
    )
    return reduce(
        DataFrame.unionByName, (df for job_counts in counts for df in job_counts)
    )


def register_all_jobs(warehouse: Warehouse) -> None:
    """Register every job's tables and views in the session for use with `Warehouse.sql`."""
    warehouse.root.must_exist()
    JsonFilesJob(warehouse)
    for name in JOB_NAMES:
        job = open_job(warehouse, name)
        job.tables()
        if isinstance(job, DocumentJob):
            job.define_views()

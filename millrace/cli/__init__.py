"""Command-line interface for running warehouse jobs, individual steps and queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from millrace.cli import steps
from millrace.cli.options import (
    WAREHOUSE_OPTIONS,
    OUTPUT_OPTIONS,
    SESSION_OPTIONS,
    CommandRegistry,
    UsageError,
    output_result,
    get_session,
    get_warehouse,
)
from millrace.folder import Folder
from millrace.operators.history import UnknownStatementError
from millrace.plans.catalogue import get_builtin_queries
from millrace.plans.products.job import ProductJob
from millrace.plans.recovery.job import IDS_TO_DELETE
from millrace.plans.warehouse.job import (
    JOB_NAMES,
    JobSettings,
    register_all_jobs,
    run_jobs,
)
from millrace.plans.warehouse.json_files import JsonFilesJob
from millrace.scratch import scratch_scope
from millrace.sources.buckets import DEFAULT_NUM_BUCKETS
from millrace.sources.formats import JsonFormat
from millrace.sources.logged_table import HistoryExpiredError
from millrace.sources.stage import Stage
from millrace.streaming.consumer import EVERY_MINUTE


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        if result := execute(argv):
            print(result)
    except (
        UsageError,
        FileNotFoundError,
        UnknownStatementError,
        HistoryExpiredError,
    ) as error:
        _parser().error(str(error))


def execute(
    argv: Sequence[str] | None, spark: SparkSession | None = None
) -> steps.StepResult | None:
    """Parse and run a command, using `spark` if provided. Step commands return a `StepResult`."""
    options = _parser().parse_args(argv, Namespace(spark=spark))
    return options.action(options)


def _run(options: Namespace) -> None:
    """Run each job that has an input once and print its table sizes."""
    input_paths = {
        job: getattr(options, job) for job in JOB_NAMES if getattr(options, job)
    }
    if not input_paths:
        raise UsageError("run needs the input of at least one job")
    warehouse = get_warehouse(options)
    spark = warehouse.spark
    inputs = {
        job: spark.read.parquet(path) if job == "recovery" else Stage.at(spark, path)
        for job, path in input_paths.items()
    }
    json_format = JsonFormat(options.whole_file_json)
    settings = JobSettings(options.as_of, json_format, options.ids, options.buckets)
    run_jobs(warehouse, inputs, settings, options.replace).show(truncate=False)


def _load_json_files(options: Namespace) -> None:
    """Load single-document JSON files of either supported type and report per-file results."""
    warehouse = get_warehouse(options)
    stage = Stage.at(warehouse.spark, options.stage)
    job = JsonFilesJob(warehouse)
    job.run(stage)
    output_result(job.report(), options)


def _merge_products(options: Namespace) -> None:
    """Merge new source rows into the product dimension at a fixed interval until stopped."""
    job = ProductJob(get_warehouse(options), buckets=options.buckets)
    job.recurring_merge().resume(options.interval).awaitTermination()


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query on the warehouse's tables and views."""
    warehouse = get_warehouse(options)
    register_all_jobs(warehouse)
    output_result(warehouse.spark.sql(options.query), options)


def _list_expired(options: Namespace) -> None:
    """List superseded data folders that are past the retention period and can be deleted."""
    warehouse = get_warehouse(options)
    register_all_jobs(warehouse)
    for table in warehouse.opened.values():
        table.retention = timedelta(hours=options.hours)
        for folder in table.expired():
            print(folder.path)


def _query(options: Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    query = get_builtin_queries().get(options.name)
    if query is None:
        raise UsageError(
            f"there is no query {options.name!r}; list-queries shows them all"
        )
    spark = get_session(options)
    with scratch_scope():
        output_result(
            query(spark, Folder.at(spark, options.tables).must_exist().path), options
        )


def _list_queries(_: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in get_builtin_queries().items():
        print(f"{name:30}{query.__doc__}")


def _parser() -> ArgumentParser:
    commands = CommandRegistry(__doc__)
    dimension_options = ArgumentParser(add_help=False)
    dimension_options.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_NUM_BUCKETS,
        help="parts to store the product dimension in",
    )

    add_argument = commands.add("run", _run, WAREHOUSE_OPTIONS, dimension_options)
    add_argument("--workforce", metavar="STAGE", help="folder of employee CSV files")
    add_argument("--purchases", metavar="STAGE", help="folder of purchase JSON files")
    add_argument(
        "--company-sales", metavar="STAGE", help="folder of company sales JSON files"
    )
    add_argument(
        "--recovery",
        metavar="PARQUET",
        help="employees to fill, delete from and restore",
    )
    add_argument(
        "--products",
        metavar="STAGE",
        help="folder with a CSV file or subfolder per load",
    )
    add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day to reckon tenure to (default: today)",
    )
    add_argument(
        "--whole-file-json",
        action="store_true",
        help="one document per file, not per line",
    )
    add_argument(
        "--ids",
        nargs="+",
        default=IDS_TO_DELETE,
        help="the employees that recovery deletes",
    )
    add_argument(
        "--replace",
        action="store_true",
        help="empty the jobs' tables and load all files again",
    )

    commands.add(
        "load-json-files", _load_json_files, WAREHOUSE_OPTIONS, OUTPUT_OPTIONS
    )("stage")

    add_argument = commands.add(
        "merge-products", _merge_products, WAREHOUSE_OPTIONS, dimension_options
    )
    add_argument(
        "--interval",
        default=EVERY_MINUTE,
        help="time between merges (default: %(default)s)",
    )

    steps.register_commands(commands)
    commands.add("sql", _sql, WAREHOUSE_OPTIONS, OUTPUT_OPTIONS)("query")

    add_argument = commands.add("list-expired", _list_expired, WAREHOUSE_OPTIONS)
    add_argument(
        "--hours",
        type=float,
        default=24,
        help="the longest that a query may run (default: 24)",
    )

    add_argument = commands.add("query", _query, SESSION_OPTIONS, OUTPUT_OPTIONS)
    add_argument("name")
    add_argument("tables", help="folder with a <name>.parquet for each input table")

    commands.add("list-queries", _list_queries)
    return commands.parser

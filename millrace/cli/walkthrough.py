"""Step-by-step CLI walkthrough of a load and a recovery on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.cli import execute
from millrace.cli.steps import StepResult
from millrace.functions.literals import create_local_df
from millrace.plans.inputs import read_input
from millrace.plans.products.job import FULL_EXTRACT_FILE
from millrace.plans.recovery.job import IDS_TO_DELETE
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.sources.landing import land_lines
from millrace.sources.warehouse import Warehouse

CHANGES_FILE = "product_changedata.csv"


@scratch_scope()
def run_single_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run seven CLI steps and return the row count reported by each."""
    lines_df = read_input(spark, sf_dir, "product_stage")
    stage_path = land_lines(lines_df, create_scratch_folder(spark, "stage")).folder.path
    warehouse, steps = Warehouse.scratch(spark), []
    warehouse_args = ["--warehouse", warehouse.root.path, "--prefix", warehouse.prefix]

    def run_step(name: str, *argv: str) -> StepResult:
        result = execute(argv, spark)
        steps.append(
            {
                "step_no": len(steps) + 1,
                "step_name": name,
                "row_count": result.row_count,
            }
        )
        return result

    run_step("list_stage", "list-stage", stage_path, "--show=0")
    run_step(
        "load_full",
        "load-products",
        *warehouse_args,
        stage_path,
        "--name",
        FULL_EXTRACT_FILE,
    )
    run_step(
        "load_changes",
        "load-products",
        *warehouse_args,
        stage_path,
        "--name",
        CHANGES_FILE,
    )
    run_step("fill", "fill", *warehouse_args, f"{sf_dir}/employee_raw.parquet")
    delete_statement_id = run_step(
        "delete", "delete", *warehouse_args, f"employee_id IN {IDS_TO_DELETE}"
    ).statement_id
    run_step(
        "read_before", "read-before", *warehouse_args, delete_statement_id, "--show=0"
    )
    run_step("restore", "restore", *warehouse_args, delete_statement_id)
    return create_local_df(
        spark, steps, "step_no int, step_name string, row_count bigint"
    )

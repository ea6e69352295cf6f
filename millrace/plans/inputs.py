"""Input schemas and readers for the built-in queries. Tables are at `<input_dir>/<name>.parquet`."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from millrace.folder import Folder
from millrace.operators.flatten import parse_json, split_large_json
from millrace.sources.formats import JsonFormat
from millrace.sources.logged_table import CHANGE_COLUMNS, STATEMENT_LOG_SCHEMA
from millrace.streaming.consumer import BatchHandler
from millrace.streaming.replay import rehearse

EMPLOYEE_RAW_SCHEMA = (
    "employee_id string, first_name string, last_name string, department string, "
    "salary decimal(10,2), hire_date date, location string"
)
EMPLOYEE_SCHEMA = (
    "employee_id string, first_name string, last_name string, department string, "
    "salary double, hire_date date"
)
PRODUCT_SCHEMA = (
    "productid string, productname string, category string, price double, "
    "stockquantity double, supplier string, rating double"
)
STAGED_LINES_SCHEMA = (
    "file_name string, line_no bigint, uploaded_at timestamp_ntz, line_text string"
)
STAGED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, file_name string, uploaded_at timestamp_ntz, json_data string"
)

SCHEMAS = {
    "employee_stage": STAGED_LINES_SCHEMA,
    "employee_raw": EMPLOYEE_RAW_SCHEMA,
    "employee_changes": f"{CHANGE_COLUMNS}, {EMPLOYEE_SCHEMA}",
    "statement_log": STATEMENT_LOG_SCHEMA,
    "purchase_docs": STAGED_DOCUMENTS_SCHEMA,
    "company_docs": STAGED_DOCUMENTS_SCHEMA,
    "product_stage": f"{STAGED_LINES_SCHEMA}, load_seq bigint",
    "product_src": f"row_id bigint, load_seq bigint, {PRODUCT_SCHEMA}",
    "product_tgt": PRODUCT_SCHEMA,
    "json_stage": STAGED_LINES_SCHEMA,
}

_MIN_BYTES_PER_TASK = 300_000
_BYTES_PER_ROW_GROUP = 128 * 2**20


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, input_dir: str, name: str, batch_handler: BatchHandler
) -> None:
    """Replay an input table through `batch_handler` in several micro-batches, with a restart."""
    rehearse(read_input(spark, input_dir, name), batch_handler)


def read_documents(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table of staged documents and parse `json_data`, which is null for invalid documents."""
    table_dir = Folder(spark, f"{input_dir}/{name}.parquet")
    staged_df = read_input(spark, input_dir, name)
    size_bytes = table_dir.size_bytes()
    # Parsing costs far more than shuffling the text, so repartition if cores would otherwise be idle.
    num_tasks = min(
        spark.sparkContext.defaultParallelism, ceil(size_bytes / _MIN_BYTES_PER_TASK)
    )
    num_splits = max(
        table_dir.match_count("*.parquet"), ceil(size_bytes / _BYTES_PER_ROW_GROUP)
    )
    return parse_documents(
        staged_df.repartition(num_tasks) if num_tasks > num_splits else staged_df
    )


def parse_documents(staged_df: DataFrame) -> DataFrame:
    """Parse the `json_data` string into a variant, which is null for invalid documents.

    Documents over the variant size limit are split into several rows that flatten to the same result.
    """
    split_member = JsonFormat.split_member
    return split_large_json(
        parse_json(staged_df, "json_data", "json_data", split_member),
        "json_data",
        split_member,
    )

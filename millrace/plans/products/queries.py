"""Predefined product queries over a directory of input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.literals import array_literal
from millrace.operators.backlog import SequentialMerge
from millrace.operators.conflicts import conflicts
from millrace.operators.frequent import find_frequent_keys
from millrace.operators.joins import semi_join, anti_join
from millrace.operators.merge import MergeConflictError, merge, merge_unambiguous
from millrace.operators.merge_rule import MergeRule
from millrace.operators.versions import build_version_history
from millrace.plans.inputs import (
    PRODUCT_SCHEMA,
    read_documents,
    read_input,
    stream_input,
)
from millrace.plans.products import reports
from millrace.plans.products.facts import SALES_FACT_SCHEMA, link_to_products
from millrace.plans.products.job import (
    FULL_EXTRACT_FILE,
    PRODUCT_CSV,
    PRODUCT_MERGE_RULE,
    ProductJob,
)
from millrace.plans.purchases.flatten import flatten_purchases
from millrace.scratch import materialize, create_scratch_folder, scratch_scope
from millrace.sources.landing import land_lines, land_loads
from millrace.sources.table import Table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.replay import catch_up_and_fail, split_first_load, replay
from millrace.streaming.sinks import IncrementalAggregate, merge_into

_SOURCE_ORDER = ["load_seq", "row_id"]
_SEQUENTIAL_MERGE = SequentialMerge(PRODUCT_MERGE_RULE, "load_seq", order_by=["row_id"])


def product_dimension_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on the first load, then on the remaining backlog; return the dimension."""
    job = ProductJob(Warehouse.scratch(spark), interval=None)
    with scratch_scope():
        stage_dir = create_scratch_folder(spark, "stage")
        for batch in split_first_load(
            read_input(spark, sf_dir, "product_stage"), "load_seq"
        ):
            job.run(land_loads(batch, stage_dir))
    return job.dimension.read()


def load_named_file(
    spark: SparkSession, sf_dir: str, name: str = FULL_EXTRACT_FILE
) -> DataFrame:
    """Load only the staged files called `name` and return the stored source table."""
    lines = read_input(spark, sf_dir, "product_stage")
    job = ProductJob(Warehouse.scratch(spark))
    with scratch_scope():
        job.load_new(
            land_lines(lines, create_scratch_folder(spark, "stage")).named(name)
        )
    return job.source.read().select(PRODUCT_CSV.columns)


def stage_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and ingest each load, overwriting files at the same path; return the load history."""
    lines = read_input(spark, sf_dir, "product_stage")
    loader = replace(ProductJob(Warehouse.scratch(spark)).loader, record_all=True)
    stage_path = F.regexp_replace("file_name", "^[^/]*/", "")
    with scratch_scope():
        uploads = materialize(
            lines.groupBy("load_seq", stage_path.alias("path")).agg(
                F.max("file_name").alias("file_name")
            )
        )
        load_seqs = sorted(
            load_seq for (load_seq,) in uploads.select("load_seq").distinct().collect()
        )
        uploaded_lines = semi_join(
            lines.withColumn("upload", F.struct("load_seq", "file_name")),
            uploads.select(F.struct("load_seq", "file_name").alias("upload")),
            "upload",
        ).withColumn("file_name", stage_path)
        stage_dir = create_scratch_folder(spark, "stage")
        for load_seq in load_seqs:
            loader.load_new(
                land_lines(
                    uploaded_lines.filter(F.col("load_seq") == load_seq), stage_dir
                )
            )
    return loader.history.read().select(
        F.element_at(array_literal(load_seqs), F.col("run_no").cast("int")).alias(
            "load_seq"
        ),
        F.col("file_name").alias("stage_path"),
        "status",
        "rows_loaded",
        "rows_rejected",
    )


def scd1_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the source into the dimension as one batch, store the result and return it."""
    return _write_and_read_dimension(_merge_inputs(spark, sf_dir))


def scd1_merge_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `scd1_merge`, but a change to or from null also triggers an update."""
    return _write_and_read_dimension(
        _merge_inputs(spark, sf_dir, replace(PRODUCT_MERGE_RULE, null_safe=True))
    )


def scd1_merge_unambiguous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge without a source ordering, skipping products with conflicting updates."""
    return _write_and_read_dimension(
        merge_unambiguous(*_read_target_and_source(spark, sf_dir), PRODUCT_MERGE_RULE)
    )


def merge_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update matched products without inserting new ones, and return the stored dimension."""
    return _write_and_read_dimension(
        _merge_inputs(spark, sf_dir).filter(F.col("merge_action") != "inserted")
    )


def merge_insert_unmatched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every source row with an unmatched id to the stored dimension; return those rows."""
    target, source = _read_target_and_source(spark, sf_dir)
    dimension = Table.scratch(spark, f"row_id bigint, {PRODUCT_SCHEMA}")
    dimension.append(target)
    dimension.append(
        anti_join(source.drop("load_seq"), dimension.read(), "productid"), "unseen"
    )
    return dimension.read_writes("unseen")


def merge_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attempt a merge without a source ordering; return the products with conflicting updates."""
    target, source = _read_target_and_source(spark, sf_dir)
    dimension = Table.scratch_copy(target)
    try:
        dimension.replace(
            merge(dimension.read(), source, PRODUCT_MERGE_RULE).drop("merge_action")
        )
    except MergeConflictError as error:
        return error.conflicts
    return conflicts(target, source, PRODUCT_MERGE_RULE)


def merge_change_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List attributes that differ from the latest source row and whether the merge updates them."""
    return reports.preview_changes(
        *_read_target_and_source(spark, sf_dir), PRODUCT_MERGE_RULE, _SOURCE_ORDER
    )


def merge_audit_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged rows for each load of a sequential merge."""
    return _SEQUENTIAL_MERGE.audit(*_read_target_and_source(spark, sf_dir))


def product_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's version history, which the SCD Type 1 dimension does not retain."""
    source = read_input(spark, sf_dir, "product_src")
    return build_version_history(
        source, "productid", PRODUCT_MERGE_RULE.attributes, "load_seq", "row_id"
    )


def approx_hot_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products that account for at least 1% of the source rows."""
    hot_keys = find_frequent_keys(
        read_input(spark, sf_dir, "product_src"), "productid", share=0.01
    )
    return hot_keys.withColumnRenamed("row_count", "change_estimate")


def stock_value_by_supplier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stock value per supplier and category from the merged dimension."""
    return reports.stock_value_by_supplier(_merge_inputs(spark, sf_dir))


def sales_against_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each product's units sold with its stock in the merged dimension."""
    purchases = flatten_purchases(read_documents(spark, sf_dir, "purchase_docs"))
    return reports.sales_against_stock(purchases, _merge_inputs(spark, sf_dir))


def sales_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join every purchase to its product in the merged dimension; return the stored fact table."""
    fact_table = Table.scratch(spark, SALES_FACT_SCHEMA)
    purchases = flatten_purchases(read_documents(spark, sf_dir, "purchase_docs"))
    fact_columns = [name for name in purchases.columns if name in fact_table.columns]
    with scratch_scope():
        flat_df = materialize(
            purchases.select(*fact_columns, "productname", "category")
        )
        fact_table.replace(
            link_to_products(flat_df, _merge_inputs(spark, sf_dir)).select(
                fact_table.columns
            )
        )
    return fact_table.read()


def stream_scd1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the loads incrementally as they arrive and return the stored dimension."""
    target, source = _read_target_and_source(spark, sf_dir)
    dimension = Table.scratch_copy(target)
    with replay(source, "load_seq") as loads:
        consumer = loads.consumer(merge_into(dimension, _SEQUENTIAL_MERGE))
        for deliver in (loads.deliver_next, loads.deliver_rest):
            deliver()
            consumer.catch_up()
    return dimension.read()


def stream_scd1_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge one load, resume with an injected failure, then recover and return the dimension."""
    dimension = Table.scratch(spark, f"{PRODUCT_SCHEMA}, last_load bigint")
    merge_with_last_load = replace(_SEQUENTIAL_MERGE, stamp="last_load")
    with replay(read_input(spark, sf_dir, "product_src"), "load_seq") as loads:
        consumer = loads.consumer(merge_into(dimension, merge_with_last_load))
        loads.deliver_next()
        consumer.catch_up()
        loads.deliver_rest()
        catch_up_and_fail(consumer)
        # The first restart replays the batch that was already written; the second finds no new data.
        consumer.catch_up()
        consumer.catch_up()
    return dimension.read()


def stream_consume_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream source changes to a table with one injected failure; count the stored rows per load."""
    changes = read_input(spark, sf_dir, "product_src")
    sink_table = Table.scratch(spark, changes.schema)
    with replay(changes, "load_seq") as loads:
        consumer = loads.consumer(sink_table.append)
        loads.deliver_next()
        catch_up_and_fail(consumer)
        loads.deliver_rest()
        if not loads.pending().isEmpty():
            consumer.catch_up()
    return reports.count_changes_per_load(sink_table.read())


def stream_latest_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the source in any order, with a restart, and return each product's latest version."""
    table = Table.scratch(spark, f"{PRODUCT_SCHEMA}, load_seq bigint, row_id bigint")
    latest_products = IncrementalAggregate.of_latest(
        table, ["productid"], _SOURCE_ORDER
    )

    def process_batch(changes: DataFrame, label: str) -> None:
        latest_products.add(changes.filter(F.col("productid").isNotNull()), label)

    stream_input(spark, sf_dir, "product_src", process_batch)
    return latest_products.read()


def _read_target_and_source(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, sf_dir, "product_tgt"), read_input(
        spark, sf_dir, "product_src"
    )


def _merge_inputs(
    spark: SparkSession, sf_dir: str, rule: MergeRule = PRODUCT_MERGE_RULE
) -> DataFrame:
    return merge(*_read_target_and_source(spark, sf_dir), rule, _SOURCE_ORDER)


def _write_and_read_dimension(merged: DataFrame) -> DataFrame:
    dimension = Table.scratch(merged.sparkSession, merged.schema)
    dimension.replace(merged)
    return dimension.read()

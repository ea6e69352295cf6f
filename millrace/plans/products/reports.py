"""Product dimension reports and merge previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.amounts import round_to_cents, total
from millrace.operators.joins import Lookup
from millrace.operators.merge import get_latest_values
from millrace.operators.merge_rule import MergeRule


def preview_changes(
    target: DataFrame, source: DataFrame, rule: MergeRule, order_by: Sequence[str]
) -> DataFrame:
    """List each attribute that differs between a target row and its key's latest source row.

    The comparison is null-safe, so `applied` is false for changes that the merge would miss.
    """
    incoming = F.col("incoming")

    def diff_attribute(name: str) -> Column:
        old, new = F.col(name), incoming[name]
        is_string = F.lit(target.schema[name].dataType == StringType())
        diff = F.struct(
            F.lit(name).alias("attribute"),
            F.when(is_string, old.cast("string")).alias("old_text"),
            F.when(is_string, new.cast("string")).alias("new_text"),
            F.when(~is_string, old.cast("double")).alias("old_number"),
            F.when(~is_string, new.cast("double")).alias("new_number"),
        )
        return F.when(~old.eqNullSafe(new), diff)

    return (
        Lookup(get_latest_values(source, rule, order_by), rule.key)
        .join(target, "inner")
        .withColumn("applied", rule.overwrites(rule.values(), incoming))
        .select(
            rule.key,
            F.inline(F.array(*map(diff_attribute, rule.attributes))),
            "applied",
        )
        .filter(F.col("attribute").isNotNull())
    )


def stock_value_by_supplier(dimension: DataFrame) -> DataFrame:
    """Return the product count, out-of-stock count and stock value per supplier and category."""
    return (
        _drop_null_product_ids(dimension)
        .groupBy("supplier", "category")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("stockquantity") <= 0).alias("out_of_stock"),
            round_to_cents(total(F.col("price") * F.col("stockquantity"))).alias(
                "stock_value"
            ),
        )
    )


def sales_against_stock(purchases: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return units sold and stock per product name, aggregating both sides before the join."""
    sales = purchases.groupBy("productname").agg(F.sum("quantity").alias("units_sold"))
    stock = (
        _drop_null_product_ids(dimension)
        .groupBy("productname")
        .agg(
            F.count("*").alias("dimension_rows"), total("stockquantity").alias("stock")
        )
    )
    valid_sales = sales.filter(F.col("productname").isNotNull())
    return valid_sales.join(stock, "productname", "left").fillna({"dimension_rows": 0})


def count_changes_per_load(changes: DataFrame) -> DataFrame:
    """Return each load's row count, distinct id count and id range to detect loss or duplicates."""
    return changes.groupBy("load_seq").agg(
        F.count("*").alias("change_count"),
        F.count_distinct("row_id").alias("distinct_changes"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def _drop_null_product_ids(dimension: DataFrame) -> DataFrame:
    return dimension.filter(F.col("productid").isNotNull())

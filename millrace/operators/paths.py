"""Flatten JSON to any depth to profile its paths and types."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.variant import scalar_type
from millrace.operators.flatten import explode_children
from millrace.scratch import materialize

LEVELS_PER_PASS = 7


def count_paths(documents: DataFrame, id_col: str, document_col: str) -> DataFrame:
    """Count values and distinct documents per `json_path` and `json_type`.

    The root path is '$'; an array element appends '[]' and an object member appends '.<name>'. Each
    pass flattens `LEVELS_PER_PASS` levels, and only deeper values continue to the next pass.
    """
    values = documents.select(
        id_col,
        F.lit("$").alias("json_path"),
        F.col(document_col).alias("value"),
        F.lit(1).alias("value_count"),
    )
    partial_counts = []
    while True:
        path_counts = materialize(
            _descend(values, id_col)
            .groupBy(id_col, "json_path", "json_type", "deeper")
            .agg(F.sum("value_count").alias("value_count"))
        )
        partial_counts.append(path_counts.filter(F.col("deeper").isNull()))
        pending = path_counts.filter(F.col("deeper").isNotNull())
        if pending.isEmpty():
            break
        value = F.parse_json("deeper").alias("value")
        values = pending.select(id_col, "json_path", value, "value_count")
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.count_distinct(id_col).alias("doc_count"),
        )
    )


def _descend(values: DataFrame, id_col: str) -> DataFrame:
    """Flatten `LEVELS_PER_PASS` levels into one row per value, with its `json_type`.

    Values nested further down are returned as JSON text in `deeper`. Exploding repeats a parent for
    each child, so only the first child keeps the parent's entry to avoid double counting.
    """
    path = F.col("json_path")
    value = F.col("value")
    entries = F.col("entries")
    null_string = F.lit(None).cast("string")

    def append_entry(json_type: Column, nested_json: Column) -> Column:
        entry = F.struct(
            path, json_type.alias("json_type"), nested_json.alias("deeper")
        )
        return F.when(value.isNull(), entries).otherwise(F.array_append(entries, entry))

    empty_entries = F.array().cast(
        "array<struct<json_path:string,json_type:string,deeper:string>>"
    )
    value_type = (
        F.when(F.col("_key").isNotNull(), "object")
        .when(F.col("_pos").isNotNull(), "array")
        .otherwise(scalar_type(value))
    )
    path_segment = F.coalesce(F.concat(F.lit("."), "_key"), F.lit("[]"))
    next_level_cols = [
        F.when(F.col("_pos") > 0, empty_entries)
        .otherwise(append_entry(value_type, null_string))
        .alias("entries"),
        F.when(F.col("_pos").isNotNull(), F.concat(path, path_segment)).alias(
            "json_path"
        ),
        F.col("_child").alias("value"),
    ]
    df = values.withColumn("entries", empty_entries)
    for _ in range(LEVELS_PER_PASS):
        children = explode_children(df, value, outer=True)
        df = children.select(id_col, "value_count", *next_level_cols)
    return df.select(
        id_col, "value_count", F.inline(append_entry(null_string, F.to_json(value)))
    )

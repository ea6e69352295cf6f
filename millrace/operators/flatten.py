"""Parse JSON text into variants and flatten arrays and objects into rows, without a shuffle."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import json_limits
from millrace.functions.variant import extract_value

LARGE_TEXT = "large_text"
PIECE_NO = "piece_no"


def parse_json(
    df: DataFrame, text_col: str, into: str, member: str | None = None
) -> DataFrame:
    """Parse `text_col` into the variant column `into`.

    The result is null unless the text is exactly one standard JSON value with no duplicate keys.
    Text that may be valid but exceeds the parser's limits fails the query, unless `member` is given
    and `split_large_json` can split it. In that case it is passed through in `LARGE_TEXT`.
    """
    wrapped, can_split, validated = _build_parse_columns(text_col, member)
    parsed = df.withColumn("_framed", wrapped).withColumn("_can_split", can_split)
    large_text_cols = (
        [F.when(F.col("_can_split"), F.col(text_col)).alias(LARGE_TEXT)]
        if member
        else []
    )
    other_cols = [name for name in df.columns if name != into]
    # Exploding returns the document as is, whereas a path lookup would re-encode it.
    return (
        explode_children(parsed, validated, outer=True)
        .filter("_pos IS DISTINCT FROM 1")
        .select(*other_cols, F.col("_child").alias(into), *large_text_cols)
    )


def split_large_json(df: DataFrame, document_col: str, member: str) -> DataFrame:
    """Split each `LARGE_TEXT` into documents of the same shape, numbered from 0 in `PIECE_NO`.

    An array yields one array per element, and an object yields one object per entry of its
    `member`. Other rows are unchanged.
    """
    entries, chunk = _build_split_columns(document_col, member)
    return (
        df.select("*", F.posexplode_outer(entries).alias(PIECE_NO, "_entry"))
        .withColumn(document_col, chunk)
        .drop(LARGE_TEXT, "_entry")
    )


def flatten_array(
    df: DataFrame, array: Column, index_col: str, element_col: str
) -> DataFrame:
    """Explode the variant `array` into rows indexed from 0. Non-array values produce no rows.

    Elements of an array split by `split_large_json` keep their original indexes.
    """
    children = explode_children(df, array, outer=False).filter(F.col("_key").isNull())
    position = F.coalesce(PIECE_NO, "_pos") if PIECE_NO in df.columns else F.col("_pos")
    return children.select(
        *df.columns,
        position.cast("bigint").alias(index_col),
        F.col("_child").alias(element_col),
    )


def flatten_keyed(
    df: DataFrame,
    document: Column,
    levels: Mapping[str, StructType],
    depth: int | None = None,
    outer: bool = False,
) -> DataFrame:
    """Flatten nested objects with dynamic keys into one row per entry, `depth` or all levels deep.

    `levels` maps the member that holds each level to the schema of its entries, outermost first.
    Each level adds a key column named after the member, its typed fields, and `<member>_entry`:
    a struct holding the fields as variants and the next level as a map.

    A level that is missing, empty or not an object produces no row. With `outer`, it produces one
    row with nulls for that level and all deeper ones.
    """
    explode = F.explode_outer if outer else F.explode
    entry = F.try_variant_get(
        document, "$", f"struct<{_nested_member_schema(list(levels.items()))}>"
    )
    for level, fields in list(levels.items())[:depth]:
        df = df.select("*", explode(entry[level]).alias(level, f"{level}_entry"))
        entry = F.col(f"{level}_entry")
        df = df.withColumns(
            {f.name: extract_value(entry[f.name], f.dataType) for f in fields}
        )
    return df


def explode_children(df: DataFrame, parent: Column, outer: bool) -> DataFrame:
    """Add `_pos`, `_key` and `_child` for each child of `parent`; array elements have no key."""
    tvf = df.sparkSession.tvf
    explode = tvf.variant_explode_outer if outer else tvf.variant_explode
    return (
        df.withColumn("_parent", parent)
        .lateralJoin(explode(F.col("_parent").outer()))
        .toDF(*df.columns, "_parent", "_pos", "_key", "_child")
    )


# Building an expression takes one JVM call per node, so the large expressions are cached.
@cache
def _build_parse_columns(
    text_col: str, member: str | None
) -> tuple[Column, Column, Column]:
    """Build `_framed`, `_can_split`, and an expression that returns `_framed` for valid JSON."""
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # text in an array followed by its own checksum, which no text contains by accident.
    checksum = F.xxhash64(text_col)
    wrapped = F.concat(
        F.lit("["), text_col, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    checksum_matches = F.try_variant_get("_framed", "$[1]", "bigint") == checksum
    parse_failed = F.col("_framed").isNull()
    can_split = F.lit(False)
    if member is not None:
        is_large = F.octet_length(text_col) >= json_limits.LARGE_JSON_BYTES
        has_entries = json_limits.entries(text_col, member).isNotNull()
        can_split = F.when(parse_failed & is_large, has_entries).otherwise(False)
    message = F.concat(
        F.lit("JSON beyond the parser's limits, starting "), F.left(text_col, F.lit(80))
    )
    exceeds_limits = (
        parse_failed & ~F.col("_can_split") & json_limits.may_be_valid_json(text_col)
    )
    validated = F.when(checksum_matches, F.col("_framed")).when(
        exceeds_limits, F.raise_error(message)
    )
    return F.try_parse_json(wrapped), can_split, validated


@cache
def _build_split_columns(document_col: str, member: str) -> tuple[Column, Column]:
    """Build expressions for the entries of `LARGE_TEXT` and the document for each `_entry`."""
    key = F.col("_entry.key")
    value = F.col("_entry.value")
    chunk = (
        F.when(F.col(PIECE_NO).isNull(), F.col(document_col))
        .when(key.isNull(), F.to_variant_object(F.array(value)))
        .otherwise(
            F.to_variant_object(F.create_map(F.lit(member), F.create_map(key, value)))
        )
    )
    return (
        F.when(F.col(LARGE_TEXT).isNotNull(), json_limits.entries(LARGE_TEXT, member)),
        chunk,
    )


def _nested_member_schema(levels: list[tuple[str, StructType]]) -> str:
    (name, fields), *inner_levels = levels
    members = [f"`{field}`: variant" for field in fields.names]
    if inner_levels:
        members.append(_nested_member_schema(inner_levels))
    return f"`{name}`: map<string, struct<{', '.join(members)}>>"

"""Shared helpers for identifying, sizing and sampling documents and adding columns to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_as_utf8() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def stored_size() -> Column:
    """Return a document's byte size in a training file: its text plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def document_key() -> Column:
    """Build a key from the ID and text hash to distinguish documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `wrap_rows` and add `columns`, replacing any original columns of the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows of a narrow table. Deterministic for any partitioning."""
    fraction = 2 * limit / max(df.count(), 1)
    sample_key = uniform(*df.columns)
    return (
        df.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(limit)
    )


def join_sample_texts(docs: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Add each document's `text` to a `bounded_sample` result by joining on `doc_id`."""
    return docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")

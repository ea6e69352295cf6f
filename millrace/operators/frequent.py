"""Find the keys that account for a large share of a table's rows (heavy hitters)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_candidates(df: DataFrame, key: str, share: float) -> list:
    """Return at most 1/`share` values of `key`, including all whose frequency exceeds `share`."""
    return df.freqItems([key], share).first()[0]


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return each `key` found in at least `share` of the non-null-key rows, with its `row_count`.

    A sketch with 2/`share` counters per task finds every candidate key, and a second scan counts
    only those. The counts are exact, and the long tail of keys is never shuffled.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    candidates = find_frequent_candidates(keys, key, share / 2)
    candidate_or_null = F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    counts = keys.groupBy(candidate_or_null).agg(F.count("*").alias("row_count"))
    summary = counts.agg(
        F.sum("row_count").alias("_all"),
        F.collect_list(F.struct(key, "row_count")).alias("_keys"),
    )
    return (
        summary.select("_all", F.inline("_keys"))
        .filter(F.col(key).isNotNull() & (F.col("row_count") / F.col("_all") >= share))
        .drop("_all")
    )

"""Find strings that fail an exact match but probably represent the same value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import Lookup
from millrace.scratch import materialize


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each `spelling` per column that differs from its canonical form only in case or padding.

    The canonical form, `usual`, is the most frequent spelling. Ties go to the first in code point
    order.
    """
    counts = materialize(
        df.unpivot([], list(columns), "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    ).withColumn(
        "meaning", F.struct("column_name", F.lower(F.trim("spelling")).alias("folded"))
    )
    canonical = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
        "usual"
    )
    spelling_groups = counts.groupBy("meaning").agg(
        canonical, F.count("*").alias("spellings")
    )
    return (
        Lookup(spelling_groups.filter(F.col("spellings") > 1), "meaning")
        .join(counts, "inner")
        .filter(F.col("spelling") != F.col("usual"))
        .select("column_name", "spelling", "usual", "row_count")
    )

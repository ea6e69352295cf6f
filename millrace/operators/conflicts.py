"""Find the keys that make an unordered merge ambiguous, with work linear in the row count."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import Lookup
from millrace.operators.merge_rule import MergeRule
from millrace.scratch import materialize


def conflicts(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Find the keys where two or more source rows would overwrite the same target row.

    Returns the key, its `target_rows` and `source_rows` counts, and `competing_updates`: the
    maximum number of source rows that would overwrite any one of its target rows.

    Each source row is compared with the minimum and maximum target row of its key, which for nearly
    all keys are the only ones. Keys that may have more fall back to `_max_updates_per_key`.
    """
    key = rule.key
    target_stats = target.groupBy(key).agg(
        F.count("*").alias("target_rows"),
        F.min(rule.values()).alias("least"),
        F.max(rule.values()).alias("greatest"),
    )
    stats_lookup = Lookup(target_stats.filter(F.col(key).isNotNull()), key)
    bounds = F.col("least"), F.col("greatest")
    update_counts = (
        F.count_if(rule.overwrites(bound, rule.values())) for bound in bounds
    )
    counts = (
        stats_lookup.join(source, "inner")
        .groupBy(key, "target_rows")
        .agg(
            F.count("*").alias("source_rows"),
            F.greatest(*update_counts).alias("competing_updates"),
        )
    )
    fallback_keys = stats_lookup.rows.filter(
        (F.col("target_rows") > 2) & (bounds[0] != bounds[1])
    ).select(key)
    if not fallback_keys.isEmpty():
        key_lookup = Lookup(fallback_keys, key)
        exact_counts = _max_updates_per_key(
            key_lookup.join(target, "left_semi"),
            key_lookup.join(source, "left_semi"),
            rule,
        )
        counts = (
            counts.join(exact_counts, key, "left")
            .withColumn(
                "competing_updates", F.coalesce("most_updates", "competing_updates")
            )
            .drop("most_updates")
        )
    return counts.filter(F.col("competing_updates") >= 2)


def _max_updates_per_key(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return, per key, the maximum number of source rows that would overwrite one target row.

    Two rows match if they are equal in the attributes that are non-null in both. To avoid comparing
    every pair, each row is projected onto the shared attributes once per null pattern on the other
    side, and matching rows are counted with an equi-join. All other source rows would overwrite.
    """
    key = rule.key
    target_counts = _count_distinct_rows(target, rule)
    source_counts = _count_distinct_rows(source, rule)
    # However many rows a key has, n attributes allow no more than 2^n patterns.
    patterns = F.collect_set("pattern")
    source_patterns = source_counts.groupBy(key).agg(
        patterns.alias("source_patterns"), F.sum("copies").alias("source_rows")
    )
    target_patterns = target_counts.groupBy(key).agg(patterns.alias("target_patterns"))
    pattern_lookup = Lookup(target_patterns.join(source_patterns, key), key)
    match_counts = (
        _with_match_keys(
            pattern_lookup.join(source_counts, "inner"),
            rule,
            own="source",
            other="target",
        )
        .groupBy("meeting")
        .agg(F.sum("copies").alias("agreeing"))
    )
    return (
        Lookup(match_counts, "meeting")
        .join(
            _with_match_keys(
                pattern_lookup.join(target_counts, "inner"),
                rule,
                own="target",
                other="source",
            )
        )
        .groupBy(*rule.columns, "source_rows")
        .agg(F.coalesce(F.sum("agreeing"), F.lit(0)).alias("agreeing"))
        .groupBy(key)
        .agg(F.max(F.col("source_rows") - F.col("agreeing")).alias("most_updates"))
    )


def _count_distinct_rows(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Deduplicate rows, adding a `copies` count and a `pattern` bitmask of compared attributes."""
    bits = (
        F.when(F.col(name).isNotNull() | F.lit(rule.null_safe), 1 << bit).otherwise(0)
        for bit, name in enumerate(rule.attributes)
    )
    row_counts = df.groupBy(*rule.columns).agg(F.count("*").alias("copies"))
    return materialize(row_counts.withColumn("pattern", reduce(operator.add, bits)))


def _with_match_keys(df: DataFrame, rule: MergeRule, own: str, other: str) -> DataFrame:
    """Explode rows by the other side's patterns; matching rows share the join key `meeting`."""
    shared_mask = F.col("target_pattern").bitwiseAND(F.col("source_pattern"))
    shared_cols = (
        F.when(F.bit_get(shared_mask, F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(rule.attributes)
    )
    return (
        df.withColumnRenamed("pattern", f"{own}_pattern")
        .withColumn(f"{other}_pattern", F.explode(f"{other}_patterns"))
        .withColumn(
            "meeting",
            F.struct(rule.key, "target_pattern", "source_pattern", *shared_cols),
        )
        .drop("target_patterns", "source_patterns")
    )

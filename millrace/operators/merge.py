"""SCD Type 1 merges (upserts): overwrite changed rows, insert new ones, delete nothing.

The source is first reduced to one entry per key. The target is then left-joined to it, so a small
batch never shuffles the target, and a large one can be salted where the target has duplicate keys.
A full outer join would allow neither.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.conflicts import conflicts
from millrace.operators.joins import Lookup, distinct_keys
from millrace.operators.merge_rule import MergeRule
from millrace.scratch import materialize


class MergeConflictError(ValueError):
    """Raised when several source rows would overwrite one target row and no ordering is given."""

    def __init__(self, message: str, conflicts_df: DataFrame):
        super().__init__(message)
        self.conflicts = conflicts_df


def merge(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert `source` into `target`, setting `merge_action` to 'updated', 'inserted' or 'kept'.

    With `order_by`, only the latest source row per key is used. Without it, all rows of a new key
    are inserted, and a source with `conflicts` raises `MergeConflictError`. Source rows with a null
    key are always inserted.
    """
    if order_by is None:
        _raise_on_conflicts(target, source, rule)
        return _merge_unordered(target, source, rule)
    source_lookup = Lookup(get_latest_values(source, rule, order_by), rule.key)
    new_rows = source_lookup.absent_from(target).select(rule.key, "incoming.*")
    null_key_rows = source.filter(F.col(rule.key).isNull()).select(rule.columns)
    return _apply_upserts(
        source_lookup.join(target), new_rows.unionByName(null_key_rows), rule
    )


def merge_unambiguous(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Run an unordered `merge`, skipping source keys with `conflicts` instead of raising."""
    conflicting_keys = Lookup(
        conflicts(target, source, rule).select(rule.key), rule.key
    )
    valid_source = materialize(
        conflicting_keys.join(source.select(rule.columns), "left_anti")
    )
    return _merge_unordered(target, valid_source, rule)


def get_latest_values(
    source: DataFrame,
    rule: MergeRule,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest values as `incoming`, grouped by non-null key and the `within` columns."""
    return (
        source.filter(F.col(rule.key).isNotNull())
        .groupBy(rule.key, *within)
        .agg(F.max_by(rule.values(), F.struct(*order_by)).alias("incoming"))
    )


def _raise_on_conflicts(target: DataFrame, source: DataFrame, rule: MergeRule) -> None:
    conflicts_df = materialize(conflicts(target, source, rule))
    example = conflicts_df.first()
    if example is not None:
        raise MergeConflictError(
            f"{example.competing_updates} source rows would overwrite a row with "
            f"{rule.key} {example[rule.key]!r}; name the columns that order the source",
            conflicts_df,
        )


def _merge_unordered(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Merge a source in which at most one row would overwrite any target row."""
    source = source.select(rule.columns)
    target_keys = distinct_keys(target, rule.key)
    # If only one source row differs from a target row, it holds the minimum or maximum of the
    # differing attribute, so only those few rows per key need to be compared.
    compare_cols = [rule.values()] if rule.null_safe else rule.attributes
    extremes = [
        agg_fn(rule.values(), col)
        for col in compare_cols
        for agg_fn in (F.min_by, F.max_by)
    ]
    matched_by_key = target_keys.join(source, "left_semi").groupBy(rule.key)
    candidates = matched_by_key.agg(F.array(*extremes).alias("_candidates"))
    updates = F.filter(
        "_candidates", lambda values: rule.overwrites(rule.values(), values)
    )
    joined = (
        Lookup(candidates, rule.key)
        .join(target)
        .withColumn("incoming", F.get(updates, 0))
    )
    return _apply_upserts(joined, target_keys.join(source, "left_anti"), rule)


def _apply_upserts(joined: DataFrame, inserts: DataFrame, rule: MergeRule) -> DataFrame:
    """Overwrite the target rows whose `incoming` values differ, and append `inserts`."""
    is_updated = F.col("_updated")
    incoming = F.col("incoming")
    values = (
        F.when(is_updated, incoming[n]).otherwise(F.col(n)).alias(n)
        for n in rule.attributes
    )
    action = F.when(is_updated, "updated").otherwise("kept").alias("merge_action")
    return (
        joined.withColumn("_updated", rule.overwrites(rule.values(), incoming))
        .select(rule.key, *values, action)
        .unionByName(inserts.withColumn("merge_action", F.lit("inserted")))
    )

"""Select top, bottom and latest rows without sending a whole table or hot key to a single task."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.scratch import materialize

_QUANTILE_ACCURACY = 10_000


def top(
    rows: DataFrame, count: int, by: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the first `count` rows sorted by `by` descending, then `tiebreakers`, nulls last."""
    return rows.orderBy(
        by.desc_nulls_last(), *map(F.asc_nulls_last, tiebreakers)
    ).limit(count)


def bottom(
    rows: DataFrame, count: int, by: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the first `count` rows sorted by `by` ascending, then `tiebreakers`, nulls last."""
    return rows.orderBy(by.asc_nulls_last(), *map(F.asc_nulls_last, tiebreakers)).limit(
        count
    )


def filter_by_extreme(
    rows: DataFrame, agg_fn: Callable[[Column], Column], by: Column
) -> DataFrame:
    """Return all rows where `by` equals its global `agg_fn` (`F.min` or `F.max`), ignoring nulls."""
    return rows.filter(by == rows.select(agg_fn(by)).scalar())


def top_per_group(
    rows: DataFrame,
    group_col: str,
    count: int,
    by: Column,
    tiebreakers: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the `top` rows per `group_col`, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a task emits at most `count` rows per group.
    """
    window = Window.partitionBy(group_col).orderBy(
        by.desc_nulls_last(), *map(F.asc_nulls_last, tiebreakers)
    )
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= count
    )


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order_by`, treating null as earliest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_values = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias(
        "_newest"
    )
    return (
        rows.groupBy(*keys)
        .agg(latest_values)
        .select(*keys, "_newest.*")
        .select(rows.columns)
    )


def top_fraction(
    rows: DataFrame, share: Fraction, by: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return exactly the top `share` of rows with a non-null `by`, rounded up, ranked as in `top`.

    `limit` would send the whole result through one task. Instead, a quantile sketch with a known
    error bound filters out the rows that cannot qualify. The rest are sorted across the cluster,
    and the sizes of the sorted partitions determine the cutoff row.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    rows = rows.filter(F.col(by).isNotNull())
    quantile = max(0.0, 1 - float(share) - 10 / _QUANTILE_ACCURACY)
    row_count, lower_bound = rows.agg(
        F.count("*"), F.percentile_approx(by, quantile, _QUANTILE_ACCURACY)
    ).first()
    if row_count == 0:
        return rows
    # The input partition id is the last sort key, so large groups of identical rows can be split.
    ranked = materialize(
        rows.filter(F.col(by) >= lower_bound)
        .withColumn("_origin", F.spark_partition_id())
        .orderBy(F.desc(by), *map(F.asc_nulls_last, tiebreakers), "_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    last_position = _find_nth_position(ranked, ceil(row_count * share))
    return ranked.filter(F.col("_place") <= last_position).select(rows.columns)


def _find_nth_position(ranked: DataFrame, n: int) -> int:
    """Return the `n`th smallest `_place`, assuming values are consecutive within each `_range`."""
    partition_stats = (
        ranked.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    for _, first_position, row_count in sorted(partition_stats):
        if n <= row_count:
            return first_position + n - 1
        n -= row_count
    raise RuntimeError("the rows changed while they were being ranked")

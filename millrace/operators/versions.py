"""Build a numbered version history (SCD Type 2) for each key, even when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.scratch import materialize

ROWS_PER_SLICE = 100_000

# These limits bound the hot key list and the quantile sketch. Once they are reached, slices grow.
_MAX_HOT_KEYS = 100_000
_MAX_SLICES = 10_000


def build_version_history(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    load_col: str,
    position_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per run of equal `attributes` per key, in `load_col`, `position_col` order.

    `version_no` counts from 1 per key, `from_load` is the load of the run's first row and
    `to_load` that of the next run. Comparisons are null-safe. Rows with a null key are dropped.

    A regular key fits in one window partition. A key with more than `rows_per_slice` rows is split
    into slices at quantiles of `position_col`, which are numbered in parallel and then merged at
    their boundaries.
    """
    records = df.filter(F.col(key).isNotNull()).select(
        key,
        F.struct(*attributes).alias("values"),
        F.col(load_col).alias("from_load"),
        F.col(position_col).alias("position"),
    )
    threshold = F.greatest(
        F.lit(rows_per_slice), df.select(F.count("*")).scalar() / _MAX_HOT_KEYS
    )
    hot_keys = materialize(
        records.groupBy(key).count().filter(F.col("count") > threshold)
    )
    hot_row_count = hot_keys.agg(F.sum("count")).first()[0]
    if hot_row_count is None:
        versions = _runs(records, [key])
    else:
        num_slices = min(hot_row_count // rows_per_slice + 1, _MAX_SLICES)
        # Safe to broadcast: the threshold leaves fewer than _MAX_HOT_KEYS keys at any table size.
        regular_rows = records.join(F.broadcast(hot_keys), key, "left_anti")
        hot_rows = records.join(F.broadcast(hot_keys), key, "left_semi")
        versions = _runs(regular_rows, [key]).unionByName(
            _find_runs_by_slice(hot_rows, key, num_slices)
        )
    return versions.select(key, "version_no", "values.*", "from_load", "to_load")


def _runs(records: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("from_load", "position")
    is_run_start = ~F.col("values").eqNullSafe(F.lag("values").over(window))
    version_cols = {
        "version_no": F.row_number().over(window).cast("bigint"),
        "to_load": F.lead("from_load").over(window),
    }
    run_starts = records.withColumn("_starts", is_run_start).filter("_starts")
    return run_starts.withColumns(version_cols).drop("_starts", "position")


def _find_runs_by_slice(records: DataFrame, key: str, num_slices: int) -> DataFrame:
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.1 / num_slices,
        inputCol="position",
        outputCol="_bucket",
    )
    slice_cols = [key, "from_load", "_bucket"]
    runs = materialize(_runs(discretizer.fit(records).transform(records), slice_cols))
    slice_stats = runs.groupBy(*slice_cols).agg(
        F.count("*").alias("_runs"),
        F.min_by("values", "version_no").alias("_first"),
        F.max_by("values", "version_no").alias("_last"),
    )

    asc_window = Window.partitionBy(key).orderBy("from_load", "_bucket")
    desc_window = Window.partitionBy(key).orderBy(
        F.desc("from_load"), F.desc("_bucket")
    )
    later_slices = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(asc_window)).cast("int")
    )
    new_runs = F.col("_runs") - F.col("_continued")
    slice_offsets = slice_stats.withColumn("_continued", continues_run).select(
        *slice_cols,
        "_continued",
        (F.sum(new_runs).over(asc_window) - F.col("_runs")).alias("_offset"),
        F.min(F.when(new_runs > 0, F.col("from_load")))
        .over(later_slices)
        .alias("_next_load"),
    )
    return (
        runs.join(materialize(slice_offsets), slice_cols)
        .filter(F.col("version_no") > F.col("_continued"))
        .select(
            key,
            "values",
            "from_load",
            (F.col("_offset") + F.col("version_no")).alias("version_no"),
            F.coalesce("to_load", "_next_load").alias("to_load"),
        )
    )

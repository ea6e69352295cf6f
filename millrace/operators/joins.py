"""Skew-resistant joins for when one key, or null, accounts for a large share of either side."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.frequent import find_frequent_candidates
from millrace.scratch import materialize_with_cleanup
from millrace.session import get_shuffle_partitions

# Keys with at least this share of the rows are salted. Adaptive execution evens out the rest.
HOT_KEY_FRACTION = 0.005


class Lookup:
    """A materialized lookup table with one or a few `rows` per `key`.

    It may be broadcast if its measured size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled: the other table's hot keys and nulls are salted across all
    partitions, and the lookup rows of each hot key are replicated to match.
    """

    def __init__(self, df: DataFrame, key: str, may_broadcast: bool = True):
        self.key = key
        self.rows, self.folder = materialize_with_cleanup(df.sparkSession, lambda: df)
        threshold = _get_broadcast_threshold(df.sparkSession)
        self._may_broadcast = may_broadcast
        self._small = may_broadcast and self.folder.size_bytes() <= threshold

    def join(
        self,
        left: DataFrame,
        how: str = "left",
        on: str | None = None,
        match_null: bool = False,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join `left` to the lookup table on its column `on`, which defaults to the lookup key.

        The column must have the key's type. Null keys match only with `match_null`. Detecting hot
        keys scans that column; pass `keys_from` if another DataFrame is cheaper to scan for it.
        """
        on = on or self.key
        left_type = dict(left.dtypes)[on]
        key_type = dict(self.rows.dtypes)[self.key]
        if left_type != key_type:
            raise TypeError(
                f"{on} is {left_type}, but the key it is joined to is {key_type}"
            )
        left_key, right_key = F.col(on), F.col("_partner")
        condition = (
            left_key.eqNullSafe(right_key) if match_null else left_key == right_key
        )
        right = self.rows.withColumnRenamed(self.key, "_partner")
        if self._small:
            right = F.broadcast(right)
        else:
            # Hash the keys so that any type is supported and null needs no special handling.
            hashes = (keys_from or left).select(F.xxhash64(left_key).alias("hash"))
            hot_hashes = find_frequent_candidates(hashes, "hash", HOT_KEY_FRACTION)
            left, right = _salt_hot_keys(left, left_key, right, right_key, hot_hashes)
            condition &= F.col("_salt") == F.col("_copy")
        if not self._may_broadcast:
            right = right.hint("merge")
        return left.join(right, condition, how).drop("_partner", "_salt", "_copy")

    def absent_from(self, df: DataFrame) -> DataFrame:
        """Return the lookup rows whose key is not in `df`.

        If the lookup table is small, only its own keys are shuffled.
        """
        matched_keys = (
            df.select(self.key).distinct().join(self.rows, self.key, "left_semi")
        )
        return self.rows.join(matched_keys, self.key, "left_anti")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose `key` has no match in `right`. Null keys never match."""
    return distinct_keys(right, key).join(left, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose `key` has a match in `right`, without duplicating them."""
    return distinct_keys(right, key).join(left, "left_semi")


def distinct_keys(df: DataFrame, key: str) -> Lookup:
    """Build a lookup table of the distinct non-null values of `key`."""
    return Lookup(df.select(key).filter(F.col(key).isNotNull()).distinct(), key)


def _salt_hot_keys(
    left: DataFrame,
    left_key: Column,
    right: DataFrame,
    right_key: Column,
    hot_hashes: list[int],
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to `left` (0 unless the key is hot) and replicate `right` per salt in `_copy`."""
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_count(key: Column) -> Column:
        return F.when(F.xxhash64(key).isin(hot_hashes), num_partitions).otherwise(1)

    hashable_cols = [
        name for name, dtype in left.dtypes if not re.search("map<|variant", dtype)
    ]
    # Unlike a random salt, this one is deterministic across task retries.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hashable_cols), salt_count(left_key)
    )
    all_salts = F.explode(F.sequence(F.lit(0), salt_count(right_key) - 1))
    return left.withColumn("_salt", salt), right.withColumn("_copy", all_salts)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)

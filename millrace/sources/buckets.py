"""A table hash-bucketed by key, so that an update rewrites only the affected buckets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.table import Table

DEFAULT_NUM_BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """Stores `table` in `count` buckets by a hash of `keys`. Null is a valid key value.

    Choose `count` so that a bucket is quick to rewrite. It can be changed at any time: the next
    write rebuckets any rows stored in a different layout.
    """

    table: Table
    keys: tuple[str, ...]
    count: int = DEFAULT_NUM_BUCKETS

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the table parts that must be rewritten to update the keys in `df`."""
        affected = {name for (name,) in df.select(self._bucket()).distinct().collect()}
        all_buckets = {
            f"{bucket_id}-of-{self.count}" for bucket_id in range(self.count)
        }
        legacy_parts = self.table.parts().keys() - all_buckets
        return all_buckets | legacy_parts if affected and legacy_parts else affected

    def replace(self, parts: set[str], df: DataFrame, label: str) -> None:
        """Overwrite `parts` with the rows of `df` that hash to them. No-op if `parts` is empty."""
        if parts:
            self.table.replace_parts(parts, df, self._bucket(), label)

    def _bucket(self) -> Column:
        keys = (
            F.col(name).cast(self.table.schema[name].dataType) for name in self.keys
        )
        bucket_id = F.pmod(F.xxhash64(*keys), self.count)
        return F.concat(bucket_id.cast("string"), F.lit(f"-of-{self.count}"))

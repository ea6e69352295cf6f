"""Key matching and change detection for SCD Type 1 merges."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeRule:
    """Match rows on a non-null `key` and overwrite all `attributes` if any of them differs.

    By default an attribute is compared only if it is non-null on both sides, so a change to or from
    null alone does not trigger an update. With `null_safe`, null differs from every non-null value.
    """

    key: str
    attributes: tuple[str, ...]
    null_safe: bool = False

    @property
    def columns(self) -> list[str]:
        """The key and attribute column names."""
        return [self.key, *self.attributes]

    def values(self) -> Column:
        """Return the attribute columns as a struct."""
        return F.struct(*self.attributes)

    def overwrites(self, existing: Column, incoming: Column) -> Column:
        """Return whether `incoming` should overwrite `existing`; false if `incoming` is null."""
        if self.null_safe:
            return incoming.isNotNull() & ~existing.eqNullSafe(incoming)
        has_changed = reduce(
            operator.or_, (existing[name] != incoming[name] for name in self.attributes)
        )
        return F.coalesce(has_changed, F.lit(False))

"""Merge several loads sequentially without a separate join per load.

A load's effect on a row depends only on that row, so a key's entries from all loads are joined to
the target once and then applied in order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import Lookup
from millrace.operators.merge import get_latest_values
from millrace.operators.merge_rule import MergeRule
from millrace.scratch import materialize

_MERGE_METRICS = ("source", "inserted", "updated", "unchanged")


@dataclass(frozen=True)
class SequentialMerge:
    """Apply one `merge` per value of the source's `load` column, in ascending order.

    Each merge uses `rule` and `order_by`. The optional target column `stamp` records the load that
    last wrote each row. A pass over the target applies up to `loads_per_pass` loads, which bounds
    the size of each key's entry array.
    """

    rule: MergeRule
    load: str
    order_by: Sequence[str]
    stamp: str | None = None
    loads_per_pass: int = 1024

    def merge(
        self, target: DataFrame, source: DataFrame, flag: str | None = None
    ) -> DataFrame:
        """Return the target after all loads. The optional `flag` column marks upserted rows."""
        *_, last_pass = self._passes(target, source)
        return last_pass.select(
            *target.columns, *([F.col("_written").alias(flag)] if flag else [])
        )

    def audit(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Count the source, inserted, updated, unchanged and resulting target rows per load."""
        load_col = self.load
        outcome = (
            F.when(F.col(load_col) == F.col("_inserted_by"), "inserted")
            .when(F.array_contains("_updated_by", F.col(load_col)), "updated")
            .otherwise("unchanged")
        )
        outcome_dfs = [source.select(load_col, F.lit("source").alias("outcome"))] + [
            merged.withColumn(load_col, F.explode("_loads")).select(
                load_col, outcome.alias("outcome")
            )
            for merged in self._passes(target, source)
        ]
        counts = (
            F.count_if(F.col("outcome") == name).alias(f"{name}_rows")
            for name in _MERGE_METRICS
        )
        load_metrics = (
            reduce(DataFrame.unionByName, outcome_dfs).groupBy(load_col).agg(*counts)
        )
        cumulative_inserts = F.sum("inserted_rows").over(Window.orderBy(load_col))
        initial_count = target.select(F.count("*")).scalar()
        return load_metrics.withColumn(
            "dimension_rows", initial_count + cumulative_inserts
        )

    def _passes(self, target: DataFrame, source: DataFrame) -> Iterator[DataFrame]:
        """Yield each pass's result, with `_inserted_by`, `_updated_by` and all matched `_loads`."""
        load_col, pending = F.col(self.load), source
        target = target.withColumn("_written", F.lit(False))
        while (cutoff := self._first_load_beyond_pass(pending)) is not None:
            merged = materialize(
                self._apply(self._pair(target, pending.filter(load_col < cutoff)))
            )
            yield merged
            target = merged.select(target.columns)
            pending = source.filter(load_col >= cutoff)
        yield self._apply(self._pair(target, pending))

    def _first_load_beyond_pass(self, source: DataFrame) -> int | None:
        later_loads = (
            source.select(self.load)
            .distinct()
            .sort(self.load)
            .offset(self.loads_per_pass)
        )
        return next((load for (load,) in later_loads.take(1)), None)

    def _pair(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the target rows and the rows to insert, each with its key's sorted `_entries`."""
        key, entries = self.rule.key, F.col("_entries")
        entry = F.struct(F.col(self.load).alias("load"), "incoming")
        by_key = get_latest_values(
            source, self.rule, self.order_by, within=[self.load]
        ).groupBy(key)
        lookup = Lookup(
            by_key.agg(F.sort_array(F.collect_list(entry)).alias("_entries")), key
        )
        null_key_rows = (
            source.filter(F.col(key).isNull())
            .withColumn("incoming", self.rule.values())
            .select(key, F.array(entry).alias("_entries"))
        )
        first_values = (
            entries[0]["incoming"][name].alias(name) for name in self.rule.attributes
        )
        inserts = (
            lookup.absent_from(target)
            .unionByName(null_key_rows)
            .select(
                key, *first_values, entries, entries[0]["load"].alias("_inserted_by")
            )
        )
        return lookup.join(target).unionByName(inserts, allowMissingColumns=True)

    def _apply(self, df: DataFrame) -> DataFrame:
        """Apply each row's `_entries` in load order."""
        entries = F.col("_entries")
        final_state = F.col("_final")

        def apply_entry(state: Column, entry: Column) -> Column:
            updated_state = F.struct(
                entry["incoming"].alias("values"),
                F.array_append(state["updated_by"], entry["load"]).alias("updated_by"),
            )
            has_changed = self.rule.overwrites(state["values"], entry["incoming"])
            return F.when(has_changed, updated_state).otherwise(state)

        empty_loads = F.slice(entries["load"], 1, 0)
        initial_state = F.struct(
            self.rule.values().alias("values"), empty_loads.alias("updated_by")
        )
        output_cols = {
            "_loads": entries["load"],
            "_updated_by": final_state["updated_by"],
        }
        is_updated = F.coalesce(F.array_size(final_state["updated_by"]), F.lit(0)) > 0
        output_cols["_written"] = (
            F.col("_inserted_by").isNotNull() | F.col("_written") | is_updated
        )
        for name in self.rule.attributes:
            output_cols[name] = F.when(final_state.isNull(), F.col(name)).otherwise(
                final_state["values"][name]
            )
        if self.stamp is not None:
            last_update = F.array_max(final_state["updated_by"])
            output_cols[self.stamp] = F.coalesce(
                last_update, "_inserted_by", self.stamp
            )
        merged = df.withColumn(
            "_final", F.aggregate(entries, initial_state, apply_entry)
        ).withColumns(output_cols)
        return merged.drop("_entries", "_final")

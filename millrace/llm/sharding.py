"""Split a corpus into shards of nearly equal byte size using histogram sort.

The method is from Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each
pass computes exact row and byte counts between probe keys, over a projection of keys and sizes.
Probes are added wherever a shard boundary is outside the tolerance or a range is too large for one
task. The documents are then shuffled once, by range. The counts give each range's starting slot,
so no task has to hold a whole shard. Only Spark's built-in functions are used.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.literals import array_literal
from millrace.llm.corpus import stored_size, unwrap_rows, wrap_rows
from millrace.scratch import materialize, scratch_scope
from millrace.session import get_shuffle_partitions

PROBES_PER_RANGE = 64
RANGES_PER_TASK = 4
# Limits the size of the histogram, which is collected to the driver and sent to every task.
MAX_TASKS = 1 << 15

SortKey = tuple[int, int]


class KeyRange(NamedTuple):
    """Statistics for the rows between two probes. Each key is a (group, position) pair."""

    first: SortKey
    last: SortKey
    rows: int
    size: int
    largest: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: tuple[Column, Column] | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `size`, a zero-based `shard` and a contiguous zero-based `slot` within it to each row.

    Shards and slots are ordered by `key`, a pair of integers. It defaults to the text's hash and
    the id, which randomizes the corpus order but groups identical texts. `size` defaults to the
    text's byte length plus one, so a null or empty text has size 1.

    Each boundary deviates from its ideal offset by at most `tolerance` times the shard size, or by
    the largest document if that is greater. A group is split only when needed to meet this bound.
    Null keys sort first, and rows with equal keys, such as duplicates, get consecutive slots in one
    shard. With too few rows some shards are empty. Existing `size`, `shard` and `slot` columns are
    overwritten.
    """
    group, position = (
        F.coalesce(key_col.cast("bigint"), F.lit(-(1 << 63)))
        for key_col in key or (F.xxhash64("text"), F.col("doc_id"))
    )
    size = stored_size() if size is None else F.coalesce(size.cast("bigint"), F.lit(0))
    keyed_df = wrap_rows(docs, group=group, position=position, size=size)
    with scratch_scope():
        ranges, splitters = find_splitters(
            materialize(keyed_df.drop("row")), num_shards, tolerance
        )

    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_starts = [0, *(row_offsets[splitter] for splitter in splitters)]
    shard_ids = [bisect_right(splitters, index) for index in range(len(ranges))]
    first_slots = [
        offset - shard_starts[shard] for offset, shard in zip(row_offsets, shard_ids)
    ]

    index = F.col("range")
    row_number = F.row_number().over(
        Window.partitionBy(index).orderBy("group", "position", "size")
    )
    return unwrap_rows(
        keyed_df.withColumn(
            "range",
            _count_probes_at_or_below([key_range.first for key_range in ranges[1:]]),
        ),
        size=F.col("size"),
        shard=array_literal(shard_ids)[index].cast("int"),
        slot=array_literal(first_slots)[index] + row_number - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to `path` as Parquet, partitioned by shard.

    There is no further shuffle: each shard is written as several files, each sorted by slot.
    Empty shards get no partition directory. Fails if `path` already exists.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[KeyRange], list[int]]:
    """Return the final histogram and the starting range index of each shard after the first."""
    ranges = _build_histogram(keys, [])
    if not ranges:
        return [], []
    total_bytes = ranges[0].size
    num_tasks = min(
        max(get_shuffle_partitions(keys.sparkSession), num_shards), MAX_TASKS
    )
    max_range_bytes = max(1, total_bytes // (num_tasks * RANGES_PER_TASK))
    max_error = tolerance * total_bytes / num_shards
    max_group_error = max(max_error, ranges[0].largest)

    while True:
        byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        all_edges = list(range(len(byte_offsets)))
        group_edges = [edge for edge in all_edges if not _splits_group(ranges, edge)]
        to_refine = {
            index
            for index, key_range in enumerate(ranges)
            if key_range.size > max_range_bytes
        }
        splitters = []
        for target in (
            total_bytes * shard / num_shards for shard in range(1, num_shards)
        ):
            range_index = min(bisect_right(byte_offsets, target), len(ranges)) - 1
            is_single_group = (
                ranges[range_index].first[0] == ranges[range_index].last[0]
            )
            splitter = _nearest_edge(group_edges, byte_offsets, target)
            if abs(byte_offsets[splitter] - target) > (
                max_group_error if is_single_group else max_error
            ):
                splitter = _nearest_edge(all_edges, byte_offsets, target)
                if abs(byte_offsets[splitter] - target) > max_error:
                    to_refine.add(range_index)
            splitters.append(splitter)

        probes = {
            probe
            for index in to_refine
            for probe in _generate_probes(ranges[index], max_range_bytes)
        }
        if not probes:
            return ranges, sorted(splitters)
        ranges = _build_histogram(
            keys, sorted(probes | {key_range.first for key_range in ranges[1:]})
        )


def _build_histogram(keys: DataFrame, probes: list[SortKey]) -> list[KeyRange]:
    """Compute exact statistics for each non-empty range between the sorted `probes`."""
    stats_df = keys.groupBy(_count_probes_at_or_below(probes).alias("range")).agg(
        F.struct(F.min("group"), F.min("position")),
        F.struct(F.max("group"), F.max("position")),
        F.count("*"),
        F.sum("size"),
        F.max("size"),
    )
    return [
        KeyRange(tuple(first), tuple(last), *stats)
        for _, first, last, *stats in sorted(stats_df.collect())
    ]


def _generate_probes(key_range: KeyRange, max_range_bytes: int) -> list[SortKey]:
    """Return evenly spaced keys that subdivide a range, or none if all its rows share one key."""
    num_probes = max(PROBES_PER_RANGE, 2 * key_range.size // max_range_bytes)

    def subdivide(low: int, high: int) -> list[int]:
        return [
            high - (high - low) * step // num_probes
            for step in range(num_probes)
            if low < high
        ]

    (first_group, first_position), (last_group, last_position) = (
        key_range.first,
        key_range.last,
    )
    if first_group < last_group:
        return [(group, first_position) for group in subdivide(first_group, last_group)]
    return [
        (first_group, position) for position in subdivide(first_position, last_position)
    ]


def _count_probes_at_or_below(probes: list[SortKey]) -> Column:
    """Count the sorted `probes` at or below each row's key, using binary search."""
    groups, positions = (
        array_literal([probe[part] for probe in probes]) for part in (0, 1)
    )

    def advance(count: Column, step: Column) -> Column:
        group = F.get(groups, count + step - 1)
        position = F.get(positions, count + step - 1)
        at_or_below_in_group = (group == F.col("group")) & (
            position <= F.col("position")
        )
        return F.when(
            (group < F.col("group")) | at_or_below_in_group, count + step
        ).otherwise(count)

    steps = [1 << power for power in reversed(range(len(probes).bit_length()))]
    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)


def _splits_group(ranges: list[KeyRange], edge: int) -> bool:
    return 0 < edge < len(ranges) and ranges[edge - 1].last[0] == ranges[edge].first[0]


def _nearest_edge(edges: list[int], byte_offsets: list[int], target: float) -> int:
    index = bisect_left(edges, target, key=byte_offsets.__getitem__)
    return min(
        edges[max(index - 1, 0) : index + 1],
        key=lambda edge: abs(byte_offsets[edge] - target),
    )

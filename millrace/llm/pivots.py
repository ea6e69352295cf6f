"""Link 64-bit fingerprints within a small Hamming distance using pivot-based filtering.

A fingerprint's row in the pivot table holds its Hamming distance to each pivot (a reference
fingerprint). By the triangle inequality, the largest difference between two rows is a lower bound
on the distance between their fingerprints. That bound prunes nearly all pairs, and the remaining
candidates are verified with the exact distance.

The table also determines how fingerprints are partitioned. The first pivot is zero, and each of the
next 32 sets its own two bits. An offset, the distance to one of these minus the distance to the
first, therefore depends only on those two bits, so fingerprints within distance r differ in at most
r offsets. With the offsets split into r + s bands, they match in at least s whole bands, and so
share a bucket (`cell`) for some combination of s bands. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import mix64
from millrace.operators.joins import Lookup
from millrace.scratch import materialize
from millrace.session import get_shuffle_partitions

NUM_OFFSETS = 32
PIVOTS = np.concatenate(
    [
        np.array([0, *(0b11 << 2 * i for i in range(NUM_OFFSETS))], np.uint64),
        np.random.default_rng(0).integers(1 << 64, size=31, dtype=np.uint64),
    ]
)
ROWS_PER_GROUP = 100_000


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each of the `PIVOTS`."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shared_bands: int = 3,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges that transitively link all pairs within `max_distance`.

    The input is a single column of distinct fingerprints. Each task reduces its edges to a spanning
    forest, so a dense cluster produces about one row per member. Increasing `shared_bands` creates
    more, smaller buckets: raise it to 5 or 6 for billions of fingerprints. A bucket with more than
    `slice_rows` members is split into slices, and each slice pair (a tile) is searched separately.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in _iter_band_hashes(
                compute_pivot_distances(batch[0].to_numpy()), max_distance, shared_bands
            ):
                yield pa.record_batch([buckets, batch[0]], ["cell", "fingerprint"])

    def find_group_edges(group: pa.Table) -> pa.Table:
        return _link_within_tiles(
            group["tile"].to_numpy(), group["fingerprint"].to_numpy(), max_distance
        )

    bucketed = materialize(
        fingerprints.mapInArrow(assign_buckets, "cell bigint, fingerprint bigint")
    )
    bucket_sizes = bucketed.groupBy("cell").agg(F.count("*").alias("members"))
    shared_buckets = Lookup(
        bucket_sizes.filter("members > 1").withColumn(
            "slices", F.ceil(F.col("members") / slice_rows)
        ),
        "cell",
    )
    own_slice = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slice = F.col("other_slice")
    tile = F.xxhash64(
        "cell", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
    )
    tiled = (
        shared_buckets.join(bucketed, "inner")
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(tile.alias("tile"), "fingerprint")
    )
    num_tiled_rows = (
        shared_buckets.rows.agg(F.sum(F.col("members") * F.col("slices"))).first()[0]
        or 0
    )
    num_groups = max(
        get_shuffle_partitions(bucketed.sparkSession),
        ceil(num_tiled_rows / ROWS_PER_GROUP),
    )
    return (
        tiled.withColumn("group", F.pmod("tile", num_groups))
        .groupBy("group")
        .applyInArrow(find_group_edges, "fingerprint bigint, other bigint")
        .distinct()
    )


def _iter_band_hashes(
    distances: np.ndarray, max_distance: int, shared_bands: int
) -> Iterator[np.ndarray]:
    """Yield a hash of every row's offsets for each combination of `shared_bands` bands."""
    num_bands = max_distance + shared_bands
    digits = ((distances[:, 1 : NUM_OFFSETS + 1] - distances[:, :1]) // 2 + 2).astype(
        np.uint64
    )
    shifted = digits << np.arange(0, 2 * NUM_OFFSETS, 2, dtype=np.uint64)
    band_codes = [shifted[:, band::num_bands].sum(axis=1) for band in range(num_bands)]
    for selected_codes in combinations(band_codes, shared_bands):
        yield mix64(sum(selected_codes)).view(np.int64)


def _link_within_tiles(
    tiles: np.ndarray, members: np.ndarray, max_distance: int
) -> pa.Table:
    """Find edges in all tiles at once: sort by first-pivot distance and compare at growing gaps."""
    fingerprints, nodes = np.unique(members, return_inverse=True)
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort([distances[nodes, 0], tiles])
    tiles, nodes = tiles[order], nodes[order]
    sort_keys = distances[nodes, 0]

    union_find = _UnionFind(len(fingerprints))
    left, gap = np.arange(len(nodes)), 0
    while len(left):
        gap += 1
        left = left[left + gap < len(nodes)]
        right = left + gap
        left = left[
            (tiles[left] == tiles[right])
            & (sort_keys[right] - sort_keys[left] <= max_distance)
        ]
        pairs = np.stack([nodes[left], nodes[left + gap]])
        lower_bounds = np.abs(distances[pairs[0]] - distances[pairs[1]]).max(axis=1)
        candidates = pairs[:, lower_bounds <= max_distance]
        left_bits, right_bits = fingerprints[candidates].view(np.uint64)
        union_find.unite(
            candidates[:, np.bitwise_count(left_bits ^ right_bits) <= max_distance]
        )

    roots = fingerprints[union_find.roots(np.arange(len(fingerprints)))]
    is_non_root = roots != fingerprints
    return pa.table(
        {"fingerprint": fingerprints[is_non_root], "other": roots[is_non_root]}
    )


class _UnionFind:
    """Vectorized union-find over arrays of nodes."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's tree."""
        parents = self._parents
        while (parents[nodes] != nodes).any():
            parents[nodes] = parents[parents[nodes]]
            nodes = parents[nodes]
        return nodes

    def unite(self, pairs: np.ndarray) -> None:
        """Merge the trees of the two nodes in each column of `pairs`."""
        while pairs.size:
            pairs = self.roots(pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            self._parents[pairs.max(axis=0)] = pairs.min(axis=0)

"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The method is from Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004).
Dimensions are assigned round-robin to m groups, so a query has m lists of partial scores, and a
candidate's score is the sum of its partial scores.

1. Select the top candidates from each list. Their k-th best total score is the cutoff, a lower
   bound on the true k-th score.
2. Send the cutoff to all lists. Any candidate that reaches it has a partial score of at least
   cutoff / m, so only those entries are collected.
3. Look up the missing partial scores of candidates whose upper bound still reaches the cutoff.

Queries and candidates are partitioned into blocks. Each task processes a tile (one query block and
one candidate block) and emits at most k rows per query, regardless of ties.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millrace.scratch import materialize

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
QUERIES_PER_BATCH = 64


class _ScoreLists(NamedTuple):
    """Partial scores, indexed as `[list, query, candidate]`, and cutoffs for a batch of queries."""

    partials: np.ndarray
    cutoffs: np.ndarray


# Query indices, candidate indices and scores of selected pairs within a `_ScoreLists`.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(`scale` * x). Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(scale * value))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_lists: int = 2,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both tables need a `vec_id` and an integer array `vector`; other columns are ignored. A query
    never matches its own ID, and ties go to the smaller ID. Rows with a null ID, vector or
    component are dropped. Duplicate IDs keep their greatest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. An empty input gives an empty result.

    `num_lists` and `block_rows` affect only performance: more lists lower the per-list threshold.
    """
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    num_blocks = [max(1, ceil(df.count() / block_rows)) for df in (queries, candidates)]

    def find_top_k(
        query_df: DataFrame, phase: Callable[[_ScoreLists], _Entries]
    ) -> DataFrame:
        def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _search_tile(query_block, candidate_block, phase, k, num_lists)

        tiles = _group_by_tile(query_df, num_blocks, 0).cogroup(
            _group_by_tile(candidates, num_blocks, 1)
        )
        matches = tiles.applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    initial_top_k = find_top_k(
        queries.withColumn("cutoff", F.lit(LOWEST)),
        lambda tile: _select_initial_candidates(tile, k),
    )
    cutoffs = initial_top_k.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left")
    with_cutoffs = with_cutoffs.withColumn(
        "cutoff", F.coalesce("cutoff", F.lit(LOWEST))
    )
    return find_top_k(
        with_cutoffs,
        lambda tile: _compute_exact_scores(tile, *_select_threshold_candidates(tile)),
    )


def _select_initial_candidates(tile: _ScoreLists, k: int) -> _Entries:
    """Phase 1: score the top `k` candidates of each list, plus one to allow for a self-match."""
    top_n = min(k + 1, tile.partials.shape[2])
    is_selected = np.zeros(tile.partials.shape[1:], bool)
    for partials in tile.partials:
        np.put_along_axis(
            is_selected, np.argpartition(partials, -top_n)[:, -top_n:], True, axis=1
        )
    return _compute_exact_scores(tile, *np.nonzero(is_selected))


def _select_threshold_candidates(tile: _ScoreLists) -> tuple[np.ndarray, np.ndarray]:
    """Phase 2: select pairs that meet the threshold in any list and can still reach the cutoff."""
    quotient, remainder = np.divmod(tile.cutoffs, len(tile.partials))
    thresholds = quotient + (remainder > 0)
    meets_threshold = (tile.partials >= thresholds[:, None]) | (tile.cutoffs == LOWEST)[
        :, None
    ]
    query_idx, candidate_idx = np.nonzero(meets_threshold.any(axis=0))
    pairs = np.s_[:, query_idx, candidate_idx]
    upper_bounds = np.where(
        meets_threshold[pairs], tile.partials[pairs], thresholds[query_idx] - 1
    )
    can_reach_cutoff = _sum_partial_scores(upper_bounds) >= tile.cutoffs[query_idx]
    return query_idx[can_reach_cutoff], candidate_idx[can_reach_cutoff]


def _compute_exact_scores(
    tile: _ScoreLists, query_idx: np.ndarray, candidate_idx: np.ndarray
) -> _Entries:
    """Phase 3: compute exact scores for the given pairs and keep those that reach the cutoff."""
    scores = _sum_partial_scores(tile.partials[:, query_idx, candidate_idx])
    meets_cutoff = scores >= tile.cutoffs[query_idx]
    return query_idx[meets_cutoff], candidate_idx[meets_cutoff], scores[meets_cutoff]


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    phase: Callable[[_ScoreLists], _Entries],
    k: int,
    num_lists: int,
) -> pa.Table:
    """Return each query's top `k` entries among those that `phase` selects from the tile."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    for offset, tile in _iter_score_lists(queries, candidates, num_lists):
        query_idx, candidate_idx, scores = phase(tile)
        entries = np.stack(
            [query_ids[offset + query_idx], vec_ids[candidate_idx], scores]
        )
        entries = entries[:, entries[0] != entries[1]]
        entries = entries[:, np.lexsort([entries[1], ~entries[2], entries[0]])]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        results.append(entries[:, ranks < k])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _iter_score_lists(
    queries: pa.Table, candidates: pa.Table, num_lists: int
) -> Iterator[tuple[int, _ScoreLists]]:
    """Yield the row offset and partial score lists for each batch of queries in the tile."""
    if not len(queries) or not len(candidates):
        return
    query_vectors, candidate_vectors = _to_matrix(queries), _to_matrix(candidates)
    num_dims = min(query_vectors.shape[1], candidate_vectors.shape[1])
    max_abs = [
        np.abs(matrix.astype(float)).max(initial=0)
        for matrix in (query_vectors, candidate_vectors)
    ]
    # Doubles are fastest to multiply and represent integers exactly up to 2^53.
    input_dtype, score_dtype = (
        (float, np.int64) if num_dims * np.prod(max_abs) < 2**52 else (object, object)
    )
    query_vectors, candidate_vectors = (
        [
            matrix[:, start:num_dims:num_lists].astype(input_dtype)
            for start in range(num_lists)
        ]
        for matrix in (query_vectors, candidate_vectors)
    )
    cutoffs = queries["cutoff"].to_numpy()
    for offset in range(0, len(queries), QUERIES_PER_BATCH):
        batch = slice(offset, offset + QUERIES_PER_BATCH)
        partials = [
            left[batch] @ right.T
            for left, right in zip(query_vectors, candidate_vectors)
        ]
        yield offset, _ScoreLists(np.array(partials, score_dtype), cutoffs[batch])


def _sum_partial_scores(partials: np.ndarray) -> np.ndarray:
    return np.clip(partials.sum(axis=0), LOWEST, HIGHEST).astype(np.int64)


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    return materialize(
        valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
            F.max("vector").cast("array<bigint>").alias("vector")
        )
    )


def _group_by_tile(df: DataFrame, num_blocks: list[int], side: int) -> GroupedData:
    """Hash one side into blocks, replicate them per block of the other side, and group by tile."""
    keys = ["query_block", "candidate_block"]
    block_id = F.pmod(F.xxhash64("vec_id"), num_blocks[side]).cast("int")
    other_block_id = F.explode(F.sequence(F.lit(0), F.lit(num_blocks[1 - side] - 1)))
    return (
        df.withColumn(keys[side], block_id)
        .withColumn(keys[1 - side], other_block_id)
        .groupBy(keys)
    )

"""Globally sort the records of all blocks and return each record's result to its source block.

This is a sample sort with a request/response shuffle. Each block sorts and deduplicates its records
before range partitioning them, so even a hot key that makes up a third of the corpus is sent only
once per block. Each range sorts the records it receives and returns the results in request order.

Each block belongs to a `family`, and each family is sorted independently with its own key ranges.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.substrings import parcels
from millrace.llm.substrings.parcels import Arrays, concatenate, pack, take, unpack
from millrace.operators.joins import Lookup

SAMPLES_PER_RANGE = 32
# This field is excluded from the sort key; each record gets its minimum over all equal records.
MIN_FIELD = "least"


@dataclass(frozen=True)
class SortStep:
    """One sort pass: the records to sort and the block arrays to retain.

    `records` extracts a block's records, or a random sample of the given fraction, and `rank`
    computes dense ranks for any records. The output block has the arrays that `keeps` accepts plus
    a new array named by `into`. For each record, it holds an order-preserving ID or, if `MIN_FIELD`
    is present, the minimum of that field over all equal records.
    """

    records: Callable[[Arrays, float], Arrays]
    rank: Callable[[Arrays], np.ndarray]
    keeps: Callable[[str], bool]
    into: str


def sample_sort(
    blocks: DataFrame, step: SortStep, max_records: int, ranges: int
) -> DataFrame:
    """Apply `step` to all blocks, using `ranges` key ranges per family.

    `max_records` is an approximate upper bound on the records per family. Blocks are parcels with
    unique addresses starting at 0 and their family as the sender.
    """
    splitters = _compute_splitters(
        blocks, step, SAMPLES_PER_RANGE * ranges / max_records, ranges
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (block_id, _, block), (*_, bounds) in zip(
                unpack(batch), unpack(batch, "splitters")
            ):
                yield pack(
                    block_id, _build_rank_requests(step, block_id, block, bounds)
                )

    def process_requests(requests: pa.Table) -> pa.Table:
        if requests["address"][0].as_py() < 0:
            return requests.rename_columns({"address": "sender", "sender": "address"})
        return pa.table(_build_rank_responses(step, requests))

    def merge_responses(responses: pa.Table) -> pa.Table:
        (block_id, _, block), *range_responses = unpack(responses.sort_by("sender"))
        values = np.concatenate([arrays["answer"] for *_, arrays in range_responses])
        block[step.into] = values.take(block[step.into])
        return pa.table(pack(block["family"][0], [(block_id, block)]))

    return (
        splitters.join(blocks)
        .mapInArrow(emit_requests, parcels.PARCEL_SCHEMA)
        .groupBy("address")
        .applyInArrow(process_requests, parcels.PARCEL_SCHEMA)
        .groupBy("address")
        .applyInArrow(merge_responses, parcels.PARCEL_SCHEMA)
    )


def sort_locally(block: Arrays, step: SortStep) -> Arrays:
    """Apply `step` without a shuffle to a block that is the only one in its family."""
    records = step.records(block, 1)
    ranks = step.rank(records)
    if MIN_FIELD in records:
        values = min_by_rank(records[MIN_FIELD], ranks).take(ranks)
    else:
        values = ranks.astype(np.uint32)
    return {name: array for name, array in block.items() if step.keeps(name)} | {
        step.into: values
    }


def _compute_splitters(
    blocks: DataFrame, step: SortStep, fraction: float, ranges: int
) -> Lookup:
    """Sample boundary records that split each family into at most `ranges` balanced key ranges."""

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, family, block in unpack(batch):
                yield pack(block_id, [(family, step.records(block, fraction))])

    def select_splitters(samples: pa.Table) -> pa.Table:
        (family, *_), _, parts = zip(*unpack(samples))
        sample = concatenate(list(parts))
        order = np.unique(step.rank(sample), return_index=True)[1]
        stride = len(order) // ranges + 1
        return pa.table(pack(family, [(family, take(sample, order[stride::stride]))]))

    samples_by_family = blocks.mapInArrow(
        sample_records, parcels.PARCEL_SCHEMA
    ).groupBy("address")
    splitters_df = samples_by_family.applyInArrow(
        select_splitters, parcels.PARCEL_SCHEMA
    )
    return Lookup(splitters_df.selectExpr("sender", "arrays AS splitters"), "sender")


def _build_rank_requests(
    step: SortStep, block_id: int, block: Arrays, splitters: Arrays
) -> Iterator[tuple[int, Arrays]]:
    """Yield the block's distinct records by key range, then a passthrough parcel of its state.

    The passthrough parcel has a negative address and maps each record to its response index.
    """
    records = concatenate([step.records(block, 1), splitters])
    ranks, bounds = np.split(step.rank(records), [_count(records) - _count(splitters)])

    index_by_rank = np.full(_count(records), -1, np.int32)
    index_by_rank[ranks] = np.arange(len(ranks), dtype=np.int32)
    unique_ranks = np.flatnonzero(index_by_rank >= 0)
    requests = take(records, index_by_rank[unique_ranks])
    if MIN_FIELD in records:
        requests[MIN_FIELD] = min_by_rank(records[MIN_FIELD][: len(ranks)], ranks).take(
            unique_ranks
        )
    addresses = (block["family"] << 32) + np.searchsorted(bounds, unique_ranks, "right")
    yield from parcels.split_by_address(addresses, requests)

    response_indices = np.cumsum(index_by_rank >= 0, dtype=np.int32) - 1
    passthrough = {name: array for name, array in block.items() if step.keeps(name)}
    yield -1 - block_id, {**passthrough, step.into: response_indices.take(ranks)}


def _build_rank_responses(step: SortStep, requests: pa.Table) -> pa.RecordBatch:
    """Build one range's response to each block. IDs pack the range number above the local rank."""
    (address, *_), senders, parts = zip(*unpack(requests))
    ends = np.cumsum(list(map(_count, parts)))
    records = concatenate(list(parts))
    del parts
    ranks = step.rank(records)
    if MIN_FIELD in records:
        values = min_by_rank(records[MIN_FIELD], ranks).take(ranks)
    else:
        values = ranks.astype(np.uint64) | np.uint64(address % (1 << 32) << 32)
    responses = ({"answer": part} for part in np.split(values, ends[:-1]))
    return pack(address, zip(senders, responses))


def _count(records: Arrays) -> int:
    return len(next(iter(records.values())))


def min_by_rank(values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum value for each rank, indexed by zero-based rank."""
    minima = np.full(ranks.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, ranks, values)
    return minima

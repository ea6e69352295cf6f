"""Partition text windows into families (hash buckets) so that identical windows are co-located.

A window's family is determined by its minimizer. Adjacent windows usually share a minimizer, so
they are shuffled together as one short segment (Li et al., "Memory Efficient Minimum Substring
Partitioning", 2013).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.substrings.parcels import (
    to_byte_strings,
    changes,
    concatenate,
    concat_ranges,
)
from millrace.llm.substrings.screening import estimate_run_count, iter_minimizer_runs
from millrace.llm.words import iter_text_batches

_FAMILY_SEGMENT_SCHEMA = (
    "family bigint, start bigint, size int, bytes binary, doc_id bigint, tag bigint"
)
_BYTES_PER_BATCH = 1 << 17


def partition_by_family(
    segments: DataFrame, window_bytes: int, num_families: int
) -> DataFrame:
    """Split segments into overlapping subsegments by `family`. Each window is in exactly one."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_batches(batch["bytes"], _BYTES_PER_BATCH):
                yield _split_segments(
                    batch.slice(offset, len(texts)), texts, window_bytes, num_families
                )

    return segments.mapInArrow(split_batches, _FAMILY_SEGMENT_SCHEMA)


def estimate_partitioned_bytes(text_bytes: int, window_bytes: int) -> int:
    """Estimate the output size of `partition_by_family` in bytes, including overlaps."""
    return text_bytes + (window_bytes - 1) * estimate_run_count(
        text_bytes, window_bytes, _words_per_piece(window_bytes)
    )


def _words_per_piece(window_bytes: int) -> int:
    """Return the minimizer length in 8-byte words, about a third of a window.

    Longer minimizers increase overlap, while shorter ones increase skew between families.
    """
    return max(window_bytes // 24, 1)


def _split_segments(
    batch: pa.RecordBatch, texts: list[bytes], window_bytes: int, num_families: int
) -> pa.RecordBatch:
    runs = concatenate(
        list(iter_minimizer_runs(texts, window_bytes, _words_per_piece(window_bytes)))
    )
    family_ids = (runs["hash"] % num_families).view(np.int64)
    boundaries = np.flatnonzero(changes(family_ids) | changes(runs["owner"]))
    row_indices = runs["owner"][boundaries]
    starts = runs["start"][boundaries]
    sizes = np.add.reduceat(runs["count"], boundaries, dtype=np.int32) + (
        window_bytes - 1
    )
    byte_offsets = np.cumsum([0, *map(len, texts)])[row_indices] + starts
    contents = np.frombuffer(b"".join(texts), np.uint8).take(
        concat_ranges(byte_offsets, sizes)
    )
    columns = {
        "family": family_ids[boundaries],
        "start": batch["start"].to_numpy()[row_indices] + starts,
        "size": sizes,
        "bytes": to_byte_strings(contents, sizes),
    }
    return pa.record_batch(
        columns | {name: batch[name].take(row_indices) for name in ("doc_id", "tag")}
    )

"""Filter out text spans that cannot contain a duplicate substring, to avoid sorting them.

The minimizer of a window is the minimum hash of its fixed-length shingles (Schleimer et al.,
"Winnowing", 2003). Equal windows have equal minimizers, so a window whose minimizer occurs in no
other document must be unique. Adjacent windows usually share a minimizer, which makes this cheap.
Screening only produces candidates; the suffix array confirms which are duplicates.

Each task groups runs of windows into bounded batches (loads) and shuffles them into buckets by
minimizer hash. Each bucket returns the shared runs to their loads. The payload per (load, bucket)
pair shrinks as the corpus grows, so it is packed into one plain row, and all rows of a load or
bucket are serialized and deserialized in bulk.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from millrace.llm.substrings.parcels import (
    Arrays,
    to_byte_strings,
    changes,
    concatenate,
    from_byte_strings,
    take,
)
from millrace.llm.substrings.radix import sort_records
from millrace.llm.words import mix64, iter_text_batches
from millrace.scratch import materialize

SEGMENT_SCHEMA = "start bigint, bytes binary, doc_id bigint, tag bigint"
_SPAN_SCHEMA = "struct<start: bigint, end: bigint>"
_BUNDLE_SCHEMA = "bucket bigint, load bigint, runs binary, texts binary"
# `place` is a window's index within a load. For a text, it locates the text's first window in the
# load, and `start` is that window's offset within the text.
_RUN_DTYPE = np.dtype([("hash", "<u4"), ("place", "<u4"), ("count", "<u2")])
_TEXT_DTYPE = np.dtype([("tag", "<i8"), ("place", "<i8"), ("start", "<i8")])
_WINDOWS_PER_LOAD = 1 << 31

# Bytes hashed per chunk, and the approximate number of minimizers a task holds in memory.
CHUNK = 1 << 15
MINIMIZERS_PER_BUCKET = 1 << 19
FREQUENT_HASH_THRESHOLD = 32
# Longer spans are split into overlapping segments so that no document is too long for a block.
WINDOWS_PER_SEGMENT = 1 << 16


def find_candidate_segments(
    texts: DataFrame, text_bytes: int, window: int
) -> DataFrame:
    """Return segments covering every window of `window` bytes that occurs in multiple documents.

    `texts` has `bytes`, their hash as `tag`, and a `doc_id` that is passed through. It must be
    materialized so that a retried task produces the same loads.
    """
    estimated_runs = estimate_run_count(text_bytes, window, _words_per_piece(window))
    buckets = ceil(estimated_runs / MINIMIZERS_PER_BUCKET)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_load = TaskContext.get().partitionId() << 32
        for load, runs in enumerate(_loads(batches, window), first_load):
            yield from _partition_runs_by_hash(load, runs, buckets)

    def match_runs(bucket: pa.Table) -> pa.Table:
        return (
            bucket
            if bucket["bucket"][0].as_py() < 0
            else pa.table(_find_shared_runs(bucket))
        )

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                yield from _extract_segments(batch.slice(offset, 256), window)

    candidate_spans = materialize(
        texts.select("tag", "bytes")
        .mapInArrow(partition_runs, _BUNDLE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(match_runs, _BUNDLE_SCHEMA)
        .groupBy("load")
        .applyInArrow(
            _merge_adjacent_runs, f"tag bigint, stretches array<{_SPAN_SCHEMA}>"
        )
    )
    return texts.join(candidate_spans, "tag").mapInArrow(emit_segments, SEGMENT_SCHEMA)


def compute_minimizers(text: bytes, window: int, words: int) -> np.ndarray:
    """Return the minimizer of each window, using shingles of `words` 8-byte words."""
    sliding_words = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    word_hashes = mix64(sliding_words)
    hashes = word_hashes[8 * (words - 1) :].copy()
    for word_idx in range(words - 1):
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += word_hashes[8 * word_idx :][: len(hashes)]
    covered, num_shingles = 1, window - 8 * words + 1
    while covered < num_shingles:
        step = min(covered, num_shingles - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def iter_minimizer_runs(
    texts: list[bytes], window: int, words: int
) -> Iterator[Arrays]:
    """Yield runs of consecutive windows with the same minimizer, in order and without gaps.

    Each run has the minimizer `hash`, the text index `owner`, a `start` offset within that text
    and a window `count`.
    """
    buffer = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    for offset in range(0, len(buffer) - window + 1, CHUNK):
        hashes = compute_minimizers(
            buffer[offset : offset + CHUNK + window - 1], window, words
        )
        is_start = changes(hashes)
        is_start[
            bounds[(bounds >= offset) & (bounds < offset + len(hashes))] - offset
        ] = True
        starts = np.flatnonzero(is_start) + offset
        text_indices = np.searchsorted(bounds, starts, side="right") - 1
        counts = np.diff(starts, append=offset + len(hashes))
        counts = np.minimum(counts, bounds[text_indices + 1] - window + 1 - starts)
        runs = {
            "hash": mix64(hashes[starts - offset]),
            "owner": text_indices,
            "start": (starts - bounds[text_indices]).astype(np.int32),
            "count": counts.astype(np.uint16),
        }
        yield take(runs, np.flatnonzero(counts > 0))


def estimate_run_count(text_bytes: int, window: int, words: int) -> int:
    """Estimate how many runs `iter_minimizer_runs` produces for `text_bytes` bytes of text."""
    return 2 * text_bytes // (window - 8 * words + 2) + 1


def _words_per_piece(window: int) -> int:
    return max(window // 12, 1)


def _loads(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Arrays]:
    """Yield the minimizer runs of all texts in bounded loads, with the text's tag as `owner`."""
    buffer, run_count, window_count = [], 0, 0
    for batch in batches:
        tags = batch["tag"].to_numpy()
        for first_row, texts in iter_text_batches(batch["bytes"], 8 * CHUNK):
            for runs in iter_minimizer_runs(texts, window, _words_per_piece(window)):
                buffer.append(runs | {"owner": tags[first_row:].take(runs["owner"])})
                run_count += len(runs["hash"])
                window_count += int(runs["count"].sum())
                if (
                    run_count >= MINIMIZERS_PER_BUCKET
                    or window_count >= _WINDOWS_PER_LOAD
                ):
                    yield concatenate(buffer)
                    buffer, run_count, window_count = [], 0, 0
    if run_count:
        yield concatenate(buffer)


def _partition_runs_by_hash(
    load: int, runs: Arrays, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket runs by hash, deduplicating hashes that are shared or frequent within the load.

    Runs with those hashes are already candidates, so only one per hash is sent for matching against
    other loads. The candidates and the load's text index pass through a dedicated negative bucket.
    """
    hashes = runs["hash"].astype(np.uint32)
    bucket_ids = ((runs["hash"] >> 32) * buckets >> 32).astype(np.uint32)
    offsets = np.cumsum(runs["count"], dtype=np.uint32) - runs["count"]
    records = _to_structured_array(_RUN_DTYPE, hashes, offsets, runs["count"])
    is_text_start = np.append(True, runs["start"][1:] == 0)

    order, is_new_hash = sort_records([bucket_ids, hashes], [])
    hash_counts = np.diff(np.flatnonzero(is_new_hash), append=len(order))
    is_candidate = _is_shared(
        np.cumsum(is_text_start, dtype=np.int32).take(order), is_new_hash
    )
    is_candidate |= np.repeat(hash_counts > FREQUENT_HASH_THRESHOLD, hash_counts)
    shuffle_indices = order[is_new_hash | ~is_candidate]
    yield _bundle_runs(
        bucket_ids.take(shuffle_indices), load, records.take(shuffle_indices)
    )

    texts = _to_structured_array(
        _TEXT_DTYPE,
        *(field[is_text_start] for field in (runs["owner"], offsets, runs["start"])),
    )
    passthrough = {
        "runs": records.take(order[is_candidate]).tobytes(),
        "texts": texts.tobytes(),
    }
    yield pa.RecordBatch.from_pylist(
        [{"bucket": -1 - load, "load": load, **passthrough}]
    )


def _find_shared_runs(bucket: pa.Table) -> pa.RecordBatch:
    """Return the runs whose hash occurs in more than one load."""
    runs, counts = from_byte_strings(bucket["runs"].combine_chunks(), _RUN_DTYPE)
    loads = np.repeat(bucket["load"].to_numpy(), counts)
    order, is_new_hash = sort_records([runs["hash"].copy()], [])
    shared = np.sort(order[_is_shared(loads.take(order), is_new_hash)])
    return _bundle_runs(
        bucket["bucket"][0].as_py(), loads.take(shared), runs.take(shared)
    )


def _is_shared(source_ids: np.ndarray, is_new_hash: np.ndarray) -> np.ndarray:
    """Return a mask of runs whose hash occurs in multiple sources. Runs must be sorted by hash."""
    group_ids = np.cumsum(is_new_hash)
    is_shared = np.zeros(len(source_ids) + 1, bool)
    is_shared[group_ids[changes(source_ids) & ~is_new_hash]] = True
    return is_shared.take(group_ids)


def _merge_adjacent_runs(load: pa.Table) -> pa.Table:
    """Merge adjacent candidate runs into spans of windows for each text in a load."""
    runs, _ = from_byte_strings(load["runs"].combine_chunks(), _RUN_DTYPE)
    texts, _ = from_byte_strings(
        load["texts"].drop_null().combine_chunks(), _TEXT_DTYPE
    )
    runs = runs.take(sort_records([runs["place"].copy()], [])[0])
    starts = runs["place"].astype(np.int64)
    text_indices = np.searchsorted(texts["place"], starts, side="right") - 1
    starts += (texts["start"] - texts["place"])[text_indices]
    ends = starts + runs["count"]
    is_first = changes(text_indices) | (starts > np.roll(ends, 1))
    spans = pa.record_batch(
        {"start": starts[is_first], "end": ends[np.roll(is_first, -1)]}
    )
    text_indices, offsets = np.unique(text_indices[is_first], return_index=True)
    span_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(spans)), spans.to_struct_array()
    )
    return pa.table({"tag": texts["tag"][text_indices], "stretches": span_lists})


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype))


def _bundle_runs(
    bucket: np.ndarray | int, load: np.ndarray | int, runs: np.ndarray
) -> pa.RecordBatch:
    """Serialize runs into one row per (bucket, load) pair. Each pair's runs must be contiguous."""
    buckets, loads = np.broadcast_arrays(np.int64(bucket), np.int64(load))
    offsets = np.flatnonzero(changes(buckets) | changes(loads))
    payloads = to_byte_strings(runs, np.diff(offsets, append=len(runs)))
    columns = [
        buckets[offsets],
        loads[offsets],
        payloads,
        pa.nulls(len(offsets), pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "load", "runs", "texts"])


def _extract_segments(texts: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Extract the byte segments that cover the windows in each text's candidate spans."""
    contents = texts["bytes"].to_pylist()
    spans = texts["stretches"]
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy()).tolist()
    fields = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    segments = [
        (
            row,
            offset,
            contents[row][offset : min(offset + WINDOWS_PER_SEGMENT, end) + window - 1],
        )
        for row, start, end in zip(rows, *fields)
        # On a tag collision, texts receive each other's spans, which may be out of bounds.
        for offset in range(
            start, min(end, len(contents[row]) - window + 1), WINDOWS_PER_SEGMENT
        )
    ]
    if segments:
        text_indices, *columns = map(pa.array, zip(*segments))
        segment_columns = dict(zip(["start", "bytes"], columns))
        source_columns = {
            name: texts[name].take(text_indices) for name in ("doc_id", "tag")
        }
        yield pa.record_batch(segment_columns | source_columns)

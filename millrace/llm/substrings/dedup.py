"""Remove byte substrings from each document that also occur in an earlier document.

As in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), duplicates are
adjacent suffixes with a common prefix. Two exact steps keep the suffix array small: identical texts
are deduplicated, and `screening` filters out regions that are guaranteed to be unique. The
remaining suffixes are sorted by `difference_cover`.

A global sort needs an all-to-all shuffle from blocks to ranges, which is quadratic in text size.
Windows are therefore partitioned into `families` that cannot match each other, each with its own
suffix array. The number of families grows with the corpus, but their size does not. If a frequent
string makes a family too large for one task, that skewed family is split into blocks and sorted
across them, with the same result.
"""

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.corpus import unwrap_rows, text_as_utf8, wrap_rows
from millrace.llm.substrings import parcels
from millrace.llm.substrings.difference_cover import (
    find_first_occurrences,
    find_first_occurrences_in_block,
)
from millrace.llm.substrings.families import (
    partition_by_family,
    estimate_partitioned_bytes,
)
from millrace.llm.substrings.sample_sort import min_by_rank
from millrace.llm.substrings.screening import find_candidate_segments
from millrace.llm.words import iter_text_batches
from millrace.operators.joins import Lookup
from millrace.scratch import materialize, materialize_with_cleanup
from millrace.session import overridden

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
BLOCKS_PER_TASK = 8
# Candidates occur at least twice, so a block typically shuffles under half of its suffixes.
BLOCKS_PER_RANGE = 2

_MATCH_SCHEMA = "doc_id bigint, tag bigint, start bigint, end bigint"
_BLOCK_ARRAYS = {
    "lengths": "size",
    "doc_ids": "doc_id",
    "tags": "tag",
    "starts": "start",
}
# Each sort is materialized to disk, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 1 << 20,
    num_families: int | None = None,
) -> DataFrame:
    """Add `removed_spans` (UTF-8 byte ranges) and the remaining `kept_bytes` to each row of `docs`.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in the
    original text of a document with a smaller `doc_id`. Spans are maximal, sorted and
    end-exclusive, and may split a multi-byte character. Null text is treated as empty. Rows with a
    null id neither lose bytes nor cause removals, and duplicate rows don't affect each other.
    Existing `removed_spans` and `kept_bytes` columns are overwritten. Empty input gives empty
    output.

    `block_bytes` is the amount of text a task sorts at once; sorting needs about 200 times as much
    memory. `num_families` is derived from the corpus size by default.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    spark = docs.sparkSession
    keyed_df = wrap_rows(
        docs, digest=_text_digest(), size=F.length(text_as_utf8()).cast("bigint")
    )
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        duplicates_df = materialize_with_cleanup(
            spark,
            lambda: _find_duplicate_substrings(
                docs, min_bytes, block_bytes, num_families
            ),
        ).rows

    full_span = F.array(F.struct(F.lit(0), "size")).cast(SPANS_SCHEMA)
    spans = F.when(F.col("first_id") < F.col("row.doc_id"), full_span).when(
        F.col("first_id") == F.col("row.doc_id"), F.col("spans")
    )
    annotated_df = unwrap_rows(
        Lookup(duplicates_df, "digest").join(keyed_df),
        removed_spans=F.coalesce(spans, F.array().cast(SPANS_SCHEMA)),
    )
    return annotated_df.withColumn("kept_bytes", _bytes_outside(F.col("removed_spans")))


def _find_duplicate_substrings(
    docs: DataFrame, min_bytes: int, block_bytes: int, num_families: int | None
) -> DataFrame:
    """Return each affected text's `digest`, `first_id` and the `spans` to remove from that copy."""
    spark = docs.sparkSession
    eligible_df = docs.filter(
        F.isnotnull("doc_id") & (F.octet_length("text") >= min_bytes)
    )
    distinct_df = eligible_df.groupBy(_text_digest().alias("digest")).agg(
        F.min("doc_id").cast("bigint").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first(text_as_utf8()).alias("bytes"),
    )
    texts = materialize_with_cleanup(
        spark, lambda: _with_size(distinct_df.withColumn("tag", F.xxhash64("digest")))
    )
    metadata_df = materialize(texts.rows.drop("bytes"))
    text_bytes = _total_size(metadata_df)
    segments = materialize_with_cleanup(
        spark,
        lambda: _with_size(find_candidate_segments(texts.rows, text_bytes, min_bytes)),
    ).rows
    texts.folder.remove()
    spans_df = _find_duplicate_spans(segments, min_bytes, block_bytes, num_families)
    return (
        metadata_df.join(spans_df, ["doc_id", "tag"], "left")
        .filter((F.col("copies") > 1) | F.isnotnull("spans"))
        .select("digest", F.col("doc_id").alias("first_id"), "spans")
    )


def _find_duplicate_spans(
    segments: DataFrame, min_bytes: int, block_bytes: int, num_families: int | None
) -> DataFrame:
    """Sort the segments' suffixes and collect each text's `spans` that occur in an earlier text."""
    spark = segments.sparkSession
    text_bytes = _total_size(segments)
    if not text_bytes:
        return spark.createDataFrame(
            [], f"doc_id bigint, tag bigint, spans {SPANS_SCHEMA}"
        )

    def find_family_spans(family: pa.Table) -> pa.Table:
        return pa.table(_find_block_spans(_sort_family(family, min_bytes), min_bytes))

    num_families = num_families or ceil(
        estimate_partitioned_bytes(text_bytes, min_bytes) / block_bytes
    )
    partitioned_df = partition_by_family(segments, min_bytes, num_families)
    sizes_df = partitioned_df.groupBy("family").agg(F.sum("size").alias("size"))
    skewed_sizes_df = materialize(
        sizes_df.filter(F.col("size") > BLOCKS_PER_RANGE * block_bytes)
    )
    # Each skewed family covers several blocks of text, so there are few enough to broadcast.
    skewed_keys_df = F.broadcast(skewed_sizes_df.select("family"))
    non_skewed_df = partitioned_df.join(skewed_keys_df, "family", "left_anti")
    matches_df = non_skewed_df.groupBy("family").applyInArrow(
        find_family_spans, _MATCH_SCHEMA
    )
    if not skewed_sizes_df.isEmpty():
        skewed_df = partitioned_df.join(skewed_keys_df, "family", "left_semi")
        matches_df = matches_df.union(
            _find_spans_across_blocks(
                skewed_df, skewed_sizes_df, min_bytes, block_bytes
            )
        )
    return _merge_spans(matches_df)


def _sort_family(segments: pa.Table, min_bytes: int) -> parcels.Arrays:
    """Return a family as one block with `first_holders`, sorting identical segments only once."""
    block = {
        name: segments[column].to_numpy() for name, column in _BLOCK_ARRAYS.items()
    }
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    text, lengths = parcels.from_byte_strings(encoded.dictionary, np.uint8)
    codes = encoded.indices.to_numpy()
    counts = lengths - min_bytes + 1
    min_doc_ids = min_by_rank(block["doc_ids"], codes)
    first_doc_ids = find_first_occurrences_in_block(
        {"text": text, "lengths": lengths, "doc_ids": min_doc_ids}, min_bytes
    )
    window_indices = parcels.concat_ranges(
        (np.cumsum(counts) - counts)[codes], counts[codes]
    )
    return block | {"first_holders": first_doc_ids.take(window_indices)}


def _find_spans_across_blocks(
    partitioned_df: DataFrame, sizes_df: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Find duplicate spans in families of any size. `sizes_df` has one row per family."""
    spark = partitioned_df.sparkSession
    text_bytes, max_family_bytes = sizes_df.agg(F.sum("size"), F.max("size")).first()
    segments = materialize_with_cleanup(
        spark, lambda: partitioned_df.withColumn("anchor", F.xxhash64("bytes"))
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            _iter_blocks(batches, block_bytes), first_block_id
        ):
            yield parcels.pack(block["family"][0], [(block_id, block)])

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _find_block_spans(block, min_bytes)
                for *_, block in parcels.unpack(batch)
            )

    # Co-locate identical segments in one block so that their suffixes are shuffled only once.
    num_tasks = ceil(text_bytes / block_bytes / BLOCKS_PER_TASK)
    sort_cols = ["family", "anchor", "doc_id", "start"]
    sorted_df = segments.rows.repartitionByRange(
        num_tasks, *sort_cols
    ).sortWithinPartitions(sort_cols)
    blocks = materialize_with_cleanup(
        spark, lambda: sorted_df.mapInArrow(pack_blocks, parcels.PARCEL_SCHEMA)
    )
    segments.folder.remove()
    result = find_first_occurrences(
        blocks, max_family_bytes, min_bytes, BLOCKS_PER_RANGE * block_bytes
    )
    return result.rows.mapInArrow(extract_spans, _MATCH_SCHEMA)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[parcels.Arrays]:
    """Concatenate whole segments into single-family blocks of about `block_bytes`."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_batch(batch, ceil(block_bytes / 16))
    )
    for family, family_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        buffer, metadata = [], {"family": np.array([family])}
        for _, arrays in family_chunks:
            if sum(len(part["text"]) for part in buffer) >= block_bytes:
                yield parcels.concatenate(buffer) | metadata
                buffer = []
            buffer.append(arrays)
        yield parcels.concatenate(buffer) | metadata


def _split_batch(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[int, parcels.Arrays]]:
    """Yield (family, arrays) for each single-family chunk of about `chunk_bytes` of segments."""
    columns = dict(zip(batch.column_names, batch.columns))
    for family, segments in parcels.split_by_address(
        batch["family"].to_numpy(), columns
    ):
        for offset, texts in iter_text_batches(segments["bytes"], chunk_bytes):
            arrays = {
                name: segments[column][offset : offset + len(texts)].to_numpy()
                for name, column in _BLOCK_ARRAYS.items()
            }
            yield family, arrays | {"text": np.frombuffer(b"".join(texts), np.uint8)}


def _find_block_spans(block: parcels.Arrays, min_bytes: int) -> pa.RecordBatch:
    """Return the byte span of each run of windows that first occur in an earlier document."""
    counts = block["lengths"] - min_bytes + 1
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    is_duplicate = block["first_holders"] < block["doc_ids"][segment_ids]
    boundaries = np.flatnonzero(
        parcels.changes(is_duplicate) | parcels.changes(segment_ids)
    )
    lengths = (
        np.diff(boundaries, append=len(is_duplicate))[is_duplicate[boundaries]]
        + min_bytes
        - 1
    )
    run_starts = boundaries[is_duplicate[boundaries]]
    run_segments = segment_ids[run_starts]
    starts = (
        block["starts"][run_segments]
        + run_starts
        - (np.cumsum(counts) - counts)[run_segments]
    )
    columns = [
        block["doc_ids"][run_segments],
        block["tags"][run_segments],
        starts,
        starts + lengths,
    ]
    return pa.record_batch(columns, ["doc_id", "tag", "start", "end"])


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches into a sorted `spans` array for each text."""
    window_spec = Window.partitionBy("doc_id", "tag").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn("follows_gap", prev_max_end < F.col("start"))
        .withColumn("gaps", F.count_if("follows_gap").over(window_spec))
        .groupBy("doc_id", "tag", "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "tag")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_SCHEMA)
            .alias("spans")
        )
    )


def _bytes_outside(spans: Column) -> Column:
    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        chunks = []
        for offset, batch in iter_text_batches(texts):
            bounds = (
                array.slice(offset, len(batch)).to_pylist() for array in (starts, ends)
            )
            cleaned_texts = [
                b"".join(
                    text[begin:stop]
                    for begin, stop in zip([0, *span_ends], [*span_starts, None])
                )
                for text, span_starts, span_ends in zip(batch, *bounds)
            ]
            chunks.append(pa.array(cleaned_texts, pa.binary()))
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    # Texts with no spans to remove are not sent to the Python worker.
    has_spans = F.size(spans) > 0
    kept_bytes = remove_spans(
        F.when(has_spans, text_as_utf8()), spans["start"], spans["end"]
    )
    return F.when(has_spans, kept_bytes).otherwise(text_as_utf8())


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_as_utf8(), 256))


def _with_size(df: DataFrame) -> DataFrame:
    return df.withColumn("size", F.length("bytes"))


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0

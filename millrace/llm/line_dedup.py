"""Remove blocks of lines that a document shares with an earlier document.

Every removable block is covered by minimal runs of lines that meet the length threshold. Hashing
those runs pairs each document with the earliest document containing each run, so n copies produce
n - 1 candidate pairs. Each pair is aligned with patience diff, and the matching blocks are removed
from the later document. A run that remains, because it has moved or is repeated, is retried against
the other documents containing it until it is removed or the candidates are exhausted. Only line
hashes and lengths are processed until the texts are rewritten in the final step.

When pairing with an earliest occurrence, alignment is limited to a window around the shared runs,
padded by the other document's line count, which no block containing those runs can exceed. For
example, an anthology of n poems costs n short alignments.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import document_key, uniform, unwrap_rows, wrap_rows
from millrace.llm.patience import find_matching_blocks
from millrace.operators.joins import Lookup
from millrace.scratch import materialize, materialize_with_cleanup

# Each pass multiplies the number of candidates tried for a remaining run by this factor.
CANDIDATE_GROWTH_FACTOR = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_LINE_RANGE_SCHEMA = "struct<first: int, last: int>"


@dataclass(frozen=True)
class OverlapConfig:
    """A matching block is removed if it reaches `block_chars` characters or spans the document."""

    block_chars: int = 40


def remove_duplicate_blocks(
    docs: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return all rows of `docs` with deduplicated `text` and the zero-based `removed_lines`.

    Earlier means a smaller `doc_id`, and alignment always uses the original texts. Lines are
    compared with surrounding whitespace trimmed. Null, empty and blank texts are unchanged, as are
    rows with a null id, which never count as earlier. Duplicate rows get the same removals and are
    not compared with each other. An existing `removed_lines` column is replaced, and empty input
    returns an empty result.
    """
    deletions = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, config)
    ).rows
    rows = wrap_rows(docs, key=document_key())
    # Deletions scale with the corpus, so disable broadcasting to use the same plan at every size.
    with_deletions = Lookup(deletions, "key", may_broadcast=False).join(rows)

    # Explode a one-element array to split the text once; a projection would re-split for every line.
    with_lines = with_deletions.withColumn(
        "lines", F.explode(F.array(_split_lines(F.col("row.text"))))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return unwrap_rows(
        with_lines,
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(deduped_text),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )


def _find_lines_to_remove(docs: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the `key` and sorted `removed` line numbers of each document with duplicate lines."""

    def line_signature(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r"))
        return F.struct(
            F.xxhash64(trimmed).alias("hash"), F.length(trimmed).alias("chars")
        )

    def group_by_document(lines: DataFrame) -> DataFrame:
        removed = F.sort_array(F.collect_set("number")).alias("removed")
        return materialize(lines.groupBy("key").agg(removed))

    signatures = materialize(
        docs.filter(F.isnotnull("doc_id") & F.isnotnull("text"))
        .select(
            document_key().alias("key"),
            F.transform(_split_lines("text"), line_signature).alias("lines"),
        )
        .dropDuplicates(["key"])
    )
    shared_runs = materialize(_find_shared_runs(signatures, config))
    duplicate_runs = shared_runs.filter("is_block AND earliest.key.doc_id < key.doc_id")
    deletions = group_by_document(
        _find_duplicate_lines(_pair_with_earliest(duplicate_runs), signatures, config)
    )

    remaining_runs = duplicate_runs.select(
        "key", "size", "count", "hash", "first", "last", "holders"
    )
    buckets = range(CANDIDATE_GROWTH_FACTOR)
    while not (
        remaining_runs := materialize(_filter_remaining_runs(remaining_runs, deletions))
    ).isEmpty():
        new_deletions = _find_duplicate_lines(
            _sample_additional_pairs(remaining_runs, shared_runs, buckets),
            signatures,
            config,
        )
        deletions = group_by_document(
            new_deletions.union(deletions.select("key", F.explode("removed")))
        )
        remaining_runs = remaining_runs.filter(F.col("holders") > buckets.stop)
        buckets = range(buckets.stop, buckets.stop * CANDIDATE_GROWTH_FACTOR)
    return deletions


def _find_shared_runs(signatures: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each occurrence of a repeated run, its count (`holders`) and `earliest` occurrence."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, columns in _build_run_columns(batch["lines"], config.block_chars):
                yield pa.record_batch({"key": batch["key"].take(rows), **columns})

    run_fields = (
        "size int, count int, first int, last int, hash bigint, is_block boolean"
    )
    schema = f"key {dict(signatures.dtypes)['key']}, {run_fields}"
    runs = materialize(signatures.mapInArrow(extract_runs, schema))
    run_stats = (
        runs.groupBy("hash")
        .agg(
            F.count("*").alias("holders"),
            F.bool_or("is_block").alias("sought"),
            F.min(F.struct("key", "count", "first")).alias("earliest"),
            F.min_by("last", F.struct("key", -F.col("last"))).alias("earliest_last"),
        )
        .filter("sought AND holders > 1")
        .drop("sought")
    )
    return Lookup(run_stats, "hash", may_broadcast=False).join(runs, "inner")


def _build_run_columns(
    signatures: pa.ListArray, block_chars: int
) -> Iterator[tuple[np.ndarray, dict]]:
    hashes, chars = (field.to_numpy() for field in signatures.flatten().flatten())
    doc_offsets = signatures.offsets.to_numpy() - signatures.offsets[0].as_py()
    char_offsets = np.cumulative_sum(chars, dtype=np.int64, include_initial=True)
    doc_sizes = np.diff(char_offsets[doc_offsets])
    line_counts = np.diff(doc_offsets)
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    powers, inverses = (
        np.cumprod(np.full(len(chars), base, np.uint64)) for base in bases
    )
    prefix_hashes = np.cumulative_sum(
        hashes.view(np.uint64) * powers, include_initial=True
    )

    for starts, ends in _run_spans(char_offsets, doc_offsets, doc_indices, block_chars):
        rows = doc_indices[starts]
        # A short document's surrounding blank lines can be removed too, so its runs cover them.
        is_short = doc_sizes[rows] < block_chars
        yield rows, {
            "size": doc_sizes[rows].astype(np.int32),
            "count": line_counts[rows].astype(np.int32),
            "first": np.where(is_short, 0, starts - doc_offsets[rows]).astype(np.int32),
            "last": np.where(
                is_short, line_counts[rows], ends - doc_offsets[rows]
            ).astype(np.int32)
            - 1,
            "hash": (
                (prefix_hashes[ends] - prefix_hashes[starts]) * inverses[starts]
            ).view(np.int64),
            "is_block": char_offsets[ends] - char_offsets[starts]
            >= np.minimum(doc_sizes[rows], block_chars),
        }


def _run_spans(
    char_offsets: np.ndarray,
    doc_offsets: np.ndarray,
    doc_indices: np.ndarray,
    block_chars: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield run starts and ends from per-line character offsets and per-document line offsets."""
    lines = np.arange(len(doc_indices))
    min_chars = max(block_chars, 1)
    # Take the shortest run starting and ending at each line, plus the whole text for exact copies.
    forward = lines, np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    backward = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, side="right") - 1,
        lines + 1,
    )
    spans = [
        np.stack(forward)[:, forward[1] <= doc_offsets[doc_indices + 1]],
        np.stack(backward)[:, backward[0] >= doc_offsets[doc_indices]],
        np.stack([doc_offsets[:-1], doc_offsets[1:]])[
            :, np.diff(char_offsets[doc_offsets]) > 0
        ],
    ]
    starts, ends = np.hstack(spans)
    yield np.divmod(np.unique(starts * len(char_offsets) + ends), len(char_offsets))

    # Any shorter run may be the whole text of a later document.
    non_blank = np.flatnonzero(np.diff(char_offsets))
    for step in range(len(non_blank)):
        starts = non_blank[: len(non_blank) - step]
        ends = non_blank[step:] + 1
        is_short_run = (char_offsets[ends] - char_offsets[starts] < min_chars) & (
            doc_indices[starts] == doc_indices[ends - 1]
        )
        if not is_short_run.any():
            break
        yield starts[is_short_run], ends[is_short_run]


def _pair_with_earliest(duplicate_runs: DataFrame) -> DataFrame:
    """Pair each document's `key` with every `earlier` document where one of its runs first occurs.

    `reach` and `earlier_reach` are the alignment windows (`first` and `last` line) of the two
    documents, and `size` is the later document's character count.
    """

    def alignment_window(first_col: str, last_col: str, other_count_col: str) -> Column:
        margin = F.max(other_count_col)
        start = F.greatest(F.min(first_col) - margin, F.lit(0))
        return F.struct(start, F.max(last_col) + margin).cast(_LINE_RANGE_SCHEMA)

    return duplicate_runs.groupBy(
        "key", "size", F.col("earliest.key").alias("earlier")
    ).agg(
        alignment_window("first", "last", "earliest.count").alias("reach"),
        alignment_window("earliest.first", "earliest_last", "count").alias(
            "earlier_reach"
        ),
    )


def _filter_remaining_runs(runs: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the `runs` that are not fully covered by `deletions`."""
    removed = deletions.select("key", F.posexplode("removed"))
    # Gaps and islands: in a sorted list, value minus position is constant for consecutive numbers.
    islands = removed.select("key", "col", F.col("col") - F.col("pos"))
    first_lines, last_lines = (
        islands.toDF("key", endpoint, "stretch").hint("merge")
        for endpoint in ("first", "last")
    )
    return (
        runs.join(first_lines, ["key", "first"], "left")
        .join(last_lines, ["key", "last", "stretch"], "left_anti")
        .drop("stretch")
    )


def _sample_additional_pairs(
    remaining_runs: DataFrame, shared_runs: DataFrame, buckets: range
) -> DataFrame:
    """Pair whole documents by matching `remaining_runs` to earlier occurrences within `buckets`.

    Each occurrence of a run is hashed to a bucket below the run's occurrence count, which avoids
    sorting all occurrences in a single task.
    """

    def full_line_range(name: str) -> Column:
        return (
            F.struct(F.lit(0), F.col("count") - 1).cast(_LINE_RANGE_SCHEMA).alias(name)
        )

    bucket = F.floor(uniform("key") * F.col("holders"))
    candidates = (
        shared_runs.filter(bucket.between(buckets.start, buckets.stop - 1))
        .join(remaining_runs.select("hash").distinct(), "hash", "left_semi")
        .select("hash", F.col("key").alias("earlier"), full_line_range("earlier_reach"))
        .distinct()
    )
    probe_rows = remaining_runs.select(
        "hash", "key", "size", full_line_range("reach")
    ).distinct()
    return (
        Lookup(candidates, "hash", may_broadcast=False)
        .join(probe_rows, "inner", keys_from=remaining_runs)
        .filter("earlier.doc_id < key.doc_id")
        .drop("hash")
        .distinct()
    )


def _find_duplicate_lines(
    pairs: DataFrame, signatures: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the `key` and `number` of each line to remove from the later document of a pair."""

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = _iter_line_signatures(batch["lines"]), _iter_line_signatures(
                batch["earlier_lines"]
            )
            min_chars = (
                min(size, config.block_chars) for size in batch["size"].to_pylist()
            )
            line_numbers = pa.array(
                map(_find_aligned_lines, *sides, min_chars), pa.list_(pa.int32())
            )
            yield batch.select(["key", "reach"]).append_column("numbers", line_numbers)

    pairs = materialize(pairs)
    earlier_signatures = signatures.toDF("earlier", "earlier_lines")
    referenced_signatures = earlier_signatures.join(
        pairs.select("earlier").distinct(), "earlier", "left_semi"
    )
    with_later_lines = pairs.join(signatures, "key").withColumn(
        "lines", _slice_lines("lines", "reach")
    )
    return (
        Lookup(referenced_signatures, "earlier", may_broadcast=False)
        .join(with_later_lines, "inner", keys_from=pairs)
        .withColumn("earlier_lines", _slice_lines("earlier_lines", "earlier_reach"))
        .mapInArrow(
            align_pairs,
            f"key {dict(pairs.dtypes)['key']}, reach {_LINE_RANGE_SCHEMA}, numbers array<int>",
        )
        .select("key", "reach.first", F.explode("numbers").alias("number"))
        .select("key", (F.col("first") + F.col("number")).alias("number"))
    )


def _slice_lines(lines_col: str, range_col: str) -> Column:
    first = F.col(f"{range_col}.first")
    last = F.col(f"{range_col}.last")
    return F.slice(lines_col, first + 1, last - first + 1)


def _find_aligned_lines(
    later: list[tuple], earlier: list[tuple], min_chars: int
) -> list[int]:
    """Return the line numbers of `later` in matching blocks of at least `min_chars` characters."""
    return [
        line_number
        for start, _, length in find_matching_blocks(later, earlier)
        if sum(chars for _, chars in later[start : start + length]) >= min_chars
        for line_number in range(start, start + length)
    ]


def _iter_line_signatures(column: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """Yield each row's lines as (hash, length) pairs."""
    hashes, chars = (field.to_numpy() for field in column.values.flatten())
    offsets = column.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        yield list(zip(hashes[start:end].tolist(), chars[start:end].tolist()))


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")

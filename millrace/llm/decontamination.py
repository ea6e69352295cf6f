"""Detect benchmark contamination in training documents by approximate matching with spaced seeds.

A document is contaminated if a window of its words matches a window of a benchmark item up to a
few substitutions, ignoring case, punctuation and whitespace. A seed is the hash of the words at a
mask's "1" positions. The masks are chosen so that at least one avoids any allowed combination of
substitutions (Kucherov et al., "Multiseed Lossless Filtration", 2005). Documents and benchmark
items are joined on seed, and each candidate match is verified against the surrounding words.

A Bloom filter of the benchmark's seeds drops nearly all corpus seeds before the shuffle.
"""

import warnings
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import document_key, unwrap_rows, wrap_rows
from millrace.llm.words import WordBatch, tokenize, mix64
from millrace.operators.joins import Lookup
from millrace.scratch import materialize, materialize_with_cleanup

# Cap the Bloom filter at 16 MiB. A saturated filter only lets more seeds through to the join.
MAX_FILTER_BITS = 27
FILTER_SHIFTS = (0, 18, 36)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the seed masks that guarantee every overlap is found.

    An item with fewer words than `window` must match in full, with at most one substitution. Items
    shorter than every mask are too short to match reliably; they are skipped and counted in a
    warning.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask avoids substitutions at the positions {substituted}"
                )

    @property
    def min_words(self) -> int:
        """The minimum word count of a searchable benchmark item."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window containing it, in words."""
        window_sizes = range(self.min_words, self.window + 1)
        return max(
            size - len(mask) for size in window_sizes for mask in self.masks_for(size)
        )

    def masks_for(self, num_words: int) -> tuple[str, ...]:
        """Return the masks guaranteed to find an item of length `num_words`."""
        if num_words >= self.window:
            return self.masks
        # A substitution in the middle third aligns with the gap; any other falls outside the mask.
        third = "1" * ((num_words - 1) // 3)
        return (f"{third}0{third}" if third else "1",)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return every row of `docs` with four columns describing its overlaps with `benchmark`.

    The columns are `contaminated`, the minimum matching `item_id`, and `first_word` and
    `last_word`, the zero-based positions of the document's first and last overlapping words. The
    last three are null for clean rows. Existing columns with these names are replaced.

    Null and empty texts never match, duplicate rows get the same result, overlaps are detected even
    when ids are null, and an empty benchmark flags no rows.
    """
    joined = _find_overlaps(docs, benchmark, scheme).join(
        wrap_rows(docs, key=document_key())
    )
    overlap_columns = {
        name: F.col(name) for name in ("item_id", "first_word", "last_word")
    }
    return unwrap_rows(
        joined, contaminated=F.isnotnull("first_word"), **overlap_columns
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    rows = wrap_rows(docs, key=document_key())
    return unwrap_rows(_find_overlaps(docs, benchmark, scheme).join(rows, "left_anti"))


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme) -> Lookup:
    """Return a lookup with one row per contaminated document `key`."""

    def build_overlaps() -> DataFrame:
        items = benchmark.select(F.col("item_id").alias("key"), "text")
        masks = _select_masks(items, scheme)
        # Deduplicate text shared across items, such as a prompt template, to verify it only once.
        item_seeds = Lookup(
            _extract_seeds(items, scheme, masks, _select_all_seeds)
            .groupBy("seed", F.col("context").alias("item_context"), "window")
            .agg(F.min("key").alias("item_id")),
            "seed",
        )
        texts = docs.select(document_key().alias("key"), "text")
        doc_masks = dict.fromkeys(masks, list(range(scheme.window + 1)))
        doc_seeds = _extract_seeds(
            texts, scheme, doc_masks, _build_bloom_filter(item_seeds.rows)
        )
        candidates = materialize(doc_seeds.drop("window"))
        hits = item_seeds.join(candidates, "inner").withColumn(
            "starts", _verified_starts(scheme)
        )
        offset = F.col("position") - scheme.reach
        return (
            hits.groupBy("key")
            .agg(
                F.min(F.when(F.size("starts") > 0, F.col("item_id"))).alias("item_id"),
                F.min(offset + F.array_min("starts")).alias("first_word"),
                F.max(offset + F.array_max("starts") + F.col("window") - 1).alias(
                    "last_word"
                ),
            )
            .filter(F.isnotnull("first_word"))
        )

    return Lookup(
        materialize_with_cleanup(docs.sparkSession, build_overlaps).rows, "key"
    )


def _select_masks(items: DataFrame, scheme: SeedScheme) -> dict[str, list[int]]:
    """Map each mask needed for `items` to its window sizes, and warn if any items are too short."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in tokenize(batch["text"]):
                yield pa.record_batch(
                    {"words": np.minimum(words.counts, scheme.window)}
                )

    size_counts = (
        items.mapInArrow(count_words, "words bigint").groupBy("words").count().collect()
    )
    if skipped := sum(count for size, count in size_counts if size < scheme.min_words):
        warnings.warn(
            f"benchmark items not searched for, being under {scheme.min_words} words: {skipped}",
            stacklevel=2,
        )
    masks = defaultdict(list)
    for window in {
        scheme.window,
        *(size for size, _ in size_counts if size >= scheme.min_words),
    }:
        for mask in scheme.masks_for(window):
            masks[mask].append(window)
    return dict(masks)


def _verified_starts(scheme: SeedScheme) -> Column:
    """Return the window start offsets where both contexts match within the substitution limit."""
    is_full_window = F.col("window") == scheme.window
    limit = F.when(is_full_window, scheme.substitutions).otherwise(
        min(scheme.substitutions, 1)
    )

    def matches_at(start: Column) -> Column:
        doc, item = (
            F.slice(name, start + 1, "window") for name in ("context", "item_context")
        )
        # Positions outside either text are null, which propagates to the mismatch count.
        mismatches = F.zip_with(
            doc, item, lambda left, right: (left != right).cast("int")
        )
        return F.aggregate(mismatches, F.lit(0), lambda acc, x: acc + x) <= limit

    return F.filter(F.sequence(F.lit(0), F.lit(scheme.reach)), matches_at)


def _extract_seeds(
    texts: DataFrame,
    scheme: SeedScheme,
    masks: dict[str, list[int]],
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the seeds at the indices `seed_filter` selects, with their `key` and context words."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in tokenize(batch["text"]):
                row_indices, columns = _build_seed_columns(
                    words, scheme, masks, seed_filter
                )
                if len(row_indices):
                    yield pa.record_batch(
                        {"key": batch["key"].take(row_indices), **columns}
                    )

    seed_schema = "seed bigint, position bigint, window int, context array<bigint>"
    return texts.mapInArrow(
        extract_batches, f"key {dict(texts.dtypes)['key']}, {seed_schema}"
    )


def _build_seed_columns(
    words: WordBatch,
    scheme: SeedScheme,
    masks: dict[str, list[int]],
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, dict]:
    ends = np.cumsum(words.counts)
    windows = np.minimum(words.counts, scheme.window)
    seed_chunks = []
    for mask, mask_windows in masks.items():
        hashes = _masked_hashes(words.hashes, mask)
        positions = seed_filter(hashes)
        row_idx = np.searchsorted(ends, positions, side="right")
        within_text = positions + len(mask) <= ends[row_idx]
        is_valid = within_text & np.isin(windows[row_idx], mask_windows)
        seed_chunks.append(
            np.stack([hashes[positions], positions, row_idx])[:, is_valid]
        )
    seeds, positions, row_idx = np.hstack(seed_chunks)

    starts = (ends - words.counts)[row_idx]
    context_idx = positions[:, None] + np.arange(-scheme.reach, scheme.window)
    out_of_bounds = (context_idx < starts[:, None]) | (
        context_idx >= ends[row_idx, None]
    )
    context = words.hashes.view(np.int64).take(context_idx.ravel(), mode="clip")
    offsets = np.arange(len(positions) + 1) * context_idx.shape[1]
    return row_idx + words.first_row, {
        "seed": seeds,
        "position": positions - starts,
        "window": windows[row_idx].astype(np.int32),
        "context": pa.ListArray.from_arrays(
            offsets, pa.array(context, mask=out_of_bounds.ravel())
        ),
    }


def _masked_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash at every word position where `mask` fits."""
    hashes = np.full(max(len(word_hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset in _mask_offsets(mask):
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes).view(np.int64)


def _build_bloom_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the indices of hashes in `seeds`, with rare false positives."""
    bit_mask = (1 << min(seeds.count().bit_length() + 8, MAX_FILTER_BITS)) - 1
    probes = F.array(
        *(F.shiftright("seed", shift).bitwiseAND(bit_mask) for shift in FILTER_SHIFTS)
    )
    bitmap_words = (
        seeds.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")))
        .toArrow()
    )
    bitmap = np.zeros((bit_mask >> 3) + 1, np.uint8)
    bitmap.view("<i8")[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

    def select_candidates(hashes: np.ndarray) -> np.ndarray:
        indices = _select_all_seeds(hashes)
        for shift in FILTER_SHIFTS:
            bits = hashes >> shift & bit_mask
            is_set = (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).view(bool)
            indices, hashes = indices[is_set], hashes[is_set]
        return indices

    return select_candidates


def _select_all_seeds(hashes: np.ndarray) -> np.ndarray:
    return np.arange(len(hashes))

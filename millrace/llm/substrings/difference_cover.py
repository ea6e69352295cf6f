"""Sort all suffixes of a distributed text by a fixed-length prefix, using the DC3 algorithm.

The method is from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), distributed as in Kulla and Sanders, "Scalable Parallel Suffix Array Construction" (2007).

1. Sample the positions that are 1 or 2 modulo 3. Sort their symbol triples and use each triple's
   rank as its lexicographic name.
2. The names form a string two thirds as long. Sort its suffixes recursively.
3. For any two positions, a common shift of 0, 1 or 2 moves both into the sample. Two suffixes can
   thus be compared by at most two symbols and one rank, so the three residue classes can be merged.

Only a fixed sort depth is needed here, and each level needs just a third of the previous one's. A
depth of 50 bytes therefore takes three levels, regardless of how long the duplicates are. The few
symbols beyond three times the next level's depth are compared directly, so adjacent suffixes tie
if and only if they match to the full depth.

The text is stored as a table of blocks. Each block holds concatenated segments in `text`, along
with their `lengths` and `doc_ids`. Suffixes never cross segment boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np

from millrace.llm.substrings.parcels import Arrays, take
from millrace.llm.substrings.radix import dense_ranks, sort_records
from millrace.llm.substrings.sample_sort import (
    MIN_FIELD,
    SortStep,
    sample_sort,
    sort_locally,
)
from millrace.scratch import MaterializedResult, materialize_with_cleanup

# At or below this depth, suffixes are sorted directly instead of recursively.
DIRECT_DEPTH = 4

# Maps each shift to the two residue classes it moves into the sample, and the rank field of each.
_COMPARISONS_BY_RESIDUE = {
    0: ((1, "near"), (2, "near")),
    1: ((0, "near"), (1, "far")),
    2: ((0, "far"), (2, "far")),
}


def find_first_occurrences(
    blocks: MaterializedResult, max_family_bytes: int, depth: int, range_size: int
) -> MaterializedResult:
    """Add `first_holders` to the blocks, deleting each step's input files once it completes.

    For each position with at least `depth` bytes left in its segment, `first_holders` is the
    minimum document id among the suffixes that share that prefix. Each task sorts up to
    `range_size` suffixes. `max_family_bytes` is the text size of the largest family in `blocks`.
    """
    spark = blocks.rows.sparkSession
    for level, step in build_sort_steps(Level(0, depth)):
        num_symbols = ceil(max_family_bytes * (2 / 3) ** level.number)
        num_ranges = ceil(num_symbols / range_size)
        run_sort = partial(sample_sort, blocks.rows, step, num_symbols, num_ranges)
        prev_blocks = blocks
        blocks = materialize_with_cleanup(spark, run_sort)
        prev_blocks.folder.remove()
    return blocks


def find_first_occurrences_in_block(block: Arrays, depth: int) -> np.ndarray:
    """Compute `first_holders` for a block holding a whole family, running the same sorts locally."""
    for _, step in build_sort_steps(Level(0, depth)):
        block = sort_locally(block, step)
    return block["first_holders"]


@dataclass(frozen=True)
class Level:
    """A DC3 recursion level and its sort depth. Level 0 is the original text."""

    number: int
    depth: int

    @property
    def below(self) -> "Level":
        """The next recursion level, made up of the names of this level's sampled triples."""
        return Level(self.number + 1, (self.depth - 2) // 3)

    def room(self, block: Arrays) -> np.ndarray:
        """Return the number of symbols from each position to the end of its segment."""
        lengths = block["lengths"]
        remaining = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths)
        remaining -= np.arange(len(remaining), dtype=np.int32)
        for _ in range(self.number):
            remaining = _take_sample_positions(remaining) // 3
        return remaining

    def symbols(self, block: Arrays) -> np.ndarray:
        """Return the block's symbols at this level. Level 1 uses packed byte triples as names."""
        if self.number == 0:
            return block["text"]
        if self.number == 1:
            text = np.pad(block["text"], (0, 2)).astype(np.uint32)
            return _take_sample_positions(text[:-2] << 16 | text[1:-1] << 8 | text[2:])
        return _scatter_by_mask(block[f"names{self.number}"], self.room(block) > 0)

    def triples(self, block: Arrays, fraction: float) -> Arrays:
        """Build the sort records used to name the sampled triples."""
        remaining = self.room(block)
        sample = _take_sample_positions(np.arange(len(remaining)))
        return _windows(
            self.symbols(block),
            _some(sample[remaining[sample] >= 3], fraction),
            range(3),
        )

    def prefixes(self, block: Arrays, fraction: float) -> Arrays:
        """Build the prefix records used to sort suffixes directly."""
        starts = _some(np.flatnonzero(self.room(block) >= self.depth), fraction)
        return _windows(self.symbols(block), starts, range(self.depth))

    def suffixes(self, block: Arrays, fraction: float) -> Arrays:
        """Build the records used to merge suffixes, given the next level's `ranks`."""
        remaining = self.room(block)
        ranks = _scatter_sample_positions(
            _scatter_by_mask(
                block["ranks"], _take_sample_positions(remaining) >= self.tail.start
            ),
            len(remaining),
        )
        starts = _some(np.flatnonzero(remaining >= self.depth), fraction)
        residues = (starts % 3).astype(np.uint8)
        records = {
            "class": residues,
            "near": ranks[starts + (residues == 0)],
            "far": ranks[starts + 2 - (residues == 1)],
            **_windows(self.symbols(block), starts, [0, 1, *self.tail]),
        }
        if self.number == 0:
            records[MIN_FIELD] = np.repeat(block["doc_ids"], block["lengths"])[starts]
        return records

    @property
    def tail(self) -> range:
        """The offsets not covered by a rank from the next level."""
        return range(3 * self.below.depth, self.depth)

    def merge(self, suffixes: Arrays) -> np.ndarray:
        """Compute dense ranks for the suffixes of all three residue classes.

        Each pair of classes is sorted together, and adjacent records are compared. Every suffix
        appears in two of these sorts, which give the number of smaller suffixes in each class.
        """
        class_indices = [
            np.flatnonzero(suffixes["class"] == residue) for residue in range(3)
        ]
        keys = {name: suffixes[name] for name in suffixes.keys() - {"class", MIN_FIELD}}
        class_keys = [take(keys, indices) for indices in class_indices]
        doubled_ranks = [np.zeros(len(indices), np.int32) for indices in class_indices]
        for shift, (
            (left, left_rank),
            (right, right_rank),
        ) in _COMPARISONS_BY_RESIDUE.items():
            fields = [
                (str(offset),) * 2 for offset in (*range(shift), *self.tail[shift:])
            ]
            fields.insert(shift, (left_rank, right_rank))
            columns = [
                np.append(class_keys[left][left_field], class_keys[right][right_field])
                for left_field, right_field in fields
            ]
            order, is_new_key = sort_records(columns[: shift + 1], columns[shift + 1 :])

            run_starts = np.maximum.accumulate(
                np.arange(len(order), dtype=np.int32) * is_new_key
            )
            is_right = order >= len(class_indices[left])
            num_right_before = np.cumsum(is_right, dtype=np.int32) - is_right
            num_right_smaller = np.maximum.accumulate(num_right_before * is_new_key)
            # A suffix's own class is counted in both sorts, so count the other class twice too.
            counts = np.empty(len(order), np.int32)
            counts[order] = (
                run_starts
                + num_right_smaller
                + is_right * (run_starts - 2 * num_right_smaller)
            )
            doubled_ranks[left] += counts[: len(class_indices[left])]
            doubled_ranks[right] += counts[len(class_indices[left]) :]

        ranks = np.empty(len(suffixes["class"]), np.intp)
        ranks[np.concatenate(class_indices)] = np.concatenate(doubled_ranks) >> 1
        is_run_start = np.zeros(len(ranks), bool)
        is_run_start[ranks] = True
        return (np.cumsum(is_run_start, dtype=np.int32) - 1).take(ranks)


def build_sort_steps(level: Level) -> list[tuple[Level, SortStep]]:
    """Build the sort steps that rank a level's suffixes, each with the level that sets its size."""
    output_field = "ranks" if level.number else "first_holders"
    field_filter = _exclude_fields("ranks", f"names{level.number}")
    if level.number and level.depth <= DIRECT_DEPTH:
        return [
            (
                level,
                SortStep(level.prefixes, _rank_by_fields, field_filter, output_field),
            )
        ]
    naming_step = SortStep(
        level.triples, _rank_by_fields, _exclude_fields(), f"names{level.below.number}"
    )
    return [
        *([(level.below, naming_step)] if level.number else []),
        *build_sort_steps(level.below),
        (level, SortStep(level.suffixes, level.merge, field_filter, output_field)),
    ]


def _rank_by_fields(records: Arrays) -> np.ndarray:
    return dense_ranks([records[offset] for offset in sorted(records, key=int)])


def _exclude_fields(*excluded: str) -> Callable[[str], bool]:
    return lambda name: name not in excluded


def _windows(
    symbols: np.ndarray, starts: np.ndarray, offsets: range | list[int]
) -> Arrays:
    return {str(offset): symbols[offset:].take(starts) for offset in offsets}


def _some(starts: np.ndarray, fraction: float) -> np.ndarray:
    if fraction >= 1:
        return starts
    rng = np.random.default_rng(starts.sum())
    return rng.choice(starts, rng.binomial(len(starts), fraction))


def _take_sample_positions(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _scatter_sample_positions(values: np.ndarray, length: int) -> np.ndarray:
    result = np.zeros(length, values.dtype)
    result[1::3], result[2::3] = np.split(values, [(length + 1) // 3])
    return result


def _scatter_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    result = np.zeros(len(mask), values.dtype)
    result[mask] = values
    return result

"""Vectorized tokenization of texts into arrays of 64-bit word hashes.

A word is a case-insensitive sequence of letters, digits and combining marks. In scripts that are
written without spaces, such as Chinese, every character is a word.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters processed per chunk, small enough for the arrays to fit in the CPU cache.
CHUNK = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)


class WordBatch(NamedTuple):
    """The tokenized words of consecutive `texts` in a batch, starting at row `first_row`."""

    first_row: int
    texts: list[str]
    counts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray

    @property
    def rows(self) -> slice:
        """The slice of input rows that these words come from."""
        return slice(self.first_row, self.first_row + len(self.texts))

    def owners(self) -> np.ndarray:
        """Return the index in `texts` of each word's source text."""
        return np.repeat(np.arange(len(self.texts)), self.counts)


def tokenize(batch: pa.Array, stem_lengths: Sequence[int] = ()) -> Iterator[WordBatch]:
    """Tokenize a batch, yielding a `WordBatch` per group of whole texts. Null texts have no words.

    `stems` has a row for each of `stem_lengths`: the hashes of the words truncated to that length.
    """
    powers, inverses = (
        np.cumprod(np.full(CHUNK, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    for first_row, texts in iter_text_batches(batch):
        starts, lengths, hashes = [], [], []
        for offset, chunk in _chunk_text("\n".join(texts) + "\n"):
            code_points, start, end = _find_words(chunk)
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(code_points * powers[: len(chunk)], out=prefix_sums[1:])
            term_ends = np.stack(
                [end, *(np.minimum(start + length, end) for length in stem_lengths)]
            )
            hashes.append(
                mix64((prefix_sums[term_ends] - prefix_sums[start]) * inverses[start])
            )
            starts.append(start + offset)
            lengths.append(end - start)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(np.concatenate(starts), text_ends), prepend=0)
        all_hashes = np.concatenate(hashes, axis=1)
        yield WordBatch(
            first_row,
            texts,
            counts,
            np.concatenate(lengths),
            all_hashes[0],
            all_hashes[1:],
        )


def iter_text_batches(
    batch: pa.Array, size: int = CHUNK // 2
) -> Iterator[tuple[int, list]]:
    """Yield batches of whole strings or byte strings, about `size` bytes each, with row offsets.

    Nulls are treated as empty, and invalid UTF-8 in strings becomes the replacement character.
    """
    is_text = batch.type in (pa.string(), pa.large_string())
    batch = batch.fill_null("").cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(batch).to_numpy().astype(np.int64) + 1)
    start_rows = np.flatnonzero(np.diff(end_offsets // size, prepend=-1)).tolist()
    for start, end in zip(start_rows, [*start_rows[1:], len(batch)]):
        values = batch[start:end].to_pylist()
        yield start, (
            [text.decode(errors="replace") for text in values] if is_text else values
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers bijectively so that every bit depends on all the others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


def _chunk_text(text: str) -> Iterator[tuple[int, str]]:
    """Yield offsets and chunks of at most `CHUNK` characters, split at whitespace if possible."""
    start = 0
    while start < len(text):
        limit = start + CHUNK
        end = (
            max(text.rfind(" ", start, limit), text.rfind("\n", start, limit)) + 1
            or limit
        )
        yield start, text[start:end]
        start = end


def _find_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text's lowercase code points and the start and end offsets of its words."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    characters = list(map(chr, alphabet.tolist()))
    lower_map = np.zeros(alphabet[-1] + 1, np.uint64)
    class_map = np.zeros(alphabet[-1] + 1, np.uint8)
    lower_map[alphabet] = [ord(character.lower()[0]) for character in characters]
    class_map[alphabet] = list(map(_classify_char, characters))

    char_classes = class_map.take(code_points)
    in_word = char_classes != _SEPARATOR
    is_letter = char_classes == _LETTER
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    start = np.flatnonzero(in_word & is_boundary[:-1])
    last = np.flatnonzero(in_word & is_boundary[1:])
    return lower_map.take(code_points), start, last + 1


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER

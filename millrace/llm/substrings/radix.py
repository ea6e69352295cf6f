"""Radix sort the records within one task by multiple unsigned integer columns.

NumPy's integer sort is several times faster than its argsort. The columns are therefore split into
digits narrow enough to fit in a 64-bit integer with the record's index in the low bits.
"""

import numpy as np

from millrace.llm.substrings.parcels import changes


def sort_records(
    columns: list[np.ndarray], tie_breakers: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order and a mask of the sorted positions where the key changes.

    `tie_breakers` are secondary sort columns, sorted only for the few ties that they resolve.
    """
    digits = _extract_digits(columns)
    order = _radix_argsort(digits)
    is_new_key = np.logical_or.reduce([changes(digit.take(order)) for digit in digits])
    if not tie_breakers:
        return order, is_new_key

    def tie_breakers_differ(indices: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce(
            [changes(column.take(indices)) for column in tie_breakers]
        )

    run_ids = np.cumsum(is_new_key, dtype=np.uint32)
    needs_sort = np.zeros(len(order) + 1, bool)
    needs_sort[run_ids[tie_breakers_differ(order) & ~is_new_key]] = True
    positions = np.flatnonzero(needs_sort[run_ids])
    tied_indices = order[positions]
    order[positions] = tied_indices[
        _radix_argsort(
            _extract_digits(
                [run_ids[positions], *(column[tied_indices] for column in tie_breakers)]
            )
        )
    ]
    is_new_key[positions] |= tie_breakers_differ(order[positions])
    return order, is_new_key


def dense_ranks(columns: list[np.ndarray]) -> np.ndarray:
    """Return each record's zero-based dense rank: the number of distinct smaller records."""
    order, is_new_key = sort_records(columns, [])
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
    return ranks


def _extract_digits(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Pack the significant bits of each 32-bit word of the columns into radix digits."""
    digit_bits = 64 - len(columns[0]).bit_length()
    digits = [np.zeros(len(columns[0]), np.uint64)]
    free_bits = digit_bits
    for column in columns:
        for word in (
            (column >> 32, column.astype(np.uint32))
            if column.itemsize > 4
            else (column,)
        ):
            word_bits = int(word.max(initial=0)).bit_length()
            if word_bits <= free_bits:
                digits[-1] <<= word_bits
                digits[-1] |= word
                free_bits -= word_bits
            else:
                overflow_bits = word_bits - free_bits
                word = word.astype(np.uint64)
                digits[-1] <<= free_bits
                digits[-1] |= word >> overflow_bits
                digits.append(word & ((1 << overflow_bits) - 1))
                free_bits = digit_bits - overflow_bits
    return digits


def _radix_argsort(digits: list[np.ndarray]) -> np.ndarray:
    """Return the sort order using one stable pass per digit, least significant first."""
    index_bits = len(digits[0]).bit_length()
    indices = np.arange(len(digits[0]), dtype=np.uint64)
    order = None
    for digit in reversed(digits):
        keys = (digit if order is None else digit.take(order)) << index_bits
        keys |= indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order

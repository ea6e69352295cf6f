"""Serialize named integer arrays into parcels: Spark rows holding thousands of small records.

A suffix sort has one record per byte. Storing each as a Spark row would take many times the space.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

Arrays = dict[str, np.ndarray]

# `address` identifies the destination task, and `sender` is where the response should be routed.
PARCEL_SCHEMA = "address bigint, sender bigint, arrays map<string, binary>"
_ARRAYS_TYPE = pa.map_(pa.string(), pa.binary())
# The array's dtype, its length, and a mask of the byte planes that contain non-zero values.
_HEADER_FORMAT = "<3sI8s"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)


def pack(sender: int, messages: Iterable[tuple[int, Arrays]]) -> pa.RecordBatch:
    """Serialize one parcel per address, splitting arrays into byte planes for better compression."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode(array: np.ndarray) -> bytes:
        plane_mask = np.bitwise_or.reduce(array).tobytes()
        raw = np.ascontiguousarray(array).view(np.uint8)
        planes = np.array(
            [
                raw[offset :: array.itemsize]
                for offset, is_used in enumerate(plane_mask)
                if is_used
            ]
        )
        return struct.pack(
            _HEADER_FORMAT, array.dtype.str.encode(), len(array), plane_mask
        ) + compress(planes)

    addresses, payloads = [], []
    for address, arrays in messages:
        addresses.append(address)
        payloads.append([(name, encode(array)) for name, array in arrays.items()])
    columns = np.array(addresses, np.int64), np.full(len(addresses), sender, np.int64)
    return pa.record_batch(
        [*columns, pa.array(payloads, _ARRAYS_TYPE)], ["address", "sender", "arrays"]
    )


def unpack(
    parcels: pa.RecordBatch | pa.Table, column: str = "arrays"
) -> Iterator[tuple[int, int, Arrays]]:
    """Deserialize each parcel into its address, sender and arrays."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode(encoded: bytes) -> np.ndarray:
        dtype, length, plane_mask = struct.unpack_from(_HEADER_FORMAT, encoded)
        array = np.zeros(length, dtype)
        raw = array.view(np.uint8)
        planes = np.frombuffer(decompress(encoded[_HEADER_SIZE:]), "u1")
        for offset, is_used in enumerate(plane_mask):
            if is_used:
                raw[offset :: array.itemsize], planes = planes[:length], planes[length:]
        return array

    routing_columns = parcels["address"].to_pylist(), parcels["sender"].to_pylist()
    for address, sender, payload in zip(*routing_columns, parcels[column]):
        yield address, sender, {
            name: decode(encoded) for name, encoded in payload.as_py()
        }


def split_by_address(
    addresses: np.ndarray, records: Arrays
) -> Iterator[tuple[int, Arrays]]:
    """Group records by address. The records must already be sorted by `addresses`."""
    starts = np.flatnonzero(changes(addresses)).tolist()
    for start, end in zip(starts, [*starts[1:], len(addresses)]):
        yield int(addresses[start]), {
            name: array[start:end] for name, array in records.items()
        }


def take(records: Arrays, indices: np.ndarray) -> Arrays:
    """Select the records at `indices` from every field array."""
    return {name: array.take(indices) for name, array in records.items()}


def concatenate(parts: list[Arrays]) -> Arrays:
    """Concatenate the records of one or more parts, preserving order."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    indices = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    indices += np.arange(len(indices))
    return indices


def to_byte_strings(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """View `values` as an Arrow binary array in which element `i` holds `counts[i]` values."""
    offsets = pa.array(np.append(0, np.cumsum(counts)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_byte_strings(
    strings: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `to_byte_strings` for one or more strings, returning the flat values and counts."""
    strings = strings.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data[bounds[0] : bounds[-1]], dtype),
        np.diff(bounds) // itemsize,
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start

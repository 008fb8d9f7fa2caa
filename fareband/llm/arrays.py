"""Small NumPy and Arrow routines that tasks share."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which none of the keys changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def text_slices(texts: pa.Array, n_bytes: int, n_rows: int = 8192) -> Iterator[slice]:
    """Cut a column of texts into stretches of about ``n_bytes`` and at most ``n_rows``. No text is divided."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, lengths = find_runs(
        lengths_to_offsets(sizes)[:-1] // n_bytes, np.arange(len(sizes)) // n_rows
    )
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def pack_by_address(
    addresses: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack parallel arrays into one row per ``address``, with each array's share as bytes.

    A shuffle then moves a few bytes per element instead of a row.
    """
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(addresses[order])
    packed = {"address": pa.array(addresses[order[starts]].astype(np.int64))}
    for name, values in columns.items():
        byte_offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values[order])]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return packed


def unpack_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The elements of a column of ``parcels``, end to end."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

"""Helpers for processing Arrow string and list arrays within a task as flat NumPy values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield consecutive row slices within `max_bytes` and `max_rows`. An oversized text gets its own slice."""
    offsets = offsets_from_lengths(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into a list array's flattened values. Null lists are treated as empty."""
    return offsets_from_lengths(pc.list_value_length(lists).fill_null(0).to_numpy())


def unpack(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a numeric list array."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def to_padded_matrix(
    lists: pa.Array, fill_value: int = 0, min_width: int = 1
) -> np.ndarray:
    """Convert integer lists to the rows of a matrix, right-padded with `fill_value`."""
    values, offsets = unpack(lists)
    lengths = np.diff(offsets)
    matrix = np.full(
        (len(lengths), lengths.max(initial=min_width)), fill_value, np.int64
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pack(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_as_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Encode each matrix row as a single binary value."""
    width = matrix.shape[1] * matrix.itemsize
    return pack_bytes(
        np.ascontiguousarray(matrix).reshape(-1).view(np.uint8),
        np.arange(len(matrix) + 1) * width,
    )


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each row's values with `ufunc`, returning zero for empty rows."""
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def concatenate_rows(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    values, inner_offsets = unpack(lists)
    return pack(values, inner_offsets[offsets])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)

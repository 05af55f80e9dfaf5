"""NumPy idioms shared by the operators that do arithmetic inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """A non-empty column of equally long lists as the rows of a matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unroll half-open ranges: for each number in each range, the range's index and the number."""
    lengths = ends - starts
    owners = np.repeat(np.arange(len(starts)), lengths)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(lengths))[owners]


def divided(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """As `numpy.divmod` for integers, which lacks the fast path that division by a single number has."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def to_nullable_array(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Numbers as an Arrow array of that `kind`, with null for NaN. Arrow itself would test them one by one."""
    present = values == values
    if values.dtype.kind == "f" and pa.types.is_integer(kind):
        values = np.where(present, values, 0)
    data = np.ascontiguousarray(values, kind.to_pandas_dtype())
    buffers = [
        pa.py_buffer(np.packbits(present, bitorder="little")),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(data), buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the output function of the SplitMix64 generator."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

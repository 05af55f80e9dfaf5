"""Arrow and NumPy helpers for processing batches of text within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.operators.arrays import splitmix64

SLICE_BYTES = 2 << 20

# Fixed overhead added to each value's size, so that slices of very small values also have a bounded row count.
_ROW_OVERHEAD_BYTES = 1024


def estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string or numeric list. Nulls count as 0."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` each to bound task memory. Values are never split."""
    slice_ids = (
        offsets(estimate_byte_sizes(values) + _ROW_OVERHEAD_BYTES)[:-1] // slice_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values.slice(start, end - start)


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    return build_list_array(np.concatenate(arrays), [len(array) for array in arrays])


def from_list_array(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row. The column must not contain nulls."""
    values = pc.list_flatten(column).to_numpy()
    return [
        values[start:end]
        for start, end in pairwise(offsets(pc.list_value_length(column).to_numpy()))
    ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their `offsets`. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def to_numpy_mask(mask: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask, treating null as false."""
    return mask.fill_null(False).to_numpy(zero_copy_only=False)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is faster than the hash table in `numpy.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: flat `codes` into the `spellings` vocabulary, with per-text counts in `lengths`."""

    spellings: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null texts produce no tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        empty_counts = np.diff(
            np.searchsorted(np.flatnonzero(~is_non_empty), offsets(lengths))
        )
        encoded = (
            tokens.filter(is_non_empty) if empty_counts.any() else tokens
        ).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths - empty_counts
        )

    @classmethod
    def lower_case(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters, then tokenize with `of`."""
        return cls.of(pc.ascii_lower(texts))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        data, byte_offsets = utf8_bytes(self.spellings)
        positions = np.arange(len(data)) - np.repeat(
            byte_offsets[:-1], np.diff(byte_offsets)
        )
        return splitmix64(
            np.add.reduceat(splitmix64(positions << 8 | data), byte_offsets[:-1])
        )[self.codes]

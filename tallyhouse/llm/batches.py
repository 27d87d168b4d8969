"""Utilities for processing Arrow text batches in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 21

Kernel = Callable[[pa.Array], pa.Array]


def slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices whose total size, excluding the last value, is below ``limit``."""
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES``, keeping texts whole. Nulls become empty strings."""
    for chunk in slice_by_size(texts, pc.binary_length(texts), SLICE_BYTES):
        yield chunk.fill_null("")


def apply_text_kernel(
    text: Column, return_type: str, kernel_factory: Callable[[], Kernel]
) -> Column:
    """Apply a kernel to text slices in an Arrow UDF, calling ``kernel_factory`` once per task."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, slice_texts(batch))

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and recompute it.
    return arrow_udf(run, return_type).asNondeterministic()(text.cast("string"))


class TextSegments(NamedTuple):
    """Dictionary-encoded text segments. Text i spans ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    first_bytes: np.ndarray
    bounds: np.ndarray


def split_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TextSegments:
    """Split texts using ``find_boundaries``, which maps n UTF-8 bytes to n - 1 split flags."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(split_offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(split_offsets, offsets)
    return TextSegments(
        segments.dictionary,
        segments.indices.to_numpy(),
        data[split_offsets[:-1]],
        bounds,
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )


def is_punctuation(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F) & ~is_alphanumeric(data)


def word_hashes(
    texts: pa.Array, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offsets into it."""

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        is_boundary = np.diff(is_space(data))
        return (
            is_boundary | np.diff(is_punctuation(data))
            if split_punctuation
            else is_boundary
        )

    segments = split_texts(texts, find_boundaries)
    distinct = segments.distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    word_indices = np.flatnonzero(~is_space(segments.first_bytes))
    return hashes[segments.codes[word_indices]], np.searchsorted(
        word_indices, segments.bounds
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary element."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)

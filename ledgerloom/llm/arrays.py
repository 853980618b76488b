"""Task-local ragged array utilities. A ragged array is stored as a flat array of values plus per-row counts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 mixer. Each salt gives a different bijection."""
    mixed = values + np.atleast_1d(salt + 1).astype(np.uint64) * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[
            counts_to_offsets(counts)
        ]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row into one Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes in `column`."""
    release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets(counts_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks, so allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()

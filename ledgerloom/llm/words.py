"""Vectorised word splitting and hashing for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    counts_to_offsets,
    row_sums,
    ragged_indices,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_normalisation_table(separators: bytes, fold_digits: bool = False) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z, maps separators to spaces and, optionally, digits to 0."""
    digits = string.digits.encode() if fold_digits else b""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators + digits,
        string.ascii_lowercase.encode() + b" " * len(separators) + b"0" * len(digits),
    )


class Words(NamedTuple):
    """The words in a batch of texts, in order: each word's 64-bit hash and byte length, and each text's word count."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.hashes)) + np.repeat(
            np.arange(len(self.counts)) * (size - 1), self.counts
        )
        padded = np.zeros(
            len(self.hashes) + (len(self.counts) + 1) * (size - 1), np.uint64
        )
        padded[positions] = self.hashes
        combined = np.zeros(len(padded) - size + 1, np.uint64)
        for offset in range(size):
            combined *= GOLDEN_GAMMA
            combined += padded[offset : offset + len(combined)]
        return mix64(combined[positions])


def find_words(texts: pa.Array | pa.ChunkedArray, normalisation_table: bytes) -> Words:
    """Apply a table from `build_normalisation_table`, then split on spaces. A null text has no words."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    data, offsets = from_binary(
        pc.binary_join_element_wise(
            raw, pa.scalar(b"", raw.type), pa.scalar(b" ", raw.type)
        )
    )
    normalised = np.frombuffer(
        b" " + data.tobytes().translate(normalisation_table) + b" " * 8, np.uint8
    )
    in_word = normalised != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        _hash_spans(normalised[1:], starts, lengths),
        lengths,
        np.diff(np.searchsorted(starts, offsets)),
    )


def distinct_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the distinct count per row."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return values[is_first], row_sums(is_first, counts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte chunks. Most words fit in the first chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span, chunk = ragged_indices(extra_chunk_counts)
    offsets = 8 * (chunk + 1)
    extra_chunks = (
        uint64_view[starts[long_spans][span] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[long_spans][span] - offsets, 8)]
    )
    hashes[long_spans] += row_sums(mix64(extra_chunks, -offsets), extra_chunk_counts)
    return hashes

"""Feature extraction for the quality classifier. Each feature covers the full text and ranges from 0 to about 1."""

import string

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import from_binary, row_sums, run_starts
from ledgerloom.llm.words import WHITE_SPACE, find_words, build_normalisation_table

WORD_BUCKETS = 128

_NORMALISATION_TABLE = build_normalisation_table(WHITE_SPACE)
_PROSE_MARKS = ".,;:'\"()-?"
_SYMBOLS = [char for char in string.punctuation if char not in _PROSE_MARKS]
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b" ",
    b"\n",
    _PROSE_MARKS.encode(),
    "".join(_SYMBOLS).encode(),
    *(symbol.encode() for symbol in _SYMBOLS),
]
_IN_CLASS = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: character classes, repetition, length and a hashed bag of words.

    Proportions are square-root transformed to stabilise their variance. Null texts are treated as empty and produce
    all zeros.
    """
    data, offsets = from_binary(texts.fill_null(""))
    byte_counts = _count_per_row(data, np.diff(offsets), 256)
    words = find_words(texts, _NORMALISATION_TABLE)
    row_prefix = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts) << 40
    word_counts = [
        row_sums(~run_starts(row_prefix | words.hashes >> 24), words.counts),
        row_sums(
            ~run_starts(np.sort(row_prefix | words.ngrams(3) >> 24)), words.counts
        ),
        row_sums(words.lengths == 1, words.counts),
        row_sums(words.lengths > 24, words.counts),
        _count_per_row(
            (words.hashes % WORD_BUCKETS).astype(np.int64), words.counts, WORD_BUCKETS
        ),
    ]
    proportions = [
        byte_counts @ _IN_CLASS / np.maximum(np.diff(offsets), 1)[:, None],
        np.column_stack(word_counts) / np.maximum(words.counts, 1)[:, None],
    ]
    return np.column_stack(
        [np.log1p(words.counts) / 16, *map(np.sqrt, proportions)]
    ).astype(np.float32)


def _count_per_row(
    values: np.ndarray, row_lengths: np.ndarray, num_bins: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(row_lengths)) * num_bins, row_lengths)
    flat_indices += values
    return np.bincount(flat_indices, minlength=len(row_lengths) * num_bins).reshape(
        -1, num_bins
    )

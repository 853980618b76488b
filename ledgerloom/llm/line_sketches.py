"""Candidate generation for edit similarity, using MinHash sketches of character n-grams (Broder 1997).

The probability that two lines agree on a MinHash equals the Jaccard similarity of their n-grams. The expected Jaccard
similarity at the threshold determines the number of blocks (LSH bands of a few MinHashes each) and how many MinHashes
may differ.

Short lines need short n-grams for any to survive an edit, but unrelated long lines share most short n-grams. Each pair
is therefore compared at the scale of its longer line, and a line is sketched at every scale a similar line could have.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, run_offsets

NUM_MINHASHES = 64

# Length classes wrap around modulo LENGTH_CLASSES. Similar lines are at most MAX_LENGTH_CLASS_GAP classes apart.
LENGTH_CLASSES = 64
MAX_LENGTH_CLASS_GAP = 4

# Per scale: (maximum line length, n-gram size, MinHashes per block).
_SCALES = ((32, 3, 3), (128, 6, 3), (1024, 8, 3), (2**31, 16, 2))
# Assumed length of a run of edited characters, shorter than a word. More scattered edits change more n-grams.
_EDIT_RUN = 3
# Target false-negative rate for a pair exactly at the threshold, assuming independent blocks.
_MAX_MISS_RATE = 0.05

# N-grams per chunk, sized to stay in the CPU cache while all permutations are applied.
_GRAMS_PER_STEP = 2**15

_MULTIPLIERS = mix64(np.arange(NUM_MINHASHES, dtype=np.uint64)).astype(np.uint32) | 1


class Scale(NamedTuple):
    """LSH parameters for pairs whose longer line has `shortest` to `longest` characters.

    Each row of `blocks` holds the MinHash indices of one block.
    """

    shortest: int
    longest: int
    gram: int
    blocks: np.ndarray
    radius: int


class LineSketcher:
    """Builds MinHash sketches: uint16 rows with two values for the line length, then a slot of MinHashes per scale."""

    def __init__(self, min_similarity: float) -> None:
        self.min_similarity = min_similarity
        starts = [1, *(max_length + 1 for max_length, *_ in _SCALES[:-1])]
        self.scales = [
            _build_scale(start, *scale, min_similarity)
            for start, scale in zip(starts, _SCALES, strict=True)
        ]
        ends = np.array([scale.longest for scale in self.scales])
        self.slots = int(sum(self._is_on(scale, ends) for scale in self.scales).max())
        self.width = 2 + self.slots * NUM_MINHASHES
        self.outline_bytes = self.width + 2

    def sketch(self, lines: list[str]) -> np.ndarray:
        lengths = np.array([len(line) for line in lines], np.int64)
        sketches = np.zeros((len(lines), self.width), np.uint16)
        sketches[:, 0], sketches[:, 1] = np.divmod(lengths, 2**16)
        for scale_index, scale in enumerate(self.scales):
            if len(rows := np.flatnonzero(self._is_on(scale, lengths))):
                sketches[rows, self._slot(scale_index)] = _compute_minhashes(
                    [lines[row] for row in rows], scale.gram
                )
        return sketches

    def to_bytes(self, sketches: np.ndarray) -> np.ndarray:
        """Serialise each sketch as its low bytes followed by its high bytes.

        The first `outline_bytes` bytes form a truncated sketch: the line length and the low byte of each MinHash.
        """
        return np.hstack([sketches.astype(np.uint8), (sketches >> 8).astype(np.uint8)])

    def from_bytes(self, rows: np.ndarray) -> np.ndarray:
        """Deserialise full or truncated `to_bytes` rows. Equal MinHashes remain equal after truncation."""
        sketches = rows[:, : self.width].astype(np.uint16)
        high_bytes = rows[:, self.width :].astype(np.uint16)
        sketches[:, : high_bytes.shape[1]] |= high_bytes << 8
        return sketches

    def blocks(
        self, sketches: np.ndarray, part: slice = slice(None)
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each scale, yield the indices of the rows it applies to and their hashes for the blocks in `part`."""
        lengths = _decode_lengths(sketches)
        for scale_index, scale in enumerate(self.scales):
            rows = np.flatnonzero(self._is_on(scale, lengths))
            minhashes = sketches[rows, self._slot(scale_index)]
            indices = scale.blocks[part]
            blocks = minhashes.take(
                indices.take(range(4), axis=1, mode="clip").ravel(), axis=1
            ).view(np.uint64)
            blocks &= 2 ** (16 * indices.shape[1]) - 1
            yield rows, mix64(
                blocks, np.arange(len(scale.blocks))[part] + (scale_index + 1 << 32)
            )

    def length_classes(self, sketches: np.ndarray) -> np.ndarray:
        """Return each row's length class. Classes are widened slightly so that rounding errors never exclude a pair."""
        width = 1e-6 - math.log(self.min_similarity) / MAX_LENGTH_CLASS_GAP
        return (np.log(_decode_lengths(sketches)) / width).astype(
            np.int64
        ) % LENGTH_CLASSES

    def length_test(self, sketches: np.ndarray) -> Callable[..., np.ndarray]:
        """Return a predicate that checks whether the lengths of row pairs are compatible with `min_similarity`."""
        lengths = _decode_lengths(sketches)
        min_lengths = np.ceil(self.min_similarity * lengths - 1e-9).astype(np.int64)
        return lambda left, right: (lengths[left] >= min_lengths[right]) & (
            lengths[right] >= min_lengths[left]
        )

    def closeness_test(self, sketches: np.ndarray) -> Callable[..., np.ndarray]:
        """Return a predicate that checks row pairs for compatible lengths and at most `radius` differing MinHashes."""
        length_filter = self.length_test(sketches)
        row_scales = np.searchsorted(
            [scale.longest for scale in self.scales], _decode_lengths(sketches)
        )
        radii = np.array([scale.radius for scale in self.scales])
        minhashes = sketches[:, 2:].copy().reshape(-1, NUM_MINHASHES)

        def sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = length_filter(left, right)
            left, right = left[is_match], right[is_match]
            scale = np.maximum(row_scales[left], row_scales[right])
            lhs, rhs = (
                minhashes.take(side * self.slots + scale % self.slots, axis=0)
                for side in (left, right)
            )
            is_match[is_match] = (
                np.bitwise_count(np.packbits(lhs != rhs).view(np.uint64))
                <= radii[scale]
            )
            return is_match

        return sketches_match

    def _is_on(self, scale: Scale, lengths: np.ndarray) -> np.ndarray:
        return (lengths >= self.min_similarity * scale.shortest - 1e-9) & (
            lengths <= scale.longest
        )

    def _slot(self, scale_index: int) -> slice:
        start = 2 + scale_index % self.slots * NUM_MINHASHES
        return slice(start, start + NUM_MINHASHES)


def _build_scale(
    min_length: int,
    max_length: int,
    ngram_size: int,
    block_size: int,
    min_similarity: float,
) -> Scale:
    # Lines at the smallest scale are too short for runs of edits.
    run_length = _EDIT_RUN if min_length > 1 else 1
    intact_fraction = min_similarity ** (1 + (ngram_size - 1) / run_length)
    jaccard = intact_fraction / (2 - intact_fraction)
    # At a low threshold, too few MinHashes match to fill a larger block.
    block_size = max(min(block_size, int(NUM_MINHASHES * jaccard / 3)), 1)
    blocks = np.array(list(combinations(range(NUM_MINHASHES), block_size)))
    num_blocks = math.ceil(
        -math.log(_MAX_MISS_RATE) / max(jaccard**block_size, 1 / len(blocks))
    )
    selected = np.argsort(mix64(np.arange(len(blocks), dtype=np.uint64)))[:num_blocks]
    min_matches = int(
        NUM_MINHASHES * jaccard - 3 * math.sqrt(NUM_MINHASHES * jaccard * (1 - jaccard))
    )
    return Scale(
        min_length,
        max_length,
        ngram_size,
        blocks[selected],
        NUM_MINHASHES - max(min_matches, block_size),
    )


def _decode_lengths(sketches: np.ndarray) -> np.ndarray:
    return sketches[:, 0].astype(np.int64) << 16 | sketches[:, 1]


def _compute_minhashes(lines: list[str], ngram_size: int) -> np.ndarray:
    """Compute a 16-bit MinHash per line and permutation. Padding puts every character in the same number of n-grams."""
    padding = "\n" * (ngram_size - 1)
    code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    )
    offsets = counts_to_offsets(
        np.array([len(line) + ngram_size - 1 for line in lines])
    )
    minhashes = np.empty((NUM_MINHASHES, len(lines)), np.uint32)
    for first, end in pairwise(run_offsets(offsets[:-1] // _GRAMS_PER_STEP)):
        ngram_hashes = _hash_ngrams(
            code_points[offsets[first] : offsets[end] + ngram_size - 1], ngram_size
        )
        permuted = np.empty_like(ngram_hashes)
        starts = offsets[first:end] - offsets[first]
        for multiplier, minima in zip(
            _MULTIPLIERS, minhashes[:, first:end], strict=True
        ):
            np.minimum.reduceat(
                np.multiply(ngram_hashes, multiplier, out=permuted), starts, out=minima
            )
    return minhashes.T.astype(np.uint16)


def _hash_ngrams(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every character n-gram. Each bit of `ngram_size` doubles the span covered."""
    hashes = unigrams = code_points.astype(np.uint64)
    span = 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(int(GOLDEN_GAMMA), span, 2**64))
            + hashes[span:]
        )
        span = 2 * span
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + unigrams[span:]
            span = span + 1
    return mix64(hashes).astype(np.uint32)

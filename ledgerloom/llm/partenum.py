"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are bucketed into bands by size. Two sets with Jaccard similarity at least t have a Hamming distance of at most
(1 - t) / (1 + t) times the sum of their sizes. Each band partitions the feature domain into enough groups that such
sets differ by at most one feature in some group. Each group is split into three parts, and all two-part subsets are
enumerated. A signature is a set's features in one subset, so the two sets share a signature. Pairs are matched in the
band of the larger set, so a set also generates signatures in the next band if it could have a match there.

More groups are used than this guarantee requires. It takes two differences to invalidate all signatures of a group in
which a set has two non-empty parts, and one if it has only one. The surplus of this total over the maximum distance to
a match is the set's `spare`. Given a global signature order, each set can prune its last `spare` signatures and its
empty ones: a similar pair could lose its first common signature only if all earlier ones were invalidated.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import mix64, counts_to_offsets, row_sums, ragged_indices

PARTS = 3

# Headroom over the minimum group count: a factor, plus a constant for small sets, whose features spread unevenly.
_GROUP_COUNT_FACTOR = 1.25
_EXTRA_GROUPS = 4
_BAND_GROWTH = Fraction(3, 2)


class Signatures(NamedTuple):
    """Signature values, the row index of each signature's set, and the number of signatures each set may prune."""

    values: np.ndarray
    rows: np.ndarray
    spare: np.ndarray


class PartEnum:
    def __init__(self, threshold: Fraction):
        self._shared = threshold.numerator
        self._all = threshold.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / threshold))
            )
        self._band_tops = np.array([*upper_bounds, upper_bounds[-1]])
        min_groups = (self._most_differences(2 * self._band_tops) + 1) / 2
        self._band_groups = (
            np.ceil(_GROUP_COUNT_FACTOR * min_groups).astype(np.int64) + _EXTRA_GROUPS
        )

    def sign(
        self, features: np.ndarray, sizes: np.ndarray, next_band: bool
    ) -> Signatures:
        """Generate signatures for sets of uniformly hashed uint64 features, in their own band or the next one."""
        max_match_size = sizes * self._all // self._shared
        base_band = np.searchsorted(self._band_tops, sizes)
        is_eligible = (
            max_match_size > self._band_tops[base_band] if next_band else sizes > 0
        )
        band = base_band + next_band
        group_counts = np.where(is_eligible, self._band_groups[band], 0)

        part_sums = _partition_sums(
            features[np.repeat(is_eligible, sizes)],
            sizes * is_eligible,
            group_counts * PARTS,
        )
        parts = [part_sums[part::PARTS] for part in range(PARTS)]
        subset_sums = np.repeat(sum(parts), PARTS) - part_sums
        non_empty_counts = sum((part != 0).astype(np.int8) for part in parts)
        max_distance = self._most_differences(
            sizes + np.minimum(max_match_size, self._band_tops[band])
        )
        spare = (
            row_sums(np.minimum(non_empty_counts, 2), group_counts) - max_distance - 1
        )

        rows, subset = ragged_indices(group_counts * PARTS)
        keep_mask = (subset_sums != 0) | (spare < 0)[rows]
        rows, subset = rows[keep_mask], subset[keep_mask]
        return Signatures(
            mix64(subset_sums[keep_mask], band[rows] << 40 | subset),
            rows,
            np.maximum(spare, 0),
        )

    def _most_differences(self, summed_sizes: np.ndarray) -> np.ndarray:
        return summed_sizes * (self._all - self._shared) // (self._all + self._shared)


def _partition_sums(
    features: np.ndarray, sizes: np.ndarray, part_counts: np.ndarray
) -> np.ndarray:
    """Partition the domain evenly into `part_counts` parts per set, and sum each part's features as its fingerprint."""
    part_offsets = counts_to_offsets(part_counts)
    part_indices = (
        (features >> 32) * np.repeat(part_counts.astype(np.uint64), sizes) >> 32
    ).astype(np.int64)
    sums = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(sums, part_indices + np.repeat(part_offsets[:-1], sizes), features)
    return sums

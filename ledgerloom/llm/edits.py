"""String similarity checks based on a Levenshtein distance threshold."""

import numpy as np

from ledgerloom.llm.arrays import (
    counts_to_offsets,
    row_sums,
    run_offsets,
    ragged_indices,
)

_ANCHOR_LENGTH = 12
_TRIGRAM_BINS = 8191

# A chunk has one character per bit of a uint64. Characters in the same class compare as equal.
_CHUNK_LENGTH = 64
_NUM_CHAR_CLASSES = 64
# Vectorised chunk search is only worthwhile for batches in this size range, and for strings up to this length.
_MIN_CHUNKS = 256
_MAX_CHUNKS = 8192
_MAX_SEARCH_LENGTH = 4096

# The minimum number of DP tables worth vectorising. On that path, the most frequent characters get dedicated classes.
_MIN_TABLES = 8
_COMMON_CHARACTERS = 128


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether 1 - edit distance / length of the longer string is at least `min_similarity`. The result is exact."""
    max_edits = int((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    if _has_greedy_alignment(left, right, max_edits):
        return True
    return (
        not _lower_bound_exceeds(left, right, max_edits)
        and edit_distance(left, right) <= max_edits
    )


def are_similar_fast_path(left: str, right: str, min_similarity: float) -> bool:
    """Approximate `are_similar` cheaply, accepting almost all near-duplicates with no false positives."""
    max_edits = int((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
    return _has_greedy_alignment(*_strip_common_affixes(left, right), max_edits)


def are_similar_batch(
    texts: list[str], left: np.ndarray, right: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Evaluate `are_similar` for pairs of indices into `texts`. Much faster than per-pair calls when no fast path applies."""
    lengths, longer, shorter, max_edits = _order_pairs_by_length(
        texts, left, right, min_similarity
    )
    is_similar, needs_check = np.ones((2, len(left)), bool)
    eligible = np.flatnonzero(
        (lengths[shorter] > 0) & (lengths[longer] <= _MAX_SEARCH_LENGTH)
    )
    eligible = eligible[np.argsort(-lengths[longer[eligible]])]
    for batch in np.split(
        eligible,
        run_offsets(
            lengths[longer[eligible]].cumsum() // (_CHUNK_LENGTH * _MAX_CHUNKS)
        )[1:-1],
    ):
        if lengths[longer[batch]].sum() >= _MIN_TABLES * lengths[longer[batch]].max(
            initial=1
        ):
            lower_bounds, is_exact = _distance_lower_bounds(
                texts, lengths, longer[batch], shorter[batch]
            )
            is_similar[batch] = lower_bounds <= max_edits[batch]
            needs_check[batch] = is_similar[batch] & ~is_exact
    for pair_idx in np.flatnonzero(needs_check):
        is_similar[pair_idx] = are_similar(
            texts[left[pair_idx]], texts[right[pair_idx]], min_similarity
        )
    return is_similar


def may_be_similar(
    texts: list[str], left: np.ndarray, right: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Prefilter pairs of indices into `texts`, with no false negatives relative to `are_similar`.

    The longer string is split into chunks, and each is searched for in the window of the shorter string that the edit
    budget allows. The sum of the chunks' independent minimum edit counts is a lower bound on the edit distance.
    """
    lengths, longer, shorter, max_edits = _order_pairs_by_length(
        texts, left, right, min_similarity
    )
    pair_idx, chunk_idx = ragged_indices(
        -(-lengths[longer] // _CHUNK_LENGTH) * (lengths[longer] <= _MAX_SEARCH_LENGTH)
    )
    if len(pair_idx) < _MIN_CHUNKS:
        return np.ones(len(left), bool)

    (patterns, pattern_idx), (targets, target_idx) = (
        np.unique(ids[pair_idx], return_inverse=True) for ids in (longer, shorter)
    )
    bitmasks, sizes, chunk_offsets = _build_chunk_bitmasks(
        _to_char_classes(texts, patterns), lengths[patterns]
    )
    max_left_shift = (max_edits + lengths[longer] - lengths[shorter]) // 2
    starts = (
        counts_to_offsets(lengths[targets])[target_idx]
        + chunk_idx * _CHUNK_LENGTH
        - max_left_shift[pair_idx]
    )
    chunk_idx = chunk_offsets[pattern_idx] + chunk_idx
    classes = _to_char_classes(texts, targets)
    steps = sizes[chunk_idx] + max_edits[pair_idx]
    edits = np.zeros(len(pair_idx))
    for batch in np.array_split(
        np.argsort(-steps, kind="stable"), len(pair_idx) // _MAX_CHUNKS + 1
    ):
        edits[batch] = _myers_search(
            bitmasks,
            chunk_idx[batch],
            sizes[chunk_idx[batch]],
            classes,
            starts[batch],
            steps[batch],
        )
    return np.bincount(pair_idx, edits, len(left)) <= max_edits


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the Myers (1999) bit-vector algorithm, one DP table column per step.

    `vp`/`vn` and `hp`/`hn` mark the positive/negative vertical and horizontal deltas, and `d0` the zero diagonal deltas.
    """
    if not left:
        return len(right)
    bitmasks: dict[str, int] = {}
    for position, char in enumerate(left):
        bitmasks[char] = bitmasks.get(char, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    vp, vn = full_mask, 0
    for char in right:
        matches = bitmasks.get(char, 0) | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return len(right) + vp.bit_count() - vn.bit_count()


def _order_pairs_by_length(
    texts: list[str], left: np.ndarray, right: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, ...]:
    """Return all text lengths and, for each pair, the indices of the longer and shorter text and the edit budget."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    longer, shorter = np.where(
        lengths[left] >= lengths[right], [left, right], [right, left]
    )
    return (
        lengths,
        longer,
        shorter,
        ((1 - min_similarity) * lengths[longer] + 1e-9).astype(np.int64),
    )


def _to_code_points(texts: list[str], indices: np.ndarray) -> np.ndarray:
    return np.frombuffer(
        "".join(texts[i] for i in indices.tolist()).encode("utf-32-le"), "<u4"
    )


def _to_char_classes(texts: list[str], indices: np.ndarray) -> np.ndarray:
    return _to_code_points(texts, indices).astype(np.uint8) % _NUM_CHAR_CLASSES


def _distance_lower_bounds(
    texts: list[str], lengths: np.ndarray, longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower bound on each pair's edit distance, and whether it is known to be exact.

    Pairs must be sorted longest first. This is a vectorised `edit_distance` with one uint64 per chunk. Each chunk
    lags one column behind the previous chunk, which supplies its carry bits.
    """
    longer_chars = _to_code_points(texts, longer)
    shorter_chars = _to_code_points(texts, shorter)
    frequency = np.bincount(longer_chars, minlength=shorter_chars.max() + 1)
    classes = (np.arange(len(frequency)) % _NUM_CHAR_CLASSES).astype(np.uint8)
    present_chars = np.flatnonzero(frequency)
    common_chars = present_chars[
        np.argsort(-frequency[present_chars])[:_COMMON_CHARACTERS]
    ]
    num_classes = _NUM_CHAR_CLASSES + len(common_chars)
    classes[common_chars] = np.arange(_NUM_CHAR_CLASSES, num_classes)
    longer_chars = classes[longer_chars]
    shorter_chars = classes[shorter_chars]

    chunk_counts = -(-lengths[longer] // _CHUNK_LENGTH)
    pair_idx, chunk_pos = ragged_indices(chunk_counts)
    sizes = np.minimum(
        lengths[longer][pair_idx] - chunk_pos * _CHUNK_LENGTH, _CHUNK_LENGTH
    )
    (chunk_idx, bit_pos), bitmasks = ragged_indices(sizes), np.zeros(
        len(pair_idx) * num_classes, np.uint64
    )
    np.add.at(
        bitmasks,
        chunk_idx * num_classes + longer_chars,
        np.uint64(1) << bit_pos.view(np.uint64),
    )

    mask_offsets, starts = (
        np.arange(len(pair_idx)) * num_classes,
        counts_to_offsets(lengths[shorter])[pair_idx] - chunk_pos,
    )
    last_steps = lengths[shorter][pair_idx] + chunk_pos - 1
    max_steps = (lengths[longer] + chunk_counts)[pair_idx]
    finish_order = np.argsort(last_steps)
    finish_offsets = counts_to_offsets(np.bincount(last_steps)).tolist()
    is_first = (chunk_pos == 0).astype(np.uint64)
    has_previous = (chunk_pos > 0).astype(np.uint64)
    vp, vn, final_vp, final_vn = np.zeros((4, len(pair_idx)), np.uint64)
    hp_carry, hn_carry = np.zeros((2, len(pair_idx) + 1), np.uint64)
    for step in range(len(finish_offsets) - 1):
        if step % _CHUNK_LENGTH == 0:
            num_active = np.count_nonzero(max_steps > step)
            mask_offsets, starts, vp, vn = (
                values[:num_active] for values in (mask_offsets, starts, vp, vn)
            )
        if step < chunk_counts[0]:
            is_starting = chunk_pos[:num_active] == step
            vp[is_starting], vn[is_starting] = ~np.uint64(0), 0
        hp_in = hp_carry[:num_active] | is_first[:num_active]
        hn_in = hn_carry[:num_active] & has_previous[:num_active]
        matches = (
            bitmasks.take(mask_offsets + shorter_chars.take(starts + step, mode="clip"))
            | hn_in
        )
        d0 = ((matches & vp) + vp ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        hp_carry[1 : num_active + 1], hn_carry[1 : num_active + 1] = (
            hp >> _CHUNK_LENGTH - 1,
            hn >> _CHUNK_LENGTH - 1,
        )
        hp = hp << 1 | hp_in
        vp, vn = hn << 1 | hn_in | ~(d0 | hp), hp & d0
        if len(
            finished := finish_order[finish_offsets[step] : finish_offsets[step + 1]]
        ):
            final_vp[finished], final_vn[finished] = vp[finished], vn[finished]
    padding = (_CHUNK_LENGTH - sizes).astype(np.uint64)
    deltas = np.bitwise_count(final_vp << padding).astype(np.int64) - np.bitwise_count(
        final_vn << padding
    )
    return (
        lengths[shorter] + row_sums(deltas, chunk_counts),
        row_sums(longer_chars < _NUM_CHAR_CLASSES, lengths[longer]) == 0,
    )


def _build_chunk_bitmasks(
    classes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the match bitmask per chunk and character class, the chunk sizes, and each string's chunk offset.

    A partial chunk occupies the high bits, and the padding bits match any character.
    """
    chunk_counts = -(-lengths // _CHUNK_LENGTH)
    text_idx, chunk_pos = ragged_indices(chunk_counts)
    sizes = np.minimum(lengths[text_idx] - chunk_pos * _CHUNK_LENGTH, _CHUNK_LENGTH)
    padding = (_CHUNK_LENGTH - sizes).astype(np.uint64)
    bitmasks = np.repeat((np.uint64(1) << padding) - 1, _NUM_CHAR_CLASSES)
    chunk_idx, bit_pos = ragged_indices(sizes)
    np.add.at(
        bitmasks,
        chunk_idx * _NUM_CHAR_CLASSES + classes,
        np.uint64(1) << bit_pos.view(np.uint64) + padding[chunk_idx],
    )
    return bitmasks, sizes, counts_to_offsets(chunk_counts)


def _myers_search(
    bitmasks: np.ndarray,
    chunk_idx: np.ndarray,
    sizes: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Return each selected chunk's minimum edit count, using Myers' approximate string search.

    Each search scans at least `steps` characters from its start offset. Inputs must be sorted by `steps`, descending.
    """
    mask_offsets, edits = chunk_idx * _NUM_CHAR_CLASSES, sizes.astype(np.uint64)
    vp, vn, min_edits = (
        ~np.uint64(0) << _CHUNK_LENGTH - edits,
        np.zeros_like(edits),
        edits.copy(),
    )
    for step in range(steps[0]):
        if step % 8 == 0:
            num_active = np.count_nonzero(steps > step)
            mask_offsets, starts, edits, vp, vn = (
                values[:num_active] for values in (mask_offsets, starts, edits, vp, vn)
            )
        matches = (
            bitmasks.take(mask_offsets + text.take(starts + step, mode="clip")) | vn
        )
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | ~(d0 | vp), vp & d0
        edits += (hp >> _CHUNK_LENGTH - 1) - (hn >> _CHUNK_LENGTH - 1)
        np.minimum(min_edits[:num_active], edits, out=min_edits[:num_active])
        hp <<= 1
        vp, vn = hn << 1 | ~(d0 | hp), hp & d0
    return min_edits


def _has_greedy_alignment(left: str, right: str, max_edits: int) -> bool:
    """Return whether greedy anchor matching finds an alignment within `max_edits`. Near-duplicates almost always pass."""
    cost = max(len(left), len(right))
    gaps = [(left, right)]
    for left, right in gaps:
        if cost <= max_edits:
            break
        for start in (len(left) // 2, len(left) // 4):
            anchor = left[start : start + _ANCHOR_LENGTH]
            search_radius = (
                abs(len(left) - len(right)) + 4 * _ANCHOR_LENGTH + len(left) // 32
            )
            match_pos = right.find(
                anchor, max(start - search_radius, 0), start + search_radius
            )
            if len(anchor) == _ANCHOR_LENGTH and match_pos >= 0:
                halves = [
                    _strip_common_affixes(left[:start], right[:match_pos]),
                    _strip_common_affixes(left[start:], right[match_pos:]),
                ]
                cost += sum(max(map(len, half)) for half in halves) - max(
                    len(left), len(right)
                )
                gaps += halves
                break
    return cost <= max_edits


def _lower_bound_exceeds(left: str, right: str, max_edits: int) -> bool:
    """Return whether a lower bound on the edit distance exceeds `max_edits`. Much cheaper than the exact distance."""
    # Trimming the same number of characters from both strings never increases their distance.
    trim = min(len(left), len(right)) - 3 * max_edits // 2 - _ANCHOR_LENGTH
    if trim <= 0:
        return False
    # One edit changes at most three trigrams.
    trigram_diff = _trigram_counts(left) - _trigram_counts(right)
    if np.abs(trigram_diff).sum() + abs(len(left) - len(right)) > 6 * max_edits:
        return True
    return (
        edit_distance(left[:-trim], right[:-trim]) > max_edits
        or edit_distance(left[trim:], right[trim:]) > max_edits
    )


def _trigram_counts(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.bincount(
        (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) % _TRIGRAM_BINS,
        minlength=_TRIGRAM_BINS,
    )


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _common_prefix_length(left: str, right: str) -> int:
    if left[:1] != right[:1]:
        return 0
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low

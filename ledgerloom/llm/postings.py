"""Find the few signatures shared by multiple owners among billions of mostly unique signatures.

A posting is a (signature, owner) pair. One Spark row per posting would be several times the size of the corpus, so
postings are packed for the shuffle: one row per shard of the signature space and task batch, at four bytes per
signature. The shard count scales with the corpus, which keeps shard size and the hash collision probability constant.
A collision produces a false positive candidate but never a false negative.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import from_binary, run_offsets, to_binary
from ledgerloom.operators.frames import project
from ledgerloom.session import shuffle_partitions

Postings = tuple[np.ndarray, np.ndarray]
PostingGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]]

# Takes the owners and offsets of complete posting lists and returns a mask of the owners to keep.
OwnerPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

POSTINGS_PER_SHARD = 1_000_000
POSTINGS_PER_BATCH = 1_000_000

# Maximum postings per signature that a batch sends to its shard. A shard that receives fewer has the complete list.
HOT_SIGNATURE_THRESHOLD = 16

_HASH_FILTER_MASK = 2**20 - 1
_DELTA_ESCAPE = 255


def shared_postings(
    df: DataFrame, generate_postings: PostingGenerator, expected_postings: int
) -> DataFrame:
    """Return the `signature` and `owner` of every posting whose signature occurs more than once.

    `generate_postings` maps a task's rows to arrays of uniformly distributed unsigned 64-bit signatures and their
    64-bit owners. `expected_postings` is the approximate total number of postings. The returned signatures are
    renumbered, with their low 32 bits unchanged.
    """
    return project(
        posting_lists(df, generate_postings, expected_postings),
        "signature",
        owner="explode(owners)",
    )


def posting_lists(
    df: DataFrame,
    generate_postings: PostingGenerator,
    expected_postings: int,
    owner_filter: OwnerPredicate | None = None,
) -> DataFrame:
    """Like `shared_postings`, but group the `owners` of each `signature` into lists.

    A signature with fewer than `HOT_SIGNATURE_THRESHOLD` owners has a single list, flagged `is_whole` and filtered by
    `owner_filter`. The owners of a hot signature are not filtered and may be split across many lists.
    """
    num_shards = max(
        expected_postings // POSTINGS_PER_SHARD, 2 * shuffle_partitions(df.sparkSession)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, owners in _batch_postings(generate_postings(batches)):
            yield from _partition_postings(signatures, owners, num_shards)

    def unpack(packed: pa.Table) -> pa.Table:
        return _build_shard_posting_lists(packed, owner_filter)

    packed_df = df.mapInArrow(
        pack, "shard long, signatures binary, steps binary, leaps binary"
    )
    return packed_df.groupBy("shard").applyInArrow(
        unpack, "signature long, owners array<long>, is_whole boolean"
    )


def _batch_postings(postings: Iterator[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for chunk in postings:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= POSTINGS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _partition_postings(
    hashes: np.ndarray, owners: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings into shards. A shard needs only a few postings to detect a hot signature, so the overflow
    is spread over negative shard ids. This avoids skew even if a signature occurs in a third of the corpus.
    """
    low_bits = hashes.astype(np.uint32)
    high_bits = hashes.view("<u4")[1::2].copy()
    overflow = _overflow_indices(hashes, low_bits)
    if len(overflow):
        overflow_shard = np.array([~abs(owners[0])])
        signatures = hashes[overflow] % (num_shards << 32)
        yield _encode_postings(
            overflow_shard, signatures, owners[overflow], np.array([0, len(overflow)])
        )

    # Preserve owner order within each packed row. Overflow postings sort after the last shard.
    index_bits = len(hashes).bit_length()
    high_bits -= high_bits // num_shards * num_shards
    high_bits[overflow] = num_shards
    sort_keys = high_bits.astype(
        np.uint32 if num_shards << index_bits < 2**32 else np.uint64, copy=False
    )
    sort_keys <<= index_bits
    sort_keys |= np.arange(len(sort_keys), dtype=sort_keys.dtype)
    sort_keys.sort()
    offsets = np.unique(
        np.searchsorted(
            sort_keys, np.arange(num_shards + 1, dtype=sort_keys.dtype) << index_bits
        )
    )
    shard_ids = (sort_keys[offsets[:-1]] >> index_bits).astype(np.int64)
    indices = (sort_keys[: offsets[-1]] & 2**index_bits - 1).astype(np.int64)
    yield _encode_postings(
        shard_ids, low_bits.take(indices), owners.take(indices), offsets
    )


def _overflow_indices(hashes: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Return the indices of all but `HOT_SIGNATURE_THRESHOLD` occurrences of each hash.

    `np.sort` is much faster than `np.argsort`, so only a small set of prefiltered candidates is argsorted.
    """
    sorted_low = np.sort(low_bits)
    hot_filter = np.zeros(_HASH_FILTER_MASK + 1, bool)
    hot_filter[
        sorted_low[HOT_SIGNATURE_THRESHOLD:][
            sorted_low[HOT_SIGNATURE_THRESHOLD:]
            == sorted_low[:-HOT_SIGNATURE_THRESHOLD]
        ]
        & _HASH_FILTER_MASK
    ] = True
    candidates = np.flatnonzero(hot_filter[low_bits & _HASH_FILTER_MASK])
    order = candidates[np.argsort(hashes[candidates])]
    return np.sort(
        order[HOT_SIGNATURE_THRESHOLD:][
            hashes[order[HOT_SIGNATURE_THRESHOLD:]]
            == hashes[order[:-HOT_SIGNATURE_THRESHOLD]]
        ]
    )


def _encode_postings(
    shard_ids: np.ndarray,
    signatures: np.ndarray,
    owners: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Pack postings, encoding owners as one-byte deltas. `_DELTA_ESCAPE` marks an owner stored in full in `leaps`."""
    deltas = np.empty(len(owners), np.uint8)
    np.minimum(
        np.diff(owners).view(np.uint64), _DELTA_ESCAPE, out=deltas[1:], casting="unsafe"
    )
    deltas[offsets[:-1]] = _DELTA_ESCAPE
    escape_indices = np.flatnonzero(deltas == _DELTA_ESCAPE)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "signatures": to_binary(signatures, offsets),
            "steps": to_binary(deltas, offsets),
            "leaps": to_binary(
                owners[escape_indices], np.searchsorted(escape_indices, offsets)
            ),
        }
    )


def _decode_owners(packed: pa.Table, indices: np.ndarray) -> np.ndarray:
    deltas = from_binary(packed["steps"])[0]
    base_owners = from_binary(packed["leaps"], "i8")[0]
    escape_indices = np.flatnonzero(deltas == _DELTA_ESCAPE)
    prefix_sums = deltas.astype(np.int64)
    np.cumsum(prefix_sums, out=prefix_sums)
    return (
        prefix_sums[indices]
        + (base_owners - prefix_sums[escape_indices])[
            np.searchsorted(escape_indices, indices, "right") - 1
        ]
    )


def _shared_postings_in_shard(packed: pa.Table) -> Postings:
    """Return the postings with shared signatures, sorted by signature."""
    shard_id = packed["shard"][0].as_py()
    signatures, _ = from_binary(packed["signatures"], "i8" if shard_id < 0 else "u4")
    if shard_id < 0:
        order = np.argsort(signatures)
        return signatures[order], _decode_owners(packed, order)
    sort_keys = np.arange(len(signatures), dtype="<u8")
    indices, sorted_signatures = sort_keys.view("<u4").reshape(-1, 2).T
    sorted_signatures[:] = signatures
    sort_keys.sort()
    equals_next = sorted_signatures[1:] == sorted_signatures[:-1]
    shared = np.flatnonzero(
        np.append(equals_next, False) | np.append(False, equals_next)
    )
    return shard_id << 32 | sorted_signatures[shared].astype(np.int64), _decode_owners(
        packed, indices[shared].astype(np.int64)
    )


def _build_shard_posting_lists(
    packed: pa.Table, owner_filter: OwnerPredicate | None
) -> pa.Table:
    signatures, owners = _shared_postings_in_shard(packed)
    counts = np.diff(run_offsets(signatures))
    is_whole = np.repeat(
        (counts < HOT_SIGNATURE_THRESHOLD) & (packed["shard"][0].as_py() >= 0), counts
    )
    if owner_filter and is_whole.any():
        keep_mask = ~is_whole
        keep_mask[is_whole] = owner_filter(
            owners[is_whole], run_offsets(signatures[is_whole])
        )
        signatures = signatures[keep_mask]
        owners = owners[keep_mask]
        is_whole = is_whole[keep_mask]
    offsets = run_offsets(signatures)
    owner_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), owners)
    return pa.table(
        {
            "signature": signatures[offsets[:-1]],
            "owners": owner_lists,
            "is_whole": is_whole[offsets[:-1]],
        }
    )

"""Packing documents into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Chunks of equal length are interchangeable, so bin packing is solved on the length histogram, whose size depends on the
capacity rather than the corpus size. The packing is global, not per partition. Spark then numbers the chunks of each
length, and a chunk's number determines its sequence and offset.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import counts_to_offsets, ragged_indices, to_binary
from ledgerloom.llm.documents import VALID_UTF8_TEXT, run_checkpointed_steps
from ledgerloom.llm.prefix_sums import with_exclusive_prefix_sum
from ledgerloom.llm.tokens import Encoder
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.session import RollingCheckpoint, checkpoint

# Chunks can take more space than the corpus, so they are joined to their assignments in passes of about this size.
BYTES_PER_PASS = 64 * 2**20
_MAX_PASSES = 6


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences, each holding `pieces[length]` chunks of each length."""

    pieces: dict[int, int]
    sequences: int


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenise documents and split them into chunks of `capacity` tokens. Only a document's first chunk may be shorter.

    Returns `doc_id`, the 0-based chunk index `piece`, `start` in the document, `length`, and `ids` as little-endian
    uint32 values. Null or empty text yields only the end token. Duplicate rows produce duplicate chunks.
    """
    _check_capacity(capacity)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encoder.encode_batches(batches):
            full_chunk_counts, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            doc_indices, chunk_indices = ragged_indices(full_chunk_counts + 1)
            lengths = np.where(
                chunk_indices == 0, remainders[doc_indices] + 1, capacity
            )
            chunk_offsets = counts_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_offsets[:-1] - offsets[doc_indices],
                    "length": lengths,
                    "ids": to_binary(ids, chunk_offsets),
                }
            )

    texts = project(docs, doc_id="bigint(doc_id)", text=VALID_UTF8_TEXT)
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, returning the original columns in the struct `piece`.

    Raises `InvalidRequest` unless every row has a `length` from 1 to `capacity`. Sequences are numbered from 0 and
    filled without gaps. Chunks of equal length are assigned in hash order, so the result is deterministic.
    """
    _check_capacity(capacity)
    spark = chunks.sparkSession

    def assign_sequences() -> DataFrame:
        chunk_structs = chunks.select(struct("*").alias("piece"))
        key_exprs = {
            "length": "bigint(piece.length)",
            "turn": "xxhash64(piece)",
            "row_id": "monotonically_increasing_id()",
        }
        chunk_checkpoint = RollingCheckpoint()
        keyed_chunks = chunk_checkpoint.advance(
            project(chunk_structs, "piece", **key_exprs)
        )
        chunk_keys = keyed_chunks.drop("piece")
        valid_length_expr = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
        histogram = dict(
            summarise(chunk_keys, [valid_length_expr], pieces="count(*)").collect()
        )
        if None in histogram:
            raise InvalidRequest(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        schema = "slot_length long, low long, high long, per_sequence long, first_sequence long, first_offset long"
        slots = from_rows(
            spark, _pattern_slots(minimum_slack_patterns(histogram, capacity)), schema
        )
        numbered = with_exclusive_prefix_sum(
            chunk_keys, ["length"], ["turn"], "1L", "number"
        )
        assignments = project(
            numbered.join(
                broadcast(slots),
                expr("length = slot_length AND number >= low AND number < high"),
            ),
            "row_id",
            sequence_id="first_sequence + (number - low) % ((high - low) DIV per_sequence)",
            offset="first_offset + (number - low) DIV ((high - low) DIV per_sequence) * length",
        )
        packed_chunks = keyed_chunks.join(checkpoint(assignments), "row_id")
        num_passes = min(chunk_checkpoint.size() // BYTES_PER_PASS + 1, _MAX_PASSES)
        splits = [
            packed_chunks.filter(f"row_id % {num_passes} = {pass_index}")
            for pass_index in range(num_passes)
        ]
        checkpointed_splits = [
            checkpoint(split.select("piece", "sequence_id", "offset"))
            for split in splits
        ]
        chunk_checkpoint.discard()
        return union_all(checkpointed_splits)

    return run_checkpointed_steps(spark, assign_sequences)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed `chunk_documents` rows by `sequence_id` into token `ids` and chunk `doc_ids` and `offsets`."""
    sorted_chunks_expr = "array_sort(collect_list(struct(offset, piece.doc_id AS doc_id, piece.ids AS ids)))"
    return project(
        summarise(packed_chunks, ["sequence_id"], parts=sorted_chunks_expr),
        "sequence_id",
        ids="aggregate(parts, binary(''), (before, part) -> concat(before, part.ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Greedily build packing patterns, starting each with the longest remaining chunk and minimising unused capacity.

    Each pattern is repeated as often as the remaining chunks allow. This brings some length's count below the capacity
    and at least halves it, so there are at most about `capacity` * log2(`capacity`) patterns for any number of chunks.
    """
    remaining = {length: count for length, count in sorted(histogram.items()) if count}
    patterns = []
    while remaining:
        longest = max(remaining)
        chunk_counts = _bounded_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        chunk_counts[longest] = chunk_counts.get(longest, 0) + 1
        patterns.append(
            PackingPattern(
                chunk_counts,
                min(
                    remaining[length] // count for length, count in chunk_counts.items()
                ),
            )
        )
        for length, count in chunk_counts.items():
            remaining[length] -= count * patterns[-1].sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def _bounded_subset_sum(available: dict[int, int], capacity: int) -> dict[int, int]:
    """Solve bounded subset sum over ascending lengths. Bit s of `sums` is set if the lengths so far can add up to s.

    Ties are broken in favour of the combination with the longest chunks, which saves the short ones for later.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if length > capacity:
            break
        history.append((length, sums))
        count = min(count, capacity // length)
        multiplier = 1
        while count:
            multiplier = min(multiplier, count)
            sums |= sums << multiplier * length & capacity_mask
            count = count - multiplier
            multiplier = 2 * multiplier

    remaining_sum = sums.bit_length() - 1
    combination = {}
    for length, previous_sums in reversed(history):
        count = min(available[length], remaining_sum // length)
        while not previous_sums >> remaining_sum - count * length & 1:
            count -= 1
        if count:
            combination[length] = count
            remaining_sum -= count * length
    return combination


def _pattern_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield its chunk number range, count per sequence, first sequence and offset."""
    assigned_counts: dict[int, int] = {}
    first_sequence = 0
    for chunk_counts, num_sequences in patterns:
        offset = 0
        for length, count in sorted(chunk_counts.items(), reverse=True):
            low = assigned_counts.get(length, 0)
            assigned_counts[length] = low + count * num_sequences
            yield length, low, assigned_counts[length], count, first_sequence, offset
            offset += count * length
        first_sequence += num_sequences


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise InvalidRequest("a sequence must hold at least one token")

"""Encode documents with a vocabulary file from the `tokenizers` library.

Encoding is slow and words repeat, so texts are split into segments at boundaries where the tokenizer is known to split
anyway, and each distinct segment is encoded once. The token ids are identical to those for the whole text. For
tokenizers with no known boundaries, each text is a single segment.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import (
    from_binary,
    counts_to_offsets,
    slice_batches,
    to_binary,
)
from ledgerloom.session import configure_session

# Size limit for each Python worker's cache of encoded segments.
MAX_CACHE_BYTES = 96 * 2**20

_SLICE_BYTES = 4 * 2**20
_TEXT_BYTES_PER_CALL = 2**13

# The normalisers and split pattern used by word-level vocabularies that drop whitespace.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Flags the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidRequest(
            "set TOKENIZER_DIR to the folder with the vocabulary files"
        )
    return str(Path(directory) / name)


class Encoder:
    """Encodes texts as token ids without adding special tokens, and appends `end_id` to each text.

    The vocabulary file is read on the driver and broadcast, so executors don't need access to it.
    """

    def __init__(self, spark: SparkSession, vocabulary_file: str, end_id: int):
        if not 0 <= end_id < 2**32:
            raise InvalidRequest("end_id must fit 32 unsigned bits")
        definition = Path(vocabulary_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self._may_cut = _safe_split_table(json.loads(definition))
        # Workers reuse broadcast values across tasks, so the tokenizer and segment cache stored here persist too.
        self._worker_state = configure_session(spark).sparkContext.broadcast(
            {"definition": definition}
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with their token ids and per-row offsets. Runs on executors and requires valid `text`."""
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield batch, *self.encode(batch["text"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids (little-endian uint32) and the offsets of each text."""
        data, text_offsets = from_binary(texts)
        split_points = self._cuts(data, text_offsets)
        segments = to_binary(data, split_points).dictionary_encode()
        ids, segment_offsets = from_binary(
            self._encode_distinct(segments.dictionary).take(segments.indices), "<u4"
        )
        offsets = segment_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            is_split[1:-1] = self._may_cut.take(
                np.ndarray(len(data) - 1, ">u2", data, strides=(1,))
            )
            after_multibyte = np.flatnonzero(is_split[2:] & (data[1:] >= 0x80))
            is_split[
                after_multibyte[_IS_MULTIBYTE_SPACE_BYTE[data[after_multibyte]]] + 2
            ] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_distinct(self, segments: pa.Array) -> pa.Array:
        state = self._worker_state.value
        cached, cached_ids = state.get("known", (segments[:0], segments[:0]))
        hits = pc.index_in(cached, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(
            hits.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached) + np.arange(len(misses))

        uncached = segments.take(misses)
        cached = pa.concat_arrays([cached, uncached])
        cached_ids = pa.concat_arrays([cached_ids, *self._tokenize(uncached)])
        ids = cached_ids.take(cache_indices)
        is_full = cached.nbytes + cached_ids.nbytes > MAX_CACHE_BYTES
        state["known"] = (segments, ids) if is_full else (cached, cached_ids)
        return ids

    def _tokenize(self, segments: pa.Array) -> Iterator[pa.Array]:
        for batch in slice_batches(
            [pa.record_batch({"text": segments.cast(pa.string())})],
            "text",
            _TEXT_BYTES_PER_CALL,
        ):
            texts = batch["text"].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer().encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            yield to_binary(
                np.fromiter(chain.from_iterable(ids), "<u4"),
                counts_to_offsets(np.fromiter(map(len, ids), int)),
            )

    def _tokenizer(self) -> Tokenizer:
        state = self._worker_state.value
        if "tokenizer" not in state:
            # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]


def _safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that the tokenizer always splits, regardless of context."""
    can_split = np.zeros((256, 256), bool)
    if _splits_into_words(definition):
        can_split[0x21:, list(b" \n")] = True
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in definition["added_tokens"]:
            content = list(token["content"].encode())
            can_split[content[:-1], content[1:]] = False
    return can_split.ravel()


def _splits_into_words(definition: dict) -> bool:
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if definition["model"].get("dropout") or any(
        token[flag] for token in definition["added_tokens"] for flag in flags
    ):
        return False
    match definition["normalizer"], definition["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return True
        case {"normalizers": normalisers}, {
            "pretokenizers": [split, {"type": "ByteLevel"}]
        }:
            return normalisers == _WORD_NORMALISERS and split == _WORD_SPLIT
    return False

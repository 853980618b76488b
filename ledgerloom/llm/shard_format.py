"""The token shard file format. All numbers are little-endian.

    header          the fields of `Header`
    document index  for each document in order: doc_id, a non-null flag, and the token count
    chunk index     the start offset of each chunk relative to the first, followed by the end offset of the last
    chunks          one zstandard frame per plane, least significant first, for each block of `block_ids` ids
    a line feed

A plane holds the same byte, or the same bit, of every id in a block. High-order planes are nearly constant, so they
compress much better separately. Planes above the shard's largest id are omitted. Only the last block may be partial.
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from ledgerloom.llm.arrays import counts_to_offsets

MAGIC = b"TOKPLN01"
HEADER_FORMAT = "<8sQQQIHH"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class Header(NamedTuple):
    magic: bytes
    position: int
    n_docs: int
    n_tokens: int
    block_ids: int
    plane_bits: int
    planes: int


def read_header(content: bytes | memoryview) -> Header:
    if len(content) < HEADER_BYTES or bytes(content[: len(MAGIC)]) != MAGIC:
        raise ValueError("this is not a token shard")
    return Header(*struct.unpack_from(HEADER_FORMAT, content))


def encode_shard(
    position: int,
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    ids: np.ndarray,
    block_size: int,
    plane_bits: int,
    compression_level: int,
) -> bytes:
    """Serialise a shard without its trailing line feed. `position` is its sort key among the shards of a corpus."""
    doc_index = np.empty(len(token_counts), _DOCUMENT_DTYPE)
    doc_index["doc_id"] = doc_ids.fill_null(0).to_numpy()
    doc_index["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    doc_index["n_tokens"] = token_counts
    num_planes = max(-(-int(ids.max(initial=0)).bit_length() // plane_bits), 1)
    compressor = zstandard.ZstdCompressor(level=compression_level, write_checksum=True)
    chunks = [
        compressor.compress(
            _encode_plane(ids[start : start + block_size], plane, plane_bits)
        )
        for start in range(0, len(ids), block_size)
        for plane in range(num_planes)
    ]
    header = struct.pack(
        HEADER_FORMAT,
        *Header(
            MAGIC,
            position,
            len(token_counts),
            len(ids),
            block_size,
            plane_bits,
            num_planes,
        )
    )
    chunk_index = counts_to_offsets(np.array([len(chunk) for chunk in chunks])).astype(
        "<u8"
    )
    return b"".join([header, doc_index.tobytes(), chunk_index.tobytes(), *chunks])


class Shard:
    """Random-access reader for the token ids in a shard's bytes or memory-mapped file. Does not require Spark."""

    def __init__(self, content: bytes | memoryview):
        self.header = header = read_header(content)
        doc_index = np.frombuffer(content, _DOCUMENT_DTYPE, header.n_docs, HEADER_BYTES)
        self.doc_ids = pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"])
        self.doc_offsets = counts_to_offsets(doc_index["n_tokens"])
        num_chunks = -(-header.n_tokens // header.block_ids) * header.planes
        self._chunk_offsets = np.frombuffer(
            content, "<u8", num_chunks + 1, HEADER_BYTES + doc_index.nbytes
        )
        self._chunks = memoryview(content)[
            HEADER_BYTES + doc_index.nbytes + self._chunk_offsets.nbytes :
        ]
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decompressing only the blocks that contain them."""
        start, stop, _ = slice(start, stop).indices(self.header.n_tokens)
        if start >= stop:
            return np.empty(0, "<u4")
        block_size = self.header.block_ids
        blocks = [
            self._block(block)
            for block in range(start // block_size, (stop - 1) // block_size + 1)
        ]
        return np.concatenate(blocks)[start % block_size :][: stop - start]

    def _block(self, block: int) -> np.ndarray:
        header = self.header
        ids = np.zeros(
            min(header.block_ids, header.n_tokens - block * header.block_ids), "<u4"
        )
        for plane in range(header.planes):
            chunk = block * header.planes + plane
            frame = self._chunks[
                self._chunk_offsets[chunk] : self._chunk_offsets[chunk + 1]
            ]
            values = np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            if header.plane_bits == 1:
                values = np.unpackbits(values, count=len(ids))
            ids |= values.astype("<u4") << plane * header.plane_bits
        return ids


def _encode_plane(ids: np.ndarray, plane: int, plane_bits: int) -> bytes:
    values = (ids >> plane * plane_bits).astype(np.uint8)
    return (np.packbits(values & 1) if plane_bits == 1 else values).tobytes()

"""Write and read a corpus as compressed token shards.

A token corpus is a directory containing the binary files `shards/part-*` (see `shard_format`) and the Parquet table
`manifest`, which is written last and records each shard's `file`, `n_docs`, `n_tokens` and `shard_start`.

Shards are written with Spark's text writer, one row per file, which leaves the bytes unchanged and adds a .txt suffix.
This works on any file system Spark supports, and output from failed or duplicate task attempts is never committed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import to_binary
from ledgerloom.llm.documents import VALID_UTF8_TEXT, releasing_shuffles
from ledgerloom.llm.prefix_sums import with_exclusive_prefix_sum
from ledgerloom.llm.shard_format import HEADER_BYTES, Shard, encode_shard, read_header
from ledgerloom.llm.tokens import Encoder
from ledgerloom.operators.frames import derive, project
from ledgerloom.session import configure_session, scratch_scope
from ledgerloom.sources.files import escape_glob


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings. `plane_bits` is 8 for byte planes or 1 for bit planes, and `level` is the zstandard level.

    A shard is flushed after the first batch that brings it to `shard_ids` token ids. Documents never span shards.
    """

    block_ids: int = 2**16
    plane_bits: int = 8
    level: int = 1
    shard_ids: int = 2**22

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise InvalidRequest("planes have 1 or 8 bits, and a block needs an id")


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, layout: ShardLayout = ShardLayout()
) -> None:
    """Encode all documents and write their token ids in ascending doc_id order. Fails if the corpus already exists.

    Null or empty text encodes to just the end id. Every row is written, including duplicates. Null doc_ids sort first,
    and ties on doc_id are broken by text hash. Empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _batch_into_shards(encoder.encode_batches(batches), layout.shard_ids)
        for position, documents in enumerate(
            shards, start=TaskContext.get().partitionId() << 32
        ):
            content = encode_shard(
                position, *documents, layout.block_ids, layout.plane_bits, layout.level
            )
            yield pa.record_batch({"content": [content]})

    prepared = project(
        docs, doc_id="bigint(doc_id)", text_hash="xxhash64(text)", text=VALID_UTF8_TEXT
    )
    ordered = prepared.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    with releasing_shuffles(spark), scratch_scope():
        contents = ordered.mapInArrow(encode_partition, "content binary").selectExpr(
            "string(content)"
        )
        contents.write.options(maxRecordsPerFile=1, compression="none").text(
            f"{path}/shards"
        )
        raw_headers = project(
            _read_shard_files(spark, path),
            "file",
            head=f"substring(content, 1, {HEADER_BYTES})",
        )
        headers = raw_headers.mapInArrow(
            _parse_headers, "file string, position long, n_docs long, n_tokens long"
        )
        with_exclusive_prefix_sum(
            headers, [], ["position"], "n_tokens", "shard_start"
        ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `n_tokens` and `ids` (little-endian uint32), along with its shard `file` and
    its token `offset` within that shard."""
    schema = "doc_id long, n_tokens long, ids binary, file string, offset long"
    return _read_shard_files(configure_session(spark), path).mapInArrow(
        _decode_documents, schema
    )


def with_corpus_offset(documents: DataFrame, path: str) -> DataFrame:
    """Add `start`, the document's token offset in the corpus. Drop `ids` first, or the join may shuffle them."""
    manifest = documents.sparkSession.read.parquet(
        escape_glob(f"{path}/manifest")
    ).select("file", "shard_start")
    return derive(documents.join(manifest, "file"), start="shard_start + offset").drop(
        "shard_start"
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(f"{path}/shards"))
        .filter("length > 0")
    )
    return project(files, "content", file="substring_index(path, '/', -1)")


def _batch_into_shards(
    encoded: Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    tokens_per_shard: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    doc_ids, token_counts, token_ids = [], [], []
    for batch, batch_token_ids, offsets in encoded:
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        token_counts.append(np.diff(offsets))
        token_ids.append(batch_token_ids)
        if sum(map(len, token_ids)) >= tokens_per_shard:
            yield pa.concat_arrays(doc_ids), np.concatenate(
                token_counts
            ), np.concatenate(token_ids)
            doc_ids, token_counts, token_ids = [], [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(token_counts), np.concatenate(
            token_ids
        )


def _parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [read_header(raw_header) for raw_header in batch["head"].to_pylist()]
        columns = {
            name: [getattr(header, name) for header in headers]
            for name in ("position", "n_docs", "n_tokens")
        }
        yield pa.record_batch({"file": batch["file"]} | columns)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch["file"], batch["content"], strict=True):
            shard = Shard(content.as_py())
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "n_tokens": np.diff(shard.doc_offsets),
                    "ids": to_binary(shard.ids(), shard.doc_offsets),
                    "file": pa.repeat(file, len(shard.doc_ids)),
                    "offset": shard.doc_offsets[:-1],
                }
            )

"""Tests for tokenization, token files and sequence packing, using synthetic text."""

import json
import mmap
from collections import Counter
from itertools import accumulate, combinations, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_patterns,
    pack_chunks,
)
from ledgerloom.llm.recipe import FILE_VOCABULARY, SEQUENCE_VOCABULARY
from ledgerloom.llm.shard_format import Shard, encode_shard
from ledgerloom.llm.token_files import (
    ShardLayout,
    read_token_files,
    with_corpus_offset,
    write_token_files,
)
from ledgerloom.llm.tokens import Encoder, vocabulary_path
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aZ1.,!<|>' \n\t\r\x00\x1f",
    "  ",
    "'s",
    "'ll",
    "é",
    "ß",
    "à",
    "Σ",
    "İ",
    "日本",
    "🙂",
    "é",
    "̸",
    "\x85",
    "\xa0",
    " ",
    "᠎",
    " ",
    " ",
    " ",
    "　",
    "<|endoftext|>",
    "<|startoftext|>",
    "word",
]


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.mark.parametrize(
    "vocabulary", [SEQUENCE_VOCABULARY, FILE_VOCABULARY, "with a prefix space"]
)
def test_segmented_encoding_matches_reference_tokenizer(
    spark, chance, tmp_path, vocabulary
):
    path = vocabulary_path(vocabulary)
    if not vocabulary.endswith(".json"):
        tokenizer_config = json.loads(
            Path(vocabulary_path(SEQUENCE_VOCABULARY)).read_text()
        )
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
        Path(path := str(tmp_path / "changed.json")).write_text(
            json.dumps(tokenizer_config)
        )
    texts = [
        "".join(chance.choices(FRAGMENTS, k=chance.randint(0, 25))) for _ in range(4000)
    ]
    encoder = Encoder(spark, path, 2)
    for batch in (texts, texts[:50], [""], ["a"], ["", ""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, batch)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
    st.tuples(st.integers(0, 55), st.integers(0, 55)),
)
def test_shard_round_trips_any_token_range(ids, plane_bits, block_size, span):
    content = encode_shard(
        0,
        pa.array([1]),
        np.array([len(ids)]),
        np.array(ids, "<u4"),
        block_size,
        plane_bits,
        1,
    )
    assert Shard(content).ids().tolist() == ids
    assert Shard(content).ids(*span).tolist() == ids[slice(*span)]


def test_corrupt_block_fails_only_overlapping_reads():
    ids = np.arange(100, dtype="<u4")
    corrupted = (
        encode_shard(0, pa.array([1]), np.array([100]), ids, 10, 8, 1)[:-1] + b"?"
    )
    assert Shard(corrupted).ids(0, 90).tolist() == list(range(90))
    with pytest.raises(Exception, match="checksum"):
        Shard(corrupted).ids()
    with pytest.raises(ValueError, match="not a token shard"):
        Shard(b"plain text")


@pytest.fixture
def odd_rows(chance) -> list[tuple]:
    texts = [
        None,
        "",
        random_text(chance, 30_000),
        *(random_text(chance, chance.randint(1, 60)) for _ in range(150)),
    ]
    return [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]


def test_token_files_contain_all_documents_in_order(spark, tmp_path, odd_rows):
    path = str(tmp_path / "a [corpus]")
    vocabulary = vocabulary_path(FILE_VOCABULARY)
    docs_df = documents(spark, odd_rows[::-1])
    encoder = Encoder(spark, vocabulary, 2)
    write_token_files(docs_df, path, encoder, ShardLayout(block_ids=1000, shard_ids=1))

    expected_ids = reference_token_ids(vocabulary, [text for _, text in odd_rows])
    rows = collect_sorted_rows(
        with_corpus_offset(read_token_files(spark, path), path),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert [(*row[:3], unpack_token_ids(row[3])) for row in rows] == [
        (next(offsets), doc_id, len(doc_tokens), doc_tokens)
        for (doc_id, _), doc_tokens in zip(odd_rows, expected_ids, strict=True)
    ]

    token_stream = []
    for _, name in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/*/manifest"), "shard_start", "file"
    ):
        with open(f"{path}/shards/{name}", "rb") as file:
            token_stream += (
                Shard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
                .ids()
                .tolist()
            )
    assert token_stream == [
        token for doc_tokens in expected_ids for token in doc_tokens
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, path, encoder)


def test_empty_input_produces_no_shards_or_sequences(spark, tmp_path):
    empty_df = documents(spark, [])
    encoder = Encoder(spark, vocabulary_path(FILE_VOCABULARY), 2)
    write_token_files(empty_df, str(tmp_path), encoder)
    assert (
        with_corpus_offset(
            read_token_files(spark, str(tmp_path)), str(tmp_path)
        ).count()
        == 0
    )
    assert pack_chunks(chunk_documents(empty_df, encoder, 8), 8).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_sequence_has_minimum_slack_for_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for chunks, num_sequences in minimum_slack_patterns(remaining, 20):
        for _ in range(num_sequences):
            *others, longest = sorted(remaining.elements())
            totals = [
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            ]
            assert sum(Counter(chunks).elements()) == max(
                total for total in totals if total <= 20
            )
            remaining.subtract(chunks)
    assert not any(remaining.values())


def test_minimum_slack_needs_fewer_sequences_than_best_fit():
    # Best-fit decreasing pairs the length-4 chunks, so it needs one-sixth more sequences.
    assert (
        sum(
            pattern.sequences
            for pattern in minimum_slack_patterns({4: 6 * 10**9, 3: 12 * 10**9}, 10)
        )
        == 6 * 10**9
    )


def test_sequences_contain_each_chunk_once_without_gaps(spark, odd_rows):
    vocabulary = vocabulary_path(SEQUENCE_VOCABULARY)
    packed_df = pack_chunks(
        chunk_documents(documents(spark, odd_rows), Encoder(spark, vocabulary, 2), 64),
        64,
    )

    expected = Counter()
    for (doc_id, _), ids in zip(
        odd_rows,
        reference_token_ids(vocabulary, [text for _, text in odd_rows]),
        strict=True,
    ):
        for chunk_index, stop in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[
                doc_id,
                chunk_index,
                max(stop - 64, 0),
                tuple(ids[max(stop - 64, 0) : stop]),
            ] += 1
    rows = collect_sorted_rows(packed_df.select("sequence_id", "offset", "piece.*"))
    assert (
        Counter((*row[2:5], tuple(unpack_token_ids(row[-1]))) for row in rows)
        == expected
    )

    sequences = collect_sorted_rows(assemble_sequences(packed_df))
    assert len(sequences) <= -(-sum(row[5] for row in rows) // 64) + 1
    for (_, ids, _, offsets), (_, chunks) in zip(
        sequences, groupby(rows, lambda row: row[0]), strict=True
    ):
        contents = [chunk[-1] for chunk in chunks]
        assert ids == b"".join(contents) and len(ids) <= 4 * 64
        assert offsets == list(
            accumulate((len(content) // 4 for content in contents[:-1]), initial=0)
        )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_pack_chunks_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(InvalidRequest):
        pack_chunks(documents(spark, [(3,), (length,)], "length int"), 8)

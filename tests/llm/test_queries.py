"""Tests for the built-in corpus queries and the pipeline, using the sample tables and a synthetic corpus."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer
from ledgerloom.llm import queries, recipe
from ledgerloom.llm.tokens import vocabulary_path
from ledgerloom.specs import build_spec_sql
from tests.llm.corpus import documents
from tests.support import (
    assert_results_equal,
    read_table,
    collect_sorted_rows,
    find_queries_with_specs,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long"


@pytest.mark.parametrize("query", find_queries_with_specs(queries))
def test_query_matches_sql_spec(spark, sample_bank, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_bank}/{name}.parquet").create_view(name)
        assert_results_equal(
            query(spark, sample_bank),
            conn.sql(build_spec_sql(query.__name__)).to_arrow_table(),
        )


def test_quality_scores_predict_held_out_labels(spark, sample_bank):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(sample_bank, "labels")
    }
    scored = collect_sorted_rows(queries.quality_scores(spark, sample_bank))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_token_file_digests_match_reference_tokenizer(spark, sample_bank):
    tokenizer = Tokenizer.from_file(vocabulary_path(recipe.FILE_VOCABULARY))
    offset = 0
    expected = []
    for row in sorted(
        read_table(sample_bank, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            recipe.END_ID,
        ]
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_digests(spark, sample_bank)) == expected
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.fuzzy_line_dedup, "documents", "doc_id"),
        (queries.source_mix, "documents", "doc_id"),
        (queries.license_findings, "documents", "doc_id"),
        (queries.page_main_text, "pages", "page_id"),
        (queries.embedding_duplicates, "embeddings", "vec_id"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, sample_bank, query, table, key):
    assert collect_sorted_rows(query(spark, sample_bank), key) == sorted(
        (row[key],) for row in read_table(sample_bank, table)
    )

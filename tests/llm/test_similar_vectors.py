"""Tests for embedding near-deduplication, using synthetic vectors."""

import math

import numpy as np
import pytest

from ledgerloom.llm.similar_vectors import PermutationIndex
from ledgerloom.llm.vectors import normalise_rows
from tests.llm.corpus import brute_force_components, documents
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, matrix: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=matrix.shape)
    orthogonal = normalise_rows(
        noise - (noise * matrix).sum(axis=1, keepdims=True) * matrix
    )
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("width", [4, 64])
def test_high_recall_and_no_false_positives_near_threshold(spark, width):
    rng = np.random.default_rng(width)
    base = normalise_rows(rng.normal(size=(800, width)))
    matrix = np.concatenate(
        [
            base,
            make_vectors_at_cosine(rng, base[:600], 0.901),
            make_vectors_at_cosine(rng, base[600:], 0.899),
        ]
    )
    true_links = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    result_df = PermutationIndex().groups(
        documents(spark, enumerate((3 * matrix).tolist()), VECTOR_SCHEMA)
    )
    found_links = np.array(
        [links for _, links in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    assert (found_links <= true_links).all()
    assert found_links.sum() >= 0.97 * true_links.sum()


def test_large_duplicate_cluster_is_counted_exactly_with_small_blocks(spark):
    rng = np.random.default_rng(1)
    base = normalise_rows(rng.normal(size=(200, 32)))
    cluster = make_vectors_at_cosine(rng, np.tile(base[5], (120, 1)), 0.995)
    matrix = rng.permutation(
        np.concatenate([base, cluster, cluster[:10], np.tile(base[9], (30, 1))])
    )
    is_linked = matrix @ matrix.T >= 0.9
    component_ids = brute_force_components(len(matrix), lambda i, j: is_linked[i, j])
    result_df = PermutationIndex(vectors_per_block=32).groups(
        documents(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, is_linked[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in enumerate(component_ids)
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (7, [1e300, 0.0]),
        (8, [1e-300]),
        (8, [1e-300]),
        (None, [2.0, 0.1]),
        (9, [0.0, 1.0]),
    ]
    assert collect_sorted_rows(
        PermutationIndex().groups(documents(spark, rows, VECTOR_SCHEMA))
    ) == [
        (None, 3, 7, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(7)),
        (7, 3, 7, True),
        (8, 3, 7, False),
        (8, 3, 7, False),
        (9, 0, 9, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert PermutationIndex().groups(documents(spark, [], VECTOR_SCHEMA)).count() == 0

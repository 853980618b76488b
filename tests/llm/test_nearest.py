"""Tests for exact top-k search, using synthetic vectors."""

import math

import numpy as np

from ledgerloom.llm.nearest import VoronoiSearch
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def make_clustered_vectors() -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = np.array([[90, 0, 0], [-90, 0, 0], [0, 90, 0], [0, 0, -90]])
    matrix = centres[rng.integers(0, 4, 900)] + rng.integers(-4, 5, (900, 3))
    matrix[::3] = matrix[0]
    return matrix


def test_top_k_matches_brute_force(spark):
    matrix = make_clustered_vectors()
    matrix[10], matrix[20] = 0, matrix[20] // 9
    vectors = documents(spark, enumerate(matrix.tolist()), INTEGER_VECTOR_SCHEMA)
    search = VoronoiSearch(k=4, queries_per_block=10, vectors_per_block=100)
    expected = []
    for query_id in range(0, len(matrix), 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:4], start=1)
        ]
    assert (
        collect_sorted_rows(search.top_k(vectors.filter("vec_id % 10 = 0"), vectors))
        == expected
    )


def test_clustered_vectors_are_replicated_only_to_nearby_query_groups(spark):
    vectors = from_rows(
        spark, enumerate(make_clustered_vectors().tolist()), INTEGER_VECTOR_SCHEMA
    )
    queries, replicas = VoronoiSearch(k=3, queries_per_block=4).replicate(
        vectors.filter("vec_id % 10 = 0"), vectors, 3
    )
    assert (
        replicas.count()
        < 0.7 * vectors.count() * queries.select("group_id").distinct().count()
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [2.5]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (7, [0.0, -1.0]),
        (7, [5.0, 5.0]),
    ]
    vectors = documents(spark, rows, "vec_id long, embedding array<float>")
    result = VoronoiSearch(k=9).top_k(
        vectors.filter("vec_id IN (0, 3)"), vectors, exclude_own_id=False
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 2.5),
        (0, 2, 0, 2.0),
        (0, 3, 2, 0.0),
        (0, 4, 7, -1.0),
    ]


def test_large_integers_are_scored_exactly(spark):
    large_int = 2**30 + 1
    vectors = documents(
        spark,
        [
            (0, [large_int, 1]),
            (1, [large_int, 1]),
            (2, [large_int, 2]),
            (3, [2**62, 0]),
        ],
        INTEGER_VECTOR_SCHEMA,
    )
    result = VoronoiSearch(k=3).top_k(vectors.filter("vec_id = 0"), vectors)
    assert collect_sorted_rows(result) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, large_int**2 + 2),
        (0, 3, 1, large_int**2 + 1),
    ]


def test_query_without_candidates_returns_no_rows(spark):
    single_vector = documents(spark, [(0, [1])], INTEGER_VECTOR_SCHEMA)
    assert VoronoiSearch(k=1).top_k(single_vector, single_vector).count() == 0
    assert VoronoiSearch(k=1).top_k(single_vector, single_vector.limit(0)).count() == 0


def test_skips_blocks_left_empty_by_hashing(spark):
    vectors = documents(
        spark, [(vec_id, [1, 1]) for vec_id in range(12)], INTEGER_VECTOR_SCHEMA
    )
    result = VoronoiSearch(k=1, queries_per_block=1, vectors_per_block=1).top_k(
        vectors, vectors
    )
    assert collect_sorted_rows(result) == [
        (vec_id, 1, int(vec_id == 0), 2) for vec_id in range(12)
    ]

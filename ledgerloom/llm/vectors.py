"""Shared helpers for the vector operators. A vector is a row with a `vec_id` and an `embedding` array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import ragged_indices
from ledgerloom.operators.frames import project

IS_FINITE = "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity')), false)"

# Maximum number of matrix cells that a task materialises at once.
MATRIX_CELLS = 2**21

_SAMPLE_BUCKETS = 2**52


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padding shorter vectors."""
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[ragged_indices(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. All-zero rows are left unchanged."""
    _, exponents = np.frexp(
        np.abs(matrix.astype(np.float64)).max(axis=1, keepdims=True, initial=0)
    )
    scaled = np.ldexp(matrix.astype(np.float64), -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def sample_matrix(
    vectors: DataFrame, num_vectors: int, size: int, dim: int
) -> np.ndarray:
    """Sample at most `size` of the `num_vectors` vectors. Sampling is hash-based, so it is deterministic."""
    hashed = project(
        vectors,
        "embedding",
        lot=f"pmod(xxhash64(vec_id, embedding), {_SAMPLE_BUCKETS})",
    )
    candidates = hashed.filter(
        f"lot < {_SAMPLE_BUCKETS * min(2 * size + 64, num_vectors) // max(num_vectors, 1)}"
    )
    return as_matrix(candidates.orderBy("lot").limit(size).toArrow()["embedding"], dim)

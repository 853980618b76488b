"""Exact top-k search using a Voronoi kNN join (Lu, Shen, Chen and Ooi 2012).

Data and queries are partitioned into cells by nearest pivot. Per-cell statistics bound the distance from any query in a
cell to its k-th nearest neighbour. Neighbouring query cells are grouped, and the triangle inequality is used to
replicate each vector only to the groups where it is a candidate. Each group is then searched locally, block by block.

The inner product is not a metric, so vectors are mapped onto a unit sphere with one extra dimension, where a larger
inner product means a smaller distance (Bachrach et al. 2014). Scores are computed from the original vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import run_offsets, ragged_indices
from ledgerloom.llm.documents import run_checkpointed_steps
from ledgerloom.llm.vectors import (
    IS_FINITE,
    MATRIX_CELLS,
    as_matrix,
    sample_matrix,
    normalise_rows,
)
from ledgerloom.operators.frames import derive, from_rows, project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint

# Exceeds the rounding error of any distance on the unit sphere. Pruning bounds are widened by this amount.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _SphericalTransform:
    width: int
    radius: float

    def of_data(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / (self.radius or 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def of_queries(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([normalise_rows(matrix), np.zeros(len(matrix))])


@dataclass(frozen=True)
class VoronoiSearch:
    """Finds each query's `k` highest inner products.

    At most `max_pivots` pivots are sampled from each side. They affect performance but not results. A task holds about
    `queries_per_block` queries and `vectors_per_block` vectors at a time, regardless of skew across groups.
    """

    k: int
    max_pivots: int = 1024
    queries_per_block: int = 4096
    vectors_per_block: int = 8192

    def __post_init__(self) -> None:
        if self.k < 1:
            raise InvalidRequest("k must be at least 1")

    def top_k(
        self, queries: DataFrame, data: DataFrame, exclude_own_id: bool = True
    ) -> DataFrame:
        """Return the top matches as `query_id`, 1-based `rank`, `vec_id` and `score`. Ties go to the smaller vec_id.

        If both sides have integer embeddings, the score is an exact long, clamped on overflow; otherwise a double.
        Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
        zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. A query returns
        fewer rows if there are fewer than `k` candidates.
        """
        spark = data.sparkSession
        element_types = [
            df.select("embedding").schema[0].dataType.elementType
            for df in (queries, data)
        ]
        sql_type = (
            "bigint"
            if all(isinstance(dtype, IntegralType) for dtype in element_types)
            else "double"
        )

        def compute_top_k() -> DataFrame:
            candidates = self._best_of_blocks(
                _prepare_vectors(queries, sql_type),
                _prepare_vectors(data, sql_type),
                exclude_own_id,
                sql_type,
            )
            ranked = derive(
                candidates,
                rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
            )
            return ranked.filter(f"rank <= {self.k}").select(
                "query_id", "rank", "vec_id", "score"
            )

        return run_checkpointed_steps(spark, compute_top_k)

    def replicate(
        self, queries: DataFrame, data: DataFrame, num_neighbours: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries with their `group_id`, and each data vector replicated to every group where it could be
        in a query's top `num_neighbours`. Vectors must be finite."""
        norm_expr = (
            "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
        )
        query_stats, data_stats = (
            summarise(
                df,
                rows="count(*)",
                width="max(size(embedding))",
                radius=f"max({norm_expr})",
            ).first()
            for df in (queries, data)
        )
        transform = _SphericalTransform(
            max(query_stats.width, data_stats.width), data_stats.radius
        )
        query_pivots = transform.of_queries(
            self._sample_pivots(queries, query_stats.rows, transform.width)
        )
        data_pivots = transform.of_data(
            self._sample_pivots(data, data_stats.rows, transform.width)
        )
        queries = checkpoint(
            _assign_cells(queries, query_pivots, transform.of_queries, transform.width)
        )
        data = checkpoint(
            _assign_cells(data, data_pivots, transform.of_data, transform.width)
        )

        cell_stats = (
            summarise(queries, ["cell"], queries="count(*)", radius="max(distance)")
            .toArrow()
            .sort_by("cell")
        )
        cells, counts, radii = (column.to_numpy() for column in cell_stats.columns)
        groups = _group_cells(query_pivots[cells], counts, self.queries_per_block)
        cell_bounds = _pruning_lower_bounds(
            data, _distances(data_pivots, query_pivots[cells]), radii, num_neighbours
        )
        group_bounds = [
            cell_bounds[:, groups == group].min(axis=1)
            for group in range(groups.max() + 1)
        ]

        def replicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = batch["cell"].to_numpy()
                distance = batch["distance"].to_numpy()
                for group, lower_bounds in enumerate(group_bounds):
                    candidates = batch.select(["vec_id", "embedding"]).filter(
                        distance >= lower_bounds[cell]
                    )
                    yield candidates.append_column(
                        "group_id", pa.array(np.full(len(candidates), group))
                    )

        cell_groups = from_rows(
            data.sparkSession,
            np.column_stack([cells, groups]).tolist(),
            "cell long, group_id long",
        )
        grouped_queries = queries.join(broadcast(cell_groups), "cell").select(
            "vec_id", "embedding", "group_id"
        )
        return grouped_queries, data.mapInArrow(
            replicate_batches, grouped_queries.schema
        )

    def _sample_pivots(self, vectors: DataFrame, count: int, width: int) -> np.ndarray:
        return sample_matrix(
            vectors, count, min(2 * math.isqrt(count), self.max_pivots), width
        )

    def _best_of_blocks(
        self, queries: DataFrame, data: DataFrame, exclude_own_id: bool, sql_type: str
    ) -> DataFrame:
        schema = f"query_id long, vec_id long, score {sql_type}"
        if queries.isEmpty() or data.isEmpty():
            return from_rows(data.sparkSession, [], schema)
        queries, replicas = self.replicate(queries, data, self.k + exclude_own_id)
        block_counts = checkpoint(
            summarise(
                queries,
                ["group_id"],
                query_blocks=f"ceil(count(*) / {self.queries_per_block})",
            ).join(
                summarise(
                    replicas,
                    ["group_id"],
                    data_blocks=f"ceil(count(*) / {self.vectors_per_block})",
                ),
                "group_id",
            )
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            block_exprs = {
                f"{side}_block": f"pmod(xxhash64(vec_id), {side}_blocks)",
                f"{other_side}_block": f"explode(sequence(0L, {other_side}_blocks - 1))",
            }
            with_block_counts = join_dimension(df, block_counts, ["group_id"], "inner")
            return project(
                with_block_counts,
                "vec_id",
                "embedding",
                "group_id",
                is_query=str(side == "query"),
                **block_exprs,
            )

        score_type = pa.int64() if sql_type == "bigint" else pa.float64()
        arrow_schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            sides = tile.filter(tile["is_query"]), tile.filter(
                pc.invert(tile["is_query"])
            ).sort_by("vec_id")
            return pa.Table.from_batches(
                _top_k_in_tile(*sides, self.k, exclude_own_id), arrow_schema
            )

        tiles = assign_tiles(queries, "query", "data").unionByName(
            assign_tiles(replicas, "data", "query")
        )
        return tiles.groupBy("group_id", "query_block", "data_block").applyInArrow(
            search_tile, schema
        )


def _prepare_vectors(vectors: DataFrame, sql_type: str) -> DataFrame:
    typed_vectors = project(
        vectors,
        vec_id="bigint(vec_id)",
        embedding=f"CAST(embedding AS array<{sql_type}>)",
    )
    valid_vectors = typed_vectors.filter(f"vec_id IS NOT NULL AND {IS_FINITE}")
    return checkpoint(summarise(valid_vectors, ["vec_id"], embedding="min(embedding)"))


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    vectors: DataFrame, pivots: np.ndarray, transform: Callable, width: int
) -> DataFrame:
    """Add `cell`, the index of the nearest pivot, and the `distance` to that pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = MATRIX_CELLS // len(pivots)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            distances = _distances(
                transform(as_matrix(chunk["embedding"], width)), pivots
            )
            columns = [*chunk.columns, distances.argmin(axis=1), distances.min(axis=1)]
            yield pa.record_batch(columns, [*chunk.column_names, "cell", "distance"])

    return vectors.mapInArrow(
        assign_batches, derive(vectors, cell="vec_id", distance="double(vec_id)").schema
    )


def _group_cells(pivots: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Return each cell's group id. A group is one cell, or neighbouring cells with up to `most` queries in total."""
    groups = np.full(len(pivots), -1)
    distances = _distances(pivots, pivots)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[np.argsort(distances[unassigned[0], unassigned])]
        groups[nearest[: max((np.cumsum(counts[nearest]) <= most).sum(), 1)]] = (
            groups.max() + 1
        )
    return groups


def _pruning_lower_bounds(
    data: DataFrame, pivot_distances: np.ndarray, radii: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """For each (data cell, query cell) pair, return a lower bound on a candidate vector's distance from its pivot.

    Only each cell's `num_neighbours` smallest distances are collected, so the pivot count bounds driver memory use.
    """
    closest = derive(
        data, place="row_number() OVER (PARTITION BY cell ORDER BY distance)"
    ).filter(f"place <= {num_neighbours}")
    cells, distances = (
        column.to_numpy()
        for column in closest.select("cell", "distance").toArrow().columns
    )
    if len(cells) < num_neighbours:
        return np.zeros(pivot_distances.shape)
    knn_upper_bounds = radii + [
        np.partition(to_pivots[cells] + distances, num_neighbours - 1)[
            num_neighbours - 1
        ]
        for to_pivots in pivot_distances.T
    ]
    return pivot_distances - radii - knn_upper_bounds - _ROUNDING_TOLERANCE


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` from data sorted by id. Blocks are hash-partitioned, so either side can be empty."""
    if not len(queries) or not len(data):
        return
    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (queries, data)
    )
    query_matrix = as_matrix(queries["embedding"], width)
    data_matrix = as_matrix(data["embedding"], width)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = data["vec_id"].to_numpy()
    num_neighbours = min(k + exclude_own_id, len(data))
    chunk_size = max(MATRIX_CELLS // len(data), 1)
    for start in range(0, len(queries), chunk_size):
        scores = _inner_products(query_matrix[start : start + chunk_size], data_matrix)
        thresholds = np.partition(scores, -num_neighbours, axis=1)[
            :, -num_neighbours, None
        ]
        row, column = np.nonzero(scores >= thresholds)
        if exclude_own_id:
            is_not_self = query_ids[start + row] != vec_ids[column]
            row = row[is_not_self]
            column = column[is_not_self]
        order = np.lexsort((-column, scores[row, column], row))[::-1]
        top_indices = order[ragged_indices(np.diff(run_offsets(row[order])))[1] < k]
        row = row[top_indices]
        column = column[top_indices]
        matches = {
            "query_id": query_ids[start + row],
            "vec_id": vec_ids[column],
            "score": scores[row, column],
        }
        yield pa.record_batch(matches)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Prefers float64, which is fastest and is exact for integer sums up to 2^53."""
    doubles = left.astype(np.float64), right.astype(np.float64)
    if left.dtype.kind == "f":
        return doubles[0] @ doubles[1].T
    if (
        left.shape[1] * math.prod(np.abs(matrix).max(initial=0) for matrix in doubles)
        < 2**53
    ):
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)

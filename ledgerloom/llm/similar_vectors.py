"""Near-duplicate vector detection with a pivot-permutation index (Chavez et al. 2008; Tellez et al. 2011).

A vector's permutation prefix (the `description` column) lists its nearest pivots in order of distance. Similar vectors
rank the pivots in nearly the same order. Each vector is added to the inverted lists of its first few pivots. Two
vectors in the same list are a candidate pair if their prefixes share enough pivots, and are linked if their cosine
similarity also meets the threshold.

Identical vectors are indexed once. Long lists are compared block by block, and each task emits only per-vector link
counts and a spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import from_binary, matrix_to_binary
from ledgerloom.llm.documents import run_checkpointed_steps
from ledgerloom.llm.tiles import with_component, explode_tiles
from ledgerloom.llm.vectors import (
    IS_FINITE,
    MATRIX_CELLS,
    as_matrix,
    sample_matrix,
    normalise_rows,
)
from ledgerloom.operators.components import (
    connected_components,
    local_connected_components,
)
from ledgerloom.operators.frames import derive, from_rows, project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint

_NODE_STATS_SCHEMA = "node long, links long, least long"


@dataclass(frozen=True)
class PermutationIndex:
    """Links vectors whose double-precision cosine similarity is at least `threshold`, with no false positives.

    A permutation prefix holds `described_by` pivots. Each vector is indexed under the first `listed_under` of them, and
    candidate pairs must share at least `min_shared`. The defaults give about 99% recall at a cosine similarity of 0.9;
    lower thresholds need more inverted lists. Pivots are selected from a sample of at most twice `max_pivots` distinct
    vectors. Every vector is indexed and no list is truncated: `vectors_per_block` only bounds how many vectors a task
    compares at once.
    """

    threshold: float = 0.9
    described_by: int = 24
    listed_under: int = 8
    min_shared: int = 5
    max_pivots: int = 16_384
    vectors_per_block: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.listed_under <= self.described_by >= self.min_shared
        ):
            raise InvalidRequest(
                "the threshold must lie in (0, 1], and a description must hold the pivots it uses"
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return each input row's `vec_id`, `n_links` (links to other rows), `component_id` (the smallest vec_id in its
        connected component) and `kept` (whether its vec_id is the component id).

        Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Shorter vectors
        are zero-padded. Each row counts as a separate vector, so duplicate rows link to each other. A component's id is
        null only if all its vec_ids are null.
        """

        def build_groups() -> DataFrame:
            df = project(vectors, "embedding", vec_id="bigint(vec_id)")
            is_finite_nonzero = f"{IS_FINITE} AND exists(embedding, x -> x <> 0)"
            digest = (
                "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"
            )
            df = derive(df, digest=f"IF({is_finite_nonzero}, {digest}, NULL)")
            aggregations = {
                "vec_id": "min(vec_id)",
                "copies": "count(*)",
                "embedding": "first(embedding)",
            }
            deduplicated = summarise(
                df.filter("digest IS NOT NULL"), ["digest"], **aggregations
            )
            nodes = checkpoint(
                derive(deduplicated, node="monotonically_increasing_id()")
            )
            joined = join_dimension(
                df.drop("embedding"),
                _summarise_nodes(nodes, self._findings(nodes)),
                ["digest"],
            )
            grouped = project(
                joined,
                "vec_id",
                n_links="coalesce(links, 0)",
                component_id="coalesce(least, vec_id)",
            )
            return derive(grouped, kept="vec_id <=> component_id")

        return run_checkpointed_steps(vectors.sparkSession, build_groups)

    def _findings(self, nodes: DataFrame) -> DataFrame:
        """Return, per tile, each linked `node`, its link count (`links`) and its component's smallest node (`least`)."""
        num_nodes, dim = nodes.selectExpr("count(*)", "max(size(embedding))").first()
        if not num_nodes:
            return from_rows(nodes.sparkSession, [], _NODE_STATS_SCHEMA)
        # This pivot count balances the cost of computing prefixes against the cost of searching the inverted lists.
        target_pivots = min(8 * math.isqrt(num_nodes), self.max_pivots)
        pivots = self._spread_out(
            normalise_rows(sample_matrix(nodes, num_nodes, 2 * target_pivots, dim)),
            target_pivots,
        )
        prefix_length = min(self.described_by, len(pivots))

        def generate_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = min(MATRIX_CELLS // len(pivots), 4096)
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                prefixes = _nearest_pivots(
                    normalise_rows(as_matrix(chunk["embedding"], dim)),
                    pivots,
                    prefix_length,
                )
                with_prefixes = chunk.append_column(
                    "description", matrix_to_binary(prefixes)
                )
                for pivot in prefixes.T[: self.listed_under]:
                    yield with_prefixes.append_column("pivot", pa.array(pivot))

        def search(tile: pa.Table) -> pa.Table:
            return self._search_tile(tile, dim, prefix_length)

        vectors = nodes.select("node", "copies", "embedding")
        postings = vectors.mapInArrow(
            generate_postings,
            f"{vectors.schema.toDDL()}, description binary, pivot int",
        )
        block_counts = checkpoint(
            summarise(
                postings, ["pivot"], blocks=f"ceil(count(*) / {self.vectors_per_block})"
            )
        )
        blocked = derive(
            join_dimension(postings, block_counts, ["pivot"]),
            block="pmod(xxhash64(node), blocks)",
        )
        tiles = explode_tiles(blocked, "block", "blocks").groupBy(
            "pivot", "low_block", "high_block"
        )
        return checkpoint(tiles.applyInArrow(search, _NODE_STATS_SCHEMA))

    def _spread_out(self, sample: np.ndarray, target_pivots: int) -> np.ndarray:
        """Select well-separated pivots, since near duplicates would rank closely spaced pivots in arbitrary order."""
        similarity_limit = math.cos(max(1.5 * math.acos(self.threshold), 0.1))
        pivots = np.empty((0, sample.shape[1]), np.float32)
        for start in range(0, len(sample), 128):
            candidates = sample[start : start + 128].astype(np.float32)
            candidates = candidates[
                (candidates @ pivots.T < similarity_limit).all(axis=1)
            ]
            conflicts = np.triu(candidates @ candidates.T >= similarity_limit, 1)
            keep_mask = np.ones(len(candidates), bool)
            for i in range(len(candidates)):
                keep_mask &= ~(conflicts[i] & keep_mask[i])
            pivots = np.concatenate([pivots, candidates[keep_mask]])
            if len(pivots) >= target_pivots:
                break
        return pivots[:target_pivots]

    def _search_tile(self, tile: pa.Table, dim: int, prefix_length: int) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        prefixes = from_binary(tile["description"], "i4")[0].reshape(-1, prefix_length)
        indexed_pivots = prefixes[:, : self.listed_under]

        # Evaluate each pair only once: in the first inverted list containing both vectors, in their two blocks' tile.
        candidates = np.triu(
            _count_shared_pivots(prefixes) >= min(self.min_shared, prefix_length), 1
        )
        candidates &= (
            _count_shared_pivots(indexed_pivots, below=tile["pivot"][0].as_py()) == 0
        )
        if tile["low_block"][0] != tile["high_block"][0]:
            candidates &= blocks[:, None] != blocks
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        unit_vectors = normalise_rows(as_matrix(tile["embedding"], dim))
        is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
        match_rows, match_columns = np.nonzero(
            candidates[np.ix_(rows, columns)] & is_similar
        )

        left = rows[match_rows]
        right = columns[match_columns]
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        component_ids = nodes[local_connected_components(len(tile), left, right)]
        return pa.table(
            {
                "node": nodes,
                "links": link_counts.astype(np.int64),
                "least": component_ids,
            }
        ).filter(link_counts > 0)


def _nearest_pivots(unit_vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    distances = -(unit_vectors.astype(np.float32) @ pivots.T)
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _count_shared_pivots(prefixes: np.ndarray, below: float = np.inf) -> np.ndarray:
    """Count the pivots shared by each pair of prefixes, considering only pivot ids less than `below`."""
    pivots, local_ids = np.unique(prefixes, return_inverse=True)
    membership = np.zeros((len(pivots), len(prefixes)), np.uint16)
    membership[local_ids, np.arange(len(prefixes))[:, None]] = prefixes < below
    return sum(membership[column] for column in local_ids.T)


def _summarise_nodes(nodes: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Return each `digest`'s `links`, including exact duplicates, and its component's smallest vec_id (`least`)."""
    components = connected_components(
        node_stats.select("node", "least").distinct(), "node", "least"
    )
    with_links = nodes.drop("embedding").join(
        summarise(node_stats, ["node"], links="sum(links)"), "node", "left"
    )
    clustered = checkpoint(with_component(with_links, components))
    with_min_id = join_dimension(
        clustered,
        summarise(clustered, ["component"], least="min(vec_id)"),
        ["component"],
    )
    return project(
        with_min_id, "digest", "least", links="coalesce(links, 0) + copies - 1"
    )

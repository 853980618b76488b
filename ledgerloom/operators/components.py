"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the edge count never increases. Every edge in this
module points from a `child` to a `parent` with a smaller ID.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.operators.frames import project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import RollingCheckpoint


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` and its `component`, identified by its minimum node ID. The minimum node itself is omitted.

    Before each iteration, every task contracts its partition of about `edges_per_task` edges into stars, which
    reduces the number of iterations without a shuffle.
    """
    non_loop_edges = edges.filter(f"{src_column} <> {dst_column}")
    parent_edges = project(
        non_loop_edges,
        child=f"greatest({src_column}, {dst_column})",
        parent=f"least({src_column}, {dst_column})",
    )
    checkpointer = RollingCheckpoint()
    while True:
        parent_edges = checkpointer.advance(parent_edges)
        coalesced = parent_edges.coalesce(parent_edges.count() // edges_per_task + 1)
        parent_edges = checkpointer.advance(
            coalesced.mapInArrow(
                partial(_contract_partition, most=edges_per_task), parent_edges.schema
            )
        )
        if _is_star_forest(parent_edges):
            return project(parent_edges, node="child", component="parent")
        parent_edges = _small_star(_large_star(parent_edges)).distinct()


def local_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `node_count` - 1 with the minimum node ID in their component, within a single task."""
    labels = np.arange(node_count)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    grandparents = summarise(edges, ["child AS parent"], grandparent="min(parent)")
    joined = join_dimension(edges, grandparents, ["parent"])
    return project(joined, "child", parent="coalesce(grandparent, parent)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's minimum parent and reattach its other parents to that node."""
    joined = join_dimension(
        edges,
        summarise(edges, ["child"], least_parent="min(parent)"),
        ["child"],
        "inner",
    )
    return project(
        joined, child="IF(parent = least_parent, child, parent)", parent="least_parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = summarise(
        endpoints, ["node"], is_child="bool_or(is_child)", link_count="count(*)"
    )
    return nodes.filter("is_child AND link_count > 1").count() == 0


def _contract_partition(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array([*edges["child"].chunks, *edges["parent"].chunks])
    ).sort()
    labels = local_connected_components(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    children = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(labels[children])], schema=edges.schema
    )

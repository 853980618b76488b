"""Pairwise comparison within groups, without materialising the pairs or sending a large group to a single task.

Each group is hash-partitioned into blocks of bounded size. A tile is a task's unit of comparison: one or two blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    run_offsets,
    slice_batches,
    ragged_indices,
)
from ledgerloom.llm.documents import prefiltered_join
from ledgerloom.operators.components import (
    connected_components,
    local_connected_components,
)
from ledgerloom.operators.frames import derive, project, summarise, union_all
from ledgerloom.operators.joins import join_dimension, semi_join_parent
from ledgerloom.session import RollingCheckpoint, checkpoint

Edges = tuple[np.ndarray, np.ndarray]

# Takes the rows of complete tiles and the tile offsets, and returns the row indices of matching pairs within each
# tile. It may omit pairs that are already connected by its other edges or by a shared `component`.
EdgeFinder = Callable[[pa.Table, np.ndarray], Edges]

# A group with more blocks than this outside its largest component is fragmented, not a cluster of near-duplicates.
MAX_STRAGGLER_BLOCKS = 8

# Adjacent tiles of a group share a bucket (the `home` column) that spans this many blocks along each axis.
_BLOCKS_PER_BUCKET = 2

# Rows within these offsets are compared first, which connects near-duplicates early and prunes their other pairs.
_INITIAL_PAIR_OFFSETS = (1, 8)
_PAIRS_PER_TEST = 2**18
_PAIRS_PER_SLICE = 2**11


class NodePayloads(NamedTuple):
    """Large columns, stored once per `node`, for members that are in too many tiles to replicate in one pass.

    Each row also has its `size` in bytes. Tiles are populated in passes of about `pass_bytes` and compared in batches
    of about `slice_bytes` of content.
    """

    rows: DataFrame
    pass_bytes: int
    slice_bytes: int = SLICE_BYTES


def explode_tiles(df: DataFrame, block_col: str, partner_count_col: str) -> DataFrame:
    """Explode rows into the tiles (`low_block`, `high_block`) pairing their block with the first `partner_count_col`."""
    exploded = project(
        df, "*", _partner=f"explode(sequence(0L, {partner_count_col} - 1))"
    )
    tiled = derive(
        exploded,
        low_block=f"least({block_col}, _partner)",
        high_block=f"greatest({block_col}, _partner)",
    )
    return tiled.drop("_partner")


def find_group_components(
    members: DataFrame,
    find_edges: EdgeFinder,
    resolve_fragmented: Callable[[DataFrame], DataFrame] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the connected components formed by all within-group edges, in the format of `connected_components`.

    `members` has a `group_id`, a `node` (which may be in many groups), a binary or string `content`, a `load` (the
    fraction of a block that the member occupies) and any other columns `find_edges` reads. `find_edges` receives about
    `slice_bytes` of content per call.

    A group larger than one block is first partitioned into blocks twice, with independent hashes, which is enough to
    connect a cluster of near-duplicates in linear time. Only members left outside the group's largest component are
    then compared with all others, so no edge that could change a component is missed.

    That step is quadratic in time and space in the number of such members. Groups with many of them are passed to
    `resolve_fragmented` instead, if provided. It receives their members, each with its current `component`, and
    returns the edges between those components.
    """
    members = checkpoint(derive(members, load="least(double(load), 1)"))
    group_sizes = summarise(members, ["group_id"], blocks="ceil(sum(load))")
    large_groups = checkpoint(group_sizes.filter("blocks > 1"))

    sized = join_dimension(members, large_groups, ["group_id"])
    replicated = project(
        sized, "*", deal="explode(IF(blocks IS NULL, array(0), array(0, 1)))"
    )
    block_expr = "pmod(xxhash64(node, deal), blocks)"
    replicated = derive(
        replicated, component="node", tile=f"xxhash64(group_id, deal, {block_expr})"
    )
    components = _compute_components(replicated, find_edges, slice_bytes)
    if large_groups.isEmpty():
        return components

    large_group_members = semi_join_parent(members, large_groups, ["group_id"])
    assignments = checkpoint(
        _assign_unresolved_blocks(
            with_component(
                large_group_members.select("group_id", "node", "load"), components
            )
        )
    )
    if assignments.isEmpty():
        return components
    unresolved = large_group_members.join(assignments, ["group_id", "node"])
    is_fragmented = f"other_blocks > {MAX_STRAGGLER_BLOCKS}"
    if resolve_fragmented and not assignments.filter(is_fragmented).isEmpty():
        unresolved = checkpoint(unresolved)
        fragmented = (
            unresolved.filter(is_fragmented)
            .select(*members.columns, "component")
            .drop("group_id")
        )
        components = components.unionByName(resolve_fragmented(fragmented))
        unresolved = unresolved.filter(f"NOT {is_fragmented}")
    return _compute_components(
        _explode_unresolved_tiles(unresolved), find_edges, slice_bytes, known=components
    )


def link_components(
    members: DataFrame, find_edges: EdgeFinder, payloads: NodePayloads
) -> DataFrame:
    """Like `find_group_components`, for members that already have a `component`. Result nodes are those components."""
    bucket_expr = f"xxhash64(group_id, low_block DIV {_BLOCKS_PER_BUCKET}, high_block DIV {_BLOCKS_PER_BUCKET})"
    passthrough_cols = members.drop("group_id", "node", "component", "load").columns
    tiled = derive(
        _explode_unresolved_tiles(
            _assign_unresolved_blocks(members, *passthrough_cols)
        ),
        home=bucket_expr,
    )
    assignments_expr = f"collect_list(struct({comma_join(['home', 'tile', 'block', 'low_block', 'high_block', *passthrough_cols])}))"
    assigned = checkpoint(
        summarise(tiled, ["node", "component"], places=assignments_expr)
    )
    return connected_components(
        find_tile_edges(assigned, find_edges, payloads), "node", "component"
    )


def find_tile_edges(
    members: DataFrame, find_edges: EdgeFinder, payloads: NodePayloads
) -> DataFrame:
    """Return edges from `node` to `component` with the same connectivity as the edges within all tiles.

    `members` has one row per `node`, with its `component` and its tile assignments in `places`: structs of a `tile`,
    its bucket (`home`) and any other fields `find_edges` reads. Payloads are shuffled once per bucket rather than once
    per tile, so tiles with mostly the same members should share a bucket.
    """
    rolling_checkpoint = RollingCheckpoint()
    joined = rolling_checkpoint.advance(
        derive(
            prefiltered_join(payloads.rows, members, "node"),
            homes="array_distinct(places.home)",
        )
    )
    num_passes = (
        joined.selectExpr("coalesce(sum(bigint(size) * size(homes)), 0)").first()[0]
        // payloads.pass_bytes
        + 1
    )
    edges = []
    read_tiles = partial(_expand_buckets_to_tiles, size=payloads.slice_bytes)
    for pass_index in range(num_passes):
        pass_df = derive(
            joined,
            home=f"explode(filter(homes, it -> pmod(xxhash64(it), {num_passes}) = {pass_index}))",
        )
        pass_df = derive(pass_df, places="filter(places, it -> it.home = home)").drop(
            "homes", "size"
        )
        edges.append(
            checkpoint(_spanning_edges(pass_df, "home", read_tiles, find_edges))
        )
    rolling_checkpoint.discard()
    return union_all(edges)


def count_edges_within_groups(
    members: DataFrame, find_all_edges: EdgeFinder
) -> DataFrame:
    """Return each connected `node` with its `component` and `links`, the sum of its neighbours' `copies`.

    `members` is as for `find_group_components`, except that each node is in only one group. Every pair of blocks in a
    group is compared, so time is quadratic in group size. Each tile emits one row per member, never the pairs.
    """

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches):
            columns = "node", "copies", "tile", "block", "low_block", "high_block"
            nodes, copies, tile, block, low, high = (
                table[column].to_numpy() for column in columns
            )
            left, right = find_all_edges(table, run_offsets(tile))
            belongs_to_tile = (block[left] != block[right]) | (low == high)[left]
            left = left[belongs_to_tile]
            right = right[belongs_to_tile]
            degrees = np.bincount(left, copies[right], len(table)) + np.bincount(
                right, copies[left], len(table)
            )
            roots = nodes[local_connected_components(len(table), left, right)]
            yield pa.record_batch(
                {"node": nodes, "links": degrees.astype(np.int64), "leader": roots}
            ).filter(degrees > 0)

    members = checkpoint(derive(members, load="least(double(load), 1)"))
    group_sizes = checkpoint(summarise(members, ["group_id"], blocks="ceil(sum(load))"))
    blocked = derive(
        join_dimension(members, group_sizes, ["group_id"]),
        block="pmod(xxhash64(node), blocks)",
    )
    tiled = derive(
        explode_tiles(blocked, "block", "blocks"),
        tile="xxhash64(group_id, low_block, high_block)",
    )
    partitioned = tiled.repartition("tile").sortWithinPartitions("tile")
    partial_counts = checkpoint(
        partitioned.mapInArrow(count_edges, "node long, links long, leader long")
    )
    components = connected_components(
        partial_counts.select("node", "leader").distinct(), "node", "leader"
    )
    return with_component(
        summarise(partial_counts, ["node"], links="sum(links)"), components
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return derive(
        join_dimension(df, components, ["node"]), component="coalesce(component, node)"
    )


def component_members(components: DataFrame) -> DataFrame:
    """Return `node` and `component` for every connected node, including each component's root (its smallest node)."""
    return components.unionByName(
        project(components, node="component", component="component").distinct()
    )


def find_edges_pairwise(
    table: pa.Table, offsets: np.ndarray, predicate: Callable[..., np.ndarray]
) -> Edges:
    """Find edges with a vectorised predicate over row indices, skipping pairs that are already connected."""
    component_ids, first_rows, component = np.unique(
        table["component"].to_numpy(), return_index=True, return_inverse=True
    )
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    active = side = np.arange(len(table))
    if "low_block" in table.column_names:
        # Pairs from the same block are compared only in that block's own tile.
        side = np.where(
            table["low_block"].to_numpy() == table["high_block"].to_numpy(),
            side,
            table["block"].to_numpy(),
        )
    max_tile_size = np.diff(offsets).max()
    pairs = []
    num_pairs = 0
    for gap in range(1, max_tile_size):
        active = active[active + gap < tile_end[active]]
        left = active[
            (component[active] != component[active + gap])
            & (side[active] != side[active + gap])
        ]
        pairs.append((left, left + gap))
        num_pairs += len(left)
        if num_pairs and (
            gap in (*_INITIAL_PAIR_OFFSETS, max_tile_size - 1)
            or num_pairs >= _PAIRS_PER_TEST
        ):
            left, right = map(np.concatenate, zip(*pairs, strict=True))
            is_match = predicate(left, right)
            pairs = []
            num_pairs = 0
            component = local_connected_components(
                len(component_ids),
                component[left[is_match]],
                component[right[is_match]],
            )[component]
    return np.arange(len(table)), first_rows[component]


def passing_all(
    tests: Sequence[Callable[..., np.ndarray]], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that pass every test. Tests run in small batches and skip pairs that have failed."""
    passed = np.ones(len(left), bool)
    for test in tests:
        remaining = np.flatnonzero(passed)
        for start in range(0, len(remaining), _PAIRS_PER_SLICE):
            pairs = remaining[start : start + _PAIRS_PER_SLICE]
            passed[pairs] = test(left[pairs], right[pairs])
    return passed


def _assign_unresolved_blocks(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign each member of a multi-component group a `block` and the number of blocks to compare it with.

    Blocks outside the largest component are numbered first and compared with all blocks. Blocks of the largest
    component are compared only with those outside it. A group that fits in one block is not split.
    """
    component_loads = summarise(members, ["group_id", "component"], load="sum(load)")
    groups = summarise(
        component_loads,
        ["group_id"],
        parts="count(*)",
        main="IF(sum(load) > 1, max(struct(load, component)).component, NULL)",
        main_blocks="IF(sum(load) > 1, ceil(max(load)), 0)",
        other_blocks="greatest(ceil(sum(load) - max(load)), 1)",
    )
    return project(
        join_dimension(
            members, checkpoint(groups.filter("parts > 1")), ["group_id"], "inner"
        ),
        "group_id",
        "node",
        "component",
        "other_blocks",
        *passthrough_cols,
        block="""IF(component = main, other_blocks + pmod(xxhash64(node), main_blocks),
                    pmod(xxhash64(node), other_blocks))""",
        partners="IF(component = main, other_blocks, other_blocks + main_blocks)",
    )


def _explode_unresolved_tiles(assigned: DataFrame) -> DataFrame:
    return derive(
        explode_tiles(assigned, "block", "partners"),
        tile="xxhash64(group_id, low_block, high_block)",
    )


def _compute_components(
    tiled: DataFrame,
    find_edges: EdgeFinder,
    slice_bytes: int,
    known: DataFrame | None = None,
) -> DataFrame:
    edges = _spanning_edges(
        tiled, "tile", partial(_rebatch_by_key, size=slice_bytes), find_edges
    )
    return connected_components(
        edges if known is None else edges.unionByName(known), "node", "component"
    )


def _spanning_edges(
    members: DataFrame,
    key: str,
    read_tiles: Callable[..., Iterator[pa.Table]],
    find_edges: EdgeFinder,
) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in read_tiles(batches):
            left, right = find_edges(table, run_offsets(table["tile"].to_numpy()))
            component_ids, component = np.unique(
                table["component"].to_numpy(), return_inverse=True
            )
            roots = component_ids[
                local_connected_components(
                    len(component_ids), component[left], component[right]
                )
            ]
            yield pa.record_batch(
                {
                    "node": component_ids[component_ids != roots],
                    "component": roots[component_ids != roots],
                }
            )

    return (
        members.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(find_partition_edges, "node long, component long")
    )


def _expand_buckets_to_tiles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Expand rows sorted by bucket into one row per tile assignment, yielding a few complete tiles at a time."""
    for table in _rebatch_by_key(batches, "home", size):
        members = table.drop_columns(["home", "places"]).combine_chunks()
        assignment_lists = table["places"].combine_chunks()
        assignments = pa.Table.from_struct_array(assignment_lists.flatten())
        order = np.argsort(assignments["tile"].to_numpy())
        assignments = assignments.take(order)
        member_indices = ragged_indices(
            pc.list_value_length(assignment_lists).to_numpy()
        )[0][order]
        tile_offsets = run_offsets(assignments["tile"].to_numpy())
        byte_offsets = counts_to_offsets(
            pc.binary_length(members["content"]).to_numpy()[member_indices]
        )[tile_offsets[:-1]]
        for start, stop in pairwise(tile_offsets[run_offsets(byte_offsets // size)]):
            columns = (
                members.take(member_indices[start:stop]).columns
                + assignments.slice(start, stop - start).columns
            )
            yield pa.table(
                columns, names=members.column_names + assignments.column_names
            )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str = "tile", size: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key` so that no key spans batches. Most tiles are tiny, so many share a batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "content", size):
        last_key_start = run_offsets(batch[key].to_numpy())[-2]
        if last_key_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_key_start)])
            buffered = []
        buffered.append(batch.slice(last_key_start))
    if buffered:
        yield pa.Table.from_batches(buffered)

"""Markov chain hitting probabilities by state elimination (Grassmann, Taksar and Heyman 1985).

The transition matrix is stored as one sparse row per state. Each iteration computes the exit probabilities of a bounded
block of states and uses Spark to substitute them into all other rows. Once every state is eliminated, each row holds
only the probabilities of the goal and end states. The result is exact, and the number of iterations depends on the
number of states, not on path length. No subtraction is used, so a state that cannot reach the goal gets exactly 0.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literal
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.sequences import with_row_number
from ledgerloom.session import RollingCheckpoint, checkpoint

# Maximum cells in a block's matrix, which is collected and broadcast. A single-row block may exceed this.
BLOCK_CELLS = 2**22

# Sentinel IDs for the two absorbing states. Regular state IDs start at 1.
_GOAL, _END = 0, -1


def hitting_probability(
    transitions: DataFrame, goal: str, max_block_size: int = 1024
) -> DataFrame:
    """Return each `state` and the `probability` that a random walk from it reaches `goal` before terminating.

    `transitions` has one row per `state` and `next_state` with a `move_count`, and should be checkpointed. A null
    next state is terminal. Every walk must be able to terminate, which holds if the counts come from finite paths.
    """
    # Eliminate states with low out-degree first to keep the rows sparse.
    degrees = summarise(transitions, ["state"], degree="count(*)")
    states = checkpoint(
        with_row_number(degrees, [], ["degree", "state"], "number").drop("degree")
    )
    targets = project(states, next_state="state", target="number")
    outgoing = join_dimension(
        transitions.filter(f"state <> {literal(goal)}"), targets, ["next_state"]
    )
    edge_dfs = [
        project(
            join_dimension(outgoing, states, ["state"]),
            "number",
            "move_count",
            target=f"coalesce(target, {_END})",
        ),
        project(
            states.filter(f"state = {literal(goal)}"),
            "number",
            move_count="1L",
            target=f"{_GOAL}L",
        ),
    ]
    adjacency = summarise(
        union_all(edge_dfs),
        ["number"],
        steps="collect_list(struct(target, double(move_count) AS weight))",
    )

    checkpointer = RollingCheckpoint()
    matrix = checkpointer.advance(
        project(adjacency, "number", targets="steps.target", weights="steps.weight")
    )
    block_start, state_count = 1, states.count()
    while block_start <= state_count:
        block_size = _block_size(matrix, block_start, max_block_size, state_count)
        block = (
            matrix.filter(
                f"number >= {block_start} AND number < {block_start + block_size}"
            )
            .toArrow()
            .sort_by("number")
        )
        exits_broadcast = transitions.sparkSession.sparkContext.broadcast(
            _block_exit_probabilities(block, block_start)
        )
        matrix = checkpointer.advance(
            _eliminate_block(matrix, block_start, exits_broadcast)
        )
        exits_broadcast.destroy()
        block_start += block_size
    goal_probability = (
        f"coalesce(try_element_at(map_from_arrays(targets, weights), {_GOAL}L), 0)"
    )
    return project(states.join(matrix, "number"), "state", probability=goal_probability)


def _block_size(
    matrix: DataFrame, block_start: int, most: int, state_count: int
) -> int:
    candidates = matrix.filter(
        f"number >= {block_start} AND number < {block_start + most}"
    ).selectExpr("number", "size(targets)")
    row_lengths = np.array([length for _, length in sorted(candidates.collect())])
    block_sizes = np.arange(1, len(row_lengths) + 1)
    column_counts = np.minimum(
        np.cumsum(row_lengths) + block_sizes, state_count - block_start + 3
    )
    return max(int((block_sizes * column_counts <= BLOCK_CELLS).sum()), 1)


def _block_exit_probabilities(
    block: pa.Table, block_start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the targets outside the block and the probability of exiting to each from each state in the block."""
    state_ids = np.arange(block_start, block_start + len(block))
    targets = pc.list_flatten(block["targets"]).to_numpy()
    column_states = np.union1d(targets, state_ids)
    probs = np.zeros((len(block), len(column_states)))
    row_indices = np.repeat(
        state_ids - block_start, pc.list_value_length(block["targets"]).to_numpy()
    )
    np.add.at(
        probs,
        (row_indices, np.searchsorted(column_states, targets)),
        pc.list_flatten(block["weights"]).to_numpy(),
    )
    for row, column in enumerate(np.searchsorted(column_states, state_ids)):
        # Drop the self-loop, which delays absorption without changing the outcome.
        probs[row, column] = 0
        probs[row] /= probs[row].sum() or 1
        incoming = np.flatnonzero(probs[:, column])
        outgoing = np.flatnonzero(probs[row])
        probs[np.ix_(incoming, outgoing)] += np.outer(
            probs[incoming, column], probs[row, outgoing]
        )
        probs[incoming, column] = 0
    is_exit_state = ~np.isin(column_states, state_ids)
    return column_states[is_exit_state], probs[:, is_exit_state]


def _eliminate_block(
    matrix: DataFrame, block_start: int, exits_broadcast: Broadcast
) -> DataFrame:
    def substitute_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exit_states, exit_probs = exits_broadcast.value
        chunk_size = max(BLOCK_CELLS // max(len(exit_states), 1), 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            redirected = [
                _redirect_transitions(
                    state_id.as_py(),
                    targets.values.to_numpy(),
                    weights.values.to_numpy(),
                    block_start,
                    exit_states,
                    exit_probs,
                )
                for state_id, targets, weights in zip(*chunk.columns, strict=True)
            ]
            yield pa.record_batch(
                [chunk["number"], *map(list, zip(*redirected, strict=True))],
                schema=chunk.schema,
            )

    return matrix.mapInArrow(substitute_exits, matrix.schema)


def _redirect_transitions(
    state_id: int,
    targets: np.ndarray,
    weights: np.ndarray,
    block_start: int,
    exit_states: np.ndarray,
    exit_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one state's row with its transitions into the block redirected to the block's exit states."""
    if block_start <= state_id < block_start + len(exit_probs):
        targets = np.array([state_id])
        weights = np.ones(1)
    in_block = (targets >= block_start) & (targets < block_start + len(exit_probs))
    if not in_block.any():
        return targets, weights
    exit_weights = weights[in_block] @ exit_probs[targets[in_block] - block_start]
    targets, inverse_indices = np.unique(
        np.concatenate([targets[~in_block], exit_states[exit_weights > 0]]),
        return_inverse=True,
    )
    weights = np.bincount(
        inverse_indices,
        np.concatenate([weights[~in_block], exit_weights[exit_weights > 0]]),
        len(targets),
    )
    return targets, weights / (weights.sum() or 1)

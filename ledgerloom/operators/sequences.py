"""Skew-tolerant ordered window functions that split large groups across tasks.

A standard window sorts each group in a single task. These functions use sampling to detect oversized groups
and range-partition them into chunks. The window runs within each chunk, and one summary row per chunk carries
state across chunk boundaries. Sampling only affects load balancing: results are exact for any boundaries.

`order` lists the sort columns (ascending, nulls first). They should uniquely order the rows within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import derive, project, summarise
from ledgerloom.session import checkpoint, shuffle_partitions

# Groups with fewer rows than this are not split.
MIN_CHUNK_ROWS_SETTING = "spark.ledgerloom.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 50_000

_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 16
_BOUNDARIES_PER_LEVEL = 16
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. Without keys, all rows form one group."""
    return _accumulate(
        rows,
        keys,
        order,
        name,
        inside="bigint(row_number() OVER ({window}))",
        summary="count(*)",
    )


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group's running sum of `value`, including the current row. Without keys, all rows form one group."""
    window_expr = f"sum({value}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)"
    return _accumulate(rows, keys, order, name, window_expr, summary=f"sum({value})")


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add `value` from the next row in the group (lead), or null for the last row."""
    return _with_adjacent_value(
        rows, keys, order, value, name, shift="lead", nearest="min_by"
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add `value` from the previous row in the group (lag), or null for the first row."""
    return _with_adjacent_value(
        rows, keys, order, value, name, shift="lag", nearest="max_by"
    )


def with_last_known(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group's last non-null `value` up to and including the current row (forward fill)."""
    return _scan(
        rows,
        keys,
        order,
        name,
        inside=f"last({value}, true) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
        summary=f"max_by({value}, _place) FILTER (WHERE {value} IS NOT NULL)",
        carried=f"last(_summary, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        result="coalesce(_inside, _carried)",
    )


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    inside: str,
    summary: str,
) -> DataFrame:
    if not keys:
        return _accumulate(
            derive(rows, _all="0"), ["_all"], order, name, inside, summary
        ).drop("_all")
    return _scan(
        rows,
        keys,
        order,
        name,
        inside=inside,
        summary=summary,
        carried=f"sum(_summary) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        result="_inside + coalesce(_carried, 0)",
    )


def _with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    shift: str,
    nearest: str,
) -> DataFrame:
    # Wrap the value in a struct to distinguish a null value from having no adjacent row in this chunk.
    value_struct = f"named_struct('value', {value})"
    return _scan(
        rows,
        keys,
        order,
        name,
        inside=f"{shift}({value_struct}) OVER ({{window}})",
        summary=f"{nearest}({value_struct}, _place)",
        carried=f"{shift}(_summary) OVER ({{window}})",
        result="coalesce(_inside, _carried).value",
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    *,
    inside: str,
    summary: str,
    carried: str,
    result: str,
) -> DataFrame:
    """Evaluate a window function in chunks.

    `inside` is the window expression within a chunk, `summary` aggregates each chunk, and `carried` is the window
    expression over a group's chunk summaries. `result` combines the outputs of the two windows.
    """
    rows = checkpoint(rows)
    group_key = f"struct({comma_join(keys)})"
    keyed = project(rows, "*", _group=group_key, _place=f"struct({comma_join(order)})")
    boundaries = _find_chunk_boundaries(keyed)
    max_boundaries = (
        boundaries.selectExpr("max(_cut)").first()[0]
        if boundaries is not None
        else None
    )
    if not max_boundaries:
        unchunked = derive(
            rows,
            _inside=inside.format(window=_window_spec(keys, order)),
            _carried="NULL",
        )
        return project(unchunked, *rows.columns, **{name: result})

    # Each broadcast has at most one entry per chunk, and the shuffle partition count bounds the number of chunks.
    chunked = _assign_chunks(keyed, boundaries, max_boundaries)
    split_group_rows = chunked.join(
        broadcast(boundaries.filter("_cut = 1")), "_group", "left_semi"
    )
    summaries = summarise(split_group_rows, ["_group", "_piece"], _summary=summary)
    carry_values = project(
        summaries,
        "_group",
        "_piece",
        _carried=carried.format(window=_window_spec(["_group"], ["_piece"])),
    )
    windowed = derive(
        chunked, _inside=inside.format(window=_window_spec([*keys, "_piece"], order))
    )
    # Recompute `_group` here to keep a second copy of the keys out of the window's shuffle.
    joined = derive(windowed, _group=group_key).join(
        broadcast(carry_values), ["_group", "_piece"], "left"
    )
    return project(joined, *rows.columns, **{name: result})


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order)}"


def _find_chunk_boundaries(keyed: DataFrame) -> DataFrame | None:
    """Return chunk boundaries for large groups, numbered per group by `_cut`, or None if all rows fit one chunk."""
    spark = keyed.sparkSession
    row_count = keyed.count()
    rows_per_chunk = max(
        int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))),
        row_count // (_CHUNKS_PER_PARTITION * shuffle_partitions(spark)),
    )
    if row_count <= rows_per_chunk:
        return None
    stride = min(_SAMPLES_PER_CHUNK, rows_per_chunk)
    sample = keyed.selectExpr("_group", "_place").sample(
        stride / rows_per_chunk, seed=0
    )
    ranked = derive(
        sample, rank="row_number() OVER (PARTITION BY _group ORDER BY _place)"
    )
    return checkpoint(
        project(
            ranked.filter(f"rank % {stride} = 0"),
            "_group",
            "_place",
            _cut=f"rank DIV {stride}",
        )
    )


def _assign_chunks(
    keyed: DataFrame, boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Add the chunk index `_piece`: the number of the group's boundaries at or before the row.

    Boundaries are searched from coarse to fine, one join per level, so each row is compared with only a few.
    """
    strides = [1]
    while strides[-1] * _BOUNDARIES_PER_LEVEL <= max_boundaries:
        strides.append(strides[-1] * _BOUNDARIES_PER_LEVEL)
    chunked = derive(keyed, _piece="0L")
    for stride in reversed(strides):
        parent_stride = stride * _BOUNDARIES_PER_LEVEL
        level_boundaries = boundaries.filter(
            f"_cut % {stride} = 0 AND _cut % {parent_stride} > 0"
        )
        tree_nodes = summarise(
            level_boundaries,
            ["_group", f"_cut - _cut % {parent_stride} AS _piece"],
            _cuts="collect_list(_place)",
        )
        preceding_count = "coalesce(array_size(filter(_cuts, it -> it <= _place)), 0)"
        with_boundaries = chunked.join(
            broadcast(tree_nodes), ["_group", "_piece"], "left"
        )
        chunked = derive(
            with_boundaries, _piece=f"_piece + {stride} * {preceding_count}"
        ).drop("_cuts")
    return chunked

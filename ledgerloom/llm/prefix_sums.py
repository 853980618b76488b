"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import derive, project, summarise
from ledgerloom.session import checkpoint

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in each group, or 0 for the first row. Null is a valid key value.

    Rows are range-partitioned evenly, regardless of group boundaries. Prefix sums are computed within each partition,
    then offset by the group's totals from earlier partitions. Ties in `order_by` are broken arbitrarily.
    """
    numbered = checkpoint(derive(df, _tie="monotonically_increasing_id()"))
    partitioned = checkpoint(
        derive(
            numbered.repartitionByRange(*keys, *order_by, "_tie"),
            _piece="spark_partition_id()",
        )
    )
    partitioned = derive(
        partitioned, _group=f"struct({comma_join(keys) or '_piece < 0'})"
    )
    partition_totals = summarise(
        partitioned, ["_group", "_piece"], _total=f"sum({value})"
    )
    partition_offsets = derive(
        partition_totals,
        _carried=f"sum(_total) OVER (PARTITION BY _group ORDER BY _piece {_PRECEDING_ROWS_FRAME})",
    )
    local_sum_expr = f"sum({value}) OVER (PARTITION BY _group, _piece ORDER BY {comma_join([*order_by, '_tie'])} {_PRECEDING_ROWS_FRAME})"
    joined = derive(partitioned, _inside=local_sum_expr).join(
        partition_offsets, ["_group", "_piece"]
    )
    return project(
        joined,
        *df.columns,
        **{output_col: "coalesce(_inside, 0) + coalesce(_carried, 0)"},
    )

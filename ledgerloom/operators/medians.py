"""Exact medians for groups of any size. Spark's built-in median buffers a group's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import derive, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.sequences import with_row_number
from ledgerloom.session import checkpoint

# Each bin is 1% wider than the previous one, so fewer than 9,000 bins cover the bigint range.
_BINS_PER_LOG_UNIT = 100


def summarise_with_median(
    rows: DataFrame, keys: Sequence[str], value: str, row_id: str, **measures: str
) -> DataFrame:
    """Compute the named aggregates and an integer column's `median` per group. Keys and values must not be null.

    A histogram locates the one or two bins containing the median, and only the rows in those bins are ranked.
    """
    rows = checkpoint(rows)
    bin_keys = [*keys, "_band"]
    binned = derive(
        rows,
        _band=f"int(signum({value}) * log1p(abs(double({value}))) * {_BINS_PER_LOG_UNIT})",
    )
    partition_clause = f"PARTITION BY {comma_join(keys)}"
    histogram = derive(
        summarise(binned, bin_keys, _held="count(*)"),
        _before=f"sum(_held) OVER ({partition_clause} ORDER BY _band) - _held",
        _low_rank=f"(sum(_held) OVER ({partition_clause}) + 1) DIV 2",
        _high_rank=f"sum(_held) OVER ({partition_clause}) DIV 2 + 1",
    )
    median_bins = histogram.filter(
        "_before < _high_rank AND _before + _held >= _low_rank"
    )
    candidates = join_dimension(binned, checkpoint(median_bins), bin_keys, "inner")
    ranked = with_row_number(candidates, bin_keys, [value, row_id], "_rank")
    medians = summarise(
        ranked.filter("_before + _rank IN (_low_rank, _high_rank)"),
        keys,
        median=f"avg({value})",
    )
    return summarise(rows, keys, **measures).join(medians, list(keys))

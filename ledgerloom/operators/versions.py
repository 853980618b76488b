"""Deduplication and top-N selection of record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key. `order` lists ORDER BY expressions, which should leave no ties.

    Spark applies the limit within each input partition before the shuffle, so even a key with billions of
    versions shuffles only `limit` rows per partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order)}) AS _rank"
    return df.selectExpr("*", rank_expr).filter(f"_rank <= {limit}").drop("_rank")

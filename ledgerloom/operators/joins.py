"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.session import MAX_AUTO_BROADCAST_BYTES


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension that has one row per key. The keys must have the same types on both sides.

    No broadcast is forced: Spark broadcasts a small enough dimension and otherwise splits skewed fact
    partitions. Skew join optimisation requires both sides to come directly from a shuffle, and a dimension
    that was just deduplicated or aggregated by the key would skip its shuffle. Adding the key's hash to the
    join keys forces that shuffle.
    """
    key_hash = f"hash({comma_join(keys)}) AS _key_hash"
    joined = facts.selectExpr("*", key_hash).join(
        dimension.selectExpr("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast, which gains little when both sides are similar in size.

    Spark estimates column sizes by prorating the table's compressed size, so it underestimates the key columns
    of a wide table about tenfold.
    """
    return df.hint("merge")


def without_broadcast_if_large(df: DataFrame, table_size_bytes: int) -> DataFrame:
    """Prevent broadcasting a projection if the full table is large on disk, regardless of Spark's size estimate."""
    return without_broadcast(df) if table_size_bytes > MAX_AUTO_BROADCAST_BYTES else df


def semi_join_parent(
    facts: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return facts whose key exists in `parents`, which must have one row per key."""
    return join_dimension(
        facts, parents.selectExpr(*keys), keys, "left_semi"
    ).selectExpr(*facts.columns)


def anti_join_parent(
    facts: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return facts whose key is null or missing from `parents`, which must have one row per key."""
    return join_dimension(
        facts, parents.selectExpr(*keys), keys, "left_anti"
    ).selectExpr(*facts.columns)

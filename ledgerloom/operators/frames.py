"""Helpers for aliasing SQL expressions and for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` columns, followed by each SQL expression in `columns` aliased to its keyword."""
    return rows.selectExpr(
        *kept, *(f"{expression} AS {name}" for name, expression in columns.items())
    )


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns from SQL expressions. An existing column is replaced and keeps its position."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def summarise(
    rows: DataFrame, keys: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Group by the key expressions and compute the named aggregates."""
    aggregates = [
        expr(f"{expression} AS {name}") for name, expression in measures.items()
    ]
    return rows.groupBy(*map(expr, keys)).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or file names. Uses Arrow so its plans need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

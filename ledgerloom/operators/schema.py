"""Helpers for conforming a DataFrame to a target schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns use their expression in `defaults`, or null."""
    source_types = column_types(df.schema)
    target_types = column_types(schema)
    if list(source_types.items()) == list(target_types.items()):
        return df
    expressions = {**(defaults or {}), **{name: f"`{name}`" for name in source_types}}
    columns = [
        f"CAST({expressions.get(name, 'NULL')} AS {data_type}) AS `{name}`"
        for name, data_type in target_types.items()
    ]
    return df.selectExpr(*columns)

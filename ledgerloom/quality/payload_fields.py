"""Field and type profiling of the schemaless payloads, for tracking schema drift."""

from pyspark.sql import DataFrame

from ledgerloom.functions.payload import IS_OBJECT, read_payload
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint
from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.tables import Tables

_JSON_TYPE = """CASE left(coalesce(schema_of_variant(value), 'VOID'), 4)
    WHEN 'VOID' THEN 'null' WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean'
    WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' ELSE 'number' END"""


def profile_payload_fields(raw: Tables) -> DataFrame:
    """Profile all payloads, returning one row per raw table, top-level key and JSON type. Only counts are shuffled."""
    raw_df = union_all(
        project(raw.read(table), "payload", "loaded_at", table_name=f"'{table}'")
        for table in RAW_TABLES
    )
    fields_expr = (
        f"CAST(try_parse_json(IF({IS_OBJECT}, payload, NULL)) AS map<string, variant>)"
    )
    exploded_df = read_payload(
        raw_df, ["table_name", "loaded_at"], fields=fields_expr
    ).selectExpr(
        "table_name", "loaded_at", "explode_outer(fields) AS (field_name, value)"
    )
    typed_df = project(
        exploded_df.filter("field_name IS NOT NULL"), "*", json_type=_JSON_TYPE
    )
    field_counts = summarise(
        typed_df,
        ["table_name", "field_name", "json_type"],
        row_count="count(*)",
        empty_count="count_if(json_type = 'string' AND string(value) = '')",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
    )
    table_counts = checkpoint(summarise(raw_df, ["table_name"], table_rows="count(*)"))
    return join_dimension(field_counts, table_counts, ["table_name"]).selectExpr(
        "table_name",
        "field_name",
        "json_type",
        "row_count",
        "empty_count",
        "row_count / table_rows AS row_share",
        "first_loaded_at",
        "last_loaded_at",
    )

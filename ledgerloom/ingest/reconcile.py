"""Record-level reconciliation of the landing zone against the raw tables."""

from pyspark.sql import DataFrame

from ledgerloom.ingest.envelopes import prepare_lines
from ledgerloom.operators.frames import project, summarise, union_all
from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.tables import Tables


def reconcile_objects(lines: DataFrame, raw_source: Tables) -> DataFrame:
    """Return the state (gone, unloaded, changed, partial or complete) and counts of each object on either side.

    Records are matched by hash, so order, JSON formatting and duplicates are ignored. Both sides are unioned and
    aggregated together, avoiding a join.
    """
    landed = project(
        prepare_lines(lines),
        "object_key",
        "raw_record_hash",
        side="CASE WHEN raw_record_hash IS NOT NULL THEN 'landed' WHEN is_blank THEN 'blank' ELSE 'unreadable' END",
    )
    raw_dfs = [
        project(
            raw_source.read(table),
            "raw_record_hash",
            object_key="source_object_key",
            side="'stored'",
        )
        for table in RAW_TABLES
    ]
    record_aggs = {
        side: f"count_if(side = '{side}')"
        for side in ("landed", "stored", "blank", "unreadable")
    }
    object_aggs = {
        "landed_records": "count_if(landed > 0)",
        "stored_records": "count_if(stored > 0)",
        "missing_records": "count_if(landed > 0 AND stored = 0)",
        "extra_records": "count_if(stored > 0 AND landed = 0)",
        "unreadable_lines": "sum(unreadable)",
    }
    records = summarise(
        union_all([landed, *raw_dfs]), ["object_key", "raw_record_hash"], **record_aggs
    )
    objects = summarise(
        records,
        ["object_key"],
        line_count="sum(landed + blank + unreadable)",
        **object_aggs,
    )
    state_expr = """CASE WHEN line_count = 0 THEN 'gone'
                    WHEN stored_records = 0 THEN 'unloaded'
                    WHEN extra_records > 0 THEN 'changed'
                    WHEN missing_records > 0 THEN 'partial'
                    ELSE 'complete' END"""
    return objects.selectExpr("object_key", f"{state_expr} AS state", *object_aggs)

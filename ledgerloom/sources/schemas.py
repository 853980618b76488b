"""Declared schemas of the source tables."""

from ledgerloom.domains import DOMAINS, Domain

SOURCE_SYSTEM = "object_store"

RAW_TABLES = tuple(domain.raw_table for domain in DOMAINS)

LANDING_LINES_SCHEMA = (
    "line_id bigint, object_key string, last_modified timestamp, line_text string"
)

SYNC_LOG_SCHEMA = """
    insert_id string, event_name string, distinct_id string, source_event_id string, event_time timestamp,
    export_table string, sync_status string, response_code int, response_body string, synced_at timestamp"""

CODE_LIST_SCHEMA = """
    code_value string, parent_code string, code_label string, code_group string, tier_rank int,
    is_paid boolean, is_success boolean, is_terminal boolean, is_active boolean"""


def raw_schema(domain: Domain) -> str:
    """Return the DDL schema of a domain's raw table: the JSON payload, lineage columns and load timestamp."""
    business_id = f"{domain.id_field} string," if domain.has_id_column else ""
    return f"""
        id bigint, {domain.raw_id_column} string, {business_id} payload string,
        source_system string, source_bucket string, source_object_key string, source_file_path string,
        dt date, batch_id string, raw_record_hash string, loaded_at timestamp"""


SOURCE_SCHEMAS = {
    **{domain.raw_table: raw_schema(domain) for domain in DOMAINS},
    "landing_lines": LANDING_LINES_SCHEMA,
    "sync_log": SYNC_LOG_SCHEMA,
    "reference_codes": f"code_set string, {CODE_LIST_SCHEMA}",
}

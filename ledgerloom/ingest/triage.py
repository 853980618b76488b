"""Line-level validation and quarantine of landed data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    DOMAINS,
    MERCHANTS,
    TRANSACTIONS,
    Domain,
)
from ledgerloom.functions.payload import IS_OBJECT, non_empty, read_payload, text
from ledgerloom.functions.sql import (
    comma_join,
    literal,
    matches,
    is_in,
    struct,
    case_when,
)
from ledgerloom.operators.sequences import with_row_number
from ledgerloom.sources.landing import with_key_parts
from ledgerloom.sources.store import TableStore
from ledgerloom.vocabulary import ACCOUNT_TYPES, INVESTMENT_SUB_TYPES, RISK_TIERS

TRIAGE_QUARANTINE = "triage_quarantine"

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
IS_BLANK = f"(NOT {IS_OBJECT} AND {matches('payload', _WHITESPACE_PATTERN)} IS TRUE)"

_BUSINESS_ID = case_when(
    "domain", {domain.name: non_empty(domain.id_field) for domain in DOMAINS}
)
_VERDICT = f"""CASE WHEN domain IS NULL THEN 'bad_key'
                    WHEN {IS_BLANK} THEN 'blank'
                    WHEN NOT {IS_OBJECT} THEN 'bad_json'
                    WHEN {_BUSINESS_ID} IS NULL THEN 'missing_id'
                    ELSE 'ok' END"""

# Raw table constraints by field, with the domains they apply to. A constraint that evaluates to null passes.
_RULES = {
    "customer_id": (
        (CUSTOMERS, ACCOUNTS, TRANSACTIONS),
        matches(text("customer_id"), CUSTOMERS.id_pattern()),
    ),
    "account_id": (
        (ACCOUNTS, TRANSACTIONS),
        matches(text("account_id"), ACCOUNTS.id_pattern()),
    ),
    "merchant_id": ((MERCHANTS,), matches(text("merchant_id"), MERCHANTS.id_pattern())),
    "risk_tier": ((MERCHANTS,), is_in(text("risk_tier"), RISK_TIERS)),
    "account_type": ((ACCOUNTS,), is_in(text("account_type"), ACCOUNT_TYPES)),
    "investment_sub_type": (
        (ACCOUNTS,),
        f"""CASE WHEN {text("investment_sub_type")} = '' THEN {text("account_type")} <> 'investment'
                 WHEN {is_in(text("investment_sub_type"), INVESTMENT_SUB_TYPES)}
                 THEN {text("account_type")} = 'investment'
                 ELSE {text("investment_sub_type")} IS NULL END""",
    ),
}
_VIOLATION_CONDITIONS = {
    rule: f"{is_in('domain', [domain.name for domain in domains])} AND NOT ({constraint})"
    for rule, (domains, constraint) in _RULES.items()
}

FIRST_VIOLATED_RULE = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{rule}'"
        for rule, condition in _VIOLATION_CONDITIONS.items()
    )
    + " END"
)


def triage_lines(lines: DataFrame, **record_columns: str) -> DataFrame:
    """Replace `line_text` with the object key's parts, `verdict`, `business_id` and columns parsed from the record."""
    keyed_lines = with_key_parts(lines.withColumnRenamed("line_text", "payload"))
    passthrough_columns = [
        column for column in keyed_lines.columns if column != "payload"
    ]
    return read_payload(
        keyed_lines,
        passthrough_columns,
        verdict=_VERDICT,
        business_id=_BUSINESS_ID,
        **record_columns,
    )


def parse_valid_records(
    lines: DataFrame, domains: Iterable[Domain] = DOMAINS, **record_columns: str
) -> DataFrame:
    """Return the domains' lines triaged as 'ok'. Other domains are filtered out in the scan, before parsing."""
    domain_lines = lines.filter(
        " OR ".join(f"startswith(object_key, '{domain.name}/')" for domain in domains)
    )
    return triage_lines(domain_lines, **record_columns).filter(
        "business_id IS NOT NULL"
    )


def find_rule_violations(lines: DataFrame) -> DataFrame:
    """Return one row per record and violated rule."""
    rule_structs = comma_join(
        struct(
            {"rule": literal(rule), "found_value": text(rule), "is_broken": condition}
        )
        for rule, condition in _VIOLATION_CONDITIONS.items()
    )
    rule_domains = dict.fromkeys(
        domain for domains, _ in _RULES.values() for domain in domains
    )
    records = parse_valid_records(
        lines,
        rule_domains,
        broken=FIRST_VIOLATED_RULE,
        outcomes=f"array({rule_structs})",
    )
    violations = (
        records.filter("broken IS NOT NULL")
        .selectExpr("*", "inline(outcomes)")
        .filter("is_broken")
    )
    return violations.selectExpr(
        "line_id", "rule", "domain", "business_id", "found_value"
    )


def triage_and_quarantine(lines: DataFrame, store: TableStore) -> DataFrame:
    """Number and classify every line, and write malformed lines with their text to the store's quarantine table.

    Existing quarantine rows for the same objects are replaced, so a corrected object is cleared from quarantine.
    """
    bad_text_expr = f"IF({_VERDICT} IN ('ok', 'blank'), NULL, make_valid_utf8(payload))"
    triaged = triage_lines(lines.drop("last_modified"), bad_text=bad_text_expr)
    numbered = with_row_number(triaged, ["object_key"], ["line_id"], "line_number")
    id_columns = ("line_id", "object_key", "line_number")
    with store.transaction() as transaction:
        malformed = numbered.filter("bad_text IS NOT NULL").selectExpr(
            *id_columns, "verdict", "bad_text AS line_text"
        )
        transaction.delete_matching(
            TRIAGE_QUARANTINE, lines.select("object_key").distinct()
        )
        transaction.append(TRIAGE_QUARANTINE, malformed)
    return numbered.selectExpr(
        *id_columns, "domain", "dt", "batch_id", "verdict", "business_id"
    )

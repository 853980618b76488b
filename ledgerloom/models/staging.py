"""Staging models: parse raw JSON into typed rows, deduplicated by business key.

Raw tables are append-only, so a record can have many versions. Deduplication runs before the referential integrity
check: if the latest version is an orphan, the record is dropped with no fallback to an older version.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.payload import (
    boolean,
    date,
    decimal,
    json_value,
    lower_field,
    non_empty,
    read_payload,
    text,
    timestamp,
    upper_field,
)
from ledgerloom.functions.sql import literal, case_when
from ledgerloom.operators.frames import project
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.operators.versions import first_per_key

LOAD_COLUMNS = ("dt", "batch_id", "loaded_at", "id")

# Latest load first. Rows without a batch come from manual loads, which take precedence when load times are tied.
LAST_LOADED = (
    "loaded_at DESC",
    "dt DESC NULLS FIRST",
    "batch_id DESC NULLS FIRST",
    "id DESC",
)

# Order by the record's update timestamp where present, using load order as the tiebreaker.
LAST_CHANGED = ("version_at DESC NULLS LAST", *LAST_LOADED)

TRANSACTION_VERSION_TIME = timestamp("status_updated_at", "updated_at")

# Default sub types for accounts that were opened before sub types existed.
DEFAULT_SUB_TYPES = {
    "plus": "standard_checking",
    "savings": "instant_access",
    "super": "retirement_super",
    "salary": "salary_account",
}

# Default value expressions for missing account fields.
ACCOUNT_DEFAULTS = {
    "account_sub_type": case_when(
        lower_field("account_type"),
        {
            "investment": lower_field("investment_sub_type"),
            **{k: literal(v) for k, v in DEFAULT_SUB_TYPES.items()},
        },
    ),
    "plan_tier": f"IF({lower_field('account_type')} = 'plus', 'plus', 'free')",
}

MERCHANT_SOURCE_COLUMNS = {
    "raw_merchant_id",
    "merchant_id",
    "payload",
    "source_file_path",
    *LOAD_COLUMNS,
}

_OBJECT_KEY = "IF(source_object_key = '', NULL, source_object_key)"


def _typed_versions(raw: DataFrame, **columns: str) -> DataFrame:
    """Parse raw rows into typed columns, dropping rows whose business key (the first of `columns`) is null."""
    return read_payload(raw, LOAD_COLUMNS, **columns).filter(
        f"{next(iter(columns))} IS NOT NULL"
    )


def customer_sightings(raw_customers: DataFrame) -> DataFrame:
    return _typed_versions(raw_customers, customer_id=text("customer_id"))


def customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Return the same customer ids as `stage_customers`, without the cost of ranking versions."""
    return customer_sightings(raw_customers).selectExpr("customer_id").distinct()


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    return _typed_versions(
        raw_customers,
        customer_id=text("customer_id"),
        first_name=text("first_name"),
        last_name=text("last_name"),
        email=lower_field("email"),
        phone=non_empty("phone", "phone_number"),
        phone_number=non_empty("phone_number", "phone"),
        date_of_birth=date("date_of_birth"),
        country=text("country"),
        city=text("city"),
        created_at=timestamp("created_at"),
        updated_at=f"coalesce({timestamp('updated_at')}, loaded_at)",
        signup_channel=lower_field("signup_channel"),
        customer_segment=non_empty("customer_segment"),
        employment_status=non_empty("employment_status"),
        income_band=non_empty("income_band"),
        risk_segment=non_empty("risk_segment"),
        kyc_status=lower_field("kyc_status"),
        source_file_path=_OBJECT_KEY,
        version_at=timestamp("updated_at"),
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    return first_per_key(
        customer_versions(raw_customers), ["customer_id"], LAST_CHANGED
    ).drop("version_at", "id")


def account_versions(raw_accounts: DataFrame, **more_columns: str) -> DataFrame:
    return _typed_versions(
        raw_accounts,
        account_id=text("account_id"),
        customer_id=text("customer_id"),
        account_type=lower_field("account_type"),
        **{
            field: f"coalesce({lower_field(field)}, {default})"
            for field, default in ACCOUNT_DEFAULTS.items()
        },
        currency=upper_field("currency"),
        account_status=lower_field("account_status"),
        opened_at=timestamp("opened_at"),
        closed_at=timestamp("closed_at"),
        initial_balance=decimal("initial_balance"),
        current_balance=decimal("current_balance"),
        source_file_path=_OBJECT_KEY,
        **more_columns,
    )


def stage_accounts(raw_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    latest = first_per_key(
        account_versions(raw_accounts), ["account_id"], LAST_LOADED
    ).drop("id")
    return semi_join_parent(latest, customers, ["customer_id"])


def stage_merchants(raw_merchants: DataFrame) -> DataFrame:
    versions = _typed_versions(
        raw_merchants,
        merchant_id=f"coalesce(merchant_id, {text('merchant_id')})",
        raw_merchant_id="raw_merchant_id",
        merchant_name=non_empty("merchant_name"),
        merchant_category=lower_field("merchant_category"),
        merchant_country=upper_field("merchant_country"),
        merchant_city=non_empty("merchant_city"),
        risk_tier=lower_field("risk_tier"),
        is_high_risk=boolean("is_high_risk"),
        onboarded_at=timestamp("onboarded_at"),
        updated_at=timestamp("updated_at"),
        source_file_path="source_file_path",
    )
    return first_per_key(versions, ["merchant_id"], LAST_LOADED).drop("id")


def derive_merchants(raw_transactions: DataFrame) -> DataFrame:
    """Build a placeholder row in the staged merchant schema for each merchant referenced by a raw transaction."""
    merchant_refs = _typed_versions(
        raw_transactions,
        merchant_id=non_empty("merchant_id"),
        category=lower_field("merchant_category"),
        seen_at=timestamp("transaction_timestamp"),
        source_file_path=_OBJECT_KEY,
    )
    return project(
        first_per_key(merchant_refs, ["merchant_id"], LAST_LOADED),
        "merchant_id",
        "'raw_mer_' || md5(merchant_id) AS raw_merchant_id",
        "'Unknown Merchant ' || merchant_id AS merchant_name",
        "coalesce(category, 'unknown') AS merchant_category",
        "string(NULL) AS merchant_country",
        "string(NULL) AS merchant_city",
        "'low' AS risk_tier",
        "false AS is_high_risk",
        "seen_at AS onboarded_at",
        "seen_at AS updated_at",
        "source_file_path",
        "dt",
        "batch_id",
        "loaded_at",
    )


def transaction_versions(raw_transactions: DataFrame) -> DataFrame:
    return _typed_versions(
        raw_transactions,
        transaction_id=text("transaction_id"),
        account_id=text("account_id"),
        customer_id=text("customer_id"),
        transaction_type=lower_field("transaction_type"),
        transaction_timestamp=timestamp("transaction_timestamp"),
        status_updated_at=timestamp("status_updated_at"),
        updated_at=f"coalesce({timestamp('updated_at', 'status_updated_at')}, loaded_at)",
        amount=decimal("amount"),
        currency=upper_field("currency"),
        merchant_id=non_empty("merchant_id"),
        merchant_category=lower_field("merchant_category"),
        status=lower_field("status"),
        payment_method=non_empty("payment_method"),
        fee_amount=decimal("fee_amount"),
        failure_reason=non_empty("failure_reason"),
        version_at=TRANSACTION_VERSION_TIME,
    )


def latest_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, without validating its account."""
    return first_per_key(
        transaction_versions(raw_transactions), ["transaction_id"], LAST_CHANGED
    )


def stage_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep deduplicated transactions whose account belongs to their customer. Staged accounts have known customers."""
    return semi_join_parent(
        transactions.drop("version_at", "id"), accounts, ["account_id", "customer_id"]
    )


def event_versions(
    raw_product_events: DataFrame, with_properties: bool = True
) -> DataFrame:
    """Parse raw events. Nested properties are optional: they are a third of the parsing cost and rarely needed."""
    properties = (
        {"event_properties": json_value("event_properties")} if with_properties else {}
    )
    return _typed_versions(
        raw_product_events,
        event_id=text("event_id"),
        customer_id=text("customer_id"),
        account_id=non_empty("account_id"),
        session_id=text("session_id"),
        event_name=text("event_name"),
        event_timestamp=timestamp("event_timestamp"),
        platform=text("platform"),
        device_type=text("device_type"),
        app_version=text("app_version"),
        screen_name=text("screen_name"),
        feature_name=text("feature_name"),
        **properties,
    )


def latest_events(
    raw_product_events: DataFrame, with_properties: bool = True
) -> DataFrame:
    """Return the most recently loaded version of each event, without validating its customer."""
    return first_per_key(
        event_versions(raw_product_events, with_properties), ["event_id"], LAST_LOADED
    )


def stage_product_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    return semi_join_parent(events.drop("id"), customers, ["customer_id"])


def kyc_versions(raw_kyc_applications: DataFrame) -> DataFrame:
    return _typed_versions(
        raw_kyc_applications,
        kyc_application_id=text("kyc_application_id"),
        customer_id=text("customer_id"),
        submitted_at=timestamp("submitted_at"),
        reviewed_at=timestamp("reviewed_at"),
        kyc_status=lower_field("kyc_status"),
        kyc_level=lower_field("kyc_level"),
        document_type=non_empty("document_type"),
        country=non_empty("country"),
        risk_score=decimal("risk_score"),
        rejection_reason=non_empty("rejection_reason"),
        review_channel=non_empty("review_channel"),
        reviewer_type=non_empty("reviewer_type"),
    )


def stage_kyc_applications(
    raw_kyc_applications: DataFrame, customers: DataFrame
) -> DataFrame:
    latest = first_per_key(
        kyc_versions(raw_kyc_applications), ["kyc_application_id"], LAST_LOADED
    ).drop("id")
    return semi_join_parent(latest, customers, ["customer_id"])

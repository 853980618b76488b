"""The warehouse's data quality test suite and the job that runs it."""

from pyspark.sql import DataFrame

from ledgerloom import vocabulary
from ledgerloom.domains import DOMAINS, MERCHANTS
from ledgerloom.errors import CheckFailed
from ledgerloom.models.graph import MODELS, Models
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.quality.assertions import ASSERTIONS, assertion_failures
from ledgerloom.quality.data_tests import (
    DataTest,
    accepted_values,
    key_tests,
    not_null,
    relationship,
    run_tests,
    store_results,
    unique,
)
from ledgerloom.sources.lookups import LOOKUP_COLUMNS, lookup_table_name
from ledgerloom.sources.store import TableStore


def _primary_key_tests(*models: str) -> list[DataTest]:
    return [test for model in models for test in key_tests(model, MODELS[model].key)]


def _lookup_relationship_test(
    model: str, column: str, code_set: str | None = None
) -> DataTest:
    return relationship(
        model, column, lookup_table_name(code_set or column), "code_value"
    )


_LINEAGE_COLUMNS = (
    "payload",
    "source_object_key",
    "dt",
    "batch_id",
    "raw_record_hash",
    "loaded_at",
)

SOURCE_TESTS = [
    test
    for domain in DOMAINS
    if domain is not MERCHANTS
    for test in not_null(domain.raw_table, *_LINEAGE_COLUMNS)
]

LOOKUP_TESTS = [
    *(
        test
        for code_set, columns in LOOKUP_COLUMNS.items()
        for test in not_null(
            lookup_table_name(code_set), "code_value", *columns.values(), "is_active"
        )
    ),
    *(unique(lookup_table_name(code_set), "code_value") for code_set in LOOKUP_COLUMNS),
    unique(lookup_table_name("plan_tier"), "tier_rank"),
    _lookup_relationship_test(
        lookup_table_name("account_sub_type"), "parent_code", "account_type"
    ),
]

# Tests on the columns that joins and reports depend on.
ESSENTIAL_TESTS = [
    *not_null("raw_customers", "dt", "batch_id"),
    *_primary_key_tests(*(domain.staging_model for domain in DOMAINS), "events_export"),
    *key_tests("merchant_performance", ["merchant_id"]),
    *not_null(
        "stg_accounts", "customer_id", "account_type", "account_sub_type", "plan_tier"
    ),
    *not_null(
        "stg_merchants",
        "merchant_name",
        "merchant_category",
        "risk_tier",
        "is_high_risk",
    ),
    *not_null("stg_transactions", "account_id", "customer_id"),
    *not_null("daily_finance_kpis", "transaction_date", "currency"),
    *not_null("daily_active_users", "activity_date"),
    *not_null("daily_product_activity", "event_date"),
    *not_null("signup_funnel", "signup_date"),
    *not_null("kyc_risk", "submitted_date"),
]

RELATIONSHIP_TESTS = [
    _lookup_relationship_test("stg_customers", "signup_channel"),
    _lookup_relationship_test("stg_customers", "kyc_status"),
    _lookup_relationship_test("stg_accounts", "account_type"),
    _lookup_relationship_test("stg_accounts", "account_sub_type"),
    _lookup_relationship_test("stg_accounts", "plan_tier"),
    _lookup_relationship_test("stg_transactions", "transaction_type"),
    _lookup_relationship_test("stg_transactions", "status", "transaction_status"),
    _lookup_relationship_test("stg_kyc_applications", "kyc_status"),
    relationship("stg_accounts", "customer_id", "stg_customers"),
    relationship("stg_transactions", "customer_id", "stg_customers"),
    relationship("stg_product_events", "customer_id", "stg_customers"),
    relationship("stg_kyc_applications", "customer_id", "stg_customers"),
    relationship("stg_transactions", "account_id", "stg_accounts"),
    relationship("transactions_enriched", "merchant_id", "stg_merchants"),
]

ACCEPTED_VALUE_TESTS = [
    accepted_values("stg_merchants", "risk_tier", vocabulary.RISK_TIERS),
    accepted_values("stg_kyc_applications", "kyc_level", vocabulary.KYC_LEVELS),
    accepted_values("stg_product_events", "event_name", vocabulary.EVENT_NAMES),
]

MODEL_TESTS = [
    *not_null("stg_product_events", "customer_id"),
    *not_null("stg_kyc_applications", "customer_id"),
    *_primary_key_tests(
        "customer_basics",
        "customer_kyc_status",
        "customer_directory",
        "dim_customer_current",
    ),
    *_primary_key_tests("customer_activation", "customer_risk_summary"),
    *_primary_key_tests(
        "labelled_accounts",
        "account_enriched",
        "account_directory",
        "merchant_directory",
    ),
    *_primary_key_tests(
        "transaction_facts",
        "transactions_enriched",
        "transaction_details",
        "transactions_current",
    ),
    *not_null("customer_kyc_status", "latest_kyc_application_id"),
    *not_null("customer_account_summary", "customer_id", "account_id"),
    *not_null("dim_customer_history", "customer_id"),
    *not_null("daily_transactions", "transaction_id"),
    *not_null("transaction_status_history", "transaction_id"),
    *not_null("daily_finance_metrics", "transaction_date"),
    *not_null("daily_transaction_metrics", "transaction_date"),
    *not_null("events_export", "event_name", "distinct_id", "event_time"),
]

ALL_TESTS = list(
    dict.fromkeys(
        [
            *ESSENTIAL_TESTS,
            *SOURCE_TESTS,
            *LOOKUP_TESTS,
            *RELATIONSHIP_TESTS,
            *ACCEPTED_VALUE_TESTS,
            *MODEL_TESTS,
        ]
    )
)


def run_suite(models: Models, store: TableStore) -> DataFrame:
    """Run every column test and business assertion, then store and return one result row for each."""
    results = [
        run_tests(models.spark, models.relation, ALL_TESTS),
        _evaluate_assertions(models),
    ]
    with store.transaction() as transaction:
        return store_results(transaction, union_all(results), models.as_of)


def require_passed(results: DataFrame) -> None:
    """Raise `CheckFailed` if any of the tests failed."""
    failed = [
        f"{row.model}.{row.column_name} {row.test_name}"
        for row in results.filter("NOT passed").collect()
    ]
    if failed:
        raise CheckFailed(
            f"{len(failed)} data tests failed: {'; '.join(sorted(failed))}"
        )


def _evaluate_assertions(models: Models) -> DataFrame:
    assertions = [
        (model, rule[0], name)
        for model, rules in ASSERTIONS.items()
        for name, rule in rules.items()
    ]
    failure_counts = summarise(
        assertion_failures(models),
        ["assertion AS test_name"],
        failed_rows="count(*)",
        failed_values="count(DISTINCT struct(found_value))",
    )
    assertions_df = from_rows(
        models.spark, assertions, "model string, column_name string, test_name string"
    )
    row_counts = union_all(
        summarise(models.get(name), model=f"'{name}'", rows_tested="count(*)")
        for name in ASSERTIONS
    )
    return project(
        assertions_df.join(row_counts, "model").join(
            failure_counts, "test_name", "left"
        ),
        *assertions_df.columns,
        "rows_tested",
        failures="coalesce(failed_rows, 0)",
        distinct_values="coalesce(failed_values, 0)",
        passed="failed_rows IS NULL",
    )

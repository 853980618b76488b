"""Tests for error-prone model rules, using synthetic rows and hand-calculated expected results."""

import hashlib
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom.analytics.lifecycles import status_transitions
from ledgerloom.domains import (
    ACCOUNTS,
    CUSTOMERS,
    KYC_APPLICATIONS,
    MERCHANTS,
    PRODUCT_EVENTS,
    TRANSACTIONS,
)
from ledgerloom.ingest.queries import landing_kyc_checks
from ledgerloom.models.graph import Models, open_models
from ledgerloom.operators.frames import derive
from ledgerloom.plans.audits import drift
from ledgerloom.quality.raw_reports import row_counts
from ledgerloom.sources.tables import ParquetFolder
from tests.support import (
    parse_utc,
    get_final_plan,
    make_raw_row,
    collect_sorted_rows,
    write_table,
    write_tables,
)

EARLY = "2026-03-01T08:00:00Z"
LATE = "2026-03-02T08:00:00Z"
CUSTOMER_ACCOUNT_RECORD = {"account_id": "A900001", "customer_id": "C00001"}
ONE_CUSTOMER = [make_raw_row(CUSTOMERS, 1, CUSTOMER_ACCOUNT_RECORD)]
ONE_ACCOUNT = [make_raw_row(ACCOUNTS, 1, CUSTOMER_ACCOUNT_RECORD)]


@pytest.fixture
def models_of(spark, tmp_path):
    return lambda **tables: open_models(spark, write_tables(tmp_path, **tables))


def test_customer_deduplication_prefers_updated_at_over_load_time_and_manual_loads_on_ties(
    models_of,
):
    def make_customer_version(row_id, customer_id, updated_at, city, **columns):
        record = {"customer_id": customer_id, "updated_at": updated_at, "city": city}
        return make_raw_row(CUSTOMERS, row_id, record, **columns)

    models = models_of(
        raw_customers=[
            make_customer_version(1, "C00001", LATE, "changed last"),
            make_customer_version(
                2, "C00001", EARLY, "loaded last", loaded_at=parse_utc("2026-03-20")
            ),
            make_customer_version(
                3, "C00001", "unknown", "undated", loaded_at=parse_utc("2026-03-21")
            ),
            make_customer_version(4, "C00002", EARLY, "manual", dt=None, batch_id=None),
            make_customer_version(5, "C00002", EARLY, "batched"),
        ]
    )
    assert collect_sorted_rows(models.stg_customers, "customer_id", "city") == [
        ("C00001", "changed last"),
        ("C00002", "manual"),
    ]


def test_orphaned_latest_version_does_not_fall_back_to_older_version(models_of):
    orphan = make_raw_row(
        ACCOUNTS, 2, {**CUSTOMER_ACCOUNT_RECORD, "customer_id": "C99999"}
    )
    payment = make_raw_row(
        TRANSACTIONS, 1, {**CUSTOMER_ACCOUNT_RECORD, "transaction_id": "t"}
    )
    models = models_of(
        raw_customers=ONE_CUSTOMER,
        raw_accounts=[*ONE_ACCOUNT, orphan],
        raw_transactions=[payment],
    )
    assert models.stg_accounts.isEmpty()
    assert models.stg_transactions.isEmpty()


def test_status_timestamp_falls_back_when_missing_but_not_when_empty(models_of):
    versions = [
        {"transaction_id": "empty", "status": "kept", "status_updated_at": EARLY},
        {
            "transaction_id": "empty",
            "status": "beaten",
            "status_updated_at": "",
            "updated_at": LATE,
        },
        {"transaction_id": "absent", "status": "KEPT", "updated_at": LATE},
        {"transaction_id": "absent", "status": "beaten", "status_updated_at": EARLY},
    ]
    raw_rows = [
        make_raw_row(TRANSACTIONS, row_id, {**CUSTOMER_ACCOUNT_RECORD, **version})
        for row_id, version in enumerate(versions)
    ]
    models = models_of(
        raw_customers=ONE_CUSTOMER, raw_accounts=ONE_ACCOUNT, raw_transactions=raw_rows
    )
    assert collect_sorted_rows(models.stg_transactions, "status") == [
        ("kept",),
        ("kept",),
    ]


def test_kyc_application_without_timestamps_ranks_as_latest(models_of):
    applications = [
        make_raw_row(
            KYC_APPLICATIONS, 1, {**CUSTOMER_ACCOUNT_RECORD, "kyc_application_id": "k1"}
        ),
        make_raw_row(
            KYC_APPLICATIONS,
            2,
            {
                **CUSTOMER_ACCOUNT_RECORD,
                "kyc_application_id": "k2",
                "reviewed_at": LATE,
            },
        ),
    ]
    models = models_of(raw_customers=ONE_CUSTOMER, raw_kyc_applications=applications)
    assert collect_sorted_rows(
        models.customer_kyc_status, "latest_kyc_application_id", "is_kyc_approved"
    ) == [("k1", None)]
    assert collect_sorted_rows(models.customer_profile, "is_kyc_approved") == [(False,)]


def test_only_allowed_properties_are_exported(models_of):
    event = {
        "event_id": "e1",
        "customer_id": "C00001",
        "event_name": "pin_set",
        "event_timestamp": EARLY,
        "event_properties": {
            "channel": "",
            "email": "nobody@mail.example",
            "kyc_status": "approved",
        },
    }
    models = models_of(
        raw_customers=ONE_CUSTOMER,
        raw_product_events=[make_raw_row(PRODUCT_EVENTS, 1, event)],
    )
    properties = (
        '{"channel":"","event_source":"stg_product_events","raw_event_name":"pin_set"}'
    )
    assert collect_sorted_rows(
        models.events_export, "event_name", "event_properties"
    ) == [("PIN Set", properties)]


@pytest.fixture
def a_day_of_payments(models_of) -> Models:
    """Build models from six payments to one merchant (amounts 10-60, fees 1-6). The lookup has only 'completed'."""
    statuses = ["COMPLETED", "succeeded", "declined", "failed", "error", "pending"]
    payments = [
        {
            **CUSTOMER_ACCOUNT_RECORD,
            "transaction_id": status,
            "status": status,
            "amount": 10 * i,
            "fee_amount": i,
            "currency": "eur",
            "merchant_id": "M000001",
            "merchant_category": "food" if i < 6 else "travel",
            "transaction_timestamp": f"2026-03-01T0{9 - i}:00:00Z",
        }
        for i, status in enumerate(statuses, start=1)
    ]
    return models_of(
        raw_customers=ONE_CUSTOMER,
        raw_accounts=ONE_ACCOUNT,
        raw_transactions=[
            make_raw_row(TRANSACTIONS, row_id, payment)
            for row_id, payment in enumerate(payments)
        ],
        reference_codes=[
            {
                "code_set": "transaction_status",
                "code_value": "completed",
                "is_success": True,
            }
        ],
    )


def test_finance_reports_use_different_failure_and_fee_definitions(a_day_of_payments):
    day = date(2026, 3, 1)
    # Declines are counted separately from the two failures.
    assert collect_sorted_rows(a_day_of_payments.daily_finance_kpis) == [
        (day, "EUR", 6, 2, 1, 2, Decimal(30), 15.0, 2 / 6)
    ]
    # Declines count as failures, and no fees are reported.
    assert collect_sorted_rows(a_day_of_payments.daily_finance_metrics) == [
        (day, "EUR", 6, 2, 3, Decimal(210), 0, 35.0, 2 / 6)
    ]
    # Fee revenue includes only completed payments.
    assert collect_sorted_rows(a_day_of_payments.daily_transaction_metrics) == [
        (day, 6, 2, 3, 1, 210, 30, 3, 35.0, 2 / 6)
    ]


def test_merchant_performance_groups_by_category_with_all_fees_and_lookup_defined_successes(
    a_day_of_payments,
):
    metrics = (
        "successful_transaction_count",
        "unsuccessful_transaction_count",
        "gross_transaction_volume",
    )
    assert collect_sorted_rows(
        a_day_of_payments.merchant_performance,
        "merchant_category",
        *metrics,
        "fee_revenue",
    ) == [
        ("food", 1, 4, 150, 15),
        ("travel", 0, 1, 60, 6),
    ]


def test_customer_activation_ignores_synonyms_of_completed_status(a_day_of_payments):
    assert collect_sorted_rows(
        a_day_of_payments.customer_activation, "activated_at"
    ) == [(parse_utc("2026-03-01 08:00"),)]


def test_drift_is_classified_by_first_matching_type(a_day_of_payments):
    enriched_df = a_day_of_payments.transactions_enriched
    stored_df = derive(
        enriched_df.filter("transaction_id <> 'pending'"),
        transaction_status="IF(transaction_id = 'failed', 'pending', transaction_status)",
        country="IF(transaction_id IN ('failed', 'error'), 'NO', country)",
    )
    assert collect_sorted_rows(
        drift(stored_df, enriched_df.filter("transaction_id <> 'declined'"))
    ) == [
        ("declined", "extra", "declined", None),
        ("error", "stale_attributes", "error", "error"),
        ("failed", "stale_transaction", "pending", "failed"),
        ("pending", "missing", None, "pending"),
    ]


def test_status_transitions_follow_version_time_and_skip_repeated_statuses(models_of):
    versions = [
        ("a", 9, "reversed"),
        ("a", 0, "pending"),
        ("a", 1, "PENDING"),
        ("a", 4, "failed"),
    ]
    versions += [("a", 4, "completed"), ("b", 0, "pending"), ("b", 2, "completed")]
    records = [
        {
            "transaction_id": transaction_id,
            "updated_at": f"2026-03-01T00:0{minute}:00Z",
            "status": status,
        }
        for transaction_id, minute, status in versions
    ]
    models = models_of(
        raw_transactions=[
            make_raw_row(TRANSACTIONS, *id_and_record)
            for id_and_record in enumerate(records)
        ]
    )
    assert collect_sorted_rows(status_transitions(models.raw("raw_transactions"))) == [
        ("completed", "reversed", 1, 1, 300.0, 300.0),
        ("pending", "completed", 2, 2, 180.0, 240.0),
    ]


def test_unknown_feature_usage_is_null_and_sessions_are_counted_per_platform(models_of):
    events = [
        ("ios", "opened", None),
        ("web", "opened", None),
        ("web", "opened", "Virtual CARD"),
    ]
    records = [
        {
            **CUSTOMER_ACCOUNT_RECORD,
            "event_id": event_id,
            "event_timestamp": EARLY,
            "session_id": "s",
        }
        | dict(zip(("platform", "event_name", "feature_name"), event, strict=True))
        for event_id, event in enumerate(events)
    ]
    raw_events = [
        make_raw_row(PRODUCT_EVENTS, *id_and_record)
        for id_and_record in enumerate(records)
    ]
    models = models_of(raw_customers=ONE_CUSTOMER, raw_product_events=raw_events)
    flags = collect_sorted_rows(
        models.daily_user_activity,
        "platform",
        "used_card_feature",
        "used_transfer_feature",
    )
    assert flags == [("ios", None, None), ("web", True, False)]
    assert collect_sorted_rows(
        models.daily_active_users, "platform", "total_sessions"
    ) == [("ios", 1), ("web", 1)]


def test_kyc_submissions_from_both_sources_are_exported_with_distinct_insert_ids(
    models_of,
):
    timestamp = "2026-03-02T02:02:03.120+01:00"
    event = {
        **CUSTOMER_ACCOUNT_RECORD,
        "event_id": "e",
        "event_name": "kyc_submitted",
        "event_timestamp": timestamp,
    }
    application = {
        **CUSTOMER_ACCOUNT_RECORD,
        "kyc_application_id": "k",
        "submitted_at": EARLY,
    }
    models = models_of(
        raw_customers=ONE_CUSTOMER,
        raw_product_events=[make_raw_row(PRODUCT_EVENTS, 1, event)],
        raw_kyc_applications=[make_raw_row(KYC_APPLICATIONS, 1, application)],
    )
    assert collect_sorted_rows(
        models.events_export, "source_event_id", "insert_id"
    ) == [
        (
            "e",
            hashlib.md5(
                b"e||KYC Submitted||C00001||2026-03-02 01:02:03.12+00||stg_product_events"
            ).hexdigest(),
        ),
        (
            "k",
            hashlib.md5(
                b"k||KYC Submitted||C00001||2026-03-01 08:00:00+00||stg_kyc_applications"
            ).hexdigest(),
        ),
    ]


def test_stg_merchants_falls_back_to_transactions_then_to_empty_table(spark, tmp_path):
    def load_stg_merchants():
        return open_models(spark, str(tmp_path)).stg_merchants

    empty_df = load_stg_merchants()
    assert empty_df.isEmpty()

    transaction = make_raw_row(TRANSACTIONS, 1, {"merchant_id": "M000001"})
    write_table(
        tmp_path / "raw_transactions.parquet", "raw_transactions", [transaction]
    )
    assert collect_sorted_rows(load_stg_merchants(), "merchant_name") == [
        ("Unknown Merchant M000001",)
    ]
    assert load_stg_merchants().dtypes == empty_df.dtypes

    path = tmp_path / "raw_merchants.parquet"
    write_table(
        path,
        "raw_merchants",
        [
            make_raw_row(
                MERCHANTS, 1, {"merchant_id": "M000001", "merchant_name": "Nix"}
            )
        ],
    )
    assert collect_sorted_rows(load_stg_merchants(), "merchant_name") == [("Nix",)]

    pq.write_table(pq.read_table(path).drop_columns("merchant_id"), path)
    assert collect_sorted_rows(load_stg_merchants(), "merchant_name") == [
        ("Unknown Merchant M000001",)
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, settings, sample_bank):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    sources = ParquetFolder(spark, sample_bank)
    plan = get_final_plan(
        Models(sources, loaded_until=parse_utc("2026-03-01")).daily_finance_kpis
    )
    assert plan.count("LessThanOrEqual(loaded_at") == plan.count("FileScan") == 3
    assert plan.count("from_json(StructField(items") == 3
    assert "raw_record_hash" not in plan
    assert "payload" not in get_final_plan(row_counts(sources))
    assert "StringStartsWith(object_key,kyc_applications/)" in get_final_plan(
        landing_kyc_checks(spark, sample_bank)
    )

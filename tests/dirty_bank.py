"""Generate small source tables with a high rate of ties, orphan records, nulls and malformed lines.

All names, addresses, numbers and corrupted lines are synthetic test data.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from ledgerloom import vocabulary
from ledgerloom.domains import DOMAINS, Domain
from tests.support import (
    parse_utc,
    canonical,
    object_key,
    make_raw_row,
    run_spec,
    write_table,
    write_tables,
)

ROW_COUNTS = {
    "customers": 130,
    "accounts": 130,
    "merchants": 30,
    "transactions": 700,
    "product_events": 900,
    "kyc_applications": 120,
}
LOADED_BATCHES = (
    "20260215_2340",
    "20260301_2040",
    "20260310_0000",
    "20260315_2100",
    "20260331_2340",
)
LANDED_BATCHES = ("20260331_2340", *(f"202604{day:02d}_0600" for day in range(1, 9)))

# Use few distinct timestamps to force ties between versions. Several fall exactly on a scheduled job's cutoff.
LOAD_TIMES = (
    "2026-02-16 00:00",
    "2026-03-01 21:00",
    "2026-03-01 21:30",
    "2026-03-02 00:00",
    "2026-03-15 21:00",
    "2026-03-15 21:30",
    "2026-03-18 00:00",
    "2026-03-25 00:00",
    "2026-03-31 23:45",
)
TIMESTAMPS = (
    "2026-02-09T08:00:00Z",
    "2026-02-28T23:59:59.999999",
    "2026-03-01T00:00:00+00:00",
    "2026-03-01T01:30:00+05:30",
    "2026-03-02T01:02:03.120000Z",
    "2026-03-08T23:30:00-02:00",
    "2026-03-10T00:00:00",
    "2026-03-16T00:19:59.5Z",
    "2026-03-23T23:59:59Z",
    "2026-04-01T23:59:59Z",
    "2026-04-01T23:59:59.25Z",
    "2026-04-09T10:00:00Z",
    "unknown",
)
AMOUNTS = (
    0,
    12.5,
    7,
    -12.5,
    0.125,
    "19.995",
    "3.10",
    250.75,
    99.99,
    100,
    123456789012.25,
    10**17,
    "n/a",
)
MALFORMED_PAYLOADS = (
    '{"customer_id": "C00001"',
    '[{"event_id": "e1"}]',
    "null",
    "no json",
    '{"account_id": "A1"} {}',
)

CODES = {
    "account_type": [
        (account_type, None) for account_type in vocabulary.ACCOUNT_TYPES[:-1]
    ],
    "account_sub_type": [
        ("instant_access", "savings"),
        ("etf", "investment"),
        ("fx", None),
        ("cfd", "gone"),
    ],
    "plan_tier": [("free", None), ("plus", None), ("premium", None)],
    "transaction_type": [
        (transaction_type, None)
        for transaction_type in vocabulary.TRANSACTION_TYPES[:-1]
    ],
    "transaction_status": [
        ("completed", None),
        ("approved", None),
        ("success", None),
        ("failed", None),
    ],
    "signup_channel": [(channel, None) for channel in vocabulary.SIGNUP_CHANNELS],
    "kyc_status": [(status, None) for status in vocabulary.KYC_STATUSES],
}
LABELS = (
    "Plain",
    'Top "Étoile", gold',
    " padded ",
    "",
    "two\nlines",
    "back\\slash",
    "#1 \U0001f3c6",
)


def write_dirty_bank(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    raw_tables = {domain.raw_table: _make_raw_rows(rng, domain) for domain in DOMAINS}
    write_tables(
        data_dir,
        **raw_tables,
        landing_lines=_make_landing_lines(rng, raw_tables),
        reference_codes=_make_reference_codes(),
    )
    exported_events = sorted(
        run_spec("events_export", str(data_dir)).to_pylist(),
        key=lambda event: event["insert_id"],
    )
    write_table(
        data_dir / "sync_log.parquet", "sync_log", _make_sync_log(rng, exported_events)
    )


def _make_valid_record(rng: random.Random, domain: Domain) -> dict:
    """Generate a record that passes ingestion validation."""
    choice = rng.choice
    # Skew the data: one customer and account get about a third of the rows.
    entity_number = 1 if rng.random() < 0.3 else rng.randint(1, 40)
    owner_number = entity_number if rng.random() < 0.9 else rng.randint(1, 45)
    parent_keys = {
        "customer_id": f"C{99_980 + owner_number}",
        "account_id": f"A{900_000 + entity_number}",
    }
    merchant_id = f"M{rng.randint(1, 12):06d}"
    country = choice(["XA", "xb", "Xé"])
    match domain.name:
        case "customers":
            return {
                "customer_id": f"C{99_980 + entity_number}",
                "first_name": choice(["Zoë", 'Jo "Jo"', " Ax"]),
                "last_name": choice(["Quill", "Ørn\\"]),
                "email": f"{choice('Uu')}ser{rng.randint(1, 45)}@mail.example",
                "phone": f"+999 {rng.randint(1, 45)}",
                "phone_number": f"+999 {rng.randint(1, 45)}",
                "date_of_birth": choice(
                    [
                        "2000-02-29",
                        "1990-04-01",
                        "1990-04-02",
                        "2028-03-31",
                        "2026-02-30",
                    ]
                ),
                "country": country,
                "city": "Mølzor",
                "signup_channel": choice([*vocabulary.SIGNUP_CHANNELS, "  ", "radio"]),
                "customer_segment": choice(["everyday", "student"]),
                "employment_status": choice(["salaried", "retired"]),
                "income_band": choice(["band_1", "band_2"]),
                "risk_segment": choice(vocabulary.RISK_TIERS),
                "kyc_status": choice(vocabulary.KYC_STATUSES),
                "created_at": choice(TIMESTAMPS),
                "updated_at": choice(TIMESTAMPS),
            }
        case "accounts":
            account_type = choice(vocabulary.ACCOUNT_TYPES)
            return {
                **parent_keys,
                "account_type": account_type,
                "account_sub_type": choice([None, None, "instant_access", "etf"]),
                "investment_sub_type": (
                    choice(vocabulary.INVESTMENT_SUB_TYPES)
                    if account_type == "investment"
                    else None
                ),
                "plan_tier": choice([None, "free", "premium", "gold"]),
                "currency": choice(["usd", "EUR"]),
                "account_status": choice(["active", "closed"]),
                "opened_at": choice(TIMESTAMPS),
                "closed_at": choice(TIMESTAMPS),
                "initial_balance": choice(AMOUNTS),
                "current_balance": choice(AMOUNTS),
            }
        case "merchants":
            return {
                "merchant_id": merchant_id,
                "merchant_name": choice(["Café Ñ", "Nix & Co"]),
                "merchant_category": "Food",
                "merchant_country": country,
                "merchant_city": choice(["Upper Quazor", "Port Skalio"]),
                "risk_tier": choice(vocabulary.RISK_TIERS),
                "is_high_risk": choice([True, False, "TRUE", "False", "yes", 1]),
                "onboarded_at": choice(TIMESTAMPS),
                "updated_at": choice(TIMESTAMPS),
            }
        case "transactions":
            return {
                **parent_keys,
                "transaction_id": f"t{rng.randint(1, 250)}",
                "transaction_type": choice(vocabulary.TRANSACTION_TYPES),
                "amount": choice(AMOUNTS),
                "fee_amount": choice(AMOUNTS),
                "currency": choice(["usd", "EUR"]),
                "status": choice(
                    [
                        *vocabulary.SUCCESS_STATUSES,
                        *vocabulary.FAILURE_STATUSES,
                        "pending",
                        "completed",
                    ]
                ),
                "merchant_id": choice([merchant_id, merchant_id, "M999999"]),
                "merchant_category": choice(["Food", "travel"]),
                "payment_method": choice(["card", "wallet"]),
                "failure_reason": choice([None, "line one\nline two"]),
                "transaction_timestamp": choice(TIMESTAMPS),
                "status_updated_at": choice(TIMESTAMPS),
                "updated_at": choice(TIMESTAMPS),
                "batch_id": choice([None, None, LOADED_BATCHES[0]]),
            }
        case "product_events":
            properties = {
                "account_type": None,
                "channel": choice(["", 'a "b"', 5]),
                "country": country,
                "other": [1],
            }
            return {
                **parent_keys,
                "event_id": f"e{rng.randint(1, 700)}",
                "session_id": f"s{rng.randint(1, 3)}",
                "event_name": choice(
                    [
                        *vocabulary.EVENT_NAMES,
                        "pin_set",
                        "card_tapped",
                        "billpay_initiated",
                    ]
                ),
                "event_timestamp": choice(TIMESTAMPS),
                "platform": choice(["ios", "web"]),
                "feature_name": choice(
                    [None, "My Cards", "INVESTMENT", "transfers", "home"]
                ),
                "event_properties": choice(
                    [
                        properties,
                        properties,
                        {},
                        [properties],
                        "none",
                        '{"channel":"text"}',
                        3,
                    ]
                ),
                "dt": choice([None, "2026-01-31", "2026-02-31"]),
            }
    return {
        "customer_id": parent_keys["customer_id"],
        "kyc_application_id": f"k{rng.randint(1, 90)}",
        "submitted_at": choice(TIMESTAMPS),
        "reviewed_at": choice([*TIMESTAMPS, None, None, None]),
        "kyc_status": choice([*vocabulary.KYC_STATUSES, "approved", "approved", " "]),
        "kyc_level": choice(vocabulary.KYC_LEVELS),
        "document_type": choice(vocabulary.DOCUMENT_TYPES),
        "country": country,
        "risk_score": choice(AMOUNTS),
        "rejection_reason": choice([None, "blurred"]),
        "review_channel": choice(vocabulary.REVIEW_CHANNELS),
        "reviewer_type": choice(vocabulary.REVIEWER_TYPES),
    }


def _corrupt_record(rng: random.Random, record: dict) -> dict:
    """Return a copy of the record with random fields dropped, nulled, emptied, padded or case-swapped."""
    corrupted = dict(record)
    for field, value in record.items():
        if rng.random() < (0.06 if field.endswith("_id") else 0.15):
            starts_with_letter = isinstance(value, str) and value[:1].isalpha()
            corrupted[field] = rng.choice(
                [
                    None,
                    "",
                    *([value.swapcase(), f"{value} "] if starts_with_letter else []),
                ]
            )
            if rng.random() < 0.25:
                del corrupted[field]
    return corrupted


def _make_raw_rows(rng: random.Random, domain: Domain) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(1, 5000), ROW_COUNTS[domain.name]):
        record = _corrupt_record(rng, _make_valid_record(rng, domain))
        payload = (
            rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.03 else canonical(record)
        )
        batch_id = rng.choice(
            [*LOADED_BATCHES, f"202603{rng.randint(10, 20)}_{rng.randint(10, 23)}00"]
        )
        row = make_raw_row(
            domain,
            row_id,
            payload,
            batch_id=batch_id,
            loaded_at=parse_utc(rng.choice(LOAD_TIMES)),
        )
        if domain.has_id_column and rng.random() < 0.7:
            row[domain.id_field] = rng.choice(
                [record, _make_valid_record(rng, domain)]
            ).get(domain.id_field)
        if domain.name == "customers" and rng.random() < 0.2:
            row.update(
                dict.fromkeys(rng.choice([["dt"], ["batch_id"], ["dt", "batch_id"]]))
            )
        if rng.random() < 0.1:
            row["source_object_key"] = ""
        rows.append({**rows[-1], "id": row_id} if rows and rng.random() < 0.05 else row)
    return rows


def _make_object_lines(
    rng: random.Random, domain: Domain, defect: str | None
) -> list[str]:
    records = [_make_valid_record(rng, domain) for _ in range(12)]
    if defect == "values":
        records = [_corrupt_record(rng, record) for record in records + records]
    lines = [json.dumps(record) for record in records] + [
        f" {canonical(records[0])}\r",
        "",
        " \t",
    ]
    if defect == "lines":
        lines += [*MALFORMED_PAYLOADS, "{}"]
    rng.shuffle(lines)
    return [""] if defect == "empty" else lines


def _make_landing_lines(
    rng: random.Random, raw_tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate landing lines and preload half of the first batch into `raw_tables` in place.

    One preloaded row per table gets a different batch ID.
    """
    defects = {
        **{
            (batch_index, domain.name): "values"
            for batch_index in (1, 2)
            for domain in DOMAINS
        },
        (3, "merchants"): "absent",
        (4, "accounts"): "absent",
        (5, "customers"): "empty",
        (6, "customers"): "lines",
        (6, "product_events"): "lines",
    }
    objects = {
        object_key(domain, batch_id): _make_object_lines(
            rng, domain, defects.get((batch_index, domain.name))
        )
        for batch_index, batch_id in enumerate(LANDED_BATCHES)
        for domain in DOMAINS
        if defects.get((batch_index, domain.name)) != "absent"
    }
    for domain in DOMAINS:
        preloaded_lines = [
            line
            for line in objects[object_key(domain, LANDED_BATCHES[0])][:8]
            if line.strip()
        ]
        raw_tables[domain.raw_table] += [
            make_raw_row(
                domain, 6000 + index, json.loads(line), batch_id=LANDED_BATCHES[0]
            )
            for index, line in enumerate(preloaded_lines)
        ]
        raw_tables[domain.raw_table][-1]["batch_id"] = LOADED_BATCHES[0]
    objects |= {
        "customers/by hand+100%/customers.jsonl": [
            '{"id": "C00007"}',
            '{"customer_uuid": "C00007"}',
            "{}",
            "{ }",
        ],
        "customers/customers.jsonl": ['{"customer_id": null, "id": "7"}'],
        "customers/dt=2026-02-30/batch_id=20260230_0000/customers.jsonl": [
            '{"customer_id": "C00008"}'
        ],
        "accounts/dt=2026-04-01/batch_id=20260401_0600/customers.jsonl": [
            '{"customer_id": "C00009"}',
            "",
        ],
        "accounts/dt=2026-04-08/batch_id=20260408_0600/part-00001.jsonl": [
            '{"account_id": "A000009"}'
        ],
    }
    lines = []
    for key, texts in objects.items():
        last_modified = parse_utc("2026-04-04") + timedelta(hours=rng.randint(0, 3))
        for text in texts:
            lines.append(
                {
                    "line_id": 3 * len(lines),
                    "object_key": key,
                    "last_modified": last_modified,
                    "line_text": text,
                }
            )
    rng.shuffle(lines)
    return lines


def _make_reference_codes() -> list[dict]:
    flags = (True, False, None)
    return [
        {
            "code_set": code_set,
            "code_value": code,
            "parent_code": parent,
            "code_label": LABELS[(len(code_set) + index) % len(LABELS)],
            "code_group": ("first", "", None)[index % 3],
            "tier_rank": index % 2 if code_set == "plan_tier" else None,
            "is_paid": flags[index % 3],
            "is_success": flags[index % 3],
            "is_terminal": flags[(index + 1) % 3],
            "is_active": index != 1,
        }
        for code_set, codes in CODES.items()
        for index, (code, parent) in enumerate(codes)
    ]


def _make_sync_log(rng: random.Random, exported_events: list[dict]) -> list[dict]:
    stale_event = {"insert_id": "no longer exported", "event_name": "PIN Set"}
    return [
        {
            **event,
            "export_table": "old",
            "sync_status": rng.choice(["success", "success", "failed", "Success"]),
        }
        for event in [*exported_events[::3], stale_event]
    ]

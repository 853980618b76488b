"""Tests for approximate results that SQL specs can't express, checked against exact counts and error bounds."""

import bisect
import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgerloom.analytics import estimates, queries
from tests.support import read_table, collect_sorted_rows


def assert_rolling_counts(estimates_df, events_df):
    customers_by_day = defaultdict(list)
    for timestamp, customer_id in collect_sorted_rows(
        events_df, "event_timestamp", "customer_id"
    ):
        if timestamp:
            customers_by_day[timestamp.date()].append(customer_id)
    result = collect_sorted_rows(estimates_df)
    assert [row[:2] for row in result] == sorted(
        (day, len(customers)) for day, customers in customers_by_day.items()
    )
    for day, _, *counts in result:
        for window_days, count in zip(estimates.WINDOW_DAYS, counts, strict=True):
            exact = len(
                {
                    customer
                    for offset in range(window_days)
                    for customer in customers_by_day.get(day - timedelta(offset), [])
                }
            )
            assert count == pytest.approx(exact, rel=0.05, abs=2)


def assert_quantiles(estimates_df, transactions_df):
    groups = defaultdict(list)
    for *group_key, amount in collect_sorted_rows(
        transactions_df, "currency", "transaction_type", "amount"
    ):
        if amount is not None:
            groups[tuple(group_key)].append(amount)
    result = collect_sorted_rows(estimates_df)
    assert len(result) == len(groups)
    for currency, transaction_type, count, min_amount, *quantiles, max_amount in result:
        amounts = groups[currency, transaction_type]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, amount in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            ranks = range(
                bisect.bisect_left(amounts, amount) + 1,
                bisect.bisect_right(amounts, amount) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def assert_heavy_keys(estimates_df, field, payloads):
    counts = Counter(
        value for payload in payloads if (value := json.loads(payload).get(field))
    )
    total = counts.total()
    heavy_hitters = collect_sorted_rows(
        estimates_df.filter(f"field_name = '{field}'"),
        "key_value",
        "estimated_rows",
        "total_rows",
    )
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in heavy_hitters
    }
    for value, estimated_rows, total_rows in heavy_hitters:
        assert total_rows == total
        assert counts[value] >= 0.005 * total
        assert abs(estimated_rows - counts[value]) <= 0.005 * total


def test_finds_heavy_hitters_in_long_tailed_data(spark, sample_bank):
    estimates_df = queries.approx_heavy_keys(spark, sample_bank)
    tables = {
        "customer_id": "raw_product_events",
        "account_id": "raw_transactions",
        "merchant_id": "raw_transactions",
    }
    for field, table in tables.items():
        assert_heavy_keys(
            estimates_df,
            field,
            [row["payload"] for row in read_table(sample_bank, table)],
        )

    key_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 201 = 0 THEN 'light' ELSE string(id) END"
    long_tail_df = spark.range(100_000).selectExpr(
        f"to_json(named_struct('key', {key_expr})) AS payload"
    )
    assert_heavy_keys(
        estimates.find_heavy_hitters(long_tail_df, ["key"]),
        "key",
        [row[0] for row in collect_sorted_rows(long_tail_df)],
    )

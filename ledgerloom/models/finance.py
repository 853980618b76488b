"""Finance metrics aggregated from transaction facts.

The reports intentionally differ in how they define failures and which fees they include; see each docstring.
Amounts are never converted between currencies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import comma_join, mean, total
from ledgerloom.models.accounts import Lookups
from ledgerloom.models.transactions import FAILED, MERCHANT_COLUMNS, PENDING, SUCCEEDED
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.operators.joins import join_dimension

DAY_AND_CURRENCY = ("transaction_date", "currency")

_DECLINED = "transaction_status = 'declined'"

# Additive aggregates used to derive the KPIs. A stream can update them by adding or retracting single transactions.
KPI_SUMS = {
    "transactions": "count(*)",
    "approved": f"count_if({SUCCEEDED})",
    "declined": f"count_if({_DECLINED})",
    "failed": f"count_if({FAILED} AND NOT {_DECLINED})",
    "approved_with_amount": f"count_if({SUCCEEDED} AND amount IS NOT NULL)",
    "approved_amount": total("amount", SUCCEEDED),
}


def kpi_sums(facts: DataFrame) -> DataFrame:
    return summarise(facts, DAY_AND_CURRENCY, **KPI_SUMS)


def with_kpis(sums: DataFrame) -> DataFrame:
    amount_unknown = "approved = transactions AND approved_with_amount = 0"
    return project(
        sums,
        "*",
        transaction_count="transactions",
        approved_transaction_count="approved",
        declined_transaction_count="declined",
        failed_transaction_count="failed",
        approved_transaction_amount=f"IF({amount_unknown}, NULL, CAST(approved_amount AS decimal(28, 2)))",
        average_approved_transaction_amount="try_divide(double(approved_amount), approved_with_amount)",
        transaction_success_rate="approved / transactions",
    )


def daily_finance_kpis(facts: DataFrame) -> DataFrame:
    """Compute daily KPIs. Declines are counted separately from failures, and only approved amounts are summed."""
    return with_kpis(kpi_sums(facts)).drop(*KPI_SUMS)


def daily_sums(facts: DataFrame) -> DataFrame:
    """Pre-aggregate by day and currency for both the finance and the transaction metrics."""
    return summarise(
        facts,
        DAY_AND_CURRENCY,
        transactions="count(*)",
        completed=f"count_if({SUCCEEDED})",
        failed=f"count_if({FAILED})",
        pending=f"count_if({PENDING})",
        with_amount="count(amount)",
        volume="sum(amount)",
        completed_volume=total("amount", SUCCEEDED),
        completed_fees=total("fee_amount", SUCCEEDED),
    )


def daily_finance_metrics(sums: DataFrame) -> DataFrame:
    """Compute gross metrics per day and currency. Declines count as failures, and fee revenue is reported as zero."""
    return project(
        sums,
        *DAY_AND_CURRENCY,
        transaction_count="transactions",
        completed_transaction_count="completed",
        failed_transaction_count="failed",
        gross_transaction_volume="volume",
        fee_revenue="CAST(0 AS decimal(28, 2))",
        average_transaction_value="try_divide(double(volume), with_amount)",
        transaction_success_rate="completed / transactions",
    )


def daily_transaction_metrics(sums: DataFrame) -> DataFrame:
    """Aggregate by day across currencies. Declines count as failures, and only completed transactions earn fees."""
    return summarise(
        sums,
        ["transaction_date"],
        transaction_count=total("transactions"),
        completed_transaction_count=total("completed"),
        failed_transaction_count=total("failed"),
        pending_transaction_count=total("pending"),
        gross_transaction_volume=f"CAST({total('volume')} AS decimal(28, 2))",
        completed_transaction_volume=f"CAST({total('completed_volume')} AS decimal(28, 2))",
        fee_revenue=f"CAST({total('completed_fees')} AS decimal(28, 2))",
        average_transaction_amount="try_divide(double(sum(volume)), sum(with_amount))",
        transaction_success_rate="sum(completed) / sum(transactions)",
    )


def merchant_performance(
    facts: DataFrame, merchants: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate by merchant and transaction category. Only the status lookup defines success; all fees are included.

    Merchant attributes are joined after aggregation rather than to individual transactions.
    """
    group_keys = ["merchant_id", "merchant_category"]
    measures = {
        "transaction_count": "count(*)",
        "successful_transaction_count": "count_if(is_successful_status)",
        "unsuccessful_transaction_count": "count_if(is_successful_status IS NOT TRUE)",
        "gross_transaction_volume": "sum(amount)",
        "average_transaction_value": mean("amount"),
        "fee_revenue": total("fee_amount"),
        "first_transaction_ts": "min(transaction_ts)",
        "latest_transaction_ts": "max(transaction_ts)",
        "latest_ingested_at": "max(loaded_at)",
    }
    sales = facts.filter("merchant_id IS NOT NULL").join(
        lookups("transaction_status"), "transaction_status", "left"
    )
    attributes = merchants.selectExpr("merchant_id", *MERCHANT_COLUMNS)
    enriched = join_dimension(
        summarise(sales, group_keys, **measures), attributes, ["merchant_id"]
    )
    return enriched.selectExpr(*group_keys, *MERCHANT_COLUMNS, *measures)


def transaction_dashboard(transactions: DataFrame) -> DataFrame:
    """Aggregate current transactions to one row per chart and label in a single pass."""
    label_exprs = {
        "day": "string(date(transaction_timestamp))",
        "status": "status",
        "type": "transaction_type",
        "merchant_category": "merchant_category",
    }
    aggregates = summarise(
        transactions,
        [f"{expr} AS {chart}" for chart, expr in label_exprs.items()],
        transactions="count(*)",
        successes="count_if(is_successful)",
        volume=total("amount"),
        fees=total("fee_amount", "is_successful"),
    )
    map_args = comma_join(f"'{chart}', {chart}" for chart in label_exprs)
    unpivoted = aggregates.select(
        "*",
        F.expr(f"explode(map('total', string(NULL), {map_args})) AS (chart, label)"),
    )
    # Emit the total row even when the input is empty.
    empty_total = from_rows(transactions.sparkSession, [("total",)], "chart string")
    return summarise(
        union_all([unpivoted, empty_total], fill_missing=True),
        ["chart", "label"],
        transaction_count=total("transactions"),
        gross_volume=f"CAST({total('volume')} AS decimal(28, 2))",
        fee_revenue=f"CAST({total('fees')} AS decimal(28, 2))",
        success_rate="try_divide(sum(successes), sum(transactions))",
    )

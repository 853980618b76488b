"""Customer analytics: cross-source activity metrics, cohort retention and identity resolution."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import is_in, total
from ledgerloom.functions.times import week_start
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import derive, project, summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint
from ledgerloom.vocabulary import SUCCESS_STATUSES


def add_activity_totals(
    customers: DataFrame, transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Add transaction and event totals, defaulting to 0. Each source is aggregated by customer before the join."""
    is_successful = is_in("status", SUCCESS_STATUSES)
    transaction_totals = summarise(
        transactions,
        ["customer_id"],
        transaction_count="count(*)",
        successful_transaction_count=f"count_if({is_successful})",
        successful_volume=total("amount", is_successful),
        last_transaction_at="max(transaction_timestamp)",
    )
    event_totals = summarise(
        events,
        ["customer_id"],
        event_count="count(*)",
        session_count="count(DISTINCT session_id)",
        active_days="count(DISTINCT date(event_timestamp))",
        last_event_at="max(event_timestamp)",
    )
    return (
        customers.join(transaction_totals, "customer_id", "left")
        .join(event_totals, "customer_id", "left")
        .fillna(0)
    )


def customer_health(
    customers: DataFrame,
    kyc_status: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    events: DataFrame,
) -> DataFrame:
    account_counts = summarise(
        accounts,
        ["customer_id"],
        account_count="count(*)",
        active_account_count="count_if(account_status = 'active')",
    )
    customer_profiles = (
        customers.selectExpr("customer_id")
        .join(
            kyc_status.selectExpr("customer_id", "latest_kyc_status"),
            "customer_id",
            "left",
        )
        .join(account_counts, "customer_id", "left")
    )
    return add_activity_totals(customer_profiles, transactions, events)


def cohort_retention(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each weekly signup cohort with at least one event in each calendar week since signup."""
    cohorts = project(
        customers, "customer_id", cohort_week=week_start("created_at")
    ).dropna()
    cohort_sizes = summarise(cohorts, ["cohort_week"], cohort_size="count(*)")
    active_weeks = project(
        events, "customer_id", active_week=week_start("event_timestamp")
    ).distinct()
    active_counts = summarise(
        join_dimension(active_weeks, cohorts, ["customer_id"], "inner").filter(
            "active_week >= cohort_week"
        ),
        ["cohort_week", "int(datediff(active_week, cohort_week) DIV 7) AS week_number"],
        active_customers="count(*)",
    )
    return project(
        active_counts.join(cohort_sizes, "cohort_week"),
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_customers",
        retention_rate="active_customers / cohort_size",
    )


def group_linked_customers(customers: DataFrame) -> DataFrame:
    """Group customers into connected components by shared email address or phone number.

    Customers who share a value are linked only to the lowest customer_id with that value, so a placeholder
    phone number used by millions produces a linear number of edges instead of one per pair.
    """
    nodes = checkpoint(customers.selectExpr("customer_id", "email", "phone"))
    contacts = nodes.selectExpr(
        "customer_id", "posexplode(array(email, phone)) AS (kind, contact)"
    ).dropna()
    contact_stats = summarise(
        contacts, ["kind", "contact"], anchor="min(customer_id)", sharers="count(*)"
    )
    edges = join_dimension(
        contacts, contact_stats.filter("sharers > 1"), ["kind", "contact"], "inner"
    )
    non_root_nodes = connected_components(
        edges, "customer_id", "anchor"
    ).withColumnRenamed("node", "customer_id")
    non_root_counts = summarise(
        non_root_nodes, ["component AS group_id"], follower_count="count(*)"
    )
    grouped = derive(
        nodes.join(non_root_nodes, "customer_id", "left"),
        group_id="coalesce(component, customer_id)",
    )
    return join_dimension(grouped, non_root_counts, ["group_id"]).selectExpr(
        "customer_id", "group_id", "coalesce(follower_count, 0) + 1 AS group_size"
    )

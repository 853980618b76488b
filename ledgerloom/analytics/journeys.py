"""Funnel and conversion analysis of customer journeys through onboarding and the app."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join, literal, struct, total
from ledgerloom.functions.times import micros_between
from ledgerloom.operators.frames import project, summarise
from ledgerloom.operators.funnels import funnel_step_times
from ledgerloom.operators.markov import hitting_probability
from ledgerloom.operators.sequences import with_next
from ledgerloom.session import checkpoint

ONBOARDING_STEPS = {
    "registered_at": "User Registered",
    "kyc_submitted_at": "KYC Submitted",
    "kyc_approved_at": "KYC Approved",
    "account_activated_at": "Account Activated",
}
USAGE_STEPS = ("Account Activated", "Feature Used", "Transaction Completed")


def onboarding_funnel(events: DataFrame) -> DataFrame:
    steps_reached = " + ".join(
        f"int({column} IS NOT NULL)" for column in ONBOARDING_STEPS
    )
    return project(
        funnel_step_times(events, "distinct_id", ONBOARDING_STEPS),
        "*",
        steps_reached=steps_reached,
    )


def conversion_funnel(
    events: DataFrame, steps: Sequence[str] = USAGE_STEPS
) -> DataFrame:
    """Return one row per ordered funnel step: customer count, conversion rates and mean time from the previous step."""
    step_cols = [f"step_{index}" for index in range(len(steps))]
    times = funnel_step_times(
        events, "distinct_id", dict(zip(step_cols, steps, strict=True))
    )

    def build_row(index: int) -> str:
        current_col = step_cols[index]
        previous_col = step_cols[index - 1] if index else "timestamp(NULL)"
        return struct(
            {
                "step_number": str(index + 1),
                "event_name": literal(steps[index]),
                "customers": f"count({current_col})",
                "conversion_from_previous": f"try_divide(count({current_col}), count({previous_col}))",
                "conversion_from_first": f"try_divide(count({current_col}), count(*))",
                "mean_seconds_from_previous": f"avg({micros_between(previous_col, current_col)}) / 1e6",
            }
        )

    return summarise(
        times, steps=f"array({comma_join(map(build_row, range(len(steps))))})"
    ).selectExpr("inline(steps)")


def conversion_probability(
    events: DataFrame, target_event: str = "transfer_completed"
) -> DataFrame:
    """Model sessions as a Markov chain and compute the probability of reaching `target_event` from each event name."""
    session_keys = ["customer_id", "session_id"]
    order_by = ["event_timestamp", "event_id"]
    states = events.selectExpr(*session_keys, *order_by, "event_name AS state").dropna()
    transitions = with_next(states, session_keys, order_by, "state", "next_state")
    transition_counts = checkpoint(
        summarise(transitions, ["state", "next_state"], move_count="count(*)")
    )
    state_stats = summarise(
        transition_counts,
        ["state"],
        event_count="sum(move_count)",
        exit_share=f"{total('move_count', 'next_state IS NULL')} / sum(move_count)",
    )
    return state_stats.join(
        hitting_probability(transition_counts, target_event), "state"
    ).selectExpr(
        "state AS event_name",
        "event_count",
        "exit_share",
        "probability AS conversion_probability",
    )

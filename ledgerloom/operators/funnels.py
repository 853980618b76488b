"""Ordered funnel analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literal, is_in
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.joins import join_dimension
from ledgerloom.session import checkpoint


def funnel_step_times(
    events: DataFrame, entity_key: str, steps: Mapping[str, str]
) -> DataFrame:
    """Return the time each funnel step was reached, for every entity that completed the first step.

    `steps` maps output columns to `event_name` values. A step's time is its earliest `event_time` at or after
    the previous step. Each step uses a join and a min aggregate, so events are never collected into a list.
    """
    (first_column, first_event), *remaining_steps = steps.items()
    events = events.filter(is_in("event_name", steps.values())).selectExpr(
        entity_key, "event_name", "event_time"
    )
    events = checkpoint(events)
    entry_events = events.filter(f"event_name = {literal(first_event)}")
    step_times = summarise(
        entry_events, [entity_key], **{first_column: "min(event_time)"}
    )
    for column, event in remaining_steps:
        # Include first-step events so the inner join retains entities with no event for this step.
        candidates = events.filter(is_in("event_name", [first_event, event]))
        step_condition = (
            f"event_name = {literal(event)} AND event_time >= {step_times.columns[-1]}"
        )
        step_times = summarise(
            join_dimension(candidates, step_times, [entity_key], "inner"),
            step_times.columns,
            **{column: f"min(event_time) FILTER (WHERE {step_condition})"},
        )
    return step_times

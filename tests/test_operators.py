"""Tests that compare the generic operators with brute-force results on data skewed toward one key."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from ledgerloom.operators import sequences
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import derive, from_rows, summarise
from ledgerloom.operators.funnels import funnel_step_times
from ledgerloom.operators.history import join_as_of
from ledgerloom.operators.joins import (
    join_dimension,
    semi_join_parent,
    anti_join_parent,
)
from ledgerloom.operators.markov import hitting_probability
from ledgerloom.operators.medians import summarise_with_median
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import MAX_SHUFFLE_PARTITIONS
from tests.support import (
    assert_results_equal,
    parse_utc,
    get_final_plan,
    collect_sorted_rows,
)

START = parse_utc("2026-03-01")


@pytest.fixture(params=["whole groups", "cut groups"])
def either_way(request, settings):
    if request.param == "cut groups":
        settings({sequences.MIN_CHUNK_ROWS_SETTING: 2})


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"cold {rng.randint(1, 40)}"]),
            rng.choice(
                [None, START, START + timedelta(microseconds=rng.randint(0, 50))]
            ),
            f"r{i}",
            rng.choice([None, None, None, None, rng.randint(1, 9)]),
        )
        for i in range(600)
    ]
    return from_rows(
        spark, rows, "sensor string, moment timestamp, name string, value int"
    )


@pytest.mark.parametrize(
    ("operator", "arguments", "window_function"),
    [
        (sequences.with_row_number, [], "bigint(row_number() OVER ({}))"),
        (sequences.with_next, ["value"], "lead(value) OVER ({})"),
        (sequences.with_previous, ["value"], "lag(value) OVER ({})"),
        (sequences.with_last_known, ["value"], "last(value, true) OVER ({})"),
    ],
)
def test_sequence_operators_match_window_functions(
    readings, either_way, operator, arguments, window_function
):
    expected_df = derive(
        readings,
        result=window_function.format("PARTITION BY sensor ORDER BY moment, name"),
    )
    assert_results_equal(
        operator(readings, ["sensor"], ["moment", "name"], *arguments, "result"),
        expected_df,
    )


def test_global_row_numbering_is_distributed_across_partitions(spark, settings):
    settings(
        {
            sequences.MIN_CHUNK_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered_df = sequences.with_row_number(spark.range(20_000), [], ["id"], "place")
    counts_df = summarise(
        derive(numbered_df, task="spark_partition_id()"),
        ["task"],
        held="count_if(place = id + 1)",
    )
    partition_sizes = [size for (size,) in collect_sorted_rows(counts_df, "held")]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 3


def test_row_numbering_handles_max_shuffle_partitions(spark, settings, monkeypatch):
    settings({sequences.MIN_CHUNK_ROWS_SETTING: 1})
    monkeypatch.setattr(
        sequences, "shuffle_partitions", lambda _: MAX_SHUFFLE_PARTITIONS
    )
    df = spark.range(100_000).selectExpr("id", "IF(id < 70000, 0, id DIV 20) AS key")
    expected_df = derive(df, place="IF(key = 0, id, id % 20) + 1")
    assert_results_equal(
        sequences.with_row_number(df, ["key"], ["id"], "place"), expected_df
    )


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    versions_df = spark.range(1000).selectExpr("id % 3 AS key", "id")
    latest_df = first_per_key(versions_df, ["key"], ["id DESC"])
    assert collect_sorted_rows(latest_df) == [(0, 999), (1, 997), (2, 998)]
    assert "Partial" in get_final_plan(latest_df).partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id % 500) AS key", "md5(string(id)) AS text"
    )
    dimension_df = first_per_key(
        spark.range(1000).selectExpr("id % 400 AS key", "id"), ["key"], ["id"]
    )
    joined_df = join_dimension(facts_df, dimension_df, ["key"], how)
    assert "skew=true" in get_final_plan(joined_df)
    assert_results_equal(joined_df, facts_df.join(dimension_df, "key", how))


def test_null_join_key_matches_no_parent(spark):
    facts_df = from_rows(spark, [(1, "a"), (2, "b"), (3, None)], "id int, key string")
    parents_df = from_rows(spark, [("a",), (None,)], "key string")
    assert collect_sorted_rows(semi_join_parent(facts_df, parents_df, ["key"])) == [
        (1, "a")
    ]
    assert collect_sorted_rows(anti_join_parent(facts_df, parents_df, ["key"])) == [
        (2, "b"),
        (3, None),
    ]


def test_as_of_join_selects_version_valid_at_event_time(spark, either_way):
    rng = random.Random(2)
    versions = {(rng.choice("aaab"), rng.randint(5, 60)) for _ in range(40)}
    facts = [
        (str(i), rng.choice("aaabc"), rng.choice([None, *range(70)]))
        for i in range(300)
    ]
    joined_df = join_as_of(
        from_rows(spark, facts, "fact string, key string, moment int"),
        from_rows(spark, versions, "key string, valid_from int"),
        key="key",
        moment="moment",
        fact_id="fact",
    )
    expected = [
        (
            fact_id,
            max(
                (
                    start
                    for version_key, start in versions
                    if version_key == key and start <= (event_time or 0)
                ),
                default=None,
            ),
        )
        for fact_id, key, event_time in facts
    ]
    assert collect_sorted_rows(
        joined_df.selectExpr("fact", "version.valid_from")
    ) == sorted(expected)


def test_medians_are_exact(spark, either_way):
    rng = random.Random(3)
    groups = {
        "single": [7],
        "middles far apart": [-(10**15), 10**12 + 1],
        "all equal": [5] * 100,
        "one narrow band": [10**9 + rng.randint(0, 50) for _ in range(300)],
        "both signs": [rng.randint(-1000, 1000) for _ in range(101)],
    }
    rows = [
        (name, row_id, value)
        for name, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    df = from_rows(spark, rows, "name string, row int, value bigint")
    medians_df = summarise_with_median(df, ["name"], "value", "row", size="count(*)")
    assert collect_sorted_rows(medians_df) == sorted(
        (name, len(v), statistics.median(v)) for name, v in groups.items()
    )


def test_funnel_steps_count_only_in_order(spark):
    events = [
        ("in order", "a", 1),
        ("in order", "b", 1),
        ("in order", "b", 5),
        ("in order", "c", 2),
        ("too early", "b", 1),
        ("too early", "a", 2),
        ("too early", "c", 3),
        ("second try", "b", 1),
        ("second try", "a", 2),
        ("second try", "c", 3),
        ("second try", "b", 4),
        ("never began", "b", 1),
        ("never began", "c", 2),
    ]
    events_df = from_rows(
        spark, events, "who string, event_name string, event_time int"
    )
    assert collect_sorted_rows(
        funnel_step_times(events_df, "who", {"a_at": "a", "b_at": "b", "c_at": "c"})
    ) == [
        ("in order", 1, 1, 2),
        ("second try", 2, 4, None),
        ("too early", 2, None, None),
    ]


@pytest.mark.parametrize("share", [40, 10_000])
def test_connected_components_match_depth_first_search(spark, settings, share):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": share})
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, spoke) for spoke in range(250, 350)),
        *((rng.randint(400, 500), rng.randint(400, 500)) for _ in range(60)),
    ]
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = start
                frontier += neighbours[node]

    edges_df = from_rows(spark, [*edges, (7, None)], "a int, b int").repartition(4)
    components_df = connected_components(edges_df, "a", "b", share)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("states_per_pass", [1, 1000])
def test_hitting_probability_matches_closed_form_solution(spark, states_per_pass):
    transitions = [
        ("home", "home", 500),
        ("home", "form", 1),
        ("home", "dead end", 99),
        ("form", "goal", 60),
        ("form", "home", 1),
        ("form", None, 39),
        ("goal", "dead end", 60),
        ("dead end", "dead end", 5),
        ("dead end", None, 159),
    ]
    transitions_df = from_rows(
        spark, transitions, "state string, next_state string, move_count bigint"
    )
    probabilities = dict(
        collect_sorted_rows(
            hitting_probability(transitions_df, "goal", states_per_pass)
        )
    )
    p_form = 0.6 / (1 - 0.01 * 0.01)
    assert probabilities == pytest.approx(
        {"goal": 1, "dead end": 0, "form": p_form, "home": p_form / 100}, abs=1e-12
    )
    assert (probabilities["goal"], probabilities["dead end"]) == (1, 0)


def test_hitting_probability_is_exact_for_two_state_cycle_with_rare_exits(spark):
    transitions = [
        ("a", "b", 10**9),
        ("b", "a", 10**9),
        ("a", "goal", 1),
        ("b", None, 1),
        ("goal", None, 1),
    ]
    result_df = hitting_probability(
        from_rows(
            spark, transitions, "state string, next_state string, move_count bigint"
        ),
        "goal",
    )
    assert dict(collect_sorted_rows(result_df))["a"] == pytest.approx(
        (10**9 + 1) / (2 * 10**9 + 1), rel=1e-12
    )


def test_hitting_probability_scales_to_thousands_of_states(spark):
    # In a symmetric random walk absorbed at 0, the probability of reaching 3500 is proportional to the start position.
    transitions = [
        (str(src), str(dst) if dst else None, 1)
        for src in range(1, 3501)
        for dst in (src - 1, src + 1)
    ]
    result_df = hitting_probability(
        from_rows(
            spark, transitions, "state string, next_state string, move_count bigint"
        ),
        "3500",
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        {str(state): state / 3500 for state in range(1, 3501)}
    )

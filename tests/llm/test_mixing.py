"""Tests for mixing sources to target weights, using synthetic documents."""

import math
from collections import Counter

import pytest

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.mixing import SourceMix
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
MIX = SourceMix(weights=(5, 2, 1), total=1.5, max_epochs=2)


def test_shortfall_of_capped_source_is_redistributed_by_weight(spark):
    # In code point order the weights are Z 5, a 2, é 1 and null 5. Of the 3000-word budget, Z is capped at 200.
    # Redistributing the rest would allocate 1750 to null, above its cap of 1600, which leaves 1200 for a and é.
    sizes = {"Z": 100, "a": 600, "é": 500, None: 800}
    rows = [(None, "w " * size, source) for source, size in sizes.items()]
    assert collect_sorted_rows(
        MIX.plan(documents(spark, rows, DOCUMENT_SCHEMA)),
        "source",
        "source_size",
        "target",
    ) == [
        (None, 800, 1600.0),
        ("Z", 100, 200.0),
        ("a", 600, 800.0),
        ("é", 500, 400.0),
    ]


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, settings, chance
):
    rows = [
        (doc_id, "w\n" * chance.randint(0, 200), chance.choice("aaaabcdefg"))
        for doc_id in range(1500)
    ]
    columns = ("doc_id", "source", "size", "source_size", "target", "copies")
    plan = collect_sorted_rows(
        MIX.plan(documents(spark, rows, DOCUMENT_SCHEMA)), *columns
    )
    sampled_sizes, targets = Counter(), {}
    for _, source, size, source_size, target, copies in plan:
        assert (
            copies
            in (math.floor(target / source_size), math.ceil(target / source_size))
            and copies <= 2
        )
        sampled_sizes[source] += copies * size
        targets[source] = target
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(size for _, _, size, *_ in plan)
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 200 for source, target in targets.items()
    )

    settings({"spark.sql.shuffle.partitions": 5})
    mixed = MIX.apply(documents(spark, rows[::-1], DOCUMENT_SCHEMA))
    assert Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed, "doc_id")) == {
        row[0]: row[-1] for row in plan if row[-1]
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "kept"),
        (2, "", "kept"),
        (3, "a b", "kept"),
        (3, "a b", "kept"),
        (None, "long " * 300_000, "kept"),
        (4, "a b c", "unnamed"),
        (5, " ", None),
    ]
    docs = documents(spark, rows, DOCUMENT_SCHEMA)
    mixed = SourceMix({"kept": 1, None: 1}, total=9, max_epochs=2).apply(docs)
    assert mixed.columns == docs.columns
    assert Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed, "doc_id")) == {
        None: 2,
        1: 2,
        2: 2,
        3: 4,
    }


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert MIX.apply(documents(spark, [], DOCUMENT_SCHEMA)).count() == 0
    with pytest.raises(InvalidRequest):
        SourceMix([1, -1])

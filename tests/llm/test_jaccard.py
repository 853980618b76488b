"""Tests for the Jaccard similarity join and its signatures, using synthetic texts."""

import re
from fractions import Fraction

import numpy as np
import pytest

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.jaccard import JaccardJoin
from ledgerloom.llm.partenum import PartEnum
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support import collect_sorted_rows


def extract_shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", text.encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_share_more_signatures_than_either_may_drop(threshold):
    rng = np.random.default_rng(3)
    scheme = PartEnum(threshold)
    for n_shared in [*range(1, 60), *rng.integers(60, 3000, 40)] * 4:
        n_different = int(n_shared / threshold) - n_shared
        features = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
        n_left_only = rng.integers(0, n_different + 1)
        left, right = (
            [
                scheme.sign(subset, np.array([len(subset)]), next_band)
                for next_band in (False, True)
            ]
            for subset in (features[: n_left_only + n_shared], features[n_left_only:])
        )
        assert any(
            len(np.intersect1d(left_sigs.values, right_sigs.values))
            > max(left_sigs.spare[0], right_sigs.spare[0])
            for left_sigs in left
            for right_sigs in right
        )


def test_groups_match_brute_force(spark, chance):
    base_text = random_text(chance, 150)
    passage = random_text(chance, 80)
    chain_words = random_words(chance, 400)
    texts = [
        apply_random_edits(chance, base_text, chance.randint(0, 7)) for _ in range(90)
    ]
    texts += [
        f"{random_text(chance, chance.choice([5, 12, 14, 100]))} {passage}"
        for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        apply_random_edits(chance, text, 1)
        for size in (2, 6, 9, 20, 45, 700)
        for text in [random_text(chance, size)] * 5
    ]
    texts += [random_text(chance, 30) for _ in range(30)]
    chance.shuffle(texts)

    shingles = [extract_shingles(text) for text in texts]
    component_ids = brute_force_components(
        len(shingles),
        lambda i, j: 4 * len(shingles[i] & shingles[j])
        >= 3 * len(shingles[i] | shingles[j])
        > 0,
    )
    result = JaccardJoin(docs_per_block=8).groups(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result) == [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in range(len(shingles))
    ]


@pytest.fixture
def odd_rows(chance) -> list[tuple]:
    long_text = random_text(chance, 100_004)
    return [
        (None, "a b c"),
        (-(2**63), None),
        (1, ""),
        (2, " \n"),
        (3, " \n"),
        (4, "A\tB  c"),
        (4, "A\tB  c"),
        (5, "a b c d"),
        (6, "1 2 3 4 5 6 7"),
        (7, "1 2 3 4 5 6 7 8"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (2**63 - 1, f"{long_text} more"),
    ]


def test_handles_edge_case_rows(spark, odd_rows):
    assert collect_sorted_rows(JaccardJoin().groups(documents(spark, odd_rows))) == [
        (None, 1, 4),
        (-(2**63), 0, -(2**63)),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (4, 1, 4),
        (5, 1, 5),
        (6, 3, 6),
        (7, 1, 7),
        (7, 4, 6),
        (8, 1, 8),
        (9, 100_000, 9),
        (2**63 - 1, 100_001, 9),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark, odd_rows):
    docs = documents(spark, odd_rows)
    deduplicated = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        odd_rows[i] for i in (1, 2, 3, 4, 5, 7, 8, 10, 11, 12)
    ]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0
    with pytest.raises(InvalidRequest):
        JaccardJoin(threshold=0)


def test_link_counts_match_brute_force(spark, chance):
    frequent_text = random_text(chance, 90)
    rare_text = random_text(chance, 300)
    texts = [
        apply_random_edits(chance, text, chance.randint(0, 3))
        for text in [frequent_text] * 50 + [rare_text] * 4
    ]
    texts += [random_text(chance, 40), "a b", "a  b", "a b", " ", " ", "", None]
    shingles = [extract_shingles(text or "") for text in texts]

    def are_linked(i: int, j: int) -> bool:
        return (
            i != j
            and 4 * len(shingles[i] & shingles[j])
            >= 3 * len(shingles[i] | shingles[j])
            > 0
        )

    expected = [
        (
            doc_id,
            len(shingles[doc_id]),
            component_id,
            sum(are_linked(doc_id, other_id) for other_id in range(len(texts))),
        )
        for doc_id, component_id in enumerate(
            brute_force_components(len(texts), are_linked)
        )
    ]
    join = JaccardJoin(docs_per_block=8)
    assert (
        collect_sorted_rows(join.groups_with_links(documents(spark, enumerate(texts))))
        == expected
    )
    assert len({link_count for *_, link_count in expected}) > 5
    assert join.groups_with_links(documents(spark, [])).count() == 0

"""Tests for the helpers shared by several corpus operators."""

import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import mix64
from ledgerloom.llm.edits import (
    are_similar_fast_path,
    are_similar,
    edit_distance,
    may_be_similar,
    are_similar_batch,
)
from ledgerloom.llm.postings import (
    HOT_SIGNATURE_THRESHOLD,
    posting_lists,
    shared_postings,
)
from ledgerloom.llm.prefix_sums import with_exclusive_prefix_sum
from ledgerloom.llm.tiles import find_edges_pairwise, find_group_components
from ledgerloom.llm.words import WHITE_SPACE, find_words, build_normalisation_table
from ledgerloom.operators.frames import from_rows
from tests.llm.corpus import brute_force_components, apply_random_edits, random_text
from tests.support import collect_sorted_rows


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aA é\x00\n\x0b\xa0", max_size=30), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").replace("A", "a")) for text in texts
    ]
    actual = find_words(
        pa.array(texts, pa.string()), build_normalisation_table(WHITE_SPACE)
    )
    all_words = [word for words in expected for word in words]
    assert actual.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(all_words, actual.hashes, strict=True)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(st.text("abé", max_size=70), st.text("abé", max_size=70))
def test_edit_distance_matches_reference_implementation(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


def test_near_duplicate_fast_path_does_not_change_result(chance):
    for _ in range(150):
        line = random_text(chance, chance.randint(1, 30))
        edited = apply_random_edits(chance, line, chance.randint(0, 12))
        max_length = max(len(line), len(edited))
        distance = reference_edit_distance(line, edited)
        assert are_similar(line, edited, 1 - distance / max_length)
        assert not distance or not are_similar(
            line, edited, 1 - (distance - 1) / max_length
        )


def test_prefilter_accepts_all_similar_pairs_and_rejects_unrelated_pairs(chance):
    lines = [random_text(chance, chance.randint(1, 60)) for _ in range(600)]
    shifted = [
        line[len(line) // 10 :] + "#" * (len(line) // 10) for line in lines[:150]
    ]
    truncated = [line[len(line) // 5 :] for line in lines[150:300]]
    texts = (
        lines
        + shifted
        + truncated
        + [
            apply_random_edits(chance, line, chance.randint(0, 12))
            for line in lines[300:]
        ]
    )
    left = np.arange(2 * len(lines))
    right = np.roll(left, len(lines))
    for threshold in (0.65, 0.8, 0.95):
        is_similar = [
            are_similar(texts[i], texts[j], threshold)
            for i, j in zip(left, right, strict=True)
        ]
        assert may_be_similar(texts, left, right, threshold)[is_similar].all()
    assert not may_be_similar(lines, left[:599], left[1:600], 0.8).any()


@pytest.mark.parametrize(
    "alphabet",
    ["ab", "etaoin shré😀", "".join(map(chr, range(0x4E00, 0x5400)))],
    ids=len,
)
def test_batch_similarity_matches_exact_edit_distance(chance, alphabet):
    def mutate(text: str) -> str:
        for _ in range(chance.randint(0, len(text) // 2 + 1)):
            pos = chance.randint(0, len(text))
            text = (
                text[:pos]
                + chance.choice(["", *chance.choices(alphabet, k=2)])
                + text[pos + chance.randint(0, 1) :]
            )
        return text

    sizes = [0, 1, 2, 10, 63, 64, 65, 128, 129, 200, 330] * 30 + [1500, 4200]
    texts = ["".join(chance.choices(alphabet, k=size)) for size in sizes]
    pairs = [(text, mutate(text)) for text in texts]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    max_lengths = np.array([max(map(len, pair)) for pair in pairs])
    left = 2 * np.arange(len(pairs))
    for percent in range(0, 40, 3):
        expected, threshold = (
            100 * distances <= percent * max_lengths,
            1 - percent / 100,
        )
        actual = are_similar_batch(
            [text for pair in pairs for text in pair], left, left + 1, threshold
        )
        assert actual.tolist() == expected.tolist()
        assert expected[
            [are_similar_fast_path(*pair, threshold) for pair in pairs]
        ].all()


def test_prefix_sums_carry_across_partitions_of_large_group(spark, settings):
    settings({"spark.sql.shuffle.partitions": 5})
    rows = [("hot" if i % 5 else None, i, i % 7) for i in range(200)]
    result = with_exclusive_prefix_sum(
        from_rows(spark, rows, "key string, place int, n long"),
        ["key"],
        ["place"],
        "n",
        "before",
    )
    for key in (None, "hot"):
        expected = list(
            accumulate((n for row_key, _, n in rows if row_key == key), initial=0)
        )[:-1]
        assert [
            prefix_sum
            for row_key, _, _, prefix_sum in collect_sorted_rows(result)
            if row_key == key
        ] == expected


def test_shared_postings_excludes_unique_signatures(spark):
    signatures = [0] * 500 + [1, 1, 2, 2, 2] + list(range(3, 1000))
    df = from_rows(
        spark, enumerate(signatures), "owner long, signature long"
    ).repartition(4)

    def emit_postings(batches):
        for batch in batches:
            yield mix64(batch["signature"].to_numpy().astype(np.uint64)), batch[
                "owner"
            ].to_numpy()

    shared = collect_sorted_rows(
        shared_postings(df, emit_postings, len(signatures)), "owner", "signature"
    )
    assert [owner for owner, _ in shared] == list(range(505))
    assert list(Counter(signature for _, signature in shared).values()) == [500, 2, 3]


@pytest.mark.parametrize(
    ("step", "tasks"), [(1, 1), (254, 1), (255, 1), (-3, 1), (2**40, 3)]
)
def test_rare_signature_has_one_pruned_list_and_hot_signature_keeps_all_owners(
    spark, step, tasks
):
    counts = [
        1,
        2,
        3,
        HOT_SIGNATURE_THRESHOLD - 1,
        HOT_SIGNATURE_THRESHOLD,
        HOT_SIGNATURE_THRESHOLD + 1,
        200,
    ]
    owners = {
        count: sorted(step * (1000 * count + i) for i in range(count))
        for count in counts
    }
    postings = [(owner, count) for count in counts for owner in owners[count]]
    df = (
        from_rows(spark, postings, "owner long, signature long")
        .repartition(tasks)
        .sortWithinPartitions("owner")
    )

    def emit_postings(batches):
        for batch in batches:
            yield mix64(batch["signature"].to_numpy().astype(np.uint64)), batch[
                "owner"
            ].to_numpy()

    def keep_three_owner_lists(owners, offsets):
        return np.repeat(np.diff(offsets) == 3, np.diff(offsets))

    rows = posting_lists(
        df, emit_postings, len(postings), keep_three_owner_lists
    ).collect()
    hot_owners = {}
    for row in rows:
        if not row.is_whole:
            hot_owners.setdefault(row.signature, []).extend(row.owners)
    assert [sorted(row.owners) for row in rows if row.is_whole] == [owners[3]]
    assert sorted(map(sorted, hot_owners.values()), key=len) == [
        owners[count] for count in counts[-3:]
    ]


def test_large_group_yields_exact_components_with_bounded_tile_size(spark):
    # A clique, a chain connected only through adjacent nodes, and isolated nodes.
    positions = [0] * 150 + list(range(1, 40)) + list(range(100, 160, 3))
    rows = [(1, node, position, "", 0.1) for node, position in enumerate(positions)]
    members = from_rows(
        spark, rows, "group_id long, node long, place long, content string, load double"
    )

    def find_edges(tiles, offsets):
        if np.diff(offsets).max() > 50:
            raise ValueError("a tile is too large")
        position = tiles["place"].to_numpy()
        return find_edges_pairwise(
            tiles,
            offsets,
            lambda left, right: abs(position[left] - position[right]) <= 1,
        )

    component_ids = brute_force_components(
        len(positions), lambda i, j: abs(positions[i] - positions[j]) <= 1
    )
    assert collect_sorted_rows(find_group_components(members, find_edges)) == [
        pair for pair in enumerate(component_ids) if pair[0] != pair[1]
    ]

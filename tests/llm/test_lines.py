"""Tests for fuzzy line deduplication, using synthetic lines."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.edits import are_similar, edit_distance
from ledgerloom.llm.line_sketches import (
    LENGTH_CLASSES,
    MAX_LENGTH_CLASS_GAP,
    LineSketcher,
)
from ledgerloom.llm.lines import (
    SIMHASH_BITS,
    simhashes_match,
    dedup_lines,
    compute_fingerprints,
    normalise_lines,
)
from ledgerloom.llm.tiles import link_components
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support import collect_sorted_rows


def test_keeps_first_line_of_each_connected_component(spark, chance):
    originals = [random_text(chance, size) for size in (3, 12, 40, 40, 60, 200)]
    frequent_line = random_text(chance, 50)
    lines = [
        apply_random_edits(chance, line, chance.randint(0, 4)) or "x"
        for line in [*originals * 8, *[frequent_line] * 70]
    ]
    lines += [random_text(chance, 20) for _ in range(40)] + [
        " ".join(sorted(frequent_line.split())),
        "last",
    ]
    chance.shuffle(lines)
    docs = documents(
        spark,
        [
            (start // 4, "\n".join(lines[start : start + 4]))
            for start in range(0, len(lines), 4)
        ],
    )

    normalised = normalise_lines(pa.array(lines))

    def are_linked(i: int, j: int) -> bool:
        return 5 * edit_distance(normalised[i], normalised[j]) <= max(
            len(normalised[i]), len(normalised[j])
        )

    expected = [
        divmod(i, 4)
        for i, component_id in enumerate(brute_force_components(len(lines), are_linked))
        if i != component_id
    ]
    result = dedup_lines(docs, lines_per_block=8)
    assert (
        collect_sorted_rows(
            result.selectExpr("document.doc_id", "explode(removed_lines)")
        )
        == expected
    )
    assert len(expected) > len(lines) - len(set(lines)) + 40


def test_candidate_chain_is_fully_deduplicated_with_bounded_shuffle_size(
    spark, chance, monkeypatch
):
    # Adjacent lines overlap enough to be a candidate pair, but not enough to meet the similarity threshold.
    words = random_words(chance, 1000)
    originals = [" ".join(words[start : start + 30]) for start in range(0, 960, 6)]
    lines = originals + [apply_random_edits(chance, line, 2) for line in originals[::4]]
    docs = documents(spark, enumerate(lines))
    shuffle_row_counts = []
    original_repartition = type(docs).repartition

    def repartition_spy(df, *columns):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *columns)

    monkeypatch.setattr(type(docs), "repartition", repartition_spy)
    monkeypatch.setattr("ledgerloom.llm.lines.MIN_PASS_BYTES", 2**19, raising=False)
    result = dedup_lines(docs, lines_per_block=8)

    normalised = normalise_lines(pa.array(lines))
    component_ids = brute_force_components(
        len(lines), lambda i, j: are_similar(normalised[i], normalised[j], 0.8)
    )
    expected = [
        (doc_id,)
        for doc_id, component_id in enumerate(component_ids)
        if doc_id != component_id
    ]
    assert (
        collect_sorted_rows(
            result.filter("size(removed_lines) > 0").select("document.doc_id")
        )
        == expected
    )
    assert len(expected) >= 40
    assert max(shuffle_row_counts) < 10 * len(lines)


def test_near_duplicates_are_not_shuffled_once_per_bucket(spark, chance, monkeypatch):
    originals = [random_text(chance, 60) for _ in range(3)]
    lines = [
        apply_random_edits(chance, original, 3)
        for _ in range(60)
        for original in originals
    ]
    docs = documents(spark, enumerate(lines))
    shuffle_row_counts = []
    original_repartition = type(docs).repartition

    def repartition_spy(df, *columns):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *columns)

    monkeypatch.setattr(type(docs), "repartition", repartition_spy)
    assert collect_sorted_rows(
        dedup_lines(docs).filter("size(removed_lines) = 0").select("document.doc_id")
    ) == [(0,), (1,), (2,)]
    assert sum(shuffle_row_counts) < 12 * len(lines)


def test_lines_with_shared_passage_are_deduplicated_exactly_in_few_groups(
    spark, chance, monkeypatch
):
    passage = random_text(chance, 30)
    originals = [f"{passage} {random_text(chance, 16)}" for _ in range(120)]
    lines = originals + [apply_random_edits(chance, line, 3) for line in originals[::3]]
    membership_counts = []

    def link_components_spy(members, *args):
        membership_counts.append(members.count())
        return link_components(members, *args)

    monkeypatch.setattr("ledgerloom.llm.lines.link_components", link_components_spy)
    result = dedup_lines(documents(spark, enumerate(lines)), lines_per_block=8)

    normalised = normalise_lines(pa.array(lines))
    component_ids = brute_force_components(
        len(lines), lambda i, j: are_similar(normalised[i], normalised[j], 0.8)
    )
    expected = [
        (doc_id,)
        for doc_id, component_id in enumerate(component_ids)
        if doc_id != component_id
    ]
    assert (
        collect_sorted_rows(
            result.filter("size(removed_lines) > 0").select("document.doc_id")
        )
        == expected
    )
    assert len(expected) >= 40
    assert 0 < sum(membership_counts) < 20 * len(lines)


def test_lines_are_not_shuffled_to_buckets_with_only_incompatible_lengths(
    spark, chance, monkeypatch
):
    # A line concatenated with itself shares the original's words and n-grams.
    dissimilar = [
        variant
        for line in (random_text(chance, size) for size in range(30, 130))
        for variant in (line, f"{line} {line}")
    ]
    originals = [
        "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=5 * size))
        for size in range(4, 304, 6)
    ]
    truncated = [line[: len(line) // 5 * 4] for line in originals]
    rows = list(enumerate(truncated + originals + dissimilar))
    docs = documents(spark, rows + rows[:10])
    shuffle_node_counts = []
    original_repartition = type(docs).repartition

    def repartition_spy(df, *columns):
        shuffle_node_counts.append(df.select("node").distinct().count())
        return original_repartition(df, *columns)

    monkeypatch.setattr(type(docs), "repartition", repartition_spy)
    result = dedup_lines(docs).filter("size(removed_lines) > 0")
    assert collect_sorted_rows(result.select("document.doc_id")) == [
        (len(truncated) + i,) for i in range(len(originals))
    ]
    assert max(shuffle_node_counts) < len(truncated + originals) + len(dissimilar) / 4


def test_only_compact_sketches_are_shuffled_to_sketch_buckets(
    spark, chance, monkeypatch
):
    def random_letters(count: int) -> str:
        return "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    # Each line is a single word, so their SimHashes are uncorrelated.
    originals = [random_letters(300) for _ in range(40)]
    half_matching = [line[:150] + random_letters(150) for line in originals]
    similar = [line[:270] + random_letters(30) for line in originals]
    docs = documents(spark, enumerate(originals + half_matching + similar))
    payload_sizes = []
    original_repartition = type(docs).repartition

    def repartition_spy(df, key):
        if key == "home":
            payload_sizes.extend(
                size
                for (size,) in collect_sorted_rows(
                    df.selectExpr("octet_length(content)")
                )
            )
        return original_repartition(df, key)

    monkeypatch.setattr(type(docs), "repartition", repartition_spy)
    result = dedup_lines(docs).filter("size(removed_lines) > 0")
    assert collect_sorted_rows(result.select("document.doc_id")) == [
        (doc_id,) for doc_id in range(80, 120)
    ]
    assert len(payload_sizes) > 100
    assert np.mean(payload_sizes) < 150


@pytest.mark.parametrize("min_similarity", [0.05, 0.8])
def test_compact_sketch_preserves_length_and_low_byte_of_each_sample(
    chance, min_similarity
):
    sketcher = LineSketcher(min_similarity)
    sketches = sketcher.sketch(
        [random_text(chance, size) for size in (1, 5, 20, 100, 20_000)]
    )
    serialised = sketcher.to_bytes(sketches)
    compact_sketches = sketcher.from_bytes(serialised[:, : sketcher.outline_bytes])
    assert np.array_equal(sketcher.from_bytes(serialised), sketches)
    assert np.array_equal(
        compact_sketches, np.hstack([sketches[:, :2], sketches[:, 2:] % 256])
    )


@pytest.mark.parametrize("min_similarity", [0.05, 0.5, 0.8, 0.99, 1])
def test_compatible_lengths_are_within_max_length_class_gap(min_similarity):
    sketcher = LineSketcher(min_similarity)
    lengths = np.arange(1, 1300)
    classes = sketcher.length_classes(
        sketcher.sketch(["a" * length for length in lengths])
    )
    shorter, longer = np.nonzero(
        (lengths[:, None] <= lengths)
        & (lengths[:, None] >= min_similarity * lengths - 1e-9)
    )
    assert (
        (classes[longer] - classes[shorter]) % LENGTH_CLASSES <= MAX_LENGTH_CLASS_GAP
    ).all()


@settings(deadline=None)
@given(st.lists(st.text("aB7É \t\n-\xa0", max_size=12), max_size=8))
def test_normalise_lines_joins_words_with_single_spaces(lines):
    expected = [
        " ".join(re.findall("[ab0é\xa0]+", line.lower().replace("7", "0")))
        for line in lines
    ]
    assert normalise_lines(pa.array(["before ", *lines]).slice(1)) == expected


@pytest.mark.parametrize("min_similarity", [0.8, 0.65])
def test_removes_lines_just_above_similarity_threshold(spark, chance, min_similarity):
    def random_ideograph() -> str:
        return chr(chance.randrange(0x4E00, 0x5A00))

    def make_borderline_pair(
        size: int, sample_token: Callable[[], str], separator: str
    ) -> str:
        tokens = [sample_token() for _ in range(size)]
        line = near_duplicate = separator.join(tokens)
        for position in chance.sample(range(size), size):
            tokens[position] = sample_token()
            candidate = separator.join(tokens)
            if (
                1 - edit_distance(line, candidate) / max(len(line), len(candidate))
                < min_similarity
            ):
                break
            near_duplicate = candidate
        return (
            f"{line}\n{near_duplicate}"
            if near_duplicate != line
            else make_borderline_pair(size, sample_token, separator)
        )

    cases = [
        (size, lambda: random_text(chance, 1), " ") for size in (4, 10, 20, 100, 200)
    ]
    cases += [(size, random_ideograph, "") for size in (8, 30)]
    docs = documents(
        spark,
        enumerate(make_borderline_pair(*case) for case in cases for _ in range(50)),
    )
    removed = collect_sorted_rows(
        dedup_lines(docs, min_similarity)
        .filter("removed_lines = array(1)")
        .select("document.doc_id")
    )
    assert (
        np.bincount([doc_id // 50 for (doc_id,) in removed], minlength=len(cases)).min()
        >= 45
    )


def test_handles_edge_case_rows(spark, chance):
    long_line = random_text(chance, 40_000)
    rows = [
        (None, "Page 1 of 20\n\n---"),
        (1, "PAGE 7, of 31!\n\n---\nÉcole\nécole"),
        (2, None),
        (3, ""),
        (4, "twice\ntwice"),
        (4, "twice\ntwice"),
        (5, long_line),
        (6, f"{apply_random_edits(chance, long_line, 30)}\nown line\n"),
        (7, "twice"),
    ]
    docs = documents(spark, rows)
    result = dedup_lines(docs)
    assert result.select("document.*").columns == docs.columns
    assert collect_sorted_rows(
        result.select("document.doc_id", "document.text", "n_lines", "removed_lines")
    ) == [
        (None, "Page 1 of 20\n\n---", 3, []),
        (1, "\n---\nÉcole", 5, [0, 4]),
        (2, None, 0, []),
        (3, "", 0, []),
        (4, "twice", 2, [1]),
        (4, "twice", 2, [1]),
        (5, long_line, 1, []),
        (6, "own line\n", 3, [0]),
        (7, "", 1, [0]),
    ]


def test_empty_input_returns_no_rows_and_zero_min_similarity_raises(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
    with pytest.raises(InvalidRequest):
        dedup_lines(documents(spark, []), min_similarity=0)


def test_fingerprints_within_pigeonhole_radius_share_a_block():
    rng = np.random.default_rng(1)
    bit_flips = rng.permuted(np.tile(np.arange(SIMHASH_BITS) < 23, (500, 1)), axis=1)
    assert simhashes_match(
        np.packbits(bit_flips, axis=1).view(np.uint64),
        np.zeros((500, SIMHASH_BITS // 64), np.uint64),
    ).all()


@pytest.mark.parametrize(("size", "least_share"), [(20, 0.65), (40, 0.9), (100, 0.99)])
def test_most_lines_with_one_word_changed_become_candidates(chance, size, least_share):
    lines = [random_words(chance, size + 1) for _ in range(400)]
    left = compute_fingerprints(pa.array([" ".join(line[:-1]) for line in lines]))
    right = compute_fingerprints(pa.array([" ".join(line[1:]) for line in lines]))
    assert simhashes_match(left.simhashes, right.simhashes).mean() >= least_share
    assert not simhashes_match(left.simhashes[1:], left.simhashes[:-1]).any()


@pytest.mark.parametrize("size", [10, 20, 60])
@pytest.mark.parametrize(("dropped", "added"), [(1, 1), (0, 1), (1, 0)])
def test_single_edit_at_any_position_leaves_a_simhash_lane_unchanged(
    chance, size, dropped, added
):
    lines = [random_words(chance, size) for _ in range(400)]
    positions = [i % size for i in range(len(lines))]
    edited = [
        line[:pos] + random_words(chance, added) + line[pos + dropped :]
        for line, pos in zip(lines, positions, strict=True)
    ]
    left, right = (
        compute_fingerprints(pa.array(map(" ".join, side))).simhashes
        for side in (lines, edited)
    )
    assert (left == right).any(axis=1).mean() >= 0.99
    assert simhashes_match(left, right).mean() >= 0.99


def test_short_lines_sharing_one_word_are_not_candidates(chance):
    lines = pa.array(
        f"chapter {word}"
        for word in sorted(set(random_words(chance, 300)))
        if len(word) > 6
    )
    lanes = compute_fingerprints(lines).simhashes
    assert len(lanes) > 20
    assert not (lanes[1:] == lanes[:-1]).any()

"""Tests for license scanning, using synthetic documents."""

import re
from itertools import pairwise

import pytest

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgerloom.llm.licenses import LicenseScan
from tests.llm.corpus import documents, apply_random_edits, random_text
from tests.support import collect_sorted_rows


def tokenize_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_matches(text: str, threshold: float) -> set[tuple]:
    words, matches = tokenize_words(text), set()
    stride = max(len(tokenize_words(template.text)) for template in TEMPLATES)
    for template_index, template in enumerate(TEMPLATES):
        template_bigrams = set(pairwise(tokenize_words(template.text)))
        for start in range(0, len(words), stride):
            block = enumerate(pairwise(words[start : start + 2 * stride + 1]), start)
            shared = {
                position: bigram
                for position, bigram in block
                if bigram in template_bigrams
            }
            if (
                containment := len(set(shared.values())) / len(template_bigrams)
            ) >= threshold:
                matches.add((min(shared), max(shared) + 1, template_index, containment))
    return matches


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefilters_do_not_drop_matching_blocks(spark, chance, threshold):
    notices = [
        apply_random_edits(chance, template.text, n_edits)
        for template in TEMPLATES
        for n_edits in range(5)
    ]
    texts = [
        f"{random_text(chance, chance.randint(0, 150))} {notice}\n{random_text(chance, 20)}"
        for notice in notices
    ]
    scanned = LicenseScan(threshold=threshold).scan(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        scanned.selectExpr("doc_id", "inline(matches)").drop("label", "family")
    )
    assert set(actual) == {
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force_matches(text, threshold)
    }


def test_assigns_labels_and_handles_edge_case_rows(spark, chance):
    rows = [
        (None, "Licensed under CC BY-NC 4.0, cc_by_nc."),
        (1, None),
        (2, ""),
        (
            3,
            "It is licensed under the GNU General\nPublic License, version 3. Under the",
        ),
        (4, "MIT license. All rights reserved"),
        (4, "MIT license. All rights reserved"),
        (5, f"{random_text(chance, 200_000)} under THE mit License"),
        (6, "The license to fish is reserved for all who live under the bridge."),
    ]
    scanned = LicenseScan().scan(documents(spark, rows))
    assert collect_sorted_rows(
        scanned.selectExpr("doc_id", "n_words", "phrases.word", "labels")
    ) == [
        (None, 10, [2, 7], ["cc-by-nc"]),
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 13, [], ["gpl-3"]),
        (4, 5, [], ["all-rights-reserved"]),
        (4, 5, [], ["all-rights-reserved"]),
        (5, 200_004, [200_000], ["mit"]),
        (6, 13, [], []),
    ]


def test_empty_input_returns_no_rows_and_short_template_raises(spark):
    assert (
        LicenseScan([LicenseTemplate("own", "own", "for staff only")], {})
        .scan(documents(spark, []))
        .count()
        == 0
    )
    with pytest.raises(InvalidRequest):
        LicenseScan([LicenseTemplate("short", "short", "word")])

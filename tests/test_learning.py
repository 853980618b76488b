"""Tests that evaluate the trained models on held-out data against simple baselines."""

import json
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.learning import classifier, problems, queries
from ledgerloom.operators.frames import derive, from_rows
from tests.support import parse_utc, collect_sorted_rows

APPLICATION_SCHEMA = (
    "kyc_level string, document_type string, country string, risk_score int"
)


def area_under_curve(scores, labels):
    positives, negatives = (
        np.array(
            [
                score
                for score, label in zip(scores, labels, strict=True)
                if label is target_label
            ]
        )
        for target_label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def score_by_train_rate(scored_rows, category_by_key):
    """Score each key by its category's positive rate in the training split."""
    labels_by_category = defaultdict(list)
    for key, split, label, _ in scored_rows:
        if split == "train":
            labels_by_category[category_by_key[key]].append(label)
    train_labels = [label for group in labels_by_category.values() for label in group]
    rates = {
        category: statistics.mean(labels_by_category.get(category, train_labels))
        for category in set(category_by_key.values())
    }
    return {key: rates[category] for key, category in category_by_key.items()}


def assert_auc_meets_baseline(scored_rows, baseline, model_folder):
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    keys, _, labels, scores = zip(
        *(row for row in scored_rows if row[1] == "test"), strict=True
    )
    min_class_count = min(
        Counter(row[1:3] for row in scored_rows if row[1] != "queue").values()
    )
    assert min_class_count >= 20
    model_auc = area_under_curve(scores, labels)
    assert model_auc >= area_under_curve(
        [baseline[key] for key in keys], labels
    ) - 0.7 / math.sqrt(min_class_count)
    assert json.loads((model_folder / "metrics.json").read_text())[
        "test_auc"
    ] == pytest.approx(model_auc)


def test_held_out_labels_do_not_affect_scores_with_single_class_training_data(
    spark, tmp_path
):
    rows = [
        ("basic", "passport", "XA", risk, "test" if risk % 2 else "train")
        for risk in range(40)
    ]
    examples_df = from_rows(spark, rows, f"{APPLICATION_SCHEMA}, split string")
    first_run, second_run = (
        classifier.train(
            problems.KYC_REJECTION,
            derive(examples_df, rejected=label_expr),
            str(tmp_path / name),
        )
        for name, label_expr in (("first", "false"), ("second", "split = 'test'"))
    )
    assert collect_sorted_rows(
        first_run.scored, "risk_score", "score"
    ) == collect_sorted_rows(second_run.scored, "risk_score", "score")
    assert first_run.test_auc is None


@pytest.mark.thorough
@pytest.mark.parametrize(
    "query", [queries.kyc_rejection_model, queries.customer_behaviour_segments]
)
def test_empty_input_returns_no_rows(spark, empty_bank, query):
    assert query(spark, empty_bank).isEmpty()

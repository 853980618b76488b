"""Tests for the quality classifier, using synthetic prose and deliberately corrupted text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import recipe
from ledgerloom.llm.positive_unlabelled import estimate_prior, minimise_risk
from ledgerloom.llm.quality import fit_quality_model
from ledgerloom.operators.frames import derive, from_rows
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " @@ "),
    lambda text: f"{text.split()[0]} " * 80,
)


def is_good(doc_id: int) -> bool:
    return doc_id % 4 > 0


def make_corpus(rng: random.Random) -> list[tuple]:
    texts = [random_text(rng, rng.randint(40, 120)) for _ in range(800)]
    return [
        (doc_id, text if is_good(doc_id) else rng.choice(CORRUPTIONS)(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_prior_and_identifies_negatives_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    unlabelled = rng.normal(size=(6000, 5)) + 2 * is_positive[:, None]
    positives = rng.normal(size=(3000, 5)) + 2
    estimated_prior = estimate_prior(positives, unlabelled[:3000])
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    weights, bias = minimise_risk(positives, unlabelled[:3000], estimated_prior)
    assert (
        (unlabelled[3000:] @ weights + bias > 0) == is_positive[3000:]
    ).mean() > 0.95


def test_classifies_unseen_documents_and_scores_edge_case_rows(spark, chance):
    edge_cases = [
        (None, random_text(chance, 60)),
        (1001, None),
        (1002, ""),
        (1003, random_text(chance, 200_000)),
    ]
    trusted_ids = [
        (None,),
        (1,),
        (1001,),
        (5000,),
        *((doc_id,) for doc_id in range(400) if is_good(doc_id)),
    ]
    model = fit_quality_model(
        documents(spark, make_corpus(chance) + edge_cases + edge_cases),
        from_rows(spark, trusted_ids, "doc_id long"),
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)

    unseen = documents(spark, make_corpus(chance))
    filtered = model.keep(unseen, 0.3)
    assert filtered.columns == unseen.columns
    assert (
        len(
            {doc_id for (doc_id,) in collect_sorted_rows(filtered, "doc_id")}
            ^ set(filter(is_good, range(800)))
        )
        <= 8
    )
    scores = dict(
        collect_sorted_rows(
            documents(spark, edge_cases).select("doc_id", model.score(col("text")))
        )
    )
    assert scores[1001] == scores[1002] == 0
    assert 0.3 < min(scores[None], scores[1003]) <= 1


def test_held_out_and_negative_labels_do_not_affect_training(spark, chance):
    docs = documents(spark, make_corpus(chance)[:200])
    labels = from_rows(
        spark,
        [(doc_id, int(is_good(doc_id))) for doc_id in range(200)],
        "doc_id long, quality int",
    )
    modified_labels = derive(
        labels, quality=f"IF({recipe.IS_HELD_OUT}, 1 - quality, nullif(quality, 0))"
    )
    assert recipe.quality_model(docs, labels) == recipe.quality_model(
        docs.repartition(2), modified_labels
    )


def test_fit_uses_bounded_sample(spark, chance, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        "ledgerloom.llm.quality.estimate_prior",
        lambda *samples, histogram: sample_sizes.extend(map(len, samples)) or 0.7,
    )
    docs = documents(spark, make_corpus(chance))
    fit_quality_model(docs, docs.filter("doc_id % 4 > 0"), sample_rows=50)
    assert len(sample_sizes) == 2 and 25 < min(sample_sizes) <= max(sample_sizes) <= 50


def test_prior_accounts_for_unsampled_documents(spark, chance):
    # Both corpora produce the same samples, since only untrusted, unsampled texts are corrupted.
    docs = documents(spark, make_corpus(chance))
    unsampled_conditions = [
        f"pmod(xxhash64(doc_id, {text_expr}), {2**52}) >= {2**51}"
        for text_expr in ("text", "upper(text)")
    ]
    should_corrupt = " AND ".join(["doc_id % 4 > 1", *unsampled_conditions])
    corrupted_docs = derive(
        docs.select("doc_id", "text"), text=f"IF({should_corrupt}, upper(text), text)"
    )
    prior_before, prior_after = (
        fit_quality_model(df, docs.filter("doc_id % 4 = 1"), sample_rows=400).prior
        for df in (docs, corrupted_docs)
    )
    assert prior_before - prior_after == pytest.approx(
        docs.filter(should_corrupt).count() / docs.count(), abs=0.04
    )
    assert prior_after < prior_before


def test_rejects_no_documents_when_trusted_set_is_empty(spark):
    empty_trusted_ids = from_rows(spark, [], "doc_id long")
    docs = documents(spark, [(1, "some text")])
    assert collect_sorted_rows(
        docs.select(fit_quality_model(docs, empty_trusted_ids).score(col("text")))
    ) == [(0.5,)]
    assert (
        fit_quality_model(docs.limit(0), empty_trusted_ids)
        .keep(docs.limit(0), 0.3)
        .count()
        == 0
    )

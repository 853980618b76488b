"""A quality classifier trained only on trusted documents and unlabelled text."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, when

from ledgerloom.errors import InvalidRequest
from ledgerloom.llm.arrays import from_binary, matrix_to_binary, slice_batches
from ledgerloom.llm.positive_unlabelled import (
    Ranker,
    estimate_prior,
    minimise_risk,
    sigmoid,
)
from ledgerloom.llm.text_features import text_features
from ledgerloom.operators.frames import project, summarise
from ledgerloom.session import configure_session

_NUM_FEATURES = text_features(pa.array([""])).shape[1]
_SAMPLE_BUCKETS = 2**52
_TEXT_HASH = "xxhash64(doc_id, text)"


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `text_features`. `prior` is the fraction of high-quality documents assumed in training."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Score each text from 0 to 1, higher for texts resembling the trusted ones. Null and empty texts score 0."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features_batched(texts) @ np.array(self.weights)
                    + self.bias
                )
            )

        return when(text != "", score_texts(text)).otherwise(0.0)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose `text` scores at least `threshold`, preserving all columns."""
        configure_session(docs.sparkSession)
        return docs.filter(self.score(col("text")) >= threshold)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = 10_000,
) -> QualityModel:
    """Train a classifier using documents whose `doc_id` is in `trusted` as positives and the corpus as unlabelled data.

    The model is fitted on at most `sample_rows` trusted and `sample_rows` unlabelled documents, sampled by hash so that
    reruns are deterministic. Unless `prior` is given, the fraction of high-quality documents is estimated from the
    scores of all texts. Null, duplicate and unmatched trusted ids are ignored. If there is no trusted text, every
    non-empty text scores 0.5.
    """
    if prior is not None and not 0 < prior <= 1:
        raise InvalidRequest("the prior must be above 0 and at most 1")
    configure_session(docs.sparkSession)
    trusted_ids = _sample(
        trusted.select("doc_id").dropna().distinct(), "xxhash64(doc_id)", sample_rows
    )
    sampled_ids = broadcast(trusted_ids.orderBy("lot").limit(sample_rows))
    texts = docs.select("doc_id", "text")
    _, positives = _collect_features(texts.join(sampled_ids, "doc_id"), sample_rows)
    sample_buckets, unlabelled = _collect_features(
        _sample(texts, _TEXT_HASH, sample_rows), sample_rows
    )
    if not len(positives) or not len(unlabelled):
        return QualityModel((0.0,) * _NUM_FEATURES, 0.0, prior or 0.5)
    prior = prior or estimate_prior(
        positives,
        unlabelled,
        histogram=partial(_score_histogram, texts, sample_buckets),
    )
    weights, bias = minimise_risk(positives, unlabelled, prior)
    return QualityModel(tuple(weights.tolist()), bias, prior)


def _sample(df: DataFrame, hash_expr: str, size: int) -> DataFrame:
    """Sample approximately `size` rows by hash, adding each row's hash bucket as `lot`."""
    return _with_sample_bucket(df, hash_expr).filter(
        f"lot < {_SAMPLE_BUCKETS * size // max(df.count(), size)}"
    )


def _with_sample_bucket(df: DataFrame, hash_expr: str) -> DataFrame:
    return project(df, "*", lot=f"pmod({hash_expr}, {_SAMPLE_BUCKETS})")


def _score_histogram(
    docs: DataFrame, sample_lots: np.ndarray, rankers: list[Ranker], cuts: np.ndarray
) -> np.ndarray:
    """Count texts per score bin, using `cuts` as bin edges. Texts in the training sample are scored out of fold."""

    @arrow_udf("long")
    def assign_score_bins(texts: pa.Array, bucket_array: pa.Array) -> pa.Array:
        features = _extract_features_batched(texts)
        buckets = bucket_array.to_numpy()
        fold = (
            np.where(
                buckets <= sample_lots[-1],
                np.searchsorted(sample_lots, buckets),
                buckets,
            )
            % 2
        )
        scores = np.choose(
            fold, [features @ weights + bias for weights, bias in rankers]
        )
        return pa.array(np.searchsorted(cuts, scores, side="right"))

    binned = _with_sample_bucket(docs.filter("text <> ''"), _TEXT_HASH).select(
        assign_score_bins("text", "lot").alias("reached")
    )
    counts = summarise(binned, ["reached"], texts="count(*)").toArrow()
    return np.bincount(
        counts["reached"].to_numpy(), counts["texts"].to_numpy(), len(cuts) + 1
    )


def _collect_features(sample: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect the hash buckets and features of up to `most` non-empty texts, in ascending bucket order."""

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_binary(_extract_features_batched(texts))

    features_df = sample.filter("text <> ''").select(
        "lot", extract_features("text").alias("features")
    )
    table = features_df.orderBy("lot", "features").limit(most).toArrow()
    return table["lot"].to_numpy(), from_binary(table["features"], "f4")[0].reshape(
        -1, _NUM_FEATURES
    )


def _extract_features_batched(texts: pa.Array) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"text": texts})], "text")
    return np.concatenate(
        [
            np.empty((0, _NUM_FEATURES), np.float32),
            *(text_features(batch["text"]) for batch in batches),
        ]
    )

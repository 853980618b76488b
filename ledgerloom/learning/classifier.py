"""Logistic regression that maps raw columns to a probability, saved as a single Spark ML pipeline."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.session import checkpoint
from ledgerloom.sources.files import Folder

logger = logging.getLogger(__name__)

# Feature hashing needs no vocabulary, so dirty or unseen values can't enlarge or break the model.
_NUM_HASH_FEATURES = 2**14

# Precision of a Gaussian prior on the weights (L2). It shrinks the weights of rare values and weakens with more rows.
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class ClassificationTask:
    """A boolean label and the SQL expressions for its features. Numeric features must not be null."""

    outcome: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TrainingResult:
    scored: DataFrame
    # None unless the test set contains both classes.
    test_auc: float | None


def train(
    task: ClassificationTask, examples: DataFrame, model_folder: str
) -> TrainingResult:
    """Fit on the rows whose `split` is 'train', score all rows, and evaluate on the 'test' split.

    The model and its metrics are written to `model_folder`, which must not already contain a model.
    """
    examples = checkpoint(examples)
    split_counts = summarise(
        examples,
        train_rows="count_if(split = 'train')",
        test_positives=f"count_if(split = 'test' AND {task.outcome})",
        test_negatives=f"count_if(split = 'test' AND NOT {task.outcome})",
    ).first()
    model = _fit_pipeline(
        task, examples.filter("split = 'train'"), split_counts.train_rows
    )
    scored = _score(model, examples)
    test_auc = None
    if split_counts.test_positives and split_counts.test_negatives:
        predictions = project(
            scored.filter("split = 'test'"),
            rawPrediction="score",
            label=f"double({task.outcome})",
        )
        test_auc = BinaryClassificationEvaluator(numBins=0).evaluate(predictions)

    folder = Folder(examples.sparkSession, model_folder)
    model.save(folder.uri_of("model"))
    folder.publish_text(
        "metrics.json", json.dumps({**split_counts.asDict(), "test_auc": test_auc})
    )
    logger.info(
        "model for %s: area under the ROC curve on the test rows is %s",
        task.outcome,
        test_auc,
    )
    return TrainingResult(scored, test_auc)


def score(df: DataFrame, model_folder: str) -> DataFrame:
    """Add a `score` column using a saved model. `df` must contain the model's input columns."""
    return _score(
        PipelineModel.load(Folder(df.sparkSession, model_folder).uri_of("model")), df
    )


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def _fit_pipeline(
    task: ClassificationTask, examples: DataFrame, row_count: int
) -> PipelineModel:
    features = {
        **{
            f"x_{name}": f"coalesce('=' || string({expr}), 'null')"
            for name, expr in task.categories.items()
        },
        **{f"x_{name}": f"double({expr})" for name, expr in task.numbers.items()},
    }
    columns = comma_join(f"{expr} AS {name}" for name, expr in features.items())
    extractor = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )

    # Aggregate identical examples into one weighted row, so the cost per iteration doesn't grow with the table.
    group_keys = [*features, f"double({task.outcome}) AS label"]
    grouped_examples = summarise(
        extractor.transform(examples), group_keys, weight="double(count(*))"
    )
    # A pseudo-count of 0.5 per class keeps the fit well defined however few rows there are.
    smoothing = from_rows(
        examples.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / (row_count + 1),
        standardization=False,
        tol=1e-4,
    )
    weighted_examples = checkpoint(
        union_all([grouped_examples, smoothing], fill_missing=True).hint("rebalance")
    )
    regression_model = regression.fit(hasher.transform(weighted_examples))
    return PipelineModel([extractor, hasher, regression_model])

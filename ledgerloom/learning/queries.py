"""Predefined training and scoring queries. Without a `model_folder`, fitted models are saved to a temporary folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics.customers import add_activity_totals
from ledgerloom.learning import problems
from ledgerloom.learning.classifier import ClassificationTask, train
from ledgerloom.learning.segments import segment_customers
from ledgerloom.models.graph import open_models
from ledgerloom.session import create_scratch_folder
from ledgerloom.sources.store import TableStore


def _train_and_score(
    task: ClassificationTask,
    examples: DataFrame,
    key_col: str,
    model_folder: str | None,
) -> DataFrame:
    result = train(
        task,
        examples,
        model_folder or create_scratch_folder(examples.sparkSession, "model"),
    )
    return result.scored.selectExpr(key_col, "split", task.outcome, "score")


def activation_propensity_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each new customer's probability of completing a transaction in their first week, using signup features."""
    models = open_models(spark, data_dir)
    examples = problems.build_activation_examples(
        models.stg_customers, models.stg_transactions
    )
    return _train_and_score(problems.ACTIVATION, examples, "customer_id", model_folder)


def transaction_failure_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score the failure or decline risk of each transaction with a final status, using features known at initiation."""
    models = open_models(spark, data_dir)
    examples = problems.build_failure_examples(
        models.stg_transactions, models.stg_merchants, models.stg_customers
    )
    return _train_and_score(
        problems.TRANSACTION_FAILURE, examples, "transaction_id", model_folder
    )


def kyc_rejection_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict each KYC application's rejection probability, so that pending applications can be prioritised."""
    examples = problems.build_rejection_examples(
        open_models(spark, data_dir).stg_kyc_applications
    )
    return _train_and_score(
        problems.KYC_REJECTION, examples, "kyc_application_id", model_folder
    )


def customer_behaviour_segments(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Assign each customer to one of five segments based on transaction activity and product usage."""
    models = open_models(spark, data_dir)
    activity = add_activity_totals(
        models.known_customers(), models.stg_transactions, models.candidate_events()
    )
    return segment_customers(
        activity,
        TableStore(spark, model_folder or create_scratch_folder(spark, "model")),
    )

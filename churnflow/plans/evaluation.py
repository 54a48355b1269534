"""Evaluation of stored churn predictions (one row per model and user)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators import metrics as M
from churnflow.plans.inputs import predictions, stored_result

BY = ["model"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled predictions, each model and user once, stored for the passes
    that read them more than once."""
    return stored_result(M.distinct_scored(predictions(spark, data_dir), BY), "scored-users")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of hard predictions per model."""
    return M.classification_metrics(M.distinct_scored(predictions(spark, data_dir), BY), BY)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per model from probabilities and from hard predictions."""
    scored = _scored(spark, data_dir)
    by_prob = M.area_under_roc(scored, BY, "probability")
    by_pred = M.area_under_roc(scored, BY, "prediction").withColumnRenamed("auc", "auc_prediction")
    return by_prob.join(by_pred, on=BY, how="full_outer").select("model", "auc", "auc_prediction")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates per model at every probability threshold."""
    return M.roc_curve(_scored(spark, data_dir), BY, "probability")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision per model at every probability threshold."""
    return M.pr_curve(_scored(spark, data_dir), BY, "probability")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily score summary per model: users, mean probability, predicted and observed churn rates."""
    preds = predictions(spark, data_dir).dropDuplicates(["model", "userid"])
    return M.score_distribution(preds, BY)

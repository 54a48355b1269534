"""End-to-end jobs: training, scoring and their laws."""

import pytest
from churnflow.plans.inputs import feature_pages
from churnflow.plans.modeling import score_users_job, train_churn_job
from churnflow.sources.workspace import new_folder, unique_name


@pytest.fixture(scope="module")
def trained(spark, medium):
    events = f"{medium}/listen_log.parquet"
    model_path = new_folder(spark, "test-churn-model")
    features = unique_name("test_features")
    metrics = train_churn_job(spark, events, features, new_folder(spark, "test-features"),
                              model_path, feature_pages(spark, medium))
    return events, model_path, features, {r["model"]: r for r in metrics.collect()}


def test_training_reports_every_candidate(trained):
    _, _, _, metrics = trained
    assert set(metrics) == {"lr", "rf", "gbt", "rf_tuned"}
    for r in metrics.values():
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["weighted_f1"] <= 1.0


def test_scoring_is_complete_and_repeatable(spark, trained, medium):
    events, model_path, features, _ = trained
    table = unique_name("test_scores")
    location = new_folder(spark, "test-scores")
    first = sorted(score_users_job(spark, events, model_path, table, location, feature_pages(spark, medium)).collect())
    second = sorted(score_users_job(spark, events, model_path, table, location, feature_pages(spark, medium)).collect())
    assert first == second
    assert len(first) == spark.table(features).count()
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in first)

"""Churn model jobs: encoding, training, tuning, explaining, saving and scoring.

Each job builds the feature table from the stored event log, saves it, and
keeps it in memory while models are fitted. Small results (metrics, weights)
are written to the shared workspace and returned as scans of those tables, so
they do not depend on cached data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import ml
from churnflow.operators.metrics import classification_metrics
from churnflow.plans.features import build_feature_table, feature_table
from churnflow.plans.inputs import feature_pages, stored_result
from churnflow.schema import FEATURE_PAGES
from churnflow.sources.table import save_table
from churnflow.sources.workspace import new_folder, unique_name

SEED = ml.DEFAULT_SEED


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a small result to the workspace and return a scan of it."""
    return stored_result(df, name)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ft = _persisted(feature_table(spark, data_dir))
    train, test = ml.split_users(ft, 0.2, SEED)
    return ft, train, test


# --- encoders and split ----------------------------------------------------


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indices of gender and last level, most frequent first."""
    ft = feature_table(spark, data_dir)
    return ml.index_categories(ft, ["gender", "last_level"]).select(
        "userid", "gender_index", "last_level_index"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays for gender and last level."""
    ft = feature_table(spark, data_dir)
    return ml.one_hot(ft, ["gender", "last_level"]).select(
        "userid",
        F.col("_gender_arr").alias("gender_vec"),
        F.col("_last_level_arr").alias("last_level_vec"),
    )


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 80/20 split of users by a hash of the user key."""
    return ml.assign_split(feature_table(spark, data_dir), 0.2, SEED).select("userid", "bucket", "split")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's feature vector: indicator slots, then numeric features."""
    _, encoded = ml.encode_features(feature_table(spark, data_dir))
    return encoded.select("userid", "label", vector_to_array(F.col(ml.FEATURES)).alias("features"))


# --- single models ---------------------------------------------------------


def _train_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    ft, train, test = _inputs(spark, data_dir)
    model = {"lr": ml.train_lr, "rf": ml.train_rf, "gbt": ml.train_gbt}[kind](train)
    out = _saved(ml.score_users(model, test), f"{kind}-test-scores")
    ft.unpersist()
    return out


def train_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression fitted on training users; test users scored."""
    return _train_and_score(spark, data_dir, "lr")


def train_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on training users; test users scored."""
    return _train_and_score(spark, data_dir, "rf")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on training users; test users scored."""
    return _train_and_score(spark, data_dir, "gbt")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of logistic regression, random forest and boosted trees."""
    ft, train, test = _inputs(spark, data_dir)
    out = _saved(ml.compare_models(train, test, SEED), "model-comparison")
    ft.unpersist()
    return out


def tune_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated choice of the logistic-regression penalty."""
    ft, train, test = _inputs(spark, data_dir)
    _, row = ml.tune_lr(train, test, seed=SEED)
    out = _saved(row, "lr-tuning")
    ft.unpersist()
    return out


def tune_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated choice of forest size and depth."""
    ft, train, test = _inputs(spark, data_dir)
    _, row = ml.tune_rf(train, test, seed=SEED)
    out = _saved(row, "rf-tuning")
    ft.unpersist()
    return out


# --- explanation -----------------------------------------------------------


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of each named slot of the logistic-regression model."""
    ft, train, _ = _inputs(spark, data_dir)
    out = _saved(ml.lr_coefficients(ml.train_lr(train), train), "lr-coefficients")
    ft.unpersist()
    return out


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each named slot of the random forest."""
    ft, train, _ = _inputs(spark, data_dir)
    out = _saved(ml.tree_importances(ml.train_rf(train, SEED), train), "rf-importances")
    ft.unpersist()
    return out


def rank_features(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Forest importances ranked from largest to smallest."""
    return ml.rank_features(tree_importances(spark, data_dir), weight="importance", k=k)


# --- persistence and the end-to-end jobs ----------------------------------


def save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted forest with its encoders, reload it and compare scores."""
    ft, train, _ = _inputs(spark, data_dir)
    model = ml.train_rf(train, SEED)
    path = new_folder(spark, "rf-model")
    ml.save_model(model, path)
    ml.save_model(model, path)  # saving again replaces the earlier copy
    reloaded = ml.load_model(path)
    before = ml.score_users(model, ft, keep_label=False).select(
        "userid", F.col("probability").alias("probability_before")
    )
    after = ml.score_users(reloaded, ft, keep_label=False).select(
        "userid", F.col("probability").alias("probability_after")
    )
    both = before.join(after, on="userid", how="full_outer").select(
        "userid",
        "probability_before",
        "probability_after",
        F.coalesce(F.col("probability_before") == F.col("probability_after"), F.lit(False)).alias("same"),
    )
    out = _saved(both, "reload-check")
    ft.unpersist()
    return out


def train_churn_job(
    spark: SparkSession,
    events: str,
    features_table: str,
    features_location: str | None,
    model_path: str,
    pages: list[str] = FEATURE_PAGES,
    seed: int = SEED,
) -> DataFrame:
    """End-to-end training: build and save the feature table, split users, compare
    lr, rf and gbt, tune the forest, and save the tuned forest with its encoders.

    Returns test accuracy and weighted F1 per candidate ('lr', 'rf', 'gbt',
    'rf_tuned'), written next to the model as ``<model_path>-metrics``.
    """
    ft = _persisted(build_feature_table(spark, events, features_table, features_location, pages))
    train, test = ml.split_users(ft, 0.2, seed)
    compared = ml.compare_models(train, test, seed).select("model", "accuracy", "weighted_f1")
    tuned, _ = ml.tune_rf(train, test, seed=seed)
    ml.save_model(tuned, model_path)
    tuned_preds = ml.score_users(tuned, test).withColumn("model", F.lit("rf_tuned"))
    tuned_metrics = classification_metrics(tuned_preds, ["model"]).select("model", "accuracy", "weighted_f1")
    result = save_table(
        compared.unionByName(tuned_metrics), unique_name("training_metrics"), f"{model_path}-metrics"
    )
    ft.unpersist()
    return result


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job over a data folder; model and tables go to the workspace."""
    return train_churn_job(
        spark,
        f"{data_dir.rstrip('/')}/listen_log.parquet",
        unique_name("user_features"),
        new_folder(spark, "user-features"),
        new_folder(spark, "churn-model"),
        feature_pages(spark, data_dir),
    )


def score_users_job(
    spark: SparkSession,
    events: str,
    model_path: str,
    scores_table: str,
    scores_location: str | None = None,
    pages: list[str] = FEATURE_PAGES,
) -> DataFrame:
    """Batch scoring: build current features, apply the saved model, and replace
    the scores table. Values the model never saw are encoded as all zeros."""
    ft = build_feature_table(
        spark, events, unique_name("user_features"), new_folder(spark, "scoring-features"), pages
    )
    model = ml.load_model(model_path)
    return save_table(ml.score_users(model, ft, keep_label=False), scores_table, scores_location)

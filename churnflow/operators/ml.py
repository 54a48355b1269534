"""Churn classifiers with Spark ML: encoding, splitting, training, tuning, explaining.

A scoring model is one ``PipelineModel`` holding the category indexers, the
one-hot encoders, the vector assembler and the classifier, so a saved model
can be applied to a fresh feature table without refitting anything. Encoders
are always fitted on training users only.

Categorical labels are indexed most frequent first (ties by value). NULL and
unseen values get the slot after the last label, which the one-hot encoder
drops, so they are encoded as all zeros: ``L`` labels give ``L`` slots.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.operators.metrics import area_under_roc, classification_metrics

KEY = "userid"
LABEL = "label"
FEATURES = "features"
DEFAULT_SEED = 42


def feature_roles(ft: DataFrame, label: str = LABEL, key: str = KEY) -> tuple[list[str], list[str]]:
    """Categorical (string) and numeric columns in table order, key and label excluded."""
    cats, nums = [], []
    for f in ft.schema.fields:
        if f.name in (label, key):
            continue
        if isinstance(f.dataType, T.StringType):
            cats.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            nums.append(f.name)
    return cats, nums


def _index_col(c: str) -> str:
    return f"{c}_index"


def _vec_col(c: str) -> str:
    return f"{c}_vec"


def indexer(cats: list[str], handle_invalid: str = "keep") -> StringIndexer:
    """Category indexers, most frequent label first; NULL and unseen values after the last."""
    return StringIndexer(
        inputCols=cats,
        outputCols=[_index_col(c) for c in cats],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def encoder(cats: list[str]) -> OneHotEncoder:
    """One-hot encoders that drop the slot for NULL and unseen values."""
    return OneHotEncoder(
        inputCols=[_index_col(c) for c in cats],
        outputCols=[_vec_col(c) for c in cats],
        dropLast=True,
    )


def encoder_stages(cats: list[str], nums: list[str], handle_invalid: str = "keep") -> list:
    """Indexers, one-hot encoders and the assembler: indicator slots first, then numerics.
    Rows with a NULL numeric feature are skipped by the assembler."""
    assembler = VectorAssembler(
        inputCols=[_vec_col(c) for c in cats] + nums, outputCol=FEATURES, handleInvalid="skip"
    )
    return [indexer(cats, handle_invalid), encoder(cats), assembler]


def index_categories(ft: DataFrame, cats: list[str] | None = None) -> DataFrame:
    """Fit the indexers on ``ft`` and add ``<col>_index`` columns."""
    cats = cats or feature_roles(ft)[0]
    return indexer(cats).fit(ft).transform(ft)


def one_hot(ft: DataFrame, cats: list[str] | None = None) -> DataFrame:
    """Fit indexers and encoders on ``ft`` and add ``<col>_vec`` indicator arrays."""
    cats = cats or feature_roles(ft)[0]
    model = Pipeline(stages=[indexer(cats), encoder(cats)]).fit(ft)
    out = model.transform(ft)
    return out.select(
        "*", *[vector_to_array(F.col(_vec_col(c))).alias(f"_{c}_arr") for c in cats]
    )


def encode_features(ft: DataFrame, label: str = LABEL) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoders on ``ft`` and assemble each user's feature vector."""
    cats, nums = feature_roles(ft, label)
    model = Pipeline(stages=encoder_stages(cats, nums)).fit(ft)
    return model, model.transform(ft)


def split_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def assign_split(ft: DataFrame, test: float = 0.2, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'test') from a hash of the key,
    independent of partitioning and row order."""
    cut = int(round(100 * (1 - test)))
    b = split_bucket(F.col(key), seed)
    return ft.withColumn("bucket", b).withColumn(
        "split", F.when(F.col("bucket") >= cut, F.lit("test")).otherwise(F.lit("train"))
    )


def split_users(ft: DataFrame, test: float = 0.2, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test users of :func:`assign_split`."""
    s = assign_split(ft, test, seed)
    train = s.where(F.col("split") == "train").drop("bucket", "split")
    test_df = s.where(F.col("split") == "test").drop("bucket", "split")
    return train, test_df


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Logistic regression without penalty."""
    return LogisticRegression(
        featuresCol=FEATURES, labelCol=LABEL, maxIter=max_iter, regParam=0.0, elasticNetParam=0.0
    )


def random_forest(seed: int = DEFAULT_SEED, num_trees: int = 20, max_depth: int = 5) -> RandomForestClassifier:
    """Seeded random forest. Each user's place in every tree is remembered from level to
    level, so that deep trees are not walked from the root again; the model is the same."""
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, seed=seed, cacheNodeIds=True
    )


def boosted_trees(seed: int = DEFAULT_SEED, rounds: int = 20, max_depth: int = 5, step: float = 0.1) -> GBTClassifier:
    """Seeded gradient-boosted trees."""
    return GBTClassifier(
        featuresCol=FEATURES, labelCol=LABEL, maxIter=rounds, maxDepth=max_depth, stepSize=step, seed=seed
    )


def fill_missing(train: DataFrame, nums: list[str]) -> SQLTransformer:
    """Replaces a missing numeric feature by its mean over the training users,
    so that every user gets a score. The values are saved with the model."""
    means = train.agg(*[F.avg(c).alias(c) for c in nums]).first()
    filled = ", ".join(f"coalesce(`{c}`, {means[c] or 0.0!r}D) AS `{c}`" for c in nums)
    names = ", ".join(f"`{c}`" for c in nums)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({names}), {filled} FROM __THIS__")


def churn_pipeline(train: DataFrame, classifier) -> Pipeline:
    """Encoders and classifier as one pipeline, with column roles taken from ``train``."""
    cats, nums = feature_roles(train)
    return Pipeline(stages=[fill_missing(train, nums), *encoder_stages(cats, nums), classifier])


def in_fixed_layout(train: DataFrame) -> DataFrame:
    """The training users in partitions that depend on the data alone. Trees draw
    their samples by partition, so the same users then give the same model."""
    others = [c for c in train.columns if c != KEY]
    return train.repartition(4 + train.count() // 250_000, KEY).sortWithinPartitions(KEY, *others)


def fit(train: DataFrame, classifier) -> PipelineModel:
    """Fit encoders and classifier on the training users as one model."""
    return churn_pipeline(train, classifier).fit(in_fixed_layout(train))


def train_lr(train: DataFrame) -> PipelineModel:
    """Logistic regression with its encoders, fitted on training users."""
    return fit(train, logistic_regression())


def train_rf(train: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Random forest with its encoders, fitted on training users."""
    return fit(train, random_forest(seed))


def train_gbt(train: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Boosted trees with their encoders, fitted on training users."""
    return fit(train, boosted_trees(seed))


def score_users(model: PipelineModel, ft: DataFrame, keep_label: bool = True) -> DataFrame:
    """Churn probability and prediction (probability > 0.5) per user."""
    scored = model.transform(ft)
    prob = vector_to_array(F.col("probability"))[1]
    cols = [KEY] + ([LABEL] if keep_label and LABEL in ft.columns else [])
    return scored.select(
        *cols,
        prob.alias("probability"),
        F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def slot_names(model: PipelineModel, ft: DataFrame) -> list[str]:
    """Names of the feature vector's slots from the vector's own metadata:
    ``column_value`` for indicator slots, the column name for numeric slots."""
    encoded = model.transform(ft.limit(0))
    attrs = encoded.schema[FEATURES].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    cats, _ = feature_roles(ft)
    renames = {f"{_vec_col(c)}_": f"{c}_" for c in cats}
    names = []
    for _, name in slots:
        for old, new in renames.items():
            if name.startswith(old):
                name = new + name[len(old):]
                break
        names.append(name)
    return names


def _weights_frame(ft: DataFrame, names: list[str], values: list[float], column: str) -> DataFrame:
    rows = [(i, n, float(v)) for i, (n, v) in enumerate(zip(names, values))]
    schema = f"slot INT, feature STRING, {column} DOUBLE"
    return ft.sparkSession.createDataFrame(rows, schema)


def lr_coefficients(model: PipelineModel, ft: DataFrame) -> DataFrame:
    """Coefficient of each named slot of a fitted logistic-regression model."""
    return _weights_frame(ft, slot_names(model, ft), model.stages[-1].coefficients.toArray(), "weight")


def tree_importances(model: PipelineModel, ft: DataFrame) -> DataFrame:
    """Importance of each named slot of a fitted tree ensemble (sums to 1)."""
    return _weights_frame(ft, slot_names(model, ft), model.stages[-1].featureImportances.toArray(), "importance")


def rank_features(weights: DataFrame, weight: str = "weight", k: int | None = None) -> DataFrame:
    """Rank features by weight, largest first, ties by name; keep the top ``k``."""
    order = [F.col(weight).desc(), F.col("feature").asc()]
    # One row per vector slot, so a single ordered window is small.
    ranked = weights.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature",
        F.col(weight).cast("double").alias("weight"),
    )
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def test_metrics(preds: DataFrame, model_name: str | None = None) -> DataFrame:
    """classification metrics and AUC of one model's test predictions."""
    p = preds.withColumn("model", F.lit(model_name or "model"))
    m = classification_metrics(p, ["model"])
    auc = area_under_roc(p, ["model"])
    return m.join(auc, on="model", how="left")


def compare_models(train: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit logistic regression, random forest and boosted trees on the same users
    and report test metrics for each. The models are fitted side by side, since one fit
    has too few tasks to keep a cluster busy."""
    jobs = {"lr": lambda: train_lr(train), "rf": lambda: train_rf(train, seed), "gbt": lambda: train_gbt(train, seed)}
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = {name: pool.submit(inheritable_thread_target(train.sparkSession)(job)) for name, job in jobs.items()}
    fits = {name: fit.result() for name, fit in started.items()}
    preds = None
    for name, model in fits.items():
        p = score_users(model, test).withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    m = classification_metrics(preds, ["model"]).join(area_under_roc(preds, ["model"]), on="model", how="left")
    return m.select("model", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "churn_f1", "auc")


def _cross_validate(train: DataFrame, classifier, grid, seed: int, parallelism: int):
    evaluator = MulticlassClassificationEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="f1")
    cv = CrossValidator(
        estimator=churn_pipeline(train, classifier),
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=3,
        seed=seed,
        parallelism=parallelism,
    )
    return cv.fit(in_fixed_layout(train))  # folds are drawn by partition too


def tune_lr(
    train: DataFrame,
    test: DataFrame,
    reg=(0.0, 0.1, 0.01),
    elastic_net=(0.0, 1.0),
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> tuple[PipelineModel, DataFrame]:
    """3-fold cross-validated search of the penalty on weighted F1; the best
    setting refitted on all training users, with its test metrics."""
    lr = logistic_regression()
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg)).addGrid(lr.elasticNetParam, list(elastic_net)).build()
    cv = _cross_validate(train, lr, grid, seed, parallelism)
    best = cv.bestModel
    i = max(range(len(cv.avgMetrics)), key=lambda j: cv.avgMetrics[j])
    m = test_metrics(score_users(best, test))
    row = m.select(
        F.lit(float(grid[i][lr.regParam])).alias("reg_param"),
        F.lit(float(grid[i][lr.elasticNetParam])).alias("elastic_net"),
        F.lit(float(cv.avgMetrics[i])).alias("cv_f1"),
        F.col("weighted_f1").alias("test_weighted_f1"),
        F.col("accuracy").alias("test_accuracy"),
    )
    return best, row


def tune_rf(
    train: DataFrame,
    test: DataFrame,
    num_trees=(20, 75),
    max_depth=(10, 20),
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> tuple[PipelineModel, DataFrame]:
    """3-fold cross-validated search of forest size and depth on weighted F1."""
    rf = random_forest(seed)
    grid = ParamGridBuilder().addGrid(rf.numTrees, list(num_trees)).addGrid(rf.maxDepth, list(max_depth)).build()
    cv = _cross_validate(train, rf, grid, seed, parallelism)
    best = cv.bestModel
    i = max(range(len(cv.avgMetrics)), key=lambda j: cv.avgMetrics[j])
    m = test_metrics(score_users(best, test))
    row = m.select(
        F.lit(int(grid[i][rf.numTrees])).alias("num_trees"),
        F.lit(int(grid[i][rf.maxDepth])).alias("max_depth"),
        F.lit(float(cv.avgMetrics[i])).alias("cv_f1"),
        F.col("weighted_f1").alias("test_weighted_f1"),
        F.col("accuracy").alias("test_accuracy"),
    )
    return best, row


def save_model(model: PipelineModel, path: str) -> None:
    """Save encoders and classifier together, replacing an earlier copy."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """A model saved by :func:`save_model`."""
    return PipelineModel.load(path)

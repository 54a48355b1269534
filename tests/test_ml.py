"""Churn models: encoders, split, training laws, explanations and persistence."""

import threading

import pytest
from pyspark.sql import functions as F

from churnflow.operators import ml
from churnflow.plans.features import feature_table
from churnflow.sources.workspace import new_folder


@pytest.fixture(scope="module")
def ft(spark, data_root):
    table = feature_table(spark, f"{data_root}/sf0.1").cache()
    yield table
    table.unpersist()


@pytest.fixture(scope="module")
def split(ft):
    return ml.split_users(ft, 0.2, 42)


def test_split_is_disjoint_complete_and_stable(ft):
    s = ml.assign_split(ft)
    again = ml.assign_split(ft.repartition(7))
    assert sorted(s.select("userid", "split").collect()) == sorted(again.select("userid", "split").collect())
    train, test = ml.split_users(ft)
    assert train.count() + test.count() == ft.count()
    assert train.join(test, "userid").count() == 0


def test_indexer_orders_by_frequency_and_maps_null_after_last(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("c", "y"), ("d", None), ("e", "y"), ("f", "z")],
        "userid string, gender string",
    )
    got = {r["userid"]: r["gender_index"] for r in ml.index_categories(df, ["gender"]).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": 1.0, "e": 1.0, "f": 2.0, "d": 3.0}


def test_seeded_forest_is_reproducible(split):
    train, test = split
    a = sorted(ml.score_users(ml.train_rf(train), test).collect())
    b = sorted(ml.score_users(ml.train_rf(train), test).collect())
    assert a == b


def test_forest_remembers_places_and_stays_the_same(split):
    train, test = split
    forest = ml.random_forest(num_trees=5, max_depth=12)
    assert forest.getCacheNodeIds()
    walked = forest.copy({forest.cacheNodeIds: False})
    got, want = (ml.score_users(ml.fit(train, f), test) for f in (forest, walked))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_importances_are_named_from_vector_metadata(split):
    train, _ = split
    imp = ml.tree_importances(ml.train_rf(train), train).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    names = [r["feature"] for r in imp]
    assert names[:2] == ["gender_" + names[0].split("_", 1)[1], "gender_" + names[1].split("_", 1)[1]]
    assert "registered_days" in names and "avg_daily_Upgrade" == names[-1]
    coef = ml.lr_coefficients(ml.train_lr(train), train)
    assert [r["feature"] for r in coef.collect()] == names
    ranked = ml.rank_features(ml.tree_importances(ml.train_rf(train), train), "importance", k=3).collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3]
    assert ranked[0]["weight"] >= ranked[1]["weight"] >= ranked[2]["weight"]


def test_reloaded_model_scores_identically_and_tolerates_unseen_values(spark, split):
    train, test = split
    model = ml.train_rf(train)
    path = new_folder(spark, "test-model")
    ml.save_model(model, path)
    ml.save_model(model, path)
    reloaded = ml.load_model(path)
    assert sorted(ml.score_users(model, test).collect()) == sorted(ml.score_users(reloaded, test).collect())
    strange = test.withColumn("gender", F.lit("X")).withColumn("last_level", F.lit(None).cast("string"))
    assert ml.score_users(reloaded, strange).count() == test.count()


def test_encoded_vector_has_indicator_slots_then_numerics(ft):
    _, encoded = ml.encode_features(ft)
    levels = ft.where("gender IS NOT NULL").select("gender").distinct().count()
    tiers = ft.where("last_level IS NOT NULL").select("last_level").distinct().count()
    size = encoded.first()["features"].size
    assert size == levels + tiers + len(ml.feature_roles(ft)[1])


def test_tuning_reports_a_grid_member(split):
    train, test = split
    _, row = ml.tune_lr(train, test, reg=(0.0, 0.1), elastic_net=(0.0,), parallelism=2)
    r = row.first()
    assert r["reg_param"] in (0.0, 0.1) and 0.0 <= r["test_weighted_f1"] <= 1.0


def test_users_without_a_registration_are_scored(ft, split):
    some = F.when(F.col("userid") % 2 == 0, F.col("registered_days"))
    gaps = ft.withColumn("registered_days", some)
    scores = ml.score_users(ml.train_lr(split[0]), gaps)
    assert scores.count() == ft.count() == scores.select("userid").distinct().count()
    assert scores.where("probability is null or isnan(probability)").count() == 0


def test_forest_does_not_depend_on_the_partition_layout(split):
    train, test = split
    runs = [ml.score_users(ml.train_rf(train.repartition(n)), test).select("userid", "probability") for n in (3, 8)]
    assert {tuple(r) for r in runs[0].collect()} == {tuple(r) for r in runs[1].collect()}


def test_tuning_does_not_depend_on_the_layout(spark, medium):
    from churnflow.operators.features import user_features
    from churnflow.plans.inputs import cleaned_events

    ft = user_features(cleaned_events(spark, medium)).cache()
    found = []
    for parts in (3, 7):
        train, test = ml.split_users(ft.repartition(parts, "avg_length"))
        model, row = ml.tune_rf(train, test, num_trees=(5,), max_depth=(3,))
        found.append((row.first(), sorted(map(tuple, ml.score_users(model, test).collect()))))
    assert found[0] == found[1]


def test_compared_models_are_fitted_side_by_side(spark, monkeypatch):
    class AllStarted(Exception):
        pass

    together = threading.Barrier(3)

    def fit(*_):
        together.wait(20)
        raise AllStarted

    for name in ("train_lr", "train_rf", "train_gbt"):
        monkeypatch.setattr(ml, name, fit)
    with pytest.raises(AllStarted):
        ml.compare_models(spark.range(1), spark.range(1))

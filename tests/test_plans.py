"""Physical plans: the feature table reads once, joins nothing and stays in the JVM;
filters and column pruning reach the Parquet scan."""

from churnflow.operators.features import user_features
from churnflow.plans.inputs import cleaned_events


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, small):
    plan = _plan(user_features(cleaned_events(spark, small)))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(userid), Not(EqualTo(userid,)), IsNotNull(sessionid)]" in plan
    assert "artist" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_per_user_state_uses_no_window_over_events(spark, small):
    from churnflow.operators import events as E

    ev = cleaned_events(spark, small)
    for df in (E.enrich_events(ev), E.label_churn(ev), E.churned_so_far(ev)):
        plan = _plan(df)
        assert "Window" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_level_changes_sorts_by_ranges_not_by_user(spark, small):
    from churnflow.operators.transitions import level_changes

    plan = _plan(level_changes(cleaned_events(spark, small), ranges=4))
    assert "rangepartitioning(userid" in plan
    assert "hashpartitioning(userid#" not in plan.split("MapInPandas")[-1]

"""Model jobs: held-out quality, determinism, staged boosting margins and
request scoring (batch and stream agree)."""


import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from panelforge.operators import models as md
from panelforge.plans import classifiers, samples


def test_forest_is_deterministic(spark, sf0001):
    a = classifiers.forest_scores(spark, sf0001).toPandas().sort_values("sample_id")
    b = classifiers.forest_scores(spark, sf0001).toPandas().sort_values("sample_id")
    assert (a.prob.values == b.prob.values).all()


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_first_trees_score_like_a_smaller_model(spark, sf0001, kind):
    if kind == "boosted":
        pipe, values = classifiers.boosted_pipeline(12, max_depth=3, balanced=False), md.boosted_leaf_values
    else:
        pipe, values = classifiers.forest_pipeline(12, max_depth=30), md.forest_leaf_values
    model = pipe.fit(classifiers.labelled(samples.training_rows(spark, sf0001)))
    trees = model.stages[-1].setLeafCol("leaves")
    scored = model.transform(samples.rows_to_predict(spark, sf0001))
    rows = md.staged_scores(scored, values(trees), [1, 5, 12]).select(
        "staged", "leaves", vector_to_array("rawPrediction")[1].alias("raw")).collect()
    by_leaf = values(trees)
    for r in rows:
        each = [by_leaf[tree][int(leaf)] for tree, leaf in enumerate(r.leaves)]
        assert r.staged == pytest.approx([each[0], sum(each[:5]), r.raw], abs=1e-9)


def test_auc_of_every_boosting_round(spark, sf0001):
    got = classifiers.boosted_rounds_auc(spark, sf0001, rounds=6).toPandas().sort_values("round")
    assert got["round"].tolist() == list(range(1, 7)) and got.valid_auc.between(0.5, 1).all()


def test_model_comparison(spark, sf001):
    got = {r["model"]: r for r in classifiers.model_comparison(spark, sf001).collect()}
    n = samples.rows_to_predict(spark, sf001).where("Survived IS NOT NULL").count()
    assert set(got) == {"logistic", "forest", "boosted", "neural"}
    for r in got.values():
        assert r["n_rows"] == n and r["auc"] >= 0.75 and 0 <= r["accuracy"] <= 1

"""Classifier jobs over the labelled sample tables: fit on ``train_samples``
(exact repeats once, target ``Survived``), score ``test_samples``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import evaluation as ev
from panelforge.operators import models as md
from panelforge.operators.sampling import fixed_layout
from panelforge.plans.samples import (CATEGORIES, KEY, NUMERIC, TARGET, rows_to_predict,
                                      training_rows)

SCORE_COLUMNS = (KEY, "prob", "prediction")


def select_features(df: DataFrame, target: str = TARGET, key: str = KEY, features=None):
    """Model inputs of a labelled table: ``features`` if given, else every
    column but the key and the target. Returns ``(numeric, categorical)``
    names; numeric columns become doubles, anything else a category."""
    from pyspark.sql.types import NumericType

    names = list(features) if features else [c for c in df.columns if c not in (key, target)]
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in names if isinstance(types[c], NumericType)]
    return numeric, [c for c in names if c not in numeric]


def labelled(df: DataFrame) -> DataFrame:
    """Training rows with the numeric ``label``, laid out by key alone: seeded
    learners draw their samples by partition and position, so the layout must
    not depend on the session's number of shuffle partitions."""
    out = df.withColumn(md.LABEL, F.col(TARGET).cast("double"))
    return fixed_layout(out, KEY) if KEY in df.columns else out


def score_rows(model, rows: DataFrame) -> DataFrame:
    """Class-1 probability and the class at probability > 0.5."""
    out = model.transform(rows)
    if "prob" not in out.columns:
        out = md.class_one_probability(out)
    return out.withColumn("prediction", F.when(F.col("prob") > 0.5, 1).otherwise(0).cast("long"))


def forest_pipeline(num_trees=100, max_depth=10, min_instances=1, impurity="gini", seed=42,
                    numeric=NUMERIC, categories=CATEGORIES):
    """Class-balanced random forest over imputed numerics and coded categories."""
    return md.tree_pipeline(numeric, categories,
                            md.random_forest(num_trees, max_depth, min_instances, impurity, seed))


def boosted_pipeline(max_iter=100, step_size=0.1, max_depth=5, min_instances=20, seed=42,
                     balanced=True, feature_fraction=None, numeric=NUMERIC, categories=CATEGORIES):
    """Boosted binary trees (class-balanced unless told otherwise). At least
    20 rows per leaf unless told otherwise, the usual default of leaf-wise
    boosting libraries."""
    return md.tree_pipeline(numeric, categories,
                            md.boosted_trees(max_iter, step_size, max_depth, min_instances, seed,
                                             feature_fraction), balanced)


def logistic_pipeline():
    """Unweighted logistic regression on standardised numerics and one-hot
    categories."""
    return md.dense_pipeline(NUMERIC, CATEGORIES, md.logistic())


def neural_pipeline(k: int = 4, seed: int = 42):
    """k seeded perceptrons on standardised numerics and one-hot categories,
    averaged in logit space."""
    return md.dense_pipeline(NUMERIC, CATEGORIES, md.LogitEnsemble(k=k, seed=seed))


def _fitted(spark, data_dir, pipeline: Pipeline):
    train = labelled(training_rows(spark, data_dir)).cache()
    model = pipeline.fit(train)
    train.unpersist()
    return model


def _fit_and_score(spark, data_dir, pipeline: Pipeline) -> DataFrame:
    return score_rows(_fitted(spark, data_dir, pipeline),
                      rows_to_predict(spark, data_dir)).select(*SCORE_COLUMNS)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest (100 trees, depth 10, gini, seed 42)."""
    return _fit_and_score(spark, data_dir, forest_pipeline())


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced boosted trees (100 rounds, rate 0.1, depth 5 ~ 31 leaves)."""
    return _fit_and_score(spark, data_dir, boosted_pipeline())


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic baseline."""
    return _fit_and_score(spark, data_dir, logistic_pipeline())


def neural_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble of four perceptrons averaged in logit space."""
    return _fit_and_score(spark, data_dir, neural_pipeline())


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy and F1 (at prob >= 0.5) of the logistic, forest,
    boosted and neural models on the labelled rows to predict."""
    from concurrent.futures import ThreadPoolExecutor

    train = labelled(training_rows(spark, data_dir)).cache()
    test = rows_to_predict(spark, data_dir).where(F.col(TARGET).isNotNull())
    candidates = (("logistic", logistic_pipeline()), ("forest", forest_pipeline()),
                  ("boosted", boosted_pipeline()), ("neural", neural_pipeline()))
    # the four fits are independent: run them concurrently on driver threads
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        fitted = list(pool.map(lambda c: (c[0], c[1].fit(train)), candidates))
    train.unpersist()
    scored = None
    for name, model in fitted:
        part = score_rows(model, test).select(
            F.lit(name).alias("model"), "prob", F.col(TARGET).alias("y"))
        scored = part if scored is None else scored.unionByName(part)
    return ev.binary_metrics(scored, "prob", "y", ["model"])


def boosted_rounds_auc(spark: SparkSession, data_dir: str, rounds: int = 1000,
                       step_size: float = 0.03, num_leaves: int = 31,
                       feature_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Boosted trees with categories as unordered values, and the validation
    AUC of the model truncated to its first r trees for r = 1..rounds.

    One model is fitted; every truncation is scored inside each validation row
    from the leaves it reaches, and all rounds are evaluated by one grouped AUC.
    """
    depth = md.leaves_to_depth(num_leaves)
    pipe = boosted_pipeline(rounds, step_size, depth, 20, seed, balanced=False,
                            feature_fraction=feature_fraction)
    model = _fitted(spark, data_dir, pipe)
    gbt = model.stages[-1].setLeafCol("leaves")
    valid = rows_to_predict(spark, data_dir).where(F.col(TARGET).isNotNull())
    staged = md.staged_scores(model.transform(valid).select(TARGET, "leaves"),
                              md.boosted_leaf_values(gbt), range(1, rounds + 1))
    margins = staged.select(F.col(TARGET).alias("y"), F.posexplode("staged").alias("at", "margin"))
    return ev.roc_auc(margins, "margin", "y", ["at"]).select(
        (F.col("at") + 1).alias("round"), F.col("auc").alias("valid_auc"))

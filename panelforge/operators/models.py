"""Classifier pipelines on MLlib.

Every model is a ``Pipeline`` whose fitted preprocessing (median imputation,
scaling, category codes, class weights) is learned from the rows it is
fitted on, so cross-validation refits it per fold and a saved
``PipelineModel`` carries it. Scoring is a narrow transform: it runs the same
on a batch or a stream.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.preprocess import MedianImputer, OrdinalCoder, PopulationScaler
from panelforge.operators.sampling import class_sizes, per_class
from panelforge.session import fresh_subdir

LABEL, WEIGHT, FEATURES = "label", "weight", "features"


class ClassBalancerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "weight column", TypeConverters.toString)
    classes = Param(Params._dummy(), "classes", "class values", TypeConverters.toListFloat)
    weights = Param(Params._dummy(), "weights", "weight per class", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.getOrDefault(self.outputCol)
        label = self.getOrDefault(self.labelCol)
        if label not in df.columns:
            return df.withColumn(out, F.lit(1.0))
        table = dict(zip(self.getOrDefault(self.classes), self.getOrDefault(self.weights)))
        w = per_class(label, table).cast("double")
        return df.withColumn(out, F.coalesce(w, F.lit(1.0)))


class ClassBalancer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Row weight n / (classes x rows of its class), learned on the rows being
    fitted; rows without a label (when scoring) get weight 1."""

    labelCol = ClassBalancerModel.labelCol
    outputCol = ClassBalancerModel.outputCol

    def __init__(self, labelCol: str = LABEL, outputCol: str = WEIGHT):
        super().__init__()
        self._set(labelCol=labelCol, outputCol=outputCol)

    def _fit(self, df: DataFrame) -> ClassBalancerModel:
        label = self.getOrDefault(self.labelCol)
        sizes = class_sizes(df.where(F.col(label).isNotNull()), label)
        n, c = sum(sizes.values()), len(sizes)
        m = ClassBalancerModel()
        m._set(labelCol=label, outputCol=self.getOrDefault(self.outputCol),
               classes=[float(k) for k in sizes], weights=[n / (c * v) for v in sizes.values()])
        return m


def tree_pipeline(numeric, categories, classifier, balanced: bool = True) -> Pipeline:
    """Impute numerics, code categories as unordered values, assemble,
    optionally weight classes, then the tree learner."""
    codes = [f"{c}_code" for c in categories]
    stages = [MedianImputer(inputCols=list(numeric)),
              OrdinalCoder(inputCols=list(categories), outputCols=codes, encoding="nominal"),
              VectorAssembler(inputCols=list(numeric) + codes, outputCol=FEATURES)]
    if balanced:
        stages.append(ClassBalancer(LABEL, WEIGHT))
        classifier.setWeightCol(WEIGHT)
    return Pipeline(stages=stages + [classifier])


def dense_pipeline(numeric, categories, classifier) -> Pipeline:
    """Impute and standardise numerics, one-hot categories (unseen values
    all zero), assemble, then a linear or neural learner."""
    onehot = [f"{c}_onehot" for c in categories]
    return Pipeline(stages=[
        MedianImputer(inputCols=list(numeric)),
        PopulationScaler(inputCols=list(numeric)),
        OrdinalCoder(inputCols=list(categories), outputCols=onehot, encoding="onehot"),
        VectorAssembler(inputCols=list(numeric) + onehot, outputCol=FEATURES),
        classifier])


class _BinPerCategory:
    """Tree learner with at least one bin for each value of its widest category."""

    def _fit(self, df: DataFrame):
        attrs = df.schema[self.getFeaturesCol()].metadata.get("ml_attr", {}).get("attrs", {})
        widest = max([a.get("num_vals") or len(a.get("vals", ())) for a in attrs.get("nominal", [])],
                     default=0)
        if widest > self.getMaxBins():
            return self.copy({self.maxBins: widest})._fit(df)
        return super()._fit(df)


class ForestClassifier(_BinPerCategory, RandomForestClassifier):
    pass


class BoostedClassifier(_BinPerCategory, GBTClassifier):
    pass


def random_forest(num_trees=100, max_depth=10, min_instances=1, impurity="gini", seed=42):
    """Every row's node in each tree is kept between passes, not looked up from the root."""
    return ForestClassifier(numTrees=num_trees, maxDepth=max_depth, impurity=impurity,
                                  minInstancesPerNode=min_instances, seed=seed,
                                  featureSubsetStrategy="sqrt", labelCol=LABEL,
                                  featuresCol=FEATURES, cacheNodeIds=True)


def boosted_trees(max_iter=100, step_size=0.1, max_depth=5, min_instances=1, seed=42,
                  feature_fraction: float | None = None, subsampling: float = 1.0):
    clf = BoostedClassifier(maxIter=max_iter, stepSize=step_size, maxDepth=max_depth,
                        minInstancesPerNode=min_instances, seed=seed, labelCol=LABEL,
                        featuresCol=FEATURES, subsamplingRate=subsampling)
    if feature_fraction is not None:
        clf.setFeatureSubsetStrategy(str(feature_fraction))
    return clf


def leaves_to_depth(num_leaves: int, max_depth: int | None = None) -> int:
    """Level-wise depth that allows ``num_leaves`` leaves, capped by a
    positive ``max_depth``."""
    depth = max(1, math.ceil(math.log2(num_leaves)))
    return min(depth, max_depth) if max_depth and max_depth > 0 else depth


def logistic(max_iter=100, reg=0.0):
    return LogisticRegression(maxIter=max_iter, regParam=reg, labelCol=LABEL, featuresCol=FEATURES)


def class_one_probability(df: DataFrame, col: str = "probability", out: str = "prob") -> DataFrame:
    return df.withColumn(out, vector_to_array(col).getItem(1))


# ------------------------------------------------------------------ ensemble

class LogitEnsembleModel(Model):
    """Averages the members' class-1 logits and applies the sigmoid."""

    def __init__(self, members=None, outputCol: str = "prob"):
        super().__init__()
        self.members = members or []
        self.outputCol = outputCol

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = []
        out = df
        for i, m in enumerate(self.members):
            raw = f"_raw{i}"
            m = m.copy().setRawPredictionCol(raw).setProbabilityCol(f"_p{i}") \
                .setPredictionCol(f"_y{i}")
            out = m.transform(out)
            arr = vector_to_array(raw)
            out = out.withColumn(f"_logit{i}", arr.getItem(1) - arr.getItem(0)) \
                .drop(raw, f"_p{i}", f"_y{i}")
            cols.append(f"_logit{i}")
        mean = sum(F.col(c) for c in cols) / len(cols)
        return out.withColumn(self.outputCol, 1 / (1 + F.exp(-mean))).drop(*cols)


class LogitEnsemble(Estimator):
    """k seeded multilayer perceptrons fitted on the same rows; the score is
    the sigmoid of the mean of their logits (not the mean probability)."""

    def __init__(self, k: int = 4, hidden=(32, 16), max_iter: int = 30, step_size: float = 0.002,
                 block_size: int = 256, seed: int = 42, outputCol: str = "prob"):
        super().__init__()
        self.k, self.hidden, self.max_iter = k, tuple(hidden), max_iter
        self.step_size, self.block_size, self.seed, self.outputCol = step_size, block_size, seed, outputCol

    def _fit(self, df: DataFrame) -> LogitEnsembleModel:
        size = df.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs")
        if size is None:
            size = len(df.select(FEATURES).first()[0])
        members = []
        for i in range(self.k):
            mlp = MultilayerPerceptronClassifier(
                layers=[size, *self.hidden, 2], maxIter=self.max_iter, stepSize=self.step_size,
                blockSize=self.block_size, seed=self.seed + i, solver="l-bfgs",
                labelCol=LABEL, featuresCol=FEATURES)
            members.append(mlp.fit(df))
        return LogitEnsembleModel(members, self.outputCol)


# ------------------------------------------------------- models cut short

_PREDICT = re.compile(r"Predict: (\S+)")


def _by_leaf(trees) -> np.ndarray:
    """Leaf values of each tree as the rows of one matrix, padded with zeros."""
    out = np.zeros((len(trees), max(map(len, trees))))
    for row, values in zip(out, trees):
        row[:len(values)] = values
    return out


def boosted_leaf_values(model) -> np.ndarray:
    """What each leaf of each tree of a fitted boosted model adds to the margin,
    leaves numbered as in the model's ``leafCol``."""
    return _by_leaf([[float(v) * weight for v in _PREDICT.findall(tree.toDebugString)]
                     for tree, weight in zip(model.trees, model.treeWeights)])


def forest_leaf_values(model) -> np.ndarray:
    """Share of class 1 in each leaf of each tree of a fitted forest, read from
    the model's saved form."""
    spark = SparkSession.active()
    path = fresh_subdir(spark, "forest")
    model.write().save(path)
    leaves = spark.read.parquet(f"{path}/data").where("nodeData.leftChild < 0").select(
        "treeID", "nodeData.id",
        F.expr("nodeData.impurityStats[1] / aggregate(nodeData.impurityStats, 0D, (a, b) -> a + b)")
        .alias("share"))
    trees = [[] for _ in range(model.getNumTrees)]
    for tree, _, share in sorted(leaves.collect()):
        trees[tree].append(share)
    return _by_leaf(trees)


def staged_scores(scored: DataFrame, values: np.ndarray, counts, leaves: str = "leaves",
                  out: str = "staged") -> DataFrame:
    """Add ``out``: for each of ``counts``, the summed leaf values of that many
    first trees. The sums are made inside each row, so the table keeps its size."""
    last = np.array(counts) - 1

    @F.pandas_udf("array<double>")
    def stages(reached: pd.Series) -> pd.Series:
        at = np.array(reached.tolist(), int).reshape(-1, len(values))
        return pd.Series(list(values[np.arange(len(values)), at].cumsum(axis=1)[:, last]))

    return scored.withColumn(out, stages(vector_to_array(leaves)))

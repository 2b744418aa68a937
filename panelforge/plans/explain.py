"""Feature attribution for the class-balanced forest on the rows to predict."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.attribution import sampled_shapley
from panelforge.plans.classifiers import forest_pipeline, labelled
from panelforge.plans.samples import CATEGORIES, KEY, NUMERIC, rows_to_predict, training_rows


def forest_attribution(spark: SparkSession, data_dir: str, tolerance: float = 0.02,
                       most_pairs: int = 32, seed: int = 42) -> DataFrame:
    """Per (sample_id, feature) Shapley contribution to the forest's class-1
    probability; ``score`` is the row's probability and ``base`` the mean
    probability of the training rows that it is held against, which are drawn
    from all of them, so contributions sum to score - base. Each row is sampled until
    its mean error is at most ``tolerance``, or ``most_pairs`` of feature orders are used."""
    train = labelled(training_rows(spark, data_dir))
    model = forest_pipeline().fit(train)
    prep = PipelineModel(model.stages[:3])
    forest = model.stages[-1]
    background = prep.transform(train).select(KEY, "features")

    def score(df):
        out = forest.copy().setPredictionCol("_pred").setRawPredictionCol("_raw") \
            .setProbabilityCol("_proba").transform(df)
        return out.withColumn("score", vector_to_array("_proba").getItem(1))

    rows = prep.transform(rows_to_predict(spark, data_dir))
    names = NUMERIC + [f"{c}_code" for c in CATEGORIES]
    return sampled_shapley(rows, KEY, "features", background, score, names, tolerance,
                           most_pairs, seed)

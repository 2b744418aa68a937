"""Preprocessing and sampling jobs over the labelled sample tables
(``train_samples`` with target ``Survived``, ``test_samples`` to predict).

Statistics are always learned from the training rows only (exact repeats
once) and applied unchanged to the rows to predict.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import sampling
from panelforge.operators.features import CATEGORY_FEATURES, NUMERIC_FEATURES
from panelforge.operators.preprocess import (MedianImputer, OrdinalCoder, PopulationScaler,
                                             VocabularyCoder)
from panelforge.sources.tables import read_table

TARGET = "Survived"
KEY = "sample_id"
NUMERIC = list(NUMERIC_FEATURES)
CATEGORIES = list(CATEGORY_FEATURES)
CODES = [f"{c}_code" for c in CATEGORIES]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows, one per sample_id."""
    return read_table(spark, data_dir, "train_samples").dropDuplicates([KEY])


def rows_to_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_samples")


def preprocessing_pipeline() -> Pipeline:
    """Impute -> standardise numerics, and ordinal codes for categories."""
    return Pipeline(stages=[
        MedianImputer(inputCols=NUMERIC),
        PopulationScaler(inputCols=NUMERIC),
        OrdinalCoder(inputCols=CATEGORIES, outputCols=CODES),
    ])


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to predict with missing numerics filled by training medians."""
    model = MedianImputer(inputCols=NUMERIC).fit(training_rows(spark, data_dir))
    return model.transform(rows_to_predict(spark, data_dir)).select(KEY, *NUMERIC)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to predict imputed, centred and scaled by training statistics."""
    stages = Pipeline(stages=[MedianImputer(inputCols=NUMERIC),
                              PopulationScaler(inputCols=NUMERIC)])
    model = stages.fit(training_rows(spark, data_dir))
    return model.transform(rows_to_predict(spark, data_dir)).select(KEY, *NUMERIC)


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the rows to predict, learned from training rows."""
    model = VocabularyCoder(CATEGORIES, CODES).fit(training_rows(spark, data_dir))
    return model.transform(rows_to_predict(spark, data_dir)).select(KEY, *CODES)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes each categorical feature needs: distinct training values
    (NULL as 'missing') plus one for unseen values."""
    rows = training_rows(spark, data_dir)
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias("v"))
        for c in CATEGORIES])).alias("p")).select("p.*")
    return stacked.groupBy("feature").agg(
        (F.count_distinct("v") + 1).cast("int").alias("cardinality"))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array of eleven doubles per row to predict: eight standardised
    numerics then three category codes; ``Survived`` passes through."""
    model = preprocessing_pipeline().fit(training_rows(spark, data_dir))
    out = model.transform(rows_to_predict(spark, data_dir))
    feats = F.array(*[F.col(c).cast("double") for c in NUMERIC + CODES])
    return out.select(KEY, feats.alias("features"), F.col(TARGET).cast("long").alias(TARGET))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight of every training row."""
    return sampling.balanced_weights(training_rows(spark, data_dir), TARGET) \
        .select(KEY, TARGET, "weight")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded, class-stratified 80/20 holdout flag of every training row."""
    return sampling.stratified_holdout(training_rows(spark, data_dir), TARGET, KEY, 0.2, seed) \
        .select(KEY, TARGET, "holdout")


def cv_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Class-stratified, unshuffled fold number of every training row."""
    return sampling.stratified_folds(training_rows(spark, data_dir), TARGET, KEY, k) \
        .select(KEY, TARGET, "fold")

"""Scores of how well-written a document is, from the shape of its text."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.additive_model import AdditiveModel
from panelforge.llm.columns import renamed, small_batches, whole_texts
from panelforge.llm.labelled import in_fold, labelled_sample
from panelforge.sources.tables import read_table

TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
GOOD_FROM = 0.7

# Groups of bytes whose share of a text is a feature.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"|<>{}[]\\/",
               b"#$%&*+=@^_~", b" ", b"\n", bytes(range(128, 256)))
N_FEATURES = len(BYTE_GROUPS) + 7


def text_features(text: str) -> list[float]:
    """Shares of kinds of characters, and how long and how repetitive words and
    lines are. Every value of an empty text is 0."""
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0.0] * N_FEATURES
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(data, minlength=256)
    n = len(words)
    shares = [counts[list(group)].sum() / len(data) for group in BYTE_GROUPS]
    return [*shares, np.log1p(n), len(text) / n, len(set(words)) / n ** 0.8,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines),
            sum(map(str.isalpha, words)) / n, sum(map(str.isupper, words)) / n]


def _features(texts: list[str]) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(-1, N_FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                folds: int = FOLDS, held_out: int = HELD_OUT, most: int = TRAINING_ROWS
                ) -> AdditiveModel:
    """Fit on the features of at most ``most`` labelled documents.

    Only these features reach the driver, a few numbers per row.
    """
    def features(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(_features(whole_texts(batch["text"])).tolist(), pa.list_(pa.float64())),
                 batch["label"]], ["x", "label"])

    rows = (labelled_sample(docs, labels, label_col, folds, held_out, most)
            .mapInArrow(features, "x array<double>, label int").collect())
    rows.sort()
    x = np.array([row.x for row in rows], float).reshape(-1, N_FEATURES)
    return AdditiveModel.fit(x, np.array([row.label for row in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``quality_score``, from 0 to 1, in place of any
    of that name. Null texts score as empty ones; all rows and columns stay."""
    def score(batches):
        for batch in small_batches(batches, text_col):
            scores = model.score(_features(whole_texts(batch[text_col])))
            keep = [i for i, name in enumerate(batch.schema.names) if name != "quality_score"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep), pa.array(scores, pa.float64())],
                [*(batch.schema.names[i] for i in keep), "quality_score"])

    schema = docs.drop("quality_score").withColumn("quality_score", F.lit(0.0)).schema
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(renamed(docs, doc_id="doc_id", text="text"), model)
    return scored.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))

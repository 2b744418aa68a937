"""Scores of how likely a document is to insult, from its most insulting stretches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.additive_model import sigmoid
from panelforge.llm.columns import renamed, saved, small_batches, whole_texts
from panelforge.llm.labelled import in_fold, labelled_sample
from panelforge.llm.string_kernel import (FULL, RUNS, WIDTH, Landmarks, StretchFinder,
                                          fit_machine, letters, products, runs)
from panelforge.sources.tables import read_table

TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 5, 0
LANDMARKS = 400     # of each label, at most
HIGHEST = 3         # stretches of a text that count
ROUNDS = 2
PARTS = 5           # of the training texts, each scored by a machine that hasn't seen it


@dataclass
class ToxicityModel:
    """A weight for each run of letters, and the slopes and offset that turn the
    highest products in a text into a probability."""
    weights: np.ndarray
    slopes: np.ndarray

    def probability(self, values: np.ndarray) -> np.ndarray:
        return sigmoid(values @ self.slopes[:-1] + self.slopes[-1])


def _run_contrast(sample: DataFrame, n0: int, n1: int) -> np.ndarray:
    """First weights: by how many standard errors the share of texts with a run
    differs between the labels. There are about a million runs at most."""
    def counts(batches):
        found = np.zeros((2, RUNS), np.int64)
        for batch in small_batches(batches):
            for text, label in zip(whole_texts(batch["text"]), batch["label"].to_pylist()):
                found[label, np.unique(np.concatenate([r for *_, r in runs(letters(text))]))] += 1
        run = np.flatnonzero(found.any(0) & FULL)
        yield pa.RecordBatch.from_arrays([pa.array(run), *map(pa.array, found[:, run])],
                                         ["run", "n0", "n1"])

    rows = (sample.mapInArrow(counts, "run long, n0 long, n1 long")
            .groupBy("run").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow())
    with0, with1 = rows["n0"].to_numpy(), rows["n1"].to_numpy()
    error = np.sqrt((with0 + with1 + 1) / (n0 + n1) * (1 / n0 + 1 / n1))
    weights = np.zeros(RUNS, np.float32)
    weights[rows["run"].to_numpy()] = ((with1 + 0.5) / (n1 + 1) - (with0 + 0.5) / (n0 + 1)) / error
    return weights


def _highest_stretches(sample: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label and highest stretches of every sampled text, in a fixed order."""
    def found(batches):
        finder = StretchFinder(weights, HIGHEST)
        for batch in small_batches(batches):
            rows = [finder.highest(text)[1].astype(np.uint8).tobytes()
                    for text in whole_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())],
                                             ["label", "rows"])

    rows = sorted((r.label, bytes(r.rows)) for r in
                  sample.mapInArrow(found, "label int, rows binary").collect())
    codes = np.frombuffer(b"".join(r for _, r in rows), np.uint8).astype(np.int32)
    return np.array([label for label, _ in rows]), codes.reshape(-1, HIGHEST, WIDTH)


def _logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slopes and offset of the label's probability (ridge Newton)."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = sigmoid(x @ w)
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)),
                                x.T @ (labels - p) - 0.1 * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 folds: int = FOLDS, held_out: int = HELD_OUT, most: int = TRAINING_ROWS
                 ) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents.

    A document's label says that it insults somewhere, not where. So each round
    finds the stretches that look most insulting so far. The highest one of each
    text labelled 1 is learned as an insult, and the highest ones of texts labelled
    0 as harmless, together with those of earlier rounds that
    still lie near insults. Only these few stretches
    of each sampled text reach the driver. If a label is missing, every text gets
    the same score.
    """
    sample = saved(labelled_sample(docs, labels, label_col, folds, held_out, most))
    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("n1")).first()
    if size.n1 in (0, size.n):
        share = min(max(size.n1 / max(size.n, 1), 0.001), 0.999)
        return ToxicityModel(np.zeros(RUNS, np.float32),
                             np.append(np.zeros(HIGHEST), np.log(share / (1 - share))))

    weights = _run_contrast(sample, size.n - size.n1, size.n1)
    harmless, their_part = np.zeros((0, WIDTH), np.int32), np.zeros(0, int)
    for _ in range(ROUNDS):
        label, rows = _highest_stretches(sample, weights)
        part = np.arange(len(rows)) % PARTS
        insults, insult_part = rows[label == 1, 0], part[label == 1]
        harmless, first = np.unique(np.concatenate([harmless, rows[label == 0].reshape(-1, WIDTH)]),
                                    axis=0, return_index=True)
        their_part = np.concatenate([their_part, np.repeat(part[label == 0], HIGHEST)])[first]
        spread = lambda some: some[::-(-len(some) // LANDMARKS)]
        marks = Landmarks(np.concatenate([spread(insults), spread(harmless)]))
        x = marks.describe(np.concatenate([insults, harmless]))
        positive = np.arange(len(x)) < len(insults)
        w = fit_machine(x, positive, np.ones(len(x), bool))
        weights = marks.run_weights(w)
        x_part = np.concatenate([insult_part, their_part])
        near = (x @ w[:-1] + w[-1] > -1)[len(insults):]
        harmless, their_part = harmless[near], their_part[near]

    values = np.zeros(rows.shape[:2])
    for k in range(PARTS):
        unseen = marks.run_weights(fit_machine(x, positive, x_part != k))
        values[part == k] = products(rows[part == k].reshape(-1, WIDTH), unseen).reshape(-1, HIGHEST)
    values = -np.sort(-np.maximum(values, 0), 1)
    return ToxicityModel(weights, _logistic(values, label))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, score`` of every row, from 0 to 1; repeated rows are scored alike, each
    on its own. Null and empty texts score as texts without any insult. Other
    columns of ``docs`` are ignored."""
    def score(batches):
        finder = StretchFinder(model.weights, HIGHEST)
        for batch in small_batches(batches):
            values = [finder.highest(text)[0] for text in whole_texts(batch["text"])]
            scores = model.probability(np.array(values).reshape(-1, HIGHEST))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())],
                                             ["id", "score"])

    rows = renamed(docs, id=id_col, text=text_col)
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it is to be left out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select(F.col("id").alias("doc_id"),
                         in_fold("id", FOLDS, HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

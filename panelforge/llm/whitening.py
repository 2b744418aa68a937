"""Whitened embeddings: components of equal spread, none correlated with another.

Equal vectors are put together first, with their number. The fit weighs each
distinct vector by it, each is whitened once, and the rows take the result over.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.columns import saved
from panelforge.llm.vector_search import whole_vectors
from panelforge.sources.tables import read_table

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
LAST_SUMS = 16
PARTS = 1024   # rows with one vector are joined with its result in up to so many parts


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros, which are moved too."""
    out = np.full((len(column), width), OFFSET)
    sizes = column.value_lengths().to_numpy()
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _total(rows: DataFrame, part: Callable, kind: str) -> np.ndarray:
    """Sum of what ``part`` makes of every batch of ``rows``, an array of a fixed
    size. Tasks add up their own batches, and 16 tasks what all others have."""
    def summed(part: Callable):
        def add(batches):
            total = sum((part(batch) for batch in batches if len(batch)), 0)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["x"])
        return add

    arrays = lambda batch: np.array(batch["x"].to_pylist()).sum(0)
    sums = (rows.mapInArrow(summed(part), f"x array<{kind}>").repartition(LAST_SUMS)
            .mapInArrow(summed(arrays), f"x array<{kind}>").collect())
    return sum(np.array(row.x) for row in sums)


def whitening_matrix(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns that project on up to ``most`` components, the widest first, and
    divide by the spread; and each one's share of the whole variance. Components
    without any variance are left out. The greatest entry of each is positive."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    keep = np.flatnonzero(values > values[0] * len(values) * np.finfo(float).eps)[:most]
    vectors = vectors[:, keep]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(keep))])
    return vectors / np.sqrt(values[keep]), values[keep] / np.trace(covariance)


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for
    every vector and each of up to ``components`` components, numbered from 1.

    Components of vectors are whole numbers, floor(64 * c) + 1,000,000, so that
    ``deviation`` is exact: the sum over them of (n * x - sum of all x) squared, null if
    it does not fit into 64 bits. ``explained`` is the component's share of the
    variance, ``identity_error`` how far the covariance of all results is from the
    identity at most.

    Rows without an id and vectors that are null or have a null or infinite
    component or NaN take no part. Shorter vectors count as ending in zeros.
    Repeated rows count and return as often as they occur. If all vectors are
    equal, there is no component and no row. Other columns are ignored.
    """
    same = ["first", "second", "part"]
    rows = whole_vectors(vectors, id_col, vector_col, SCALE).select(
        "id", F.transform("v", lambda x: x + OFFSET).alias("x"),
        F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part"))
    distinct = saved(rows.groupBy("x", "part").agg(F.count("*").alias("times"))
                     .groupBy("x").agg(F.sum("times").alias("times"),
                                       F.collect_set("part").alias("parts")))
    n, width = distinct.agg(F.sum("times"), F.max(F.size("x"))).first()
    if not width:
        return vectors.sparkSession.createDataFrame(
            [], f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, "
                "deviation long, whitened double, explained double, identity_error double")

    sums = _total(distinct, lambda batch: batch["times"].to_numpy() @ _matrix(batch["x"], width),
                  "long")

    def spread(centred: np.ndarray, times: pa.Array) -> np.ndarray:
        return (centred * times.to_numpy()[:, None]).T @ centred

    covariance = _total(distinct, lambda batch: spread(
        (n * _matrix(batch["x"], width) - sums) / n, batch["times"]), "double") / n
    matrix, explained = whitening_matrix(covariance.reshape(width, width), components)

    def project(batches):
        for batch in batches:
            away = n * _matrix(batch["x"], width) - sums
            fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 62.99
            yield pa.RecordBatch.from_arrays(
                [batch["first"], batch["second"], batch["parts"], batch["times"],
                 pa.array((away ** 2).sum(1), mask=~fits),
                 pa.array((away / n @ matrix).tolist(), pa.list_(pa.float64()))],
                ["first", "second", "parts", "times", "deviation", "white"])

    hashes = [F.xxhash64("x").alias("first"), F.xxhash64(F.lit(1), "x").alias("second")]
    white = saved(distinct.select("x", *hashes, "parts", "times").mapInArrow(
        project, "first long, second long, parts array<long>, times long, deviation long, "
                 "white array<double>"))
    kept = len(explained)
    error = 0.0
    if kept:
        found = _total(white, lambda batch: spread(
            np.array(batch["white"].to_pylist()), batch["times"]), "double") / n
        error = float(np.abs(found.reshape(kept, kept) - np.eye(kept)).max())
    each = white.withColumn("part", F.explode("parts")).select(*same, "deviation", "white")
    return (rows.select("id", *hashes, "part").join(each, same)
            .select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.get(F.lit(explained.tolist()), F.col("at")).alias("explained")
                    if kept else F.lit(0.0).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 widest components of every embedding, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")

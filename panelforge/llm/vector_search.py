"""Exact search for the vectors with the greatest inner products.

Every vector is filed under its nearest pivot, by its distance from it. The
vectors of a pivot thus form rings. A query looks into the most promising ring
first and stops when the triangle inequality shows that no other ring can hold
anything better than what it has.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed, saved
from panelforge.sources.tables import read_table

PIVOTS = 64
SAMPLE = 2048
RING = 512            # most vectors in a ring
RINGS_AT_ONCE = 256
QUERY_BLOCK = 8192
NONE = -(1 << 62)     # score of an empty place and of a query with itself


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, v`` with every component x as floor(scale * x). Vectors that are
    null or have a null or infinite component or NaN are left out."""
    rows = renamed(vectors, id=id_col, x=vector_col).select(
        "id", F.col("x").cast("array<double>").alias("x"))
    odd = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.col("x").isNotNull() & ~odd).select(
        "id", F.transform("x", lambda x: F.floor(x * float(scale))).alias("v"))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point where it is exact, as it is faster."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if bound < 2 ** 52:
        return np.rint(a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class Best:
    """The k best ``(score, id)`` of each query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each of ``rows`` and a column for each of ``ids``."""
        scores = np.concatenate([self.scores[rows], scores], 1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def _search(best: Best, floor: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
            to_pivots: np.ndarray, rings: list[tuple]) -> None:
    """Look through ``rings`` for each query, from the highest bound down."""
    lengths = (queries.astype(float) ** 2).sum(1)
    near = np.array([r[1] for r in rings])
    far = np.array([r[2] for r in rings])
    longest = np.array([r[3] for r in rings])
    distance = to_pivots[:, [r[0] for r in rings]]
    gap = np.maximum(0, np.maximum(near - distance, distance - far) - 1e-6)
    bounds = (lengths[:, None] + longest - gap ** 2) / 2 + 1e-3
    order = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for step in range(len(rings)):
        ring = order[active, step]
        worth = bounds[active, ring] >= np.maximum(best.scores[active, -1], floor[active])
        active, ring = active[worth], ring[worth]
        if not len(active):
            return
        for r in np.unique(ring):
            rows = active[ring == r]
            ids, vectors = rings[r][4:]
            scores = _products(queries[rows], vectors)
            # A query is not its own neighbour.
            scores[query_ids[rows][:, None] == ids] = NONE
            best.add(rows, scores, ids)


def nearest_vectors(vectors: DataFrame, queries_where, k: int = 5, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the greatest inner
    product for every row whose id satisfies ``queries_where``.

    Components are whole numbers, floor(``scale`` * x), so that scores are exact;
    ties go to the smaller id. A query's own id is no candidate. Vectors with
    missing or infinite components take no part, and shorter ones count as
    ending in zeros. A query whose id occurs several times is searched for once, by
    the least of its vectors; other repeated rows are neighbours each. Pivots, and first bounds for the queries, come from a fixed
    sample of 2,048 vectors; every vector is filed. Queries are searched in
    blocks of 8,192 against all rings.
    """
    spark = vectors.sparkSession
    whole = saved(whole_vectors(vectors, id_col, vector_col, scale))
    empty = "query_id long, rank int, id long, score long"
    sample = whole.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], empty)
    width = whole.agg(F.max(F.size("v"))).first()[0]
    known, known_ids = _matrix([r.v for r in sample], width), np.array([r.id for r in sample])
    pivots = known[:PIVOTS].astype(float)

    def distances(x: np.ndarray) -> np.ndarray:
        squares = (x.astype(float) ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)
        return np.sqrt(np.maximum(0, squares - 2 * x.astype(float) @ pivots.T))

    def file(batches):
        for batch in batches:
            away = distances(_matrix(batch["v"].to_pylist(), width))
            pivot = away.argmin(1) if len(away) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["v"], pa.array(pivot.astype("int32")),
                 pa.array(away[np.arange(len(away)), pivot], pa.float64())],
                ["id", "v", "pivot", "distance"])

    index = saved(whole.mapInArrow(file, "id long, v array<long>, pivot int, distance double")
                  .repartitionByRange("pivot", "distance", "id")
                  .sortWithinPartitions("pivot", "distance", "id"))

    def search(block: list):
        queries, query_ids = _matrix([r.v for r in block], width), np.array([r.id for r in block])
        first = Best(len(block), k)
        for start in range(0, len(known), RING):
            scores = _products(queries, known[start:start + RING])
            scores[query_ids[:, None] == known_ids[start:start + RING]] = NONE
            first.add(np.arange(len(block)), scores, known_ids[start:start + RING])
        floor = first.scores[:, -1]

        def look(batches):
            best, to_pivots = Best(len(queries), k), distances(queries)
            rings: list[tuple] = []
            for batch in batches:
                ids, pivot = batch["id"].to_numpy(), batch["pivot"].to_numpy()
                away, x = batch["distance"].to_numpy(), _matrix(batch["v"].to_pylist(), width)
                cuts = np.flatnonzero(np.diff(pivot)) + 1
                for part in np.split(np.arange(len(ids)), cuts):
                    for start in range(0, len(part), RING):
                        own = part[start:start + RING]
                        rings.append((pivot[own[0]], away[own].min(), away[own].max(),
                                      (x[own].astype(float) ** 2).sum(1).max(), ids[own], x[own]))
                if len(rings) >= RINGS_AT_ONCE:
                    _search(best, floor, queries, query_ids, to_pivots, rings)
                    rings = []
            if rings:
                _search(best, floor, queries, query_ids, to_pivots, rings)
            row, place = np.nonzero(best.scores > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[row]), pa.array(best.ids[row, place]),
                 pa.array(best.scores[row, place])], ["query_id", "id", "score"])

        return index.mapInArrow(look, "query_id long, id long, score long")

    blocks, block = [], []
    queries = whole.filter(queries_where(F.col("id"))).groupBy("id").agg(F.min("v").alias("v"))
    for row in queries.orderBy("id").toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            blocks.append(search(block))
            block = []
    if block:
        blocks.append(search(block))
    if not blocks:
        return spark.createDataFrame([], empty)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.unionAll, blocks).withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k).select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one."""
    found = nearest_vectors(read_table(spark, data_dir, "embeddings"), lambda i: i % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")

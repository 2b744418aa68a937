"""Mixing sources of documents to target weights, without randomness.

A schedule deals equal blocks of words to the sources. Its slots are points of
the golden-ratio sequence, which fall into each source's part of the unit
interval in almost exact proportion from the first slot on. Each source's
documents, in a fixed shuffled order, form one line of words, which the source's
slots cut into blocks; a source that is to be repeated starts its line again.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed, saved
from panelforge.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5 ** 0.5 - 1) / 2
BUCKETS = 4096
BROADCAST_SOURCES = 100_000


@dataclass
class Share:
    """One source: its number, size in words, weight, and words to take."""
    number: int
    source: str | None
    size: int
    weight: float
    target: float = 0.0


def set_targets(shares: list[Share], total: float, most: float) -> None:
    """Divide ``total`` by weight. No target exceeds ``most`` times its source;
    what is over goes to the others by weight."""
    left, weight = total, sum(s.weight for s in shares)
    for share in sorted(shares, key=lambda s: (most * s.size / s.weight, s.number)):
        share.target = min(most * share.size, left * share.weight / weight)
        left, weight = left - share.target, weight - share.weight


def running_total(rows: DataFrame, value: str, keys: list[str], part: str,
                  order: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over earlier rows of the
    same ``keys`` by ``part`` and ``order``. Parts are summed first, so that no
    task has to go through all rows of one key."""
    inside = (Window.partitionBy(*keys, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*keys, part).agg(F.sum(value).alias("sum"))
             .select(*keys, part, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base")))
    return (rows.withColumn("before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(parts, [*keys, part])
            .withColumn("before", F.col("before") + F.col("base")).drop("base"))


def schedule(spark: SparkSession, shares: list[Share], block_words: int) -> DataFrame:
    """``number, turn, slot``: the slots of the mix and, for each, its source and
    the how-manieth slot of that source it is."""
    weights = np.array([s.target for s in shares])
    bounds = np.cumsum(weights) / weights.sum()
    slots = max(1, ceil(weights.sum() / block_words))

    def deal(batches):
        for batch in batches:
            points = (batch["slot"].to_numpy() + 0.5) * GOLDEN % 1.0
            number = np.minimum(np.searchsorted(bounds, points, side="right"), len(bounds) - 1)
            yield pa.RecordBatch.from_arrays([batch["slot"], pa.array(number.astype("int32"))],
                                             ["slot", "number"])

    dealt = (spark.range(slots).withColumnRenamed("id", "slot")
             .mapInArrow(deal, "slot long, number int")
             .withColumns({"part": F.floor(F.col("slot") / BUCKETS), "one": F.lit(1)}))
    return (running_total(dealt, "one", ["number"], "part", ["slot"])
            .select("number", F.col("before").alias("turn"), "slot"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
                most: float = 2.0, block_words: int = 1024, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and which of their words the mix takes when.

    Sources in order of their names, null last, get the ``weights`` in turn. The
    mix has ``total`` times the words of all documents, and at most ``most``
    times those of a source. One row per source reaches the driver.

    Returns two tables. The first has a row per row of ``docs``: ``row`` (its
    number), ``id, size, source_size, target``. The second has the pieces of
    documents in the mix: ``slot`` (place in the mix), ``row``, ``round`` (0 for
    the first time through the source), ``first_word`` and ``words``. The order
    depends on ids only, so reruns agree. Documents without words, such as null
    and empty texts, have no pieces; repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    rows = saved(renamed(docs, id=id_col, source=source_col, text=text_col).select(
        F.monotonically_increasing_id().alias("row"), "id", F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    shares = [Share(i, r.source, r.size, weights[i % len(weights)]) for i, r in enumerate(found)]
    set_targets(shares, total * sum(s.size for s in shares), most)

    used = [s for s in shares if s.target >= 1]
    turns = schedule(spark, used, block_words) if used else \
        spark.createDataFrame([], "number int, turn long, slot long")
    turns = saved(turns)
    dealt = {r.number: r.n for r in turns.groupBy("number").agg(F.count("*").alias("n")).collect()}
    extra = [(i, 0, -i - 1) for i in range(len(used)) if i not in dealt]
    if extra:  # sources too small for any point of the sequence
        turns = turns.union(spark.createDataFrame(extra, "number int, turn long, slot long"))
    place = {s.number: i for i, s in enumerate(used)}
    recipe = spark.createDataFrame(
        [(s.source, place.get(s.number), s.size, float(s.target), round(s.target),
          ceil(s.target / dealt.get(place.get(s.number), 1))) for s in shares],
        "name string, number int, source_size long, target double, quota long, block long")
    if len(shares) <= BROADCAST_SOURCES:
        recipe = F.broadcast(recipe)
    sized = rows.join(recipe, F.col("source").eqNullSafe(F.col("name")), "left")

    line = sized.filter("size > 0 and quota > 0").select(
        "row", "size", "number", "source_size", "quota", "block",
        F.xxhash64(F.lit(7), "id").alias("shuffled"))
    line = line.withColumn("part", F.shiftrightunsigned("shuffled", 52))
    line = running_total(line, "size", ["number"], "part", ["shuffled", "row"])
    rounds = F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / F.col("source_size")).cast("int"))
    passes = (line.withColumn("round", F.explode(rounds))
              .withColumn("start", F.col("before") + F.col("round") * F.col("source_size"))
              .withColumn("stop", F.least(F.col("start") + F.col("size"), "quota"))
              .filter("start < stop"))
    pieces = passes.withColumn("turn", F.explode(F.expr(
        "sequence(start div block, (stop - 1) div block)")))
    begin = F.greatest("start", F.col("turn") * F.col("block"))
    end = F.least("stop", (F.col("turn") + 1) * F.col("block"))
    pieces = pieces.join(turns, ["number", "turn"]).select(
        "slot", "row", "round", (begin - F.col("start")).alias("first_word"),
        (end - begin).alias("words"))
    return sized.select("row", "id", "size", "source_size", "target"), pieces


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats counted, and
    the place in the mix where it first comes up."""
    sizes, pieces = mix_sources(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return sizes.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")

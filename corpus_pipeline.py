"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so that no stage depends on any one
executor or repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.columns import broadcast_if_small, saved
from panelforge.llm.decontamination import without_items
from panelforge.llm.mixing import mix_sources
from panelforge.llm.near_duplicates import near_duplicates
from panelforge.llm.packing import pack_documents
from panelforge.llm.quality import GOOD_FROM, fit_quality, score_quality
from panelforge.llm.token_counts import vocabulary_path
from panelforge.session import fresh_subdir
from panelforge.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels, does not reject."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return (score_quality(docs, model).filter(F.col("quality_score") >= GOOD_FROM)
            .select(*(F.col(f"`{name}`") for name in docs.columns)))


def with_mark(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns of a row), ``mark``, ``text`` and ``source``. Rows have one mark if
    they have one id and one text, so rows that share an id, or have none, stay apart,
    and no column of ``docs`` can clash with others."""
    mark = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"),
                    F.xxhash64(F.lit(1), "text"))
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
                       mark.alias("mark"), "text", "source")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so rows that share an id or have none are
    judged each by its own text. Of a row that comes several times one stays.
    Texts without words are copies of nothing, and all of them stay.
    """
    marked = with_mark(docs)
    found = saved(near_duplicates(marked, id_col="mark").filter("n_shingles > 0")
                  .groupBy(F.col("id").alias("mark"))
                  .agg(F.first("kept").alias("kept"), F.count("*").alias("times"))
                  .filter("not kept or times > 1"))
    once = marked.join(broadcast_if_small(found.select("mark")), "mark", "left_anti")
    repeated = broadcast_if_small(found.filter("kept").select("mark"))
    again = marked.join(repeated, "mark", "left_semi").dropDuplicates(["mark"])
    return once.select("doc.*").union(again.select("doc.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often, and in the order, that the mix of sources takes them.

    A document counts as taken in a round through its source if the mix has at
    least half of its words. Texts without words add nothing to a mix. Repeated
    rows count, and are taken, as often as they occur.
    """
    marked = with_mark(docs).withColumn(
        "mark", F.struct(F.xxhash64("mark"), F.xxhash64(F.lit(1), "mark")))
    sizes, pieces = mix_sources(marked, id_col="mark")
    rounds = pieces.groupBy("row", "round").agg(F.sum("words").alias("words"),
                                                F.min("slot").alias("slot"))
    taken = saved(rounds.join(sizes, "row").filter(2 * F.col("words") >= F.col("size"))
                  .select(F.col("id").alias("mark"), "row", "slot"))
    repeated = saved(taken.groupBy("mark").agg(F.min("row").alias("first"), F.max("row").alias("last"))
                     .filter("first < last").select("mark"))
    slots = broadcast_if_small(taken.drop("row"))
    if not repeated.isEmpty():
        # One of equal rows stands for all that the mix takes of them.
        some = broadcast_if_small(repeated)
        marked = marked.join(some, "mark", "left_anti").union(
            marked.join(some, "mark", "left_semi").dropDuplicates(["mark"]))
    return (marked.join(slots, "mark").repartitionByRange("slot", "mark")
            .sortWithinPartitions("slot", "mark").select("doc.*"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 token ids, ready for training."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_subdir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

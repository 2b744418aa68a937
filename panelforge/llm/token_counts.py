"""Exact token counts of whole documents under a byte-level BPE vocabulary."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.bpe import BatchEncoder, MergeTable, id_counts
from panelforge.llm.columns import file_bytes, renamed, text_runs, whole_texts
from panelforge.sources.tables import read_table


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder`` or in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_merges(spark: SparkSession, vocabulary: str) -> MergeTable:
    path = vocabulary if "://" in vocabulary else f"file://{os.path.abspath(vocabulary)}"
    if path.startswith("file://"):
        with open(path.removeprefix("file://"), "rb") as file:
            return MergeTable(file.read())
    return MergeTable(file_bytes(spark, path))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``id, n_bytes, n_tokens``.

    Counts equal those of the vocabulary's own tokenizer without added begin
    or end tokens; its special strings inside a text count as one token each.
    A null or empty text has 0 of both. Repeated rows stay repeated, and other
    columns of ``docs`` are ignored. There is no shuffle, and a task holds one
    Arrow batch and a bounded memory of pre-tokens.
    """
    spark = docs.sparkSession
    table = load_merges(spark, vocabulary)

    def count(batches):
        encoder = BatchEncoder(table, id_counts)
        for batch in batches:
            texts = whole_texts(batch["text"])
            counts: list[int] = []
            for start, end in text_runs(texts):
                counts += map(sum, encoder.encode(texts[start:end]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    rows = renamed(docs, id=id_col, text=text_col).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds
    ``limit`` tokens, so that it has to be split before training."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > limit).alias("over_limit"))

"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import shared_dir


RUN_CHARS = 1_000_000
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that
    later steps neither repeat its work nor depend on any one executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(saved_rows: DataFrame) -> DataFrame:
    """Hint to broadcast a saved table of a few numbers per row if it has at most
    a million rows; a larger one is joined by a shuffle."""
    small = saved_rows.count() <= BROADCAST_ROWS
    return F.broadcast(saved_rows) if small else saved_rows


def renamed(df: DataFrame, **wanted: str) -> DataFrame:
    """Only the ``wanted`` columns of ``df``, under the operator's own names.

    Other columns are left behind, so none of their names can clash with
    those an operator adds.
    """
    return df.select(*(df[f"`{column}`"].alias(name) for name, column in wanted.items()))


def file_bytes(spark: SparkSession, path: str) -> bytes:
    """Content of one small file, from any file system Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def whole_texts(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, with "" for null."""
    return [text or "" for text in column.to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch], text_col: str = "text"
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a million bytes of text, to bound what is
    unpacked at once; a longer text makes a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes) // RUN_CHARS)) + 1
        for start, end in zip([0, *ends], [*ends, len(batch)]):
            yield batch.slice(start, end - start)


def text_runs(texts: list[str], most: int = RUN_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges over ``texts`` of about ``most`` characters each, to bound
    what is worked on at once; a longer text makes a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)

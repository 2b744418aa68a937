"""Training rows for classifiers of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed


def in_fold(id_col: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` fixed parts of all ids."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, folds: int,
                    held_out: int, most: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents to learn from.

    Rows of the held-out fold, null ids and null labels are left out. An id
    whose labels disagree gets the more frequent one, 0 in a tie. If there are
    more than ``most``, those with the smallest hash of their id are taken;
    that bound is also what makes the broadcast of the labels safe.
    """
    known = (renamed(labels, id=id_col, label=label_col).dropna()
             .filter(~in_fold("id", folds, held_out))
             .groupBy("id").agg((F.avg("label") > 0.5).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(most))
    return (renamed(docs, id=id_col, text=text_col)
            .join(F.broadcast(known), "id").select("text", "label"))

"""Readers and writers.

Tables are read by name from a folder of Parquet files
(``{data_dir}/{name}.parquet``). Panels may also come as CSV; labelled
training tables as CSV or Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import fresh_subdir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _exists(path: str) -> bool:
    if "://" in path and not path.startswith("file://"):
        return True
    return os.path.exists(path.replace("file://", ""))


def read_panel(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load a raw daily panel from Parquet (default) or CSV with a header.

    A missing local path raises ``FileNotFoundError`` before any job runs.
    """
    if not _exists(path):
        raise FileNotFoundError(f"Panel not found: {path}")
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.format(fmt).load(path)


def read_labeled(spark: SparkSession, train_path: str, test_path: str,
                 target: str = "Survived", fmt: str | None = None):
    """Load a labelled training table and a table to predict.

    The training table must hold ``target`` (``ValueError`` otherwise); the
    table to predict may lack it. Returns ``(train, test, test_has_target)``.
    """
    def load(path):
        if not _exists(path):
            raise FileNotFoundError(f"Table not found: {path}")
        f = fmt or ("csv" if path.endswith(".csv") else "parquet")
        if f == "csv":
            return spark.read.csv(path, header=True, inferSchema=True, encoding="UTF-8")
        return spark.read.format(f).load(path)

    train, test = load(train_path), load(test_path)
    if target not in train.columns:
        raise ValueError(f"Training table lacks target column '{target}'")
    return train, test, target in test.columns


def write_predictions(predictions: DataFrame, output_path: str) -> str:
    """Write ``sample_id, Prediction`` as CSV with a header, ordered by the
    row key (a range-partitioned sort, not a single task)."""
    (predictions.select("sample_id", F.col("Prediction").cast("long"))
     .orderBy("sample_id")
     .write.mode("overwrite").option("header", True).csv(output_path))
    return output_path


def bucketed(df: DataFrame, key: str, order: str, buckets: int | None = None) -> DataFrame:
    """``df`` written once as a table with one file per bucket of ``key``, sorted by
    ``key`` and ``order``. Windows and joins by ``key`` need no further shuffle."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_subdir(spark, "buckets")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, order)
     .option("path", path).saveAsTable(name))
    return spark.table(name)
